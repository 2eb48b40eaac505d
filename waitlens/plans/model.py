"""Jobs that build the model tables from a folder of landed tables.

`staging_of`, `fact_of` and `mart_of` return lazy plans that read the landed
tables; the other jobs write their table to the session's warehouse folder
(see `waitlens.session`) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.operators import history, model, quality
from waitlens.operators.cleaning import clean_extract, without_rejected_lines
from waitlens.operators.lookups import repaired_aliases
from waitlens.session import job_dir, run_concurrently
from waitlens.sources.store import overwrite_table
from waitlens.sources.tables import Landing


def staging_of(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return clean_extract(land.extract, land.aliases, land.labels)


def fact_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.fact_table(staging_of(spark, data_dir))


def mart_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.mart_table(fact_of(spark, data_dir))


def build_model_tables(spark: SparkSession, staging: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write staging once, then the three dimensions and the fact and mart, as concurrent jobs over the stored staging."""
    stg = overwrite_table(staging, f"{folder}/stg_ed_wait_times")

    def fact_and_mart():
        fact = overwrite_table(model.fact_table(stg), f"{folder}/fact_ed_wait")
        return fact, overwrite_table(model.mart_table(fact), f"{folder}/mart_hospital_month")

    (fact, mart), dim_h, dim_p, dim_i = run_concurrently(
        [
            fact_and_mart,
            lambda: overwrite_table(model.dim_hospital(stg), f"{folder}/dim_hospital"),
            lambda: overwrite_table(model.dim_period(stg), f"{folder}/dim_period"),
            lambda: overwrite_table(model.dim_indicator(stg), f"{folder}/dim_indicator"),
        ]
    )
    return {
        "stg_ed_wait_times": stg,
        "dim_hospital": dim_h,
        "dim_period": dim_p,
        "dim_indicator": dim_i,
        "fact_ed_wait": fact,
        "mart_hospital_month": mart,
    }


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed extract into typed staging rows and store them."""
    return overwrite_table(staging_of(spark, data_dir), f"{job_dir(spark, 'clean_staging', data_dir)}/stg_ed_wait_times")


def fact_ed_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best submission per hospital, period and indicator, flagged over target; stored."""
    return overwrite_table(fact_of(spark, data_dir), f"{job_dir(spark, 'fact_ed_wait', data_dir)}/fact_ed_wait")


def reviewed_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and mart without the lines whose latest review rejects them; both stored, the fact returned."""
    land = Landing(spark, data_dir)
    staging = clean_extract(without_rejected_lines(land.extract, land.reviews), land.aliases, land.labels)
    folder = job_dir(spark, "reviewed_fact_refresh", data_dir)
    fact = overwrite_table(model.fact_table(staging), f"{folder}/fact_ed_wait")
    overwrite_table(model.mart_table(fact), f"{folder}/mart_hospital_month")
    return fact


def fact_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every fact row with the time it stood, so that past figures can be reproduced; stored."""
    land = Landing(spark, data_dir)
    versions = history.fact_versions(land.extract, land.aliases, land.labels)
    return overwrite_table(versions, f"{job_dir(spark, 'fact_version_history', data_dir)}/fact_versions")


def repaired_alias_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the alias lookup and build all model tables with it; lookup and tables stored, the fact returned."""
    land = Landing(spark, data_dir)
    folder = job_dir(spark, "repaired_alias_refresh", data_dir)
    aliases = overwrite_table(repaired_aliases(land.aliases), f"{folder}/hospital_aliases")
    return build_model_tables(spark, clean_extract(land.extract, aliases, land.labels), folder)["fact_ed_wait"]


def restated_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with one row per hospital and month under the hospital's present region and peer group; stored."""
    folder = job_dir(spark, "restated_mart", data_dir)
    fact = overwrite_table(fact_of(spark, data_dir), f"{folder}/fact_ed_wait")
    return overwrite_table(history.restated_mart(fact), f"{folder}/restated_mart")


def mart_hospital_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide hospital-month mart pivoted from the fact; stored."""
    return overwrite_table(mart_of(spark, data_dir), f"{job_dir(spark, 'mart_hospital_month', data_dir)}/mart_hospital_month")


def dim_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital dimension taken from all staging rows; stored."""
    return overwrite_table(model.dim_hospital(staging_of(spark, data_dir)), f"{job_dir(spark, 'dim_hospital', data_dir)}/dim_hospital")


def dim_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period dimension of the parsed reporting periods; stored."""
    return overwrite_table(model.dim_period(staging_of(spark, data_dir)), f"{job_dir(spark, 'dim_period', data_dir)}/dim_period")


def dim_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator dimension of (code, label, target) combinations; stored."""
    return overwrite_table(model.dim_indicator(staging_of(spark, data_dir)), f"{job_dir(spark, 'dim_indicator', data_dir)}/dim_indicator")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging, fact and mart, run the eight checks and store the results."""
    folder = job_dir(spark, "quality_report", data_dir)
    stg = overwrite_table(staging_of(spark, data_dir), f"{folder}/stg_ed_wait_times")
    fact = overwrite_table(model.fact_table(stg), f"{folder}/fact_ed_wait")
    mart = model.mart_table(fact)
    report = quality.quality_report(spark, stg, fact, mart)
    return overwrite_table(report, f"{folder}/dq_check_results")
