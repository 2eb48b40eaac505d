"""Audit jobs over the landed extract, the legacy feed and the lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from waitlens.operators import audits, drift, history
from waitlens.operators.cleaning import clean_extract
from waitlens.operators.lookups import alias_chain_closure as close_alias_chains
from waitlens.operators.model import fact_table
from waitlens.operators.suggestions import alias_suggestions as suggest_aliases
from waitlens.plans.model import fact_of, staging_of
from waitlens.session import job_dir
from waitlens.sources.fixed_width import scan_fixed_width
from waitlens.sources.store import overwrite_table
from waitlens.sources.tables import Landing

# The moment the historical fact is rebuilt for.
AS_OF_MOMENT = dt.datetime(2023, 6, 30, 23, 59, 59)


def hospital_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw hospital spelling with its canonical key and display name."""
    land = Landing(spark, data_dir)
    return audits.hospital_name_resolution(land.extract, land.aliases)


def period_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every raw reporting-period spelling parses."""
    return audits.period_parse_audit(Landing(spark, data_dir).extract)


def numeric_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, unreadable, out-of-range and usable values per numeric column."""
    land = Landing(spark, data_dir)
    return audits.numeric_coercion_audit(land.extract, land.aliases, land.labels)


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that do not become fact rows, with the reason; stored as the quarantine table."""
    land = Landing(spark, data_dir)
    rejected = audits.rejected_rows(land.extract, land.aliases, land.labels)
    return overwrite_table(rejected.drop("received_at"), f"{job_dir(spark, 'rejected_rows_quarantine', data_dir)}/quarantine")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per reason, file and arrival month, to watch the landing process."""
    land = Landing(spark, data_dir)
    return audits.quarantine_summary(land.extract, audits.rejected_rows(land.extract, land.aliases, land.labels))


def alias_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the alias lookup covers each month's arrivals, to see when it falls behind new spellings."""
    land = Landing(spark, data_dir)
    return audits.alias_coverage(land.extract, land.aliases)


def unknown_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows whose indicator code has no label."""
    stg = staging_of(spark, data_dir)
    return audits.unknown_indicator_rows(stg, fact_table(stg), Landing(spark, data_dir).labels)


def alias_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias entries that cannot match, chain, or point to themselves."""
    return audits.alias_table_validation(Landing(spark, data_dir).aliases)


def alias_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final canonical key of every alias after following chains, with cycles flagged."""
    return close_alias_chains(Landing(spark, data_dir).aliases)


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A canonical hospital for every spelling that the alias lookup does not know, to extend the lookup."""
    land = Landing(spark, data_dir)
    return suggest_aliases(land.extract, land.aliases)


def duplicate_submission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys submitted more than once."""
    return audits.duplicate_submission_report(staging_of(spark, data_dir))


def conflicting_hospital_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals reported under more than one region or peer group."""
    return audits.conflicting_hospital_attributes(staging_of(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines landed more than once."""
    return audits.exact_duplicate_rows(Landing(spark, data_dir).extract)


def submission_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, arrival, hospitals and faults of each landed file."""
    land = Landing(spark, data_dir)
    return audits.submission_file_manifest(land.extract, land.aliases, land.labels)


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of region, peer group and indicator with their cleaned values."""
    land = Landing(spark, data_dir)
    return audits.category_spelling_audit(land.extract, land.aliases, land.labels)


def legacy_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record-layout faults per legacy file."""
    return audits.legacy_record_audit(Landing(spark, data_dir).legacy_lines)


def submission_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each month its submissions landed, and how many were late."""
    land = Landing(spark, data_dir)
    return audits.submission_latency(land.extract, land.aliases, land.labels)


def late_resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows created or changed by arrivals after the reporting deadline."""
    land = Landing(spark, data_dir)
    return audits.late_resubmission_changes(land.extract, land.aliases, land.labels)


def late_arrival_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each region and month's fact rows that arrivals after the deadline created or changed."""
    land = Landing(spark, data_dir)
    return audits.late_arrival_trend(land.extract, land.aliases, land.labels)


def as_of_fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as it stood at a past moment."""
    land = Landing(spark, data_dir)
    return audits.fact_as_of(land.extract, land.aliases, land.labels, AS_OF_MOMENT)


# The months covered by both the legacy feed and the extract.
LEGACY_FIRST, LEGACY_LAST = "201801", "202112"


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy fixed-width feed with the CSV extract over the months both cover."""
    land = Landing(spark, data_dir)
    legacy_raw = scan_fixed_width(land.legacy_lines)
    return audits.feed_reconciliation(legacy_raw, land.extract, land.aliases, land.labels, LEGACY_FIRST, LEGACY_LAST)


def reviewed_value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review beside the fact row that stood when the reviewer decided."""
    land = Landing(spark, data_dir)
    found = history.reviewed_values(land.reviews, land.extract, land.aliases, land.labels)
    order = ("review_id", "verdict", "reviewed_at", "hospital_key", "reporting_period", "indicator_code", "line_hours", "fact_hours", "fact_volume", "line_stood")
    return found.select(*order)


def file_withdrawal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, how many fact rows would vanish or change if it were withdrawn."""
    land = Landing(spark, data_dir)
    return history.file_withdrawal_impact(land.extract, land.aliases, land.labels)


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of each numeric column moved from one arrival month to the next."""
    land = Landing(spark, data_dir)
    return drift.column_drift(clean_extract(land.extract, land.aliases, land.labels, keep=["received_at"]))


def contradictory_target_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose hours and share within target cannot both be right, to be asked about at the hospital."""
    return audits.contradictory_target_shares(fact_of(spark, data_dir))
