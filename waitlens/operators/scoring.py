"""Scoring landed lines by how likely reviewers are to reject them.

A logistic regression over binary faults of the line (missing, unreadable or
oddly formatted values, unparsed period, unknown code, resubmitted file, late
arrival, ...). The faults are built-in expressions over the line's own text and
cleaned values; the model is fitted with Spark MLlib, whose optimiser sums
gradients across partitions. Scoring depends only on the line, so equal lines
get equal scores.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens import config
from waitlens.functions.numbers import coerce_number, is_blank, parse_percent
from waitlens.operators.audits import due_at
from waitlens.operators.cleaning import clean_extract
from waitlens.operators.matching import rows_with_keys
from waitlens.functions.text import utrim
from waitlens.session import storage_root

c = F.col
RAW_KEEP = ("source_file", "line_no", "received_at")


def line_faults(raw: DataFrame, aliases: DataFrame, labels: DataFrame, keep=RAW_KEEP) -> DataFrame:
    """Binary fault columns of each landed line, from its own text and cleaned values."""
    flags = raw.select(
        *[c(k) for k in keep],
        is_blank("Avg_Hours").alias("f_hours_blank"),
        (~is_blank("Avg_Hours") & coerce_number("Avg_Hours").isNull()).alias("f_hours_junk"),
        (coerce_number("Avg_Hours").isNotNull() & ~coerce_number("Avg_Hours").between(*config.HOURS_RANGE)).alias("f_hours_out"),
        coerce_number("Patient_Volume").isNull().alias("f_volume_missing"),
        (coerce_number("Patient_Volume") > 50_000).alias("f_volume_huge"),
        parse_percent("Pct_Within_Target").isNull().alias("f_pct_missing"),
        (parse_percent("Pct_Within_Target").isNotNull() & ~parse_percent("Pct_Within_Target").between(*config.PERCENT_RANGE)).alias("f_pct_out"),
        coerce_number("Target_Hours").isNull().alias("f_target_missing"),
        c("source_file").contains("_r").alias("f_resubmission"),
        (~utrim("Avg_Hours").rlike(r"^[0-9]+\.[0-9]{2}$")).alias("f_hours_format"),
        utrim("Avg_Hours").rlike(r"^[0-9]+\.[0-9]$").alias("f_hours_one_decimal"),
        (~utrim("Patient_Volume").rlike(r"^[0-9]+$")).alias("f_volume_format"),
        (~utrim("Pct_Within_Target").rlike(r"^[0-9]+(\.[0-9])?$")).alias("f_pct_format"),
        (~utrim("Reporting_Period").rlike(r"^[0-9]{6}$")).alias("f_period_format"),
        *[c(x) for x in config.RAW_COLUMNS],
    )
    carried = [k for k in flags.columns if k not in config.RAW_COLUMNS]
    staged = clean_extract(flags, aliases, labels, keep=carried, drop_blank=False)
    return staged.select(
        *[c(k) for k in keep],
        *[c(f) for f in flags.columns if f.startswith("f_")],
        (c("hospital_key") == "").alias("f_name_blank"),
        c("period_date").isNull().alias("f_period_unparsed"),
        c("indicator_label").isNull().alias("f_code_unknown"),
        (c("oh_region") == "").alias("f_region_blank"),
        (c("period_date").isNotNull() & (c("received_at") > due_at())).alias("f_late"),
        (c("period_date").isNotNull() & (c("received_at") > due_at(days=config.REPORTING_DEADLINE_DAYS + 365))).alias("f_very_late"),
    )


def fault_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("f_")]


def fault_vector(df: DataFrame, faults: list[str]) -> DataFrame:
    """The fault columns as one feature vector (missing faults count as absent)."""
    as_numbers = df.withColumns({f: F.coalesce(c(f), F.lit(False)).cast("double") for f in faults})
    return VectorAssembler(inputCols=faults, outputCol="features").transform(as_numbers)


def fit_reject_model(train: DataFrame, reg: float = 0.01) -> LogisticRegressionModel:
    """L2-regularised logistic regression of verdict = 'reject' on the line's faults (distributed fit)."""
    faults = fault_columns(train)
    labelled = fault_vector(train, faults).withColumn("label", (c("verdict") == "reject").cast("double"))
    return LogisticRegression(regParam=reg, elasticNetParam=0.0, maxIter=200, featuresCol="features", labelCol="label").fit(labelled)


def reject_probability(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Adds reject_score, the model's probability of a reject, in [0, 1]."""
    scored = model.transform(fault_vector(df, fault_columns(df)))
    return scored.withColumn("reject_score", vector_to_array("probability")[1])


def suspect_submission_scores(
    reviews: DataFrame, raw: DataFrame, aliases: DataFrame, labels: DataFrame, split_at: str = "2024-01-01"
) -> DataFrame:
    """Train on reviews of lines received before `split_at`; score the reviews of later lines."""
    lines = rows_with_keys(raw, reviews, ["source_file", "line_no"]).dropDuplicates(["source_file", "line_no"])
    faults = line_faults(lines, aliases, labels)
    # The optimiser passes over its input many times, so the reviewed lines are checkpointed once.
    storage_root(reviews.sparkSession)
    reviewed = reviews.select("review_id", "source_file", "line_no", "verdict").join(faults, ["source_file", "line_no"]).checkpoint(eager=True)
    before = c("received_at") < F.lit(split_at).cast("timestamp_ntz")
    model = fit_reject_model(reviewed.filter(before))
    return reject_probability(model, reviewed.filter(~before)).select("review_id", "reject_score")
