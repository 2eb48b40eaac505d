"""Cleaning of the raw extract into typed staging rows.

The whole step is one narrow plan: projections, plus two lookups that Spark
broadcasts while they are small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens import config
from waitlens.functions.numbers import coerce_number, parse_percent, within
from waitlens.functions.periods import parse_period, period_key
from waitlens.functions.text import blank_if_null, display_name, entity_key, title_case, utrim


def clean_region(c: str | Column) -> Column:
    return title_case(utrim(blank_if_null(c)))


def clean_peer_group(c: str | Column) -> Column:
    return utrim(blank_if_null(c))


def clean_code(c: str | Column) -> Column:
    return F.upper(utrim(blank_if_null(c)))


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """The alias table as a join side."""
    return aliases.select(F.col("alias").alias("_alias_key"), F.col("canonical").alias("_canonical"))


def labels_lookup(labels: DataFrame, out: str = "indicator_label") -> DataFrame:
    """The label table as a join side."""
    return labels.select(F.col("indicator_code").alias("_label_code"), F.col("indicator_label").alias(out))


@dataclass
class Lookups:
    """Lookup join sides, for jobs that clean many batches."""

    aliases: DataFrame
    labels: DataFrame

    @classmethod
    def of(cls, aliases: DataFrame, labels: DataFrame) -> "Lookups":
        return cls(alias_lookup(aliases), labels_lookup(labels))


def resolve_aliases(
    df: DataFrame, aliases: DataFrame, key: str, out: str, flag: str | None = None, lookup: DataFrame | None = None
) -> DataFrame:
    """Replace `key` by its canonical form when it equals an alias exactly (one hop).

    Unknown keys pass through unchanged. Alias values are unique, so the left
    join never multiplies rows. `lookup` is a join side prepared by `alias_lookup`.
    """
    lookup = lookup if lookup is not None else alias_lookup(aliases)
    joined = df.join(lookup, F.col(key) == F.col("_alias_key"), "left")
    extra = {out: F.coalesce(F.col("_canonical"), F.col(key))}
    if flag:
        extra[flag] = F.col("_canonical").isNotNull()
    return joined.withColumns(extra).drop("_alias_key", "_canonical")


def label_lookup(
    df: DataFrame, labels: DataFrame, code: str = "indicator_code", out: str = "indicator_label", lookup: DataFrame | None = None
) -> DataFrame:
    """Add the indicator label; an unknown code keeps its row with a NULL label."""
    lookup = lookup if lookup is not None else labels_lookup(labels, out)
    return df.join(lookup, F.col(code) == F.col("_label_code"), "left").drop("_label_code")


def with_hospital_key(raw: DataFrame, aliases: DataFrame, flag: str | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Raw rows with their canonical `hospital_key` added (raw text columns untouched)."""
    keyed = resolve_aliases(raw.withColumn("_name_key", entity_key("Hospital_Name")), aliases, "_name_key", "hospital_key", flag, lookup)
    return keyed.drop("_name_key")


def staged_raw_rows(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """The raw rows that reach staging (non-blank hospital key), with their key."""
    return with_hospital_key(raw, aliases).filter(F.col("hospital_key") != "")


def without_rejected_lines(raw: DataFrame, reviews: DataFrame) -> DataFrame:
    """Landed rows except every copy of a line whose latest review is a reject.

    Among reviews of one time the highest `review_id` is the latest.
    """
    line = ["source_file", "line_no"]
    standing = reviews.groupBy(*line).agg(F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict"))
    return raw.join(standing.where("verdict = 'reject'"), line, "left_anti")


def clean_extract(
    raw: DataFrame,
    aliases: DataFrame,
    labels: DataFrame,
    keep: Sequence[str] = (),
    drop_blank: bool = True,
    alias_flag: str | None = None,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Typed staging rows from the nine raw text columns.

    `keep` names extra input columns (such as landing columns) to carry along.
    With `drop_blank` rows whose hospital key is '' are removed, as staging does.
    `lookups` passes join sides prepared once (see `Lookups.of`).
    """
    r = F.col
    base = raw.select(
        *[r(c) for c in keep],
        entity_key(r("Hospital_Name")).alias("_name_key"),
        clean_region(r("OH_Region")).alias("oh_region"),
        clean_peer_group(r("Peer_Group")).alias("peer_group"),
        r("Reporting_Period").alias("_period_text"),
        parse_period(r("Reporting_Period")).alias("period_date"),
        clean_code(r("Indicator_Code")).alias("indicator_code"),
        within(coerce_number(r("Avg_Hours")), *config.HOURS_RANGE).alias("avg_hours"),
        coerce_number(r("Patient_Volume")).alias("patient_volume"),
        within(parse_percent(r("Pct_Within_Target")), *config.PERCENT_RANGE).alias("pct_within_target"),
        coerce_number(r("Target_Hours")).alias("target_hours"),
    )
    keyed = resolve_aliases(base, aliases, "_name_key", "hospital_key", alias_flag, lookups.aliases if lookups else None)
    if drop_blank:
        keyed = keyed.filter(F.col("hospital_key") != "")
    labelled = label_lookup(keyed, labels, lookup=lookups.labels if lookups else None)
    flag = [alias_flag] if alias_flag else []
    return labelled.select(
        *[r(c) for c in keep],
        r("hospital_key"),
        display_name(r("hospital_key")).alias("hospital_name"),
        r("oh_region"),
        r("peer_group"),
        period_key(r("_period_text"), r("period_date")).alias("reporting_period"),
        r("period_date"),
        r("indicator_code"),
        r("indicator_label"),
        r("avg_hours"),
        r("patient_volume"),
        r("pct_within_target"),
        r("target_hours"),
        *[r(c) for c in flag],
    )
