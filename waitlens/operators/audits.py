"""Audits of the landed extract, the lookups and the cleaning rules.

Most audits group raw text first (a partial aggregation collapses repeated
values on the map side) and only then apply the cleaning expressions to the
distinct values, so the cost of the rules does not grow with repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens import config
from waitlens.functions.numbers import coerce_number, is_blank, parse_percent
from waitlens.functions.periods import month_start, parse_period, period_key
from waitlens.functions.text import blank_if_null, display_name, entity_key, utrim
from waitlens.operators.cleaning import (
    clean_code,
    clean_extract,
    clean_peer_group,
    clean_region,
    resolve_aliases,
    staged_raw_rows,
    with_hospital_key,
)
from waitlens.operators.dedupe import best_row_struct, fact_order, keep_best
from waitlens.operators.model import fact_table, valid_key_rows

c = F.col
LANDING = ("source_file", "line_no", "received_at")


def hospital_name_resolution(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every raw hospital spelling with its canonical key, display name and row count."""
    spellings = raw.groupBy(blank_if_null("Hospital_Name").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    keyed = resolve_aliases(spellings.withColumn("_name_key", entity_key("raw_name")), aliases, "_name_key", "hospital_key", "via_alias")
    return keyed.select(
        "raw_name",
        "hospital_key",
        display_name("hospital_key").alias("hospital_name"),
        "via_alias",
        (c("hospital_key") == "").alias("dropped"),
        "rows",
    )


def period_parse_audit(raw: DataFrame) -> DataFrame:
    """Every raw reporting-period spelling with how it parses and how often it occurs."""
    texts = raw.groupBy(blank_if_null("Reporting_Period").alias("raw_period")).agg(F.count(F.lit(1)).alias("rows"))
    parsed = texts.withColumn("period_date", parse_period("raw_period"))
    return parsed.select(
        "raw_period",
        "period_date",
        period_key("raw_period", "period_date").alias("reporting_period"),
        c("period_date").isNotNull().alias("parsed"),
        "rows",
    )


def numeric_coercion_audit(raw: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """Blank, unreadable, out-of-range and usable counts per numeric column of staged rows."""
    numeric = ("Avg_Hours", "Patient_Volume", "Pct_Within_Target", "Target_Hours")
    staged = staged_raw_rows(raw, aliases)
    ranges = {"Avg_Hours": config.HOURS_RANGE, "Pct_Within_Target": config.PERCENT_RANGE}
    aggs = []
    for name in numeric:
        text = F.replace(blank_if_null(name), F.lit("%"), F.lit("")) if name == "Pct_Within_Target" else blank_if_null(name)
        value = parse_percent(name) if name == "Pct_Within_Target" else coerce_number(name)
        blank = is_blank(text)
        unreadable = ~blank & value.isNull()
        if name in ranges:
            lo, hi = ranges[name]
            out = value.isNotNull() & ~value.between(lo, hi)
        else:
            out = F.lit(False)
        usable = value.isNotNull() & ~out
        aggs += [
            F.count_if(blank).alias(f"{name}__blank"),
            F.count_if(unreadable).alias(f"{name}__unreadable"),
            F.count_if(out).alias(f"{name}__out"),
            F.count_if(usable).alias(f"{name}__usable"),
        ]
    counts = staged.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(n).alias("column_name"),
                c(f"{n}__blank").alias("blank"),
                c(f"{n}__unreadable").alias("unreadable"),
                c(f"{n}__out").alias("out_of_range"),
                c(f"{n}__usable").alias("usable"),
            )
            for n in numeric
        ]
    )
    return counts.select(F.inline(rows))


def staged_with_landing(raw: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """All landed rows cleaned, blank keys kept, with their landing columns."""
    return clean_extract(raw, aliases, labels, keep=LANDING, drop_blank=False)


def rejected_rows(raw: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """Every landed row that does not become the kept fact row of its key, with the reason.

    Among identical candidate rows the copy that landed first wins, so exactly
    one landed row stands behind each fact row. The winners are taken out of all
    landed rows as from a multiset: repeated copies count, and no row needs an id.
    """
    rows = staged_with_landing(raw, aliases, labels)
    reason = F.when(c("hospital_key") == "", "blank_hospital").when(c("period_date").isNull(), "unparsed_period").otherwise("superseded")
    order = fact_order() + [c("received_at").asc(), c("source_file").asc(), c("line_no").asc()]
    winners = keep_best(valid_key_rows(rows.filter(c("hospital_key") != "")), config.FACT_KEY, order)
    return rows.select(*LANDING, reason.alias("reason")).exceptAll(winners.select(*LANDING, F.lit("superseded").alias("reason")))


def arrival_month():
    """Month in which a row landed, as yyyyMM."""
    return F.date_format("received_at", "yyyyMM").alias("arrival_month")


def quarantine_summary(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rejected rows per arrival month, file and reason, beside all rows that the file landed in that month."""
    per_reason = rejected.groupBy(arrival_month(), "source_file", "reason").agg(F.count("*").alias("quarantined_rows"))
    landed = raw.groupBy(arrival_month(), "source_file").agg(F.count("*").alias("landed_rows"))
    return per_reason.join(landed, ["arrival_month", "source_file"]).select(
        "arrival_month", "source_file", "reason", "quarantined_rows", "landed_rows"
    )


def alias_coverage(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rows and hospitals per arrival month: all, resolved through an alias, and unknown to the lookup.

    Rows are first counted per month and hospital, so the lookup joins one row of each.
    """
    keyed = with_hospital_key(raw, aliases, flag="via_alias").filter(c("hospital_key") != "")
    hospitals = keyed.groupBy(arrival_month(), "hospital_key").agg(F.count("*").alias("n"), F.count_if("via_alias").alias("n_alias"))
    known = aliases.select(c("canonical").alias("_known")).distinct()
    hospitals = hospitals.join(known, c("hospital_key") == c("_known"), "left")
    unknown = c("_known").isNull()
    counts = hospitals.groupBy("arrival_month").agg(
        F.sum("n").alias("rows"),
        F.sum("n_alias").alias("alias_rows"),
        F.sum(F.when(unknown, c("n")).otherwise(0)).alias("unknown_rows"),
        F.count("*").alias("hospitals"),
        F.count_if(c("n_alias") > 0).alias("alias_hospitals"),
        F.count_if(unknown).alias("unknown_hospitals"),
    )
    return counts.withColumns(
        {"alias_row_share": c("alias_rows") / c("rows"), "alias_hospital_share": c("alias_hospitals") / c("hospitals")}
    )


def unknown_indicator_rows(staging: DataFrame, fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Staging rows whose code has no label (blank included): rows, hospitals and rows kept in the fact."""
    known = labels.select(c("indicator_code").alias("_known")).distinct()
    unknown = staging.join(known, c("indicator_code") == c("_known"), "left_anti")
    per_code = unknown.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("hospital_key").alias("hospitals")
    )
    in_fact = fact.join(known, c("indicator_code") == c("_known"), "left_anti").groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("in_fact")
    )
    return per_code.join(in_fact, "indicator_code", "left").select(
        "indicator_code", "rows", "hospitals", F.coalesce(c("in_fact"), F.lit(0)).cast("long").alias("in_fact")
    )


def alias_table_validation(aliases: DataFrame) -> DataFrame:
    """Alias entries that cannot match, that chain to another alias, or that point to themselves."""
    a = aliases.select("alias", "canonical")
    not_normalized = a.filter(c("alias") != entity_key("alias")).select("alias", F.lit("not_normalized").alias("issue"), "canonical")
    targets = a.select(c("alias").alias("_target"))
    chained = a.join(targets, c("canonical") == c("_target"), "left_semi").select(
        "alias", F.lit("chained").alias("issue"), "canonical"
    )
    selfref = a.filter(c("alias") == c("canonical")).select("alias", F.lit("self").alias("issue"), "canonical")
    return not_normalized.unionByName(chained).unionByName(selfref)


def duplicate_submission_report(staging: DataFrame) -> DataFrame:
    """Natural keys submitted more than once, their distinct value triples and whether the best two tie.

    The best-tie test works on (key, volume, hours) groups, so repeated copies
    collapse in a partial aggregation before any row is shuffled.
    """
    valid = valid_key_rows(staging)
    key = list(config.FACT_KEY)
    per_key = valid.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("avg_hours", "patient_volume", "pct_within_target")).alias("variants"),
    )
    pairs = valid.groupBy(*key, F.coalesce(c("patient_volume"), F.lit(0.0)).alias("_vol"), c("avg_hours").alias("_hours")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    best = keep_best(pairs, key, [c("_vol").desc(), c("_hours").desc_nulls_last()])
    return (
        per_key.filter(c("rows") > 1)
        .join(best, key, "inner")
        .select(*key, "rows", "variants", (c("_copies") >= 2).alias("best_tie"))
    )


def conflicting_hospital_attributes(staging: DataFrame) -> DataFrame:
    """Hospitals reported under more than one region or peer group."""
    per = staging.groupBy("hospital_key").agg(
        F.count_distinct("oh_region").alias("regions"),
        F.count_distinct("peer_group").alias("peer_groups"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.filter((c("regions") > 1) | (c("peer_groups") > 1))


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Extract lines landed more than once (equal in every column)."""
    cols = list(config.RAW_COLUMNS) + list(LANDING)
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(c("copies") > 1).select("source_file", "line_no", "copies")


def submission_file_manifest(raw: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """Size, arrival window, hospitals and basic faults of each landed file."""
    rows = staged_with_landing(raw, aliases, labels)
    nonblank = c("hospital_key") != ""
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"),
        F.min("received_at").alias("received_from"),
        F.max("received_at").alias("received_to"),
        F.count_distinct(F.when(nonblank, c("hospital_key"))).alias("hospitals"),
        F.count_if(~nonblank).alias("blank_hospital"),
        F.count_if(nonblank & c("period_date").isNull()).alias("unparsed_period"),
    )


def category_spelling_audit(raw: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """Every raw spelling of region, peer group and indicator code with its cleaned value."""
    staged = staged_raw_rows(raw, aliases)
    combos = staged.groupBy("OH_Region", "Peer_Group", "Indicator_Code").agg(F.count(F.lit(1)).alias("rows"))
    spelled = combos.select(
        F.inline(
            F.array(
                F.struct(F.lit("OH_Region").alias("column_name"), blank_if_null("OH_Region").alias("raw_value"), clean_region("OH_Region").alias("cleaned"), c("rows")),
                F.struct(F.lit("Peer_Group").alias("column_name"), blank_if_null("Peer_Group").alias("raw_value"), clean_peer_group("Peer_Group").alias("cleaned"), c("rows")),
                F.struct(F.lit("Indicator_Code").alias("column_name"), blank_if_null("Indicator_Code").alias("raw_value"), clean_code("Indicator_Code").alias("cleaned"), c("rows")),
            )
        )
    )
    per_value = spelled.groupBy("column_name", "raw_value", "cleaned").agg(F.sum("rows").alias("rows"))
    known = labels.select(c("indicator_code").alias("_known")).distinct()
    joined = per_value.join(known, (c("column_name") == "Indicator_Code") & (c("cleaned") == c("_known")), "left")
    return joined.select(
        "column_name",
        "raw_value",
        "cleaned",
        F.when(c("column_name") == "Indicator_Code", c("_known").isNotNull()).alias("known"),
        c("rows").cast("long").alias("rows"),
    )


def legacy_record_audit(lines: DataFrame) -> DataFrame:
    """Blank, short, over-long and carriage-return lines per legacy file (characters, not bytes)."""
    line = blank_if_null("line")
    with_cr = line.endswith("\r")
    body = F.when(with_cr, F.left(line, F.length(line) - 1)).otherwise(line)
    blank = utrim(line) == ""
    width = config.RECORD_WIDTH
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & (F.length(body) < width)).alias("short"),
        F.count_if(F.length(body) > width).alias("long"),
        F.count_if(with_cr).alias("with_cr"),
    )


def due_at(period: str = "reporting_period", days: int = config.REPORTING_DEADLINE_DAYS):
    """Deadline of a YYYYMM period: first day of the following month plus `days`, at 00:00."""
    return F.to_timestamp_ntz(F.date_add(F.add_months(month_start(period), 1), days))


def submission_latency(raw: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """Arrival window and late rows of each reporting month's submissions."""
    rows = clean_extract(raw, aliases, labels, keep=("received_at",)).filter(c("period_date").isNotNull())
    return rows.groupBy("reporting_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count_if(c("received_at") > due_at()).alias("late_rows"),
    )


def fact_as_of(raw: DataFrame, aliases: DataFrame, labels: DataFrame, moment) -> DataFrame:
    """The fact as it stood at `moment`, from the rows landed by then."""
    # Landing times carry no zone; comparing against text keeps the session's time zone out of it.
    text = moment.isoformat(sep=" ") if hasattr(moment, "isoformat") else str(moment)
    landed = raw.filter(c("received_at") <= F.lit(text).cast("timestamp_ntz"))
    return fact_table(clean_extract(landed, aliases, labels))


def late_arrival_effects(raw: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """Every fact row's key and region, and whether arrivals after the reporting deadline created or changed it.

    One aggregation finds, per key, the best row over all arrivals and the best
    row over arrivals by the deadline (MIN over a struct ordered like the fact),
    so the rows are cleaned once and each key is reduced on the map side.
    """
    staged = valid_key_rows(clean_extract(raw, aliases, labels, keep=("received_at",)))
    payload = ["avg_hours", "patient_volume", "pct_within_target"]
    row = best_row_struct([*payload, "oh_region"])
    best = staged.groupBy(*config.FACT_KEY).agg(
        F.min(row).alias("_final"), F.min(F.when(c("received_at") <= due_at(), row)).alias("_early")
    )
    same = F.lit(True)
    for p in payload:
        same = same & c(f"_final.{p}").eqNullSafe(c(f"_early.{p}"))
    status = F.when(c("_early").isNull(), "late_only").when(~same, "changed")
    return best.select(
        *config.FACT_KEY,
        c("_final.oh_region").alias("oh_region"),
        status.alias("status"),
        c("_early.avg_hours").alias("early_hours"),
        c("_final.avg_hours").alias("final_hours"),
    )


def late_resubmission_changes(raw: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """Fact rows that arrivals after the reporting deadline created or changed."""
    return late_arrival_effects(raw, aliases, labels).filter(c("status").isNotNull()).drop("oh_region")


def late_arrival_trend(raw: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of fact rows per region and reporting month that late arrivals created or changed."""
    counts = late_arrival_effects(raw, aliases, labels).groupBy("oh_region", "reporting_period").agg(
        F.count("*").alias("rows"),
        F.count_if(c("status") == "late_only").alias("late_only_rows"),
        F.count_if(c("status") == "changed").alias("changed_rows"),
    )
    return counts.withColumn("late_share", (c("late_only_rows") + c("changed_rows")) / c("rows"))


def feed_reconciliation(legacy_raw: DataFrame, raw: DataFrame, aliases: DataFrame, labels: DataFrame, first: str, last: str) -> DataFrame:
    """Compare the fact built from the legacy feed with the extract's fact over the months both cover.

    Both facts follow the same cleaning and selection rules; keys found on one
    side only, equal rows and differing rows are reported with each side's hours.
    """
    def restricted(fact: DataFrame, prefix: str) -> DataFrame:
        in_range = fact.filter(c("reporting_period").between(first, last))
        return in_range.select(
            *config.FACT_KEY,
            *[c(col).alias(f"{prefix}{col}") for col in ("avg_hours", "patient_volume", "pct_within_target", "target_hours")],
            F.lit(True).alias(f"{prefix}present"),
        )

    legacy = restricted(fact_table(clean_extract(legacy_raw, aliases, labels)), "l_")
    extract = restricted(fact_table(clean_extract(raw, aliases, labels)), "x_")
    joined = legacy.join(extract, list(config.FACT_KEY), "full_outer")
    same = F.lit(True)
    for col in ("avg_hours", "patient_volume", "pct_within_target", "target_hours"):
        same = same & c(f"l_{col}").eqNullSafe(c(f"x_{col}"))
    status = (
        F.when(c("x_present").isNull(), "legacy_only")
        .when(c("l_present").isNull(), "extract_only")
        .when(same, "equal")
        .otherwise("differ")
    )
    return joined.select(*config.FACT_KEY, status.alias("status"), c("l_avg_hours").alias("legacy_hours"), c("x_avg_hours").alias("extract_hours"))


def contradictory_target_shares(fact: DataFrame, slack: float = 0.5) -> DataFrame:
    """Fact rows whose share of patients within the target cannot go with their mean hours.

    No patient waits less than nothing or longer than the longest plausible stay. So a mean
    below the target leaves a least share within it, and a mean above it a greatest one,
    whatever the single waits are. `slack` allows for rounded figures, in percent points.
    Rows without hours, share or a usable target are left out.
    """
    longest = F.lit(config.HOURS_RANGE[1])
    least = F.greatest(F.lit(0.0), 100 * (1 - c("avg_hours") / c("target_hours")))
    greatest = F.least(F.lit(100.0), 100 * (longest - c("avg_hours")) / (longest - c("target_hours")))
    usable = fact.where((c("target_hours") > 0) & (c("target_hours") < longest) & c("avg_hours").isNotNull())
    bounded = usable.select(*config.FACT_KEY, "avg_hours", "target_hours", "pct_within_target", least.alias("least_pct"), greatest.alias("greatest_pct"))
    return bounded.where((c("pct_within_target") < c("least_pct") - slack) | (c("pct_within_target") > c("greatest_pct") + slack))
