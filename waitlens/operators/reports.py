"""Dashboard reports over the wide mart: snapshot, slices, KPI tiles, trends and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens import config
from waitlens.functions import measures as M
from waitlens.functions.text import utrim
from waitlens.operators.ordering import with_position
from waitlens.session import storage_root

c = F.col
WAIT, VOL = "avg_wait_physician_hrs", "volume_physician_assess"
LOW, ADMITTED, PCT_LOW = "avg_los_low_urgency_hrs", "avg_los_admitted_hrs", "pct_within_target_low"


def latest_date(mart: DataFrame) -> DataFrame:
    """One row: the largest period_date of the whole mart."""
    return mart.agg(F.max("period_date").alias("_latest"))


def latest_snapshot(mart: DataFrame) -> DataFrame:
    """Mart rows at the table-wide latest date (not the latest per hospital).

    The latest date is a one-row aggregate, so broadcasting it is always safe.
    """
    return mart.join(F.broadcast(latest_date(mart)), c("period_date") == c("_latest"), "left_semi")


def slice_region_month(mart: DataFrame, month: dt.date | str, region: str = config.ALL_REGIONS) -> DataFrame:
    """Mart rows of one month and, unless 'All regions', one region (exact match).

    The test on the reporting period says the same as the one on the date, but
    Spark can apply it before the best submissions are chosen.
    """
    month = F.lit(month).cast("date")
    cond = (c("period_date") == month) & (c("reporting_period") == F.date_format(month, "yyyyMM"))
    if region != config.ALL_REGIONS:
        cond = cond & (c("oh_region") == F.lit(region))
    return mart.filter(cond)


def kpi_tiles(df: DataFrame) -> DataFrame:
    """Weighted wait, percent within target, share over four hours and row count of a slice."""
    return df.agg(
        M.weighted_avg_paired(WAIT, VOL).alias("avg_wait"),
        M.mean_of(PCT_LOW).alias("pct_within"),
        M.over_share_all(LOW).alias("over_share"),
        F.count(F.lit(1)).alias("rows"),
    )


def kpi_summary(mart: DataFrame, region: str, month: dt.date | str) -> DataFrame:
    """KPI tiles for one region and month; no row when the slice is empty."""
    return kpi_tiles(slice_region_month(mart, month, region)).filter(c("rows") > 0)


def kpi_latest(mart: DataFrame) -> DataFrame:
    """KPI tiles of the static preview for the latest snapshot."""
    snap = latest_snapshot(mart)
    return snap.agg(
        F.max("period_date").alias("latest"),
        F.try_divide(M.trend_weighted_sum(WAIT, VOL), F.nullif(F.sum(VOL), F.lit(0.0))).alias("trend_wait"),
        M.mean_of(PCT_LOW).alias("pct_within"),
        M.over_share_all(LOW).alias("over_share"),
        F.count(F.lit(1)).alias("rows"),
    )


def snapshot_count(mart: DataFrame) -> DataFrame:
    snap = latest_snapshot(mart)
    return snap.agg(F.max("period_date").alias("latest"), F.count(F.lit(1)).alias("rows"))


def weighted_wait_paired(mart: DataFrame) -> DataFrame:
    return mart.agg(M.weighted_avg_paired(WAIT, VOL).alias("avg_wait"), M.paired_count(WAIT, VOL).alias("rows_used"))


def weighted_wait_all_weights(mart: DataFrame) -> DataFrame:
    return mart.agg(M.weighted_avg_all_weights(WAIT, VOL).alias("avg_wait"))


def mean_pct_within_target_low(mart: DataFrame) -> DataFrame:
    return mart.agg(M.mean_of(PCT_LOW).alias("pct_within"), F.count(PCT_LOW).alias("rows_used"))


def over_target_share_all(mart: DataFrame) -> DataFrame:
    return mart.agg(
        M.over_share_all(LOW).alias("share"), M.over_count(LOW).alias("over_rows"), F.count(F.lit(1)).alias("total_rows")
    )


def over_target_share_reported(mart: DataFrame) -> DataFrame:
    return mart.agg(
        M.over_share_reported(LOW).alias("share"), M.over_count(LOW).alias("over_rows"), F.count(LOW).alias("reported_rows")
    )


def admitted_gap_to_target(mart: DataFrame) -> DataFrame:
    return mart.agg(M.gap_to_target(ADMITTED).alias("gap"), M.gap_to_target(ADMITTED, skip_null=True).alias("gap_skip_null"))


def wait_trend(mart: DataFrame) -> DataFrame:
    """Monthly trend line: an all-missing month gives w = 0 and v = 0, so avg_wait is NULL."""
    return (
        mart.groupBy("period_date")
        .agg(M.trend_weighted_sum(WAIT, VOL).alias("w"), M.trend_weight_sum(VOL).alias("v"))
        .withColumn("avg_wait", F.try_divide(c("w"), c("v")))
    )


def wait_trend_by_region(mart: DataFrame) -> DataFrame:
    return mart.groupBy("period_date", "oh_region").agg(M.weighted_avg_all_weights(WAIT, VOL).alias("avg_wait"))


def wait_by_hospital(mart: DataFrame) -> DataFrame:
    """Weighted wait per display name over all months, longest first."""
    per_name = mart.groupBy("hospital_name").agg(M.weighted_avg_all_weights(WAIT, VOL).alias("avg_wait"))
    return with_position(per_name, [c("avg_wait").desc_nulls_last(), c("hospital_name").asc()])


def region_breakdown(mart: DataFrame) -> DataFrame:
    """Unweighted mean wait and percent per region in the latest snapshot, shortest wait first."""
    snap = latest_snapshot(mart).filter(c("oh_region").isNotNull() & (c("oh_region") != ""))
    per_region = snap.groupBy("oh_region").agg(F.avg(WAIT).alias("wait"), F.avg(PCT_LOW).alias("within"))
    return with_position(per_region, [c("wait").asc_nulls_last(), c("oh_region").asc()])


def admitted_matrix(mart: DataFrame) -> DataFrame:
    return (
        latest_snapshot(mart)
        .groupBy("hospital_name")
        .agg(F.avg(ADMITTED).alias("admitted_hrs"), M.gap_to_target(ADMITTED).alias("gap"))
    )


def hospital_ranking(mart: DataFrame) -> DataFrame:
    """Latest snapshot rows with a wait, shortest first."""
    snap = latest_snapshot(mart).filter(c(WAIT).isNotNull())
    cols = ["hospital_key", "hospital_name", "oh_region", "peer_group", "reporting_period", WAIT]
    order = [c(WAIT).asc(), c("hospital_key").asc(), c("oh_region").asc(), c("peer_group").asc(), c("reporting_period").asc()]
    return with_position(snap.select(*cols), order)


def top_k_waits(mart: DataFrame, k: int = 12) -> DataFrame:
    """The k longest waits of the latest snapshot, listed shortest first."""
    snap = latest_snapshot(mart).filter(c(WAIT).isNotNull())
    cols = ["hospital_key", "hospital_name", "oh_region", "peer_group", WAIT]
    tie = [c("hospital_key").asc(), c("oh_region").asc(), c("peer_group").asc()]
    top = snap.select(*cols).orderBy(c(WAIT).desc(), *tie).limit(k)
    # At most k rows remain, so one small window orders them.
    return top.withColumn("position", F.row_number().over(Window.orderBy(c(WAIT).asc(), *tie)))


def detail_table(snapshot: DataFrame) -> DataFrame:
    """The dashboard's detail grid: six columns under display names, longest wait first, missing waits last."""
    ordered = snapshot.orderBy(c(WAIT).desc_nulls_last(), c("hospital_key").asc(), c("oh_region").asc(), c("peer_group").asc())
    return ordered.select(
        c("hospital_name").alias("Hospital"),
        c("oh_region").alias("Region"),
        c(WAIT).alias("Wait (hrs)"),
        c(LOW).alias("Low-urgency LOS (hrs)"),
        c(PCT_LOW).alias("% within target"),
        c(VOL).alias("Volume"),
    )


def drill_through(mart: DataFrame, fact: DataFrame, min_wait: float = 4.0) -> DataFrame:
    """Fact rows behind the mart rows whose wait is above `min_wait`, each once."""
    selected = mart.filter(c(WAIT) > F.lit(min_wait)).select(c("hospital_key").alias("_k"), c("reporting_period").alias("_p"))
    cond = (c("hospital_key") == c("_k")) & (c("reporting_period") == c("_p"))
    return fact.join(selected, cond, "left_semi")


def slicer_domains(mart: DataFrame) -> DataFrame:
    """Values offered by the region and month slicers, each with its position."""
    regions = (
        mart.filter(c("oh_region").isNotNull() & (c("oh_region") != ""))
        .select(c("oh_region").alias("value"))
        .distinct()
        .select(F.lit("region").alias("kind"), "value", c("value").alias("label"), c("value").alias("_sort"))
    )
    months = (
        mart.filter(c("period_date").isNotNull())
        .select("period_date")
        .distinct()
        .select(
            F.lit("month").alias("kind"),
            F.date_format("period_date", "yyyy-MM-dd").alias("value"),
            F.date_format("period_date", "MMM yyyy").alias("label"),
            F.date_format("period_date", "yyyy-MM-dd").alias("_sort"),
        )
    )
    both = regions.unionByName(months)
    w = Window.partitionBy("kind").orderBy(c("_sort").asc())
    # One window partition per kind; each holds only distinct regions or distinct months.
    return both.withColumn("position", F.row_number().over(w)).drop("_sort")


def kpi_by_region_month(mart: DataFrame) -> DataFrame:
    return mart.groupBy("oh_region", "reporting_period").agg(
        M.weighted_avg_paired(WAIT, VOL).alias("avg_wait"),
        M.mean_of(PCT_LOW).alias("pct_within"),
        M.over_share_all(LOW).alias("over_share_all"),
        M.over_share_reported(LOW).alias("over_share_reported"),
        M.gap_to_target(ADMITTED).alias("admitted_gap"),
        F.count(F.lit(1)).alias("rows"),
    )


def target_attainment_by_peer_group(mart: DataFrame) -> DataFrame:
    return mart.groupBy("peer_group", "reporting_period").agg(
        M.mean_of(PCT_LOW).alias("pct_within"), M.over_share_reported(LOW).alias("over_share")
    )


def region_peer_month_rollup(mart: DataFrame) -> DataFrame:
    """Weighted wait at four levels: region x peer group x month, region x month, month, all."""
    sets = [
        [c("oh_region"), c("peer_group"), c("reporting_period")],
        [c("oh_region"), c("reporting_period")],
        [c("reporting_period")],
        [],
    ]
    grouped = mart.groupingSets(sets, "oh_region", "peer_group", "reporting_period").agg(
        M.weighted_avg_paired(WAIT, VOL).alias("avg_wait"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id("oh_region", "peer_group", "reporting_period").alias("_gid"),
    )
    level = (
        F.when(c("_gid") == 0, "region_peer_month")
        .when(c("_gid") == 2, "region_month")
        .when(c("_gid") == 6, "month")
        .otherwise("all")
    )
    return grouped.select(level.alias("level"), "oh_region", "peer_group", "reporting_period", "avg_wait", "rows")


def mart_grain_split(mart: DataFrame) -> DataFrame:
    """Hospital-months that the mart splits into several rows."""
    return (
        mart.groupBy("hospital_key", "reporting_period")
        .agg(F.count(F.lit(1)).alias("mart_rows"))
        .filter(c("mart_rows") > 1)
    )


def dashboard_request_kpis(requests: DataFrame, mart: DataFrame) -> DataFrame:
    """KPI tiles for every logged filter request at once.

    The mart is first reduced to additive partial sums per (month, region) and
    per month; each request then joins one pre-aggregated row, so the work
    does not grow with requests x hospitals.
    """
    # The mart feeds five lookups; it is materialised once (it is far smaller than the raw rows).
    storage_root(mart.sparkSession)
    mart = mart.checkpoint(eager=True)
    both = c(WAIT).isNotNull() & c(VOL).isNotNull()
    parts = [
        F.sum(F.when(both, c(WAIT) * c(VOL))).alias("_wv"),
        F.sum(F.when(both, c(VOL))).alias("_v"),
        F.sum(PCT_LOW).alias("_pct_sum"),
        F.count(PCT_LOW).alias("_pct_n"),
        M.over_count(LOW).alias("_over"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    by_region = mart.groupBy(c("period_date").alias("_m"), F.lower("oh_region").alias("_r")).agg(*parts)
    sums = [F.sum(x).alias(x) for x in ("_wv", "_v", "_pct_sum", "_pct_n", "_over", "_rows")]
    by_month = by_region.groupBy("_m").agg(*sums)

    regions = mart.select(c("oh_region").alias("_mart_region")).distinct()
    regions = regions.select("_mart_region", F.lower("_mart_region").alias("_region_lower"))
    labels = (
        mart.filter(c("period_date").isNotNull())
        .groupBy(F.date_format("period_date", "MMM yyyy").alias("_label"))
        .agg(F.min("period_date").alias("_label_date"))
    )
    latest = latest_date(mart)

    req = requests.select(
        "request_id",
        utrim("region").alias("_req_region"),
        c("month_label").alias("_label_req"),
    )
    all_regions = c("_req_region").isNull() | (c("_req_region") == "") | (F.lower("_req_region") == config.ALL_REGIONS.lower())
    req = req.withColumn("_all", all_regions).withColumn("_req_lower", F.lower("_req_region"))
    # Months and their labels are bounded by the calendar, so a month that most requests name fills no task.
    req = req.join(regions, (~c("_all")) & (c("_req_lower") == c("_region_lower")), "left")
    req = req.join(F.broadcast(labels), c("_label_req") == c("_label"), "left")
    req = req.join(F.broadcast(latest), c("_label_req").isNull(), "left")
    req = req.select(
        "request_id",
        F.when(~c("_all"), F.coalesce(c("_mart_region"), c("_req_region"))).alias("region_used"),
        F.when(c("_label_req").isNull(), c("_latest")).otherwise(c("_label_date")).alias("month_used"),
        "_all",
    )
    one_region = by_region.withColumnsRenamed({x: "r" + x for x in ("_wv", "_v", "_pct_sum", "_pct_n", "_over", "_rows")})
    req = req.join(
        one_region, (~c("_all")) & (c("month_used") == c("_m")) & (F.lower("region_used") == c("_r")), "left"
    ).drop("_m", "_r")
    req = req.join(F.broadcast(by_month), c("_all") & (c("month_used") == c("_m")), "left").drop("_m")

    def pick(name: str):
        return F.when(c("_all"), c(name)).otherwise(c("r" + name))

    rows = F.coalesce(pick("_rows"), F.lit(0)).cast("long")
    return req.select(
        "request_id",
        "region_used",
        "month_used",
        F.when(rows > 0, F.try_divide(pick("_wv"), pick("_v"))).alias("avg_wait"),
        F.when(rows > 0, F.try_divide(pick("_pct_sum"), pick("_pct_n"))).alias("pct_within"),
        F.when(rows > 0, F.try_divide(pick("_over"), rows)).alias("over_share"),
        rows.alias("rows"),
    )


FIGURE_COLUMNS = ("figure", "period_date", "label", "position", "value", "value2")


def _figure(df: DataFrame, figure: str, period_date=None, label=None, position=None, value=None, value2=None) -> DataFrame:
    def lit_or(col, dtype):
        return (col if col is not None else F.lit(None)).cast(dtype)

    return df.select(
        F.lit(figure).alias("figure"),
        lit_or(period_date, "date").alias("period_date"),
        lit_or(label, "string").alias("label"),
        lit_or(position, "int").alias("position"),
        lit_or(value, "double").alias("value"),
        lit_or(value2, "double").alias("value2"),
    )


def _tiles(tiles: DataFrame, figure: str, names: list[str]) -> DataFrame:
    stacked = tiles.select(F.inline(F.array(*[F.struct(F.lit(n).alias("label"), c(n).cast("double").alias("value")) for n in names])))
    return _figure(stacked, figure, label=c("label"), value=c("value"))


def preview_figures(mart: DataFrame, k: int = 12) -> DataFrame:
    """Every figure of the static preview as one long table.

    trend: monthly weighted wait (value) per period_date; longest_waits: the k
    longest waits of the latest month (label = hospital, position 1 shortest);
    kpi: latest-month tiles; region_bars: mean percent within target (value)
    and mean wait (value2) per region, shortest wait first.
    """
    trend = wait_trend(mart)
    top = top_k_waits(mart, k)
    regions = region_breakdown(mart)
    return (
        _figure(trend, "trend", period_date=c("period_date"), value=c("avg_wait"))
        .unionByName(_figure(top, "longest_waits", label=c("hospital_name"), position=c("position"), value=c(WAIT)))
        .unionByName(_tiles(kpi_latest(mart), "kpi", ["trend_wait", "pct_within", "over_share", "rows"]))
        .unionByName(_figure(regions, "region_bars", label=c("oh_region"), position=c("position"), value=c("within"), value2=c("wait")))
    )


def slice_view(mart: DataFrame, region: str, month: dt.date | str) -> DataFrame:
    """One interactive dashboard view as a long table.

    kpi: tiles of the chosen region and month; trend: monthly weighted wait
    following the region filter only; ranking: the slice's hospitals by wait,
    shortest first; detail: the slice's rows by wait, longest first, missing last,
    with region, low-urgency stay and volume in columns of their own.
    """
    snap = slice_region_month(mart, month, region)
    trend_base = mart if region == config.ALL_REGIONS else mart.filter(c("oh_region") == F.lit(region))
    ranking = with_position(snap.filter(c(WAIT).isNotNull()), [c(WAIT).asc(), c("hospital_key").asc(), c("oh_region").asc(), c("peer_group").asc()])
    detail = with_position(snap, [c(WAIT).desc_nulls_last(), c("hospital_key").asc(), c("oh_region").asc(), c("peer_group").asc()])
    grid = detail.select(
        F.lit("detail").alias("figure"),
        "period_date",
        c("hospital_name").alias("label"),
        c("position").cast("int").alias("position"),
        c(WAIT).cast("double").alias("value"),
        c(PCT_LOW).cast("double").alias("value2"),
        c("oh_region").alias("region"),
        c(LOW).cast("double").alias("low_urgency_hrs"),
        c(VOL).cast("double").alias("volume"),
    )
    return (
        _tiles(kpi_tiles(snap), "kpi", ["avg_wait", "pct_within", "over_share", "rows"])
        .unionByName(_figure(wait_trend(trend_base), "trend", period_date=c("period_date"), value=c("avg_wait")))
        .unionByName(_figure(ranking, "ranking", label=c("hospital_name"), position=c("position"), value=c(WAIT)))
        .unionByName(grid, allowMissingColumns=True)
    )
