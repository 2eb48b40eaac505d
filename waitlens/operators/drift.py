"""How far the values of a column moved between arrival months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

c = F.col
MEASURED = ("avg_hours", "patient_volume", "pct_within_target", "target_hours")


def column_drift(staging: DataFrame, columns: tuple[str, ...] = MEASURED) -> DataFrame:
    """Kolmogorov-Smirnov distance of each column, per indicator, between neighbouring months of `received_at`.

    Equal values are counted first. Each month's counts then stand twice, as the later
    month of one pair and the earlier of the next, and the running difference of their
    shares is largest where the two distributions are farthest apart. Shares are compared
    as products of counts, so equal ones differ by exactly 0.
    """
    series = ["column_name", "indicator_code"]
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), c(name).alias("value")) for name in columns]))
    values = staging.select("indicator_code", F.date_format("received_at", "yyyyMM").alias("month"), pairs.alias("pair"))
    values = values.select("indicator_code", "month", "pair.*").where("value is not null").groupBy(*series, "month", "value").count()
    in_time = Window.partitionBy(*series).orderBy("month")
    months = values.groupBy(*series, "month").agg(F.sum("count").alias("n"))
    beside = {f"{side}_{name}": move(name).over(in_time) for side, move in (("previous", F.lag), ("next", F.lead)) for name in ("month", "n")}
    exact = lambda column: column.cast("decimal(38,0)")
    both = values.join(months.withColumns(beside), [*series, "month"])
    later = both.where("previous_n is not null").select(*series, c("month").alias("arrival_month"), "value", exact(c("count") * exact(c("previous_n"))).alias("step"))
    earlier = both.where("next_n is not null").select(*series, c("next_month").alias("arrival_month"), "value", exact(-c("count") * exact(c("next_n"))).alias("step"))
    steps = later.union(earlier).groupBy(*series, "arrival_month", "value").agg(exact(F.sum("step")).alias("step"))
    apart = F.sum("step").over(Window.partitionBy(*series, "arrival_month").orderBy("value"))
    furthest = steps.withColumn("apart", F.abs(apart)).groupBy(*series, "arrival_month").agg(F.max("apart").alias("apart"))
    found = furthest.join(months.withColumns(beside).withColumnRenamed("month", "arrival_month"), [*series, "arrival_month"])
    distance = c("apart").cast("double") / (c("n").cast("double") * c("previous_n"))
    return found.select(*series, "arrival_month", "previous_month", "n", "previous_n", distance.alias("distance"))
