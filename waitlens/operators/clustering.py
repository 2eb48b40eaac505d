"""K-means grouping of hospitals by their typical hours on the four indicators.

Each round is one aggregation over the stored hospital profiles: rows are
assigned to the nearest centroid with a built-in expression (ties to the lower
index), and the per-cluster means come back as k rows. Only the k centroids
live on the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens import config
from waitlens.operators.ordering import with_position
from waitlens.session import storage_root

c = F.col
DIMS = ("d_wait", "d_low", "d_high", "d_admitted")


def hospital_profiles(fact: DataFrame) -> DataFrame:
    """Mean non-NULL hours per hospital on each of the four indicators; hospitals lacking any are left out."""
    means = [
        F.avg(F.when(c("indicator_code") == code, c("avg_hours"))).alias(dim) for dim, code in zip(DIMS, config.INDICATOR_CODES)
    ]
    profiles = fact.groupBy("hospital_key").agg(*means)
    return profiles.filter(" AND ".join(f"{d} IS NOT NULL" for d in DIMS))


def _sq_dist(centroid: list[float]) -> Column:
    return sum((c(d) - F.lit(v)) * (c(d) - F.lit(v)) for d, v in zip(DIMS, centroid))


def nearest(centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid by squared Euclidean distance; ties go to the lower index."""
    best_idx, best_dist = F.lit(0), _sq_dist(centroids[0])
    for i, cen in enumerate(centroids[1:], start=1):
        dist = _sq_dist(cen)
        closer = dist < best_dist
        best_idx = F.when(closer, F.lit(i)).otherwise(best_idx)
        best_dist = F.when(closer, dist).otherwise(best_dist)
    return best_idx


def kmeans(profiles: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """Cluster index and distance to its centroid for every profile.

    Initial centroids are the profiles at positions floor(i * N / k) when sorted
    by the first mean, then key. Rounds stop when no assignment changes.
    """
    storage_root(profiles.sparkSession)
    stored = profiles.select("hospital_key", *DIMS).checkpoint(eager=True)
    n = stored.count()
    if n == 0:
        return stored.select("hospital_key", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    ranked = with_position(stored, [c(DIMS[0]).asc(), c("hospital_key").asc()], "_pos")
    positions = [i * n // k + 1 for i in range(k)]
    seeds = ranked.filter(c("_pos").isin(*set(positions))).select("_pos", *DIMS).collect()
    by_pos = {r["_pos"]: [float(r[d]) for d in DIMS] for r in seeds}
    centroids = [list(by_pos[pos]) for pos in positions]
    previous = None
    for _ in range(max_rounds):
        assign = nearest(centroids)
        before = nearest(previous) if previous is not None else F.lit(-1)
        rows = (
            stored.select(assign.alias("_a"), before.alias("_b"), *DIMS)
            .groupBy("_a")
            .agg(*[F.avg(d).alias(d) for d in DIMS], F.count_if(c("_a") != c("_b")).alias("_changed"))
            .collect()
        )
        updated = [list(cen) for cen in centroids]
        for r in rows:
            updated[r["_a"]] = [float(r[d]) for d in DIMS]
        changed = sum(r["_changed"] for r in rows)
        previous, centroids = centroids, updated
        if changed == 0:
            break
    final = nearest(previous)
    dist = F.sqrt(
        F.greatest(*[F.when(final == i, _sq_dist(cen)) for i, cen in enumerate(centroids)])
        if k > 1
        else _sq_dist(centroids[0])
    )
    return stored.select("hospital_key", final.cast("int").alias("cluster"), dist.alias("distance"))
