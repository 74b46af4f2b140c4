"""Infer conversion factors, metric mappings and failure clusters from source and target values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions import verdicts
from crossfoot.operators.compare import Comparison
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import top_n_per_group, with_row_number
from crossfoot.storage import materialize

Point = tuple[float, ...]


def estimate_conversion_factors(
    details: DataFrame,
    min_keys: int = 5,
    expected_range: tuple[float, float] = (0.98, 1.02),
) -> DataFrame:
    """Compute each shop's median target-to-source ratio to detect currency or unit mismatches.

    ``fit_error`` is the mean absolute deviation of the ratios from that ``factor``. The median is
    exact and uses a distributed ranking, so no task holds all of a shop's ratios.
    """
    source = F.col("source_value")
    target = F.col("target_value")
    ratios = materialize(
        details.filter(F.isnotnull("sid") & (source != 0) & (target != 0)).select(
            "sid", (target.cast("double") / source.cast("double")).alias("ratio")
        )
    )
    ranked = with_row_number(ratios, ["sid"], ["ratio"]).filter(
        F.col("group_size") >= min_keys
    )
    median_rows = ranked.filter(
        F.abs(F.col("place") * 2 - F.col("group_size") - 1) <= 1
    )
    factors = median_rows.groupBy("sid").agg(F.avg("ratio").alias("factor"))
    return (
        lookup_join(ratios, factors, ["sid"], "inner")
        .groupBy("sid")
        .agg(
            F.count("*").alias("key_count"),
            F.max("factor").alias("factor"),
            F.avg(F.abs(F.col("ratio") - F.col("factor"))).alias("fit_error"),
        )
        .withColumn("rescaled", ~F.round("factor", 6).between(*expected_range))
    )


def infer_metric_mapping(aligned: DataFrame, comparison: Comparison) -> DataFrame:
    """Map each source metric to the target metric whose values match most often, ignoring names.

    A key counts as evidence for a pair if both sums are non-null and at least one is non-zero. All
    column pairs are counted in a single aggregation, without a self-join.
    A cheap prefilter on doubles rejects most pairs. Rounding is monotonic, so it has no false
    negatives, and the remaining pairs are checked against the exact sums.
    """
    target_metrics = list(comparison.metrics.values())
    tolerance = f"{comparison.tolerance:f}"
    exploded = (
        aligned.filter(F.col("presence") == verdicts.BOTH)
        .withColumn("rough", F.col("target_sums").cast("array<double>"))
        .select(
            "target_sums", "rough", F.posexplode("source_sums").alias("index", "value")
        )
        .filter(F.isnotnull("value"))
        .selectExpr(
            "*",
            f"double(value - {tolerance}) AS low",
            f"double(value + {tolerance}) AS high",
            "value != 0 AS non_zero",
        )
    )
    evidence_conditions = [
        f"rough[{n}] != 0 OR (non_zero AND rough[{n}] = 0)"
        for n in range(len(target_metrics))
    ]
    match_conditions = [
        f"rough[{n}] >= low AND rough[{n}] <= high AND ({has_evidence}) "
        f"AND abs(value - target_sums[{n}]) <= {tolerance}"
        for n, has_evidence in enumerate(evidence_conditions)
    ]
    counts = exploded.groupBy("index").agg(
        F.lit(target_metrics).alias("target_field"),
        F.array(
            *(
                F.expr(f"sum(if({condition}, 1, 0))")
                for condition in evidence_conditions
            )
        ).alias("evidence_keys"),
        F.array(
            *(F.expr(f"sum(if({condition}, 1, 0))") for condition in match_conditions)
        ).alias("agreeing"),
    )
    pairs = (
        counts.select(
            F.get(F.lit(list(comparison.metrics)), "index").alias("source_field"),
            F.inline(F.arrays_zip("target_field", "evidence_keys", "agreeing")),
        )
        .filter("evidence_keys > 0")
        .withColumn("agreement", F.col("agreeing") / F.col("evidence_keys"))
    )
    best_matches = top_n_per_group(
        pairs, ["source_field"], [F.desc("agreement"), "target_field"], 1
    )
    return best_matches.select(
        "source_field", "target_field", "agreement", "evidence_keys"
    )


def assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], num_clusters: int, seed: int
) -> DataFrame:
    """Add a zero-based k-means ``cluster_id``. Identical points share a cluster.

    Centroids are initialised with hash-based k-means++ sampling and means use decimal sums, so the
    result is independent of partitioning and row order. Empty clusters are reseeded, and iteration
    stops once a set of centroids repeats.
    """
    points = materialize(
        points.withColumn("_point", F.array(*feature_cols).cast("array<double>"))
    )
    point_counts = materialize(points.groupBy("_point").count())
    centroids: list[Point] = []
    seen_centroids = []
    while True:
        while len(centroids) < num_clusters and (
            new_centroid := _sample_centroid(point_counts, centroids, seed)
        ):
            centroids.append(new_centroid)
        if not centroids or centroids in seen_centroids:
            break
        seen_centroids.append(centroids)
        centroids = _compute_centroids(point_counts, centroids)
    cluster_id = _nearest_centroid_index(centroids) if centroids else F.lit(0)
    return points.withColumn("cluster_id", cluster_id).drop("_point")


def _sample_centroid(
    points: DataFrame, centroids: list[Point], seed: int
) -> Point | None:
    """Sample a new centroid, weighted by row count and squared distance to the nearest centroid."""
    weight = F.col("count") * (
        F.array_min(_squared_distances(centroids)) if centroids else 1
    )
    uniform = (
        F.pmod(F.xxhash64("_point", F.lit(seed), F.lit(len(centroids))), 2**52) + 1
    ) / 2**52
    sampled_row = (
        points.filter(weight > 0).orderBy(-F.log(uniform) / weight, "_point").first()
    )
    return tuple(sampled_row["_point"]) if sampled_row else None


def _compute_centroids(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Recompute each centroid as the mean of its assigned points, dropping empty clusters."""
    means = (
        F.expr(
            f"double(sum(CAST(_point[{axis}] * count AS DECIMAL(38, 18)))) / sum(count)"
        )
        for axis in range(len(centroids[0]))
    )
    return [
        row[1:]
        for row in sorted(
            points.groupBy(_nearest_centroid_index(centroids)).agg(*means).collect()
        )
    ]


def _nearest_centroid_index(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(centroids: list[Point]) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(_point[{axis}] - {value!r}D, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return F.array(*map(F.expr, distance_exprs))
