"""Cluster series by the shape of their rating curve using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showlens.functions.measures import snap_to_zero, to_tenths
from showlens.operators.facts import SERIES_KEYS
from showlens.operators.ordered import group_size
from showlens.operators.timeline import with_watch_order
from showlens.sources.scratch import materialize

FIFTH_COLUMNS = tuple(f"fifth_{number}" for number in range(1, 6))
PROFILES_PER_PARTITION = 200_000


def series_shapes(rated_facts: DataFrame, min_episodes: int = 10) -> DataFrame:
    """Compute the mean rating of each watch-order quintile minus the series mean."""
    quintile = F.expr(f"{len(FIFTH_COLUMNS)} * (watch_order - 1) div size")
    rating_deviations = [
        snap_to_zero(
            (F.avg(F.when(quintile == index, to_tenths())) - F.avg(to_tenths())) / 10
        ).alias(name)
        for index, name in enumerate(FIFTH_COLUMNS)
    ]
    ordered = with_watch_order(rated_facts.drop("votes"), size=group_size())
    has_min_episodes = F.col("size") >= max(min_episodes, len(FIFTH_COLUMNS))
    return (
        ordered.filter(has_min_episodes).groupBy(*SERIES_KEYS).agg(*rating_deviations)
    )


def cluster_series_shapes(
    rated_facts: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return ``series_shapes`` with a zero-based ``cluster_id`` (e.g. rising, falling, peaking)."""
    shapes = materialize(series_shapes(rated_facts), "shapes")
    series_count = shapes.count()
    if not series_count:
        return shapes.withColumn("cluster_id", F.lit(0).cast("long"))
    vectors = VectorAssembler(
        inputCols=list(FIFTH_COLUMNS), outputCol="features"
    ).transform(shapes)
    # k-means samples initial centers by position, so partitioning and order must be deterministic.
    partitioned = vectors.repartition(
        1 + series_count // PROFILES_PER_PARTITION, *SERIES_KEYS
    )
    model = KMeans(k=num_clusters, seed=seed).fit(
        partitioned.sortWithinPartitions(*SERIES_KEYS)
    )
    cluster_id = F.col("prediction").cast("long").alias("cluster_id")
    return model.transform(vectors).select(*shapes.columns, cluster_id)
