"""User segmentation based on the distribution of catalog feature usage."""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import create_literal_df, alias_columns
from eventweir.operators.payloads import feature_uses
from eventweir.sources.scratch import checkpoint_to_scratch

# Stop once an iteration reduces the sum of squared errors (SSE) by less than this fraction.
MIN_GAIN = 0.005

Centroids = Sequence[Sequence[float]]


class Segmentation(NamedTuple):
    """Per-user segment and distance to centroid, plus per-segment size and mean usage shares."""

    users: DataFrame
    segments: DataFrame


def _compute_usage_shares(events: DataFrame, features: Column) -> DataFrame:
    """Return each user's total `uses` and usage shares (`mix`), in the order of `features`."""
    users = (
        feature_uses(events)
        .filter(F.array_contains(features, F.col("feature_name")))
        .groupBy("user_id", "feature_name")
        .count()
        .groupBy("user_id")
        .agg(
            *alias_columns(
                uses=F.sum("count"),
                counts=F.map_from_entries(
                    F.collect_list(F.struct("feature_name", "count"))
                ),
            )
        )
    )
    shares = F.transform(
        "names", lambda name: F.zeroifnull(F.col("counts")[name]) / F.col("uses")
    )
    return users.withColumn("names", features).select(
        "user_id", "uses", shares.alias("mix")
    )


def _assign_by_top_feature(usage: DataFrame, k: int) -> Column:
    """Assign one segment to each of the `k - 1` most common top features, and one to the rest."""
    top_feature = F.array_position("mix", F.array_max("mix"))
    counts = usage.groupBy(top_feature.alias("favourite")).count()
    most_common = [
        row.favourite
        for row in counts.orderBy(F.desc("count"), "favourite").take(k - 1)
    ]
    return F.array_position(F.lit(most_common).cast("array<long>"), top_feature)


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("mix", centre, lambda x, mean: (x - mean) * (x - mean))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _assign_nearest_centroid(centroids: Centroids) -> Column:
    centroids_col = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    distances = F.transform(centroids_col, _squared_distance)
    return F.array_position(distances, F.array_min(distances)) - 1


def _summarize_segments(usage: DataFrame, segment: Column) -> DataFrame:
    """Return each segment's size, centroid and sum of squared distances to the centroid."""
    moments = Summarizer.metrics("mean", "variance").summary(array_to_vector("mix"))
    variance = F.aggregate(
        vector_to_array(moments["variance"]), F.lit(0.0), lambda acc, x: acc + x
    )
    return usage.groupBy(segment.cast("int").alias("segment")).agg(
        *alias_columns(
            users=F.count("*"),
            centre=vector_to_array(moments["mean"]),
            spread=variance * (F.count("*") - 1),
        )
    )


def segment_users(events: DataFrame, catalog: DataFrame, k: int = 5) -> Segmentation:
    """Cluster users with k-means on their usage share per catalog feature.

    Clusters are initialized from each user's most-used feature rather than at random, so the result
    is deterministic and never worse than that grouping. MLlib's k-means does not accept initial
    centroids and can converge to a worse local optimum.
    """
    features = catalog.agg(F.sort_array(F.collect_set("feature_name"))).scalar()
    usage = checkpoint_to_scratch(_compute_usage_shares(events, features))

    segment = _assign_by_top_feature(usage, k)
    prev_sse = math.inf
    segments = _summarize_segments(usage, segment).collect()
    while 0 < (sse := sum(row.spread for row in segments)) < prev_sse * (1 - MIN_GAIN):
        segment = _assign_nearest_centroid([row.centre for row in sorted(segments)])
        prev_sse = sse
        segments = _summarize_segments(usage, segment).collect()

    centroids = create_literal_df(
        events.sparkSession, segments, _summarize_segments(usage, segment).schema
    )
    users = usage.withColumn("segment", segment.cast("int")).join(
        F.broadcast(centroids), "segment"
    )
    distance = F.sqrt(_squared_distance(F.col("centre"))).alias("distance")
    mean_shares = F.map_from_arrays(features, "centre").alias("mean_mix")
    return Segmentation(
        users=users.select("user_id", "uses", "segment", distance),
        segments=centroids.select("segment", "users", mean_shares),
    )
