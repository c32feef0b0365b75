"""Approximate metrics from sketches whose size is bounded regardless of event volume."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, spread
from eventweir.operators.payloads import extract_properties, feature_uses
from eventweir.operators.periods import fill_gaps, scalar_max
from eventweir.operators.users import ACTIVITY_WINDOWS

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14
# 2^15 theta sketch entries: at most 512 KB, with a standard error of 0.55%.
THETA_PRECISION = 15
# About 100 KB of values, with a maximum rank error of about 1/2,000.
QUANTILE_SKETCH_SIZE = 4096
SKETCHES_PER_BLOCK = 32
# For low-cardinality groupings, per-task sketches are first merged into this many buckets.
MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_BUCKETS))


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of user IDs per date and platform."""
    user_sketch = F.hll_sketch_agg("user_id", HLL_PRECISION)
    return events.groupBy("event_date", "platform").agg(user_sketch.alias("users"))


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users per date and platform, with an `all` rollup."""
    first_date = sketches.agg(F.min("event_date")).scalar()
    last_date = scalar_max(sketches)
    age_days = F.col("age")
    estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < days, F.col("users")))
        )
        for name, days in ACTIVITY_WINDOWS.items()
    }
    # Seed each platform with a null sketch so that every series starts on the first date.
    seed_rows = (
        sketches.select("platform").distinct().withColumn("event_date", first_date)
    )
    active_users = (
        sketches.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("platform", F.explode(F.array("platform", F.lit("all"))))
        .withColumn(
            "age", F.explode(F.lit(list(range(max(ACTIVITY_WINDOWS.values())))))
        )
        .withColumn("activity_date", F.date_add("event_date", age_days))
        .filter(F.col("activity_date") <= last_date)
        .groupBy("activity_date", "platform")
        .agg(*alias_columns(**estimates))
    )
    filled = fill_gaps(active_users, "activity_date", ["platform"], through=last_date)
    return filled.select(active_users.columns)


def audience_sketches(events: DataFrame) -> DataFrame:
    """Build a theta sketch of user IDs for each `feature:` and `platform:` audience."""
    audiences = F.array(
        F.concat(F.lit("feature:"), "feature_name"),
        F.concat(F.lit("platform:"), "platform"),
    )
    return (
        extract_properties(events, "feature_name", only="feature_use")
        .select("user_id", F.explode(audiences).alias("audience"))
        .filter("audience is not null")
        .withColumn("pile", _merge_bucket())
        .groupBy("audience", "pile")
        .agg(F.theta_sketch_agg("user_id", THETA_PRECISION).alias("users"))
        .groupBy("audience")
        .agg(F.theta_union_agg("users", THETA_PRECISION).alias("users"))
    )


def overlaps_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate the individual, union and intersection sizes for every pair of audiences.

    Audiences are hashed into blocks, and tasks process pairs of blocks. Each sketch is therefore
    shuffled once per block rather than once per audience pair.
    """
    num_blocks = max(1, math.ceil(sketches.count() / SKETCHES_PER_BLOCK))
    blocks = sketches.groupBy(
        F.pmod(F.xxhash64("audience"), F.lit(num_blocks)).alias("block")
    ).agg(F.collect_list(F.struct("audience", "users")).alias("members"))
    replicated = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    keyed_blocks = replicated.withColumn(
        "tile", F.sort_array(F.array("block", "partner"))
    )
    block_pairs = (
        spread(keyed_blocks, "tile")
        .groupBy("tile")
        .agg(F.collect_list("members").alias("sides"))
    )
    audience_pairs = (
        block_pairs.withColumn("one", F.explode(F.element_at("sides", 1)))
        .withColumn("other", F.explode(F.element_at("sides", -1)))
        .filter("one.audience < other.audience or tile[0] != tile[1]")
        .selectExpr("least(one, other) as a", "greatest(one, other) as b")
        .select("a.*", "b.*")
        .toDF("audience_a", "a", "audience_b", "b")
    )
    return audience_pairs.select(
        "audience_a",
        "audience_b",
        *alias_columns(
            users_a=F.theta_sketch_estimate("a"),
            users_b=F.theta_sketch_estimate("b"),
            users_either=F.theta_sketch_estimate(
                F.theta_union("a", "b", THETA_PRECISION)
            ),
            users_both=F.theta_sketch_estimate(F.theta_intersection("a", "b")),
        ),
    )


def approx_duration_quantiles(events: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50/p90/p99 durations per feature and platform."""
    uses = feature_uses(events, "duration_ms").filter("duration_ms is not null")
    probabilities = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    # The KLL sketch stores the original integers, so every estimate is an observed duration.
    sketch = F.kll_sketch_agg_bigint("duration_ms", QUANTILE_SKETCH_SIZE)
    min_duration = F.min("duration_ms")
    max_duration = F.max("duration_ms")
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint(sketch, F.lit(probability))
        for name, probability in probabilities.items()
    }
    return uses.groupBy("feature_name", "platform").agg(
        *alias_columns(
            events=F.count("*"), min_ms=min_duration, **quantiles, max_ms=max_duration
        )
    )


def approx_heavy_keys(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters in one scan: user and session IDs with at least `share` of all events.

    Keys with as little as half that share may also be reported. A frequent-items sketch tracking
    `20 / share` keys has an error below `share / 4`, so the threshold is `0.75 * share`.
    """
    max_items_tracked = math.ceil(20 / share)
    keys = events.select(F.col("user_id").cast("string"), "session_id").unpivot(
        [], None, "key_kind", "key_value"
    )
    sketches = (
        keys.withColumn("pile", _merge_bucket())
        .groupBy("key_kind", "pile")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(key_value, {max_items_tracked}) as sketch"
            ),
            F.count("*").alias("events"),
        )
        .groupBy("key_kind")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) as sketch"),
            F.sum("events").alias("total_events"),
        )
    )
    top_keys = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    )
    return sketches.select(
        "key_kind", top_keys.alias("key_value", "estimated_events"), "total_events"
    ).filter(F.col("estimated_events") >= 0.75 * share * F.col("total_events"))
