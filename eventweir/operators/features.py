"""Reports on feature usage, adoption and affinity, and on object activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, spread
from eventweir.functions.times import week_start
from eventweir.operators.payloads import select_events_by_name, feature_uses
from eventweir.operators.periods import fill_gaps, scalar_max
from eventweir.schema import EVENT_ORDER, OBJECT_KEYS, SESSION_KEY
from eventweir.sources.scratch import checkpoint_to_scratch

MUTATING_ACTIONS = ("create", "update", "delete")

# Chunk size for pair generation: one task pairs this many features with the rest of their basket.
FEATURES_PER_TASK = 64


def feature_usage(events: DataFrame) -> DataFrame:
    """Aggregate events, users, objects and durations per feature and action, permitted or not."""
    feature_events = select_events_by_name(
        events, "feature_use", "feature_name", "action", "object_id", "duration_ms"
    )
    # A wide decimal avoids intermediate overflow, so the total does not depend on row order.
    total_duration = F.sum(F.col("duration_ms").cast("decimal(38, 0)"))
    return feature_events.groupBy("feature_name", "action").agg(
        *alias_columns(
            events=F.count("*"),
            users=F.count_distinct("user_id"),
            objects=F.count_distinct("object_id"),
            total_duration_ms=total_duration.try_cast("long"),
            mean_duration_ms=total_duration.cast("double") / F.count("duration_ms"),
        )
    )


def feature_adoption(events: DataFrame) -> DataFrame:
    """Compute each feature's daily active and new users, and adoption among all users to date."""
    events = events.withColumnRenamed("event_date", "activity_date")
    last_date = scalar_max(events, "activity_date")

    first_seen = events.groupBy("user_id").agg(
        *alias_columns(activity_date=F.min("activity_date"))
    )
    population = fill_gaps(
        first_seen.groupBy("activity_date").count(), "activity_date", through=last_date
    ).select(
        "activity_date",
        F.sum("count").over(Window.orderBy("activity_date")).alias("known"),
    )

    first_use_date = F.min("activity_date").over(
        Window.partitionBy("feature_name", "user_id")
    )
    daily_usage = (
        feature_uses(events)
        .select("feature_name", "user_id", "activity_date")
        .distinct()
        .withColumn("is_new", F.col("activity_date") == first_use_date)
        .groupBy("feature_name", "activity_date")
        .agg(*alias_columns(active_users=F.count("*"), new_users=F.count_if("is_new")))
    )
    cumulative_window = Window.partitionBy("feature_name").orderBy("activity_date")
    return (
        fill_gaps(daily_usage, "activity_date", ["feature_name"], through=last_date)
        .withColumn("cumulative_users", F.sum("new_users").over(cumulative_window))
        .join(population, "activity_date")
        .selectExpr(
            *daily_usage.columns,
            "cumulative_users",
            "cumulative_users / known as adoption_rate"
        )
    )


def feature_affinity(events: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each pair of features used in the same session.

    Sessions are first grouped by feature set. Pairs are generated once per distinct set, so
    their number depends on the product's features rather than on traffic volume.
    Large sets are split into chunks to distribute pair generation across tasks.
    """
    baskets = checkpoint_to_scratch(
        feature_uses(events)
        .groupBy(*SESSION_KEY)
        .agg(F.sort_array(F.collect_set("feature_name")).alias("features"))
        .groupBy("features")
        .count()
    )
    basket_items = baskets.withColumn("feature_a", F.explode("features"))
    feature_a_counts = basket_items.groupBy("feature_a").agg(
        F.sum("count").alias("with_a")
    )
    feature_b_counts = feature_a_counts.toDF("feature_b", "with_b")
    chunk_starts = F.sequence(F.lit(1), F.size("features"), F.lit(FEATURES_PER_TASK))
    pairs = (
        spread(baskets.withColumn("start", F.explode(chunk_starts)))
        .withColumn(
            "feature_a", F.explode(F.slice("features", "start", FEATURES_PER_TASK))
        )
        .withColumn("feature_b", F.explode("features"))
        .filter("feature_a != feature_b")
        .groupBy("feature_a", "feature_b")
        .agg(F.sum("count").alias("sessions"))
    )
    return (
        pairs.join(feature_a_counts, "feature_a")
        .join(feature_b_counts, "feature_b")
        .withColumn("baskets", baskets.agg(F.sum("count")).scalar())
        .selectExpr(
            "feature_a",
            "feature_b",
            "sessions",
            "sessions / baskets as support",
            "sessions / with_a as confidence",
            "(sessions / with_a) / (with_b / baskets) as lift",
        )
    )


def _object_events(events: DataFrame, *property_keys: str) -> DataFrame:
    return select_events_by_name(
        events, "feature_use", *OBJECT_KEYS, *property_keys
    ).dropna(subset=OBJECT_KEYS)


def top_objects(events: DataFrame, top: int = 20) -> DataFrame:
    """Return the objects with the most distinct users, per week and object type.

    Spark limits each task's rows to `top` per group before shuffling them for the ranking.
    """
    usage = (
        _object_events(events)
        .groupBy(week_start("event_date").alias("week_start"), *OBJECT_KEYS)
        .agg(*alias_columns(users=F.count_distinct("user_id"), events=F.count("*")))
    )
    rank_window = Window.partitionBy("week_start", "object_type").orderBy(
        F.desc("users"), F.desc("events"), "object_id"
    )
    return (
        usage.withColumn("object_rank", F.row_number().over(rank_window))
        .filter(F.col("object_rank") <= top)
        .select(
            "week_start", "object_type", "object_rank", "object_id", "users", "events"
        )
    )


def object_current_state(events: DataFrame) -> DataFrame:
    """Derive each object's current state from its latest create, update or delete event."""
    changes = _object_events(events, "action").filter(
        F.col("action").isin(*MUTATING_ACTIONS)
    )
    latest_change = F.max(F.struct(*EVENT_ORDER, "action", "user_id"))
    return changes.groupBy(*OBJECT_KEYS).agg(
        *alias_columns(
            deleted=latest_change["action"] == "delete",
            last_action=latest_change["action"],
            last_ts=latest_change["event_ts"],
            last_user_id=latest_change["user_id"],
            created_ts=F.min(F.when(F.col("action") == "create", F.col("event_ts"))),
            changes=F.count("*"),
            editors=F.count_distinct("user_id"),
        )
    )
