"""Daily user activity snapshots, and the association between early feature use and retention.

Events are first aggregated to one row per user and date, so every per-user window is bounded by
the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, named_struct, explode_structs
from eventweir.operators.payloads import (
    extract_properties,
    feature_uses,
    has_event_name,
)
from eventweir.operators.periods import scalar_max
from eventweir.sources.scratch import written

SHORT_WINDOW_DAYS, LONG_WINDOW_DAYS = 7, 28

# Inclusive ranges, in days since a user's first signup.
TRIAL_DAYS = (0, 6)
RETENTION_DAYS = (14, 27)


def _validity_end_date(*keys: str) -> Column:
    """Return a row's exclusive end date: its key's next date, capped at the long window's end."""
    snapshot_date = F.col("snapshot_date")
    next_date = F.lead(snapshot_date).over(
        Window.partitionBy(*keys).orderBy(snapshot_date)
    )
    return F.least(next_date, F.date_add(snapshot_date, LONG_WINDOW_DAYS))


def _distinct_count_deltas(events: DataFrame) -> DataFrame:
    """Emit +1/-1 deltas by user and date as sessions and features enter or leave the long window.

    Each item counts until it expires or is seen again, which avoids copying it into 28 windows.
    """
    session_id = F.when(~has_event_name("signup"), F.col("session_id"))
    items = explode_structs(
        named_struct(is_session=True, item=session_id),
        named_struct(is_session=False, item=F.col("feature_name")),
    )
    intervals = (
        extract_properties(events, "feature_name", only="feature_use")
        .select("user_id", "snapshot_date", items)
        .filter("item is not null")
        .distinct()
        .withColumn("until", _validity_end_date("user_id", "is_session", "item"))
    )

    def build_delta(date_col: str, delta: int) -> Column:
        session_delta = F.when(F.col("is_session"), delta).otherwise(0)
        return named_struct(
            snapshot_date=F.col(date_col),
            sessions=session_delta,
            features=delta - session_delta,
        )

    return intervals.select(
        "user_id",
        explode_structs(build_delta("snapshot_date", 1), build_delta("until", -1)),
    )


def daily_user_snapshots(events: DataFrame) -> DataFrame:
    """Compute rolling metrics per date for each user active in the 28 days ending on that date.

    Counts are exact and point-in-time correct: no event affects an earlier date's snapshot.
    """
    last_date = scalar_max(events)
    events = events.withColumnRenamed("event_date", "snapshot_date")
    snapshot_date = F.col("snapshot_date")
    daily_activity = events.groupBy("user_id", snapshot_date).agg(
        *alias_columns(
            events=F.count("*"), purchases=F.count_if(has_event_name("purchase"))
        )
    )
    covered_dates = F.explode(F.sequence(snapshot_date, F.date_sub("until", 1))).alias(
        "snapshot_date"
    )
    date_spine = daily_activity.withColumn(
        "until", _validity_end_date("user_id")
    ).select("user_id", covered_dates)
    daily_totals = (
        daily_activity.unionByName(date_spine, allowMissingColumns=True)
        .unionByName(_distinct_count_deltas(events), allowMissingColumns=True)
        .groupBy("user_id", snapshot_date)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("events", "purchases", "sessions", "features")
            )
        )
    )

    cumulative_window = Window.partitionBy("user_id").orderBy(
        F.unix_date(snapshot_date)
    )
    short_window, long_window = (
        cumulative_window.rangeBetween(1 - n, 0)
        for n in (SHORT_WINDOW_DAYS, LONG_WINDOW_DAYS)
    )
    active_date = F.when(F.isnotnull("events"), snapshot_date)
    snapshots = daily_totals.filter(snapshot_date <= last_date).select(
        "user_id",
        snapshot_date,
        *alias_columns(
            events_7d=F.zeroifnull(F.sum("events").over(short_window)),
            events_28d=F.sum("events").over(long_window),
            active_days_28d=F.count("events").over(long_window).cast("int"),
            sessions_28d=F.zeroifnull(F.sum("sessions").over(cumulative_window)),
            features_28d=F.zeroifnull(F.sum("features").over(cumulative_window)),
            purchases_to_date=F.sum("purchases").over(cumulative_window),
            tenure_days=F.datediff(
                snapshot_date, F.min(active_date).over(cumulative_window)
            ),
            idle_days=F.datediff(
                snapshot_date, F.max(active_date).over(cumulative_window)
            ),
        ),
    )
    return snapshots.filter("active_days_28d > 0")


def _summarize_new_users(events: DataFrame) -> DataFrame:
    """Return first-week active days and retention for users with a complete retention period."""
    daily_activity = events.groupBy("user_id", "event_date").agg(
        *alias_columns(
            signed_up=F.bool_or(has_event_name("signup")),
            active=F.bool_or(~has_event_name("signup")),
        )
    )
    signup_date = F.when(F.col("signed_up"), F.col("event_date"))
    days_since_signup = F.datediff("event_date", "day_zero")
    return (
        daily_activity.withColumn(
            "day_zero", F.min(signup_date).over(Window.partitionBy("user_id"))
        )
        .filter(F.date_add("day_zero", RETENTION_DAYS[1]) <= scalar_max(events))
        .groupBy("user_id", "day_zero")
        .agg(
            *alias_columns(
                stratum=F.count_if(days_since_signup.between(*TRIAL_DAYS)),
                retained=F.bool_or(
                    days_since_signup.between(*RETENTION_DAYS) & F.col("active")
                ),
            )
        )
    )


def feature_retention_drivers(events: DataFrame) -> DataFrame:
    """Measure how first-week use of each feature is associated with retention in weeks 3 and 4.

    Activity is a confounder: more active users both try more features and stay longer. `odds_ratio`
    is therefore the Mantel-Haenszel estimate, stratified by active days in the first week.
    """
    users = written(_summarize_new_users(events))
    strata = users.groupBy("stratum").agg(
        *alias_columns(n=F.count("*"), stayed=F.count_if("retained"))
    )
    # Include the date in the join key, so no single task gets all of a heavy user's events.
    trial_dates = F.explode(
        F.sequence(*(F.date_add("day_zero", days) for days in TRIAL_DAYS))
    )
    stratum_counts = (
        feature_uses(events)
        .join(users.withColumn("event_date", trial_dates), ["user_id", "event_date"])
        .select("feature_name", "user_id", "stratum", "retained")
        .distinct()
        .groupBy("feature_name", "stratum")
        .agg(*alias_columns(adopters=F.count("*"), kept=F.count_if("retained")))
        # Safe to broadcast: one row per possible number of active days in a week.
        .join(F.broadcast(strata), "stratum")
    )
    n, retained_users, adopters, retained_adopters = map(
        F.col, ("n", "stayed", "adopters", "kept")
    )
    churned_adopters = adopters - retained_adopters
    feature_stats = stratum_counts.groupBy("feature_name").agg(
        *alias_columns(
            adopters=F.sum(adopters),
            retained_adopters=F.sum(retained_adopters),
            odds_ratio=F.try_divide(
                F.sum(retained_adopters / n * (n - retained_users - churned_adopters)),
                F.sum(churned_adopters / n * (retained_users - retained_adopters)),
            ),
        )
    )
    return feature_stats.select(
        "feature_name",
        "adopters",
        "retained_adopters",
        (strata.agg(F.sum(n)).scalar() - adopters).alias("others"),
        (strata.agg(F.sum(retained_users)).scalar() - F.col("retained_adopters")).alias(
            "retained_others"
        ),
        "odds_ratio",
    )
