"""Signup, activity and retention metrics.

Events are first reduced to one row per user and date or week. Per-user window partitions are
therefore bounded by the number of dates or weeks, even for a heavily shared account.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, named_struct, explode_structs
from eventweir.functions.hashing import uniform_hash
from eventweir.functions.times import (
    shift_timestamp,
    utc_date,
    week_start,
    weeks_between,
)
from eventweir.operators.payloads import select_events_by_name, has_event_name
from eventweir.operators.periods import fill_gaps, scalar_max
from eventweir.schema import EVENT_ORDER

# Window length in days for each active user metric.
ACTIVITY_WINDOWS = {"dau": 1, "wau": 7, "mau": 28}


def first_signups(events: DataFrame) -> DataFrame:
    """Return each user's earliest signup and their number of repeat signups."""
    signups = select_events_by_name(events, "signup", "method")
    first_signup = F.min(F.struct(*EVENT_ORDER, "platform", "method"))
    user_signups = signups.groupBy("user_id").agg(
        *alias_columns(first=first_signup, repeats=F.count("*") - 1)
    )
    return user_signups.selectExpr(
        "user_id",
        "first.event_id",
        "first.event_ts as signup_ts",
        "first.platform",
        "first.method",
        "repeats",
    )


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `event_date`) pairs."""
    return events.select("user_id", "event_date").distinct()


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users and stickiness (DAU/MAU) for every date.

    Each active day emits a +1 delta, then a -1 when the window expires or the user is next active,
    whichever comes first. A running sum of the deltas avoids exploding each day into 28 windows.
    """
    event_date = F.col("event_date")

    def build_delta(date: Column, delta: int, *metrics: str) -> Column:
        deltas = {name: delta if name in metrics else 0 for name in ACTIVITY_WINDOWS}
        return named_struct(activity_date=date, **deltas)

    expiry_deltas = [
        build_delta(F.least(F.date_add(event_date, window_days), "next_day"), -1, name)
        for name, window_days in ACTIVITY_WINDOWS.items()
    ]
    daily_deltas = (
        active_days(events)
        .withColumn(
            "next_day",
            F.lead(event_date).over(Window.partitionBy("user_id").orderBy(event_date)),
        )
        .select(
            explode_structs(
                build_delta(event_date, 1, *ACTIVITY_WINDOWS), *expiry_deltas
            )
        )
        .groupBy("activity_date")
        .agg(*(F.sum(name).alias(name) for name in ACTIVITY_WINDOWS))
    )
    cumulative_window = Window.orderBy("activity_date")
    return (
        fill_gaps(daily_deltas, "activity_date")
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ACTIVITY_WINDOWS}
        )
        .filter(F.col("activity_date") <= scalar_max(events))
        .withColumn("stickiness", F.try_divide("dau", "mau"))
    )


def signup_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly signup cohort with non-signup activity, from week 0 on."""
    user_weeks = events.groupBy("user_id", week_start("event_date").alias("week")).agg(
        *alias_columns(
            signed_up=F.bool_or(has_event_name("signup")),
            active=F.bool_or(~has_event_name("signup")),
        )
    )
    cohort_week = F.min(F.when(F.col("signed_up"), F.col("week"))).over(
        Window.partitionBy("user_id")
    )
    cohort_counts = (
        user_weeks.withColumn("cohort_week", cohort_week)
        .filter("week >= cohort_week")
        .groupBy("cohort_week", weeks_between("cohort_week", "week").alias("week_no"))
        .agg(
            *alias_columns(seen_users=F.count("*"), retained_users=F.count_if("active"))
        )
    )
    last_week_no = weeks_between("cohort_week", scalar_max(events))
    # Every cohort member has a signup event in week 0, so that week's count is the cohort size.
    cohort_size = F.first("seen_users").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return (
        fill_gaps(cohort_counts, "week_no", ["cohort_week"], through=last_week_no)
        .select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_users"),
            "retained_users",
        )
        .withColumn("retention", F.col("retained_users") / F.col("cohort_users"))
    )


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Count active, new, retained, resurrected and churned users per week."""
    first_monday = F.expr("date '1970-01-05'")
    user_weeks = events.select(
        "user_id", weeks_between(first_monday, "event_date").alias("week")
    )
    weeks_since_active = F.col("week") - F.lag("week").over(
        Window.partitionBy("user_id").orderBy("week")
    )
    weekly_counts = (
        user_weeks.distinct()
        .withColumn("weeks_since", weeks_since_active)
        .groupBy("week")
        .agg(
            *alias_columns(
                active_users=F.count("*"),
                new_users=F.count_if(F.isnull("weeks_since")),
                retained_users=F.count_if(F.col("weeks_since") == 1),
                resurrected_users=F.count_if(F.col("weeks_since") > 1),
            )
        )
    )
    previous_active_users = F.lag("active_users", default=0).over(
        Window.orderBy("week")
    )
    return fill_gaps(weekly_counts, "week").select(
        F.date_add(first_monday, F.col("week") * 7).alias("week_start"),
        "active_users",
        "new_users",
        "retained_users",
        "resurrected_users",
        (previous_active_users - F.col("retained_users")).alias("churned_users"),
    )


def activity_streaks(events: DataFrame) -> DataFrame:
    """Compute each user's active day count, longest and current streaks, and longest absence."""
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    user_days = active_days(events).withColumns(
        {
            # Gaps and islands: the date minus its row number is constant across consecutive days.
            "streak": F.date_sub("event_date", F.row_number().over(user_window)),
            "absence": F.datediff("event_date", F.lag("event_date").over(user_window))
            - 1,
        }
    )
    streaks = user_days.groupBy("user_id", "streak").agg(
        *alias_columns(
            length=F.count("*").cast("int"),
            first=F.min("event_date"),
            last=F.max("event_date"),
            absence=F.max("absence"),
        )
    )
    streak_length = F.col("length")
    return (
        streaks.withColumn(
            "current",
            F.when(F.col("last") == scalar_max(events), streak_length).otherwise(0),
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(
                active_days=F.sum(streak_length).cast("int"),
                longest_streak=F.max(streak_length),
                longest_start=F.min_by("first", F.struct(-streak_length, "first")),
                current_streak=F.max("current"),
                longest_absence=F.zeroifnull(F.max("absence")),
            )
        )
    )


def signup_conversion(
    events: DataFrame,
    activation: timedelta = timedelta(hours=24),
    conversion: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Compute activation (feature use) and conversion (purchase) by signup method and platform.

    Signups whose activation or conversion window is still open are excluded. Events are joined to
    signups on user and date to avoid skew from high-volume users.
    """
    window_end = shift_timestamp("signup_ts", max(activation, conversion))
    signup_days = (
        first_signups(events)
        .filter(window_end <= scalar_max(events, "event_ts"))
        .withColumn(
            "event_date",
            F.explode(F.sequence(utc_date("signup_ts"), utc_date(window_end))),
        )
    )
    # Include signup events so every signup has a match. This allows an inner join, for which
    # Spark can split skewed keys.
    funnel_events = events.filter(
        has_event_name("signup", "feature_use", "purchase")
    ).select("user_id", "event_date", "event_name", "event_ts")

    def occurs_within(event_name: str, max_delay: timedelta) -> Column:
        in_window = F.col("event_ts").between(
            F.col("signup_ts"), shift_timestamp("signup_ts", max_delay)
        )
        return has_event_name(event_name) & in_window

    seconds_since_signup = F.unix_seconds("event_ts") - F.unix_seconds("signup_ts")
    user_conversions = (
        signup_days.join(funnel_events, ["user_id", "event_date"])
        .groupBy("user_id", "method", "platform")
        .agg(
            *alias_columns(
                activated=F.bool_or(occurs_within("feature_use", activation)),
                seconds_to_buy=F.min(
                    F.when(occurs_within("purchase", conversion), seconds_since_signup)
                ),
            )
        )
    )
    # The exact median keeps one counter per distinct second of the conversion window.
    return user_conversions.groupBy("method", "platform").agg(
        *alias_columns(
            signups=F.count("*"),
            activated_users=F.count_if("activated"),
            buyers=F.count("seconds_to_buy"),
            conversion_rate=F.count("seconds_to_buy") / F.count("*"),
            median_seconds=F.median("seconds_to_buy"),
        )
    )


def sample_user_events(
    events: DataFrame, rate: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return all events for a deterministic sample of users. A higher `rate` yields a superset."""
    return events.filter(uniform_hash(seed, "user sample", "user_id") < rate)
