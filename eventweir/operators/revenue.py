"""Revenue and plan metrics. Amounts are decimals, so sums are exact and order-independent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns
from eventweir.functions.times import week_start, weeks_between
from eventweir.operators.payloads import (
    select_events_by_name,
    extract_properties,
    has_event_name,
)
from eventweir.operators.periods import fill_gaps, scalar_max
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    GroupWindow,
    count_before,
    following,
    transform_and_union,
    group_count,
    previous,
    split_by_size,
)
from eventweir.schema import TOTAL_AMOUNT


def purchase_revenue(events: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and revenue by date, plan and currency. Refunds are negative."""
    purchases = select_events_by_name(events, "purchase", "plan", "currency", "amount")
    return purchases.groupBy("event_date", "plan", "currency").agg(
        *alias_columns(
            purchases=F.count("*"),
            buyers=F.count_distinct("user_id"),
            total_amount=F.sum("amount"),
        )
    )


def cohort_lifetime_value(events: DataFrame, currency: str = "USD") -> DataFrame:
    """Compute weekly revenue and lifetime value in one currency, by first-seen-week cohort."""
    events_with_amount = extract_properties(
        events, "amount", "currency", only="purchase"
    )
    total_spend = F.sum(F.when(F.col("currency") == currency, F.col("amount")))
    weekly_revenue = (
        events_with_amount.groupBy("user_id", week_start("event_date").alias("week"))
        .agg(total_spend.alias("spent"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_between("cohort_week", "week").alias("week_no"))
        .agg(
            *alias_columns(
                seen_users=F.count("*"), revenue=F.zeroifnull(F.sum("spent"))
            )
        )
    )
    last_week_no = weeks_between("cohort_week", scalar_max(events))
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_no")
    cohorts = fill_gaps(
        weekly_revenue, "week_no", ["cohort_week"], through=last_week_no
    ).select(
        "cohort_week",
        "week_no",
        *alias_columns(
            cohort_users=F.first("seen_users").over(cumulative_window),
            revenue=F.col("revenue").cast(TOTAL_AMOUNT),
            cumulative_revenue=F.sum("revenue")
            .over(cumulative_window)
            .cast(TOTAL_AMOUNT),
        ),
    )
    value_per_user = F.col("cumulative_revenue").cast("double") / F.col("cohort_users")
    return cohorts.withColumn("value_per_user", value_per_user)


def _plan_periods(rows: DataFrame, timeline: GroupWindow) -> DataFrame:
    """Build one row per plan period, deriving counts from running totals (end minus start)."""
    is_use = F.col("is_use")
    rows_with_counts = timeline.annotate(
        rows,
        previous_plan=previous(F.col("plan")),
        uses=count_before(is_use),
        purchases=count_before(~is_use),
        all_uses=group_count(is_use),
        all_purchases=group_count(~is_use),
    )
    periods = timeline.annotate(
        rows_with_counts.filter("not is_use and plan is distinct from previous_plan"),
        earlier_periods=count_before(F.lit(True)),
        next=following(F.struct("event_ts", "uses", "purchases")),
    )
    return periods.selectExpr(
        "user_id",
        "cast(earlier_periods + 1 as int) as period_no",
        "plan",
        "previous_plan",
        "event_ts as valid_from",
        "next.event_ts as valid_to",
        "coalesce(next.purchases, all_purchases) - purchases as purchases",
        "coalesce(next.uses, all_uses) - uses as feature_uses",
    )


def plan_history(events: DataFrame, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return each user's plan history (SCD Type 2), with activity counts per validity period."""
    plan_events = events.filter(has_event_name("purchase", "feature_use"))
    # Sort purchases first so a feature use in the same second is attributed to the purchased plan.
    order_columns = ("event_ts", "is_use", "event_id")
    rows = (
        extract_properties(plan_events, "plan", only="purchase")
        .withColumn("is_use", has_event_name("feature_use"))
        .filter("is_use or plan is not null")
        .select("user_id", *order_columns, "plan")
    )
    splits = split_by_size(
        rows, ["user_id"], order_columns, plan_events, max_group_rows
    )
    return transform_and_union(splits, _plan_periods)
