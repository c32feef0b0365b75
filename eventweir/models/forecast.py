"""One-week forecast of hourly event volume per platform."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns
from eventweir.functions.times import HOUR, period_number, period_start
from eventweir.models.learning import Evaluated, holdout_start, log_evaluation
from eventweir.sources.scratch import checkpoint_to_scratch

WEEK_HOURS = 168
# Fit the linear trend on this many recent weeks, provided there is enough history.
TREND_WEEKS = 8
MIN_TREND_WEEKS = 3
# Ignore weeks with less than this fraction of the busiest recent week's volume.
MIN_WEEK_SHARE = 0.05


def forecast_hourly_events(events: DataFrame) -> Evaluated:
    """Forecast the last seven days from earlier data and compare with a previous-week baseline.

    Each forecast is the platform's expected weekly level times an hour-of-week seasonal index.
    The index is a median over all earlier weeks, so it is robust to a single outage or spike.
    Low-volume weeks, such as those caused by clock resets, are ignored.
    """
    cutoff_hour = F.unix_date(holdout_start(events, 7)).cast("long") * 24
    hour, week, level, mean = map(F.col, ("hour", "week", "level", "mean"))
    # Hours are relative to the start of the test week, so historical hours are negative.
    events_with_hour = events.withColumn(
        "hour", period_number("event_ts", HOUR) - cutoff_hour
    )
    hourly_counts = checkpoint_to_scratch(
        events_with_hour.groupBy("platform", "hour").count()
    )
    series = (
        hourly_counts.groupBy("platform")
        .agg(
            *alias_columns(
                oldest=F.min(hour), weeks=F.collect_set(F.floor(hour / WEEK_HOURS))
            )
        )
        .filter("oldest < 0")
        .withColumn("week", F.explode(F.array_union("weeks", F.lit([-1, 0]))))
        .drop("weeks")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
        .withColumn("hour", week * WEEK_HOURS + F.col("slot"))
        .filter("hour >= oldest")
        .join(hourly_counts, ["platform", "hour"], "left")
        .fillna({"count": 0})
    )

    platform_window = Window.partitionBy("platform")
    week_window = Window.partitionBy("platform", "week")
    slot_window = Window.partitionBy("platform", "slot")
    # A first week missing a day or more would bias the level, so skip it unless it is the only one.
    is_full_week = (F.count("*").over(week_window) > WEEK_HOURS - 24) | (week == -1)
    is_recent = week >= -TREND_WEEKS
    has_min_volume = mean >= MIN_WEEK_SHARE * F.max(F.when(is_recent, mean)).over(
        platform_window
    )
    recent_level = F.when(is_recent, level)
    next_level = F.when(
        F.count(recent_level).over(platform_window)
        > (MIN_TREND_WEEKS - 1) * WEEK_HOURS,
        F.regr_intercept(recent_level, week).over(platform_window),
    ).otherwise(F.avg(recent_level).over(platform_window))
    seasonality = F.median(F.try_divide("count", level)).over(slot_window)

    test_week = checkpoint_to_scratch(
        series.repartition("platform")
        .withColumn(
            "mean", F.when((week < 0) & is_full_week, F.avg("count").over(week_window))
        )
        .withColumn("level", F.when(has_min_volume | (week == -1), mean))
        .select(
            "platform",
            "hour",
            *alias_columns(
                hour_start=period_start(cutoff_hour + hour, HOUR),
                actual_events=F.col("count"),
                forecast_events=F.greatest(
                    next_level * F.coalesce(seasonality, F.lit(1)), F.lit(0)
                ),
                last_week=F.lag("count", default=0).over(slot_window.orderBy(hour)),
            ),
        )
        .filter(hour >= 0)
    )
    metrics = test_week.selectExpr(
        "avg(abs(forecast_events - actual_events)) as mean_absolute_error",
        "avg(abs(last_week - actual_events)) as baseline_mean_absolute_error",
    )
    return log_evaluation("hourly events", test_week.drop("hour", "last_week"), metrics)
