"""Churn prediction for recently active users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns
from eventweir.models.learning import (
    Evaluated,
    compute_binary_metrics,
    fit_logistic,
    holdout_start,
    log_evaluation,
)
from eventweir.operators.users import active_days
from eventweir.sources.scratch import checkpoint_to_scratch

# Number of historical periods used for training, spaced one week apart.
TRAINING_PERIODS = 3


def _build_features() -> list[Column]:
    return [
        F.col("idle_days"),
        F.log("idle_days"),
        F.log("active_days"),
        F.log1p("active_last_week"),
        # Interaction term: inactivity is a stronger signal for users who used to be active daily.
        F.log("idle_days") * F.log("active_days"),
    ]


def predict_user_churn(
    events: DataFrame, outcome_days: int = 14, lookback_days: int = 28
) -> Evaluated:
    """Predict which users active in the lookback window are inactive in the holdout period.

    The model is trained on earlier periods that are labeled the same way and end before the
    holdout period starts.
    """
    cutoff = holdout_start(events, outcome_days)
    cutoff_offsets = [
        0,
        *(outcome_days + 7 * period for period in range(TRAINING_PERIODS)),
    ]
    days_ago = F.col("days_ago")
    is_before_cutoff = days_ago > 0
    examples = checkpoint_to_scratch(
        active_days(events)
        .withColumn("setback", F.explode(F.lit(cutoff_offsets)))
        .withColumn("days_ago", F.datediff(cutoff, "event_date") - F.col("setback"))
        .filter(days_ago.between(1 - outcome_days, lookback_days))
        .groupBy("user_id", "setback")
        .agg(
            *alias_columns(
                idle_days=F.min(F.when(is_before_cutoff, days_ago)),
                active_days=F.count_if(is_before_cutoff),
                active_last_week=F.count_if(days_ago.between(1, 7)),
                churned=F.bool_and(is_before_cutoff),
            )
        )
        .filter("active_days > 0")
    )
    probability = fit_logistic(
        examples.filter("setback > 0"), _build_features(), "churned"
    )
    scored = examples.filter("setback = 0").select(
        "user_id", "idle_days", "churned", probability.alias("probability")
    )
    return log_evaluation(
        "user churn", scored, compute_binary_metrics(scored, "churned")
    )
