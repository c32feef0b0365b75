"""Session-level purchase prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, named_struct
from eventweir.models.learning import (
    Evaluated,
    compute_binary_metrics,
    fit_logistic,
    holdout_start,
    log_evaluation,
)
from eventweir.operators.payloads import extract_properties, has_event_name
from eventweir.operators.sessions import session_events
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    GroupWindow,
    count_before,
    transform_and_union,
    group_min,
    split_by_size,
)
from eventweir.schema import EVENT_ORDER, PLATFORMS, SESSION_KEY
from eventweir.sources.scratch import written

# Usage up to this threshold signals interest; anything higher suggests bot traffic.
MAX_HUMAN_USES = 12
MAX_CHECKOUTS = 4


def _build_features() -> list[Column]:
    uses = F.col("uses")
    checkouts = F.col("checkouts")
    return [
        checkouts > 0,
        F.least(checkouts, F.lit(MAX_CHECKOUTS)),
        F.col("clicked_checkout"),
        F.col("ends_at_checkout"),
        F.log1p(F.least(uses, F.lit(MAX_HUMAN_USES))),
        uses > MAX_HUMAN_USES,
        *(F.col("platform") == platform for platform in PLATFORMS[1:]),
    ]


def predict_session_purchase(
    events: DataFrame, holdout_days: int = 14, max_group_rows: int = MAX_GROUP_ROWS
) -> Evaluated:
    """Score sessions in the holdout period with a model trained on earlier events.

    To prevent target leakage, the model uses only the session's platform and its feature usage
    before the first purchase.
    """
    cutoff = holdout_start(events, holdout_days)

    def aggregate_sessions(rows: DataFrame, window: GroupWindow) -> DataFrame:
        annotated = window.annotate(
            rows,
            purchases_before=count_before(has_event_name("purchase")),
            held_out=group_min(F.col("event_date") >= cutoff),
        ).filter(F.col("held_out") | (F.col("event_date") < cutoff))

        sort_key = F.struct(*EVENT_ORDER)
        is_use = has_event_name("feature_use") & (F.col("purchases_before") == 0)
        is_checkout = is_use & F.col("feature_name").eqNullSafe("checkout")
        last_use = F.max(
            F.when(is_use, named_struct(position=sort_key, is_checkout=is_checkout))
        )
        return annotated.groupBy(*SESSION_KEY, "held_out").agg(
            *alias_columns(
                platform=F.min_by("platform", sort_key),
                uses=F.count_if(is_use),
                checkouts=F.count_if(is_checkout),
                clicked_checkout=F.count_if(is_checkout & (F.col("action") == "click"))
                > 0,
                ends_at_checkout=last_use["is_checkout"].eqNullSafe(True),
                purchased=F.bool_or(has_event_name("purchase")),
            )
        )

    events = session_events(events)
    payload_keys = ("feature_name", "action")
    rows = extract_properties(events, *payload_keys, only="feature_use").select(
        *SESSION_KEY,
        *EVENT_ORDER,
        "event_date",
        "event_name",
        "platform",
        *payload_keys
    )
    splits = split_by_size(rows, SESSION_KEY, EVENT_ORDER, events, max_group_rows)
    sessions = written(transform_and_union(splits, aggregate_sessions))

    probability = fit_logistic(
        sessions.filter("not held_out"), _build_features(), "purchased"
    )
    scored = sessions.filter("held_out").select(
        *SESSION_KEY, "purchased", probability.alias("probability")
    )
    return log_evaluation(
        "session purchase", scored, compute_binary_metrics(scored, "purchased")
    )
