"""Attribute purchases to the features used before them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, named_struct, explode_structs
from eventweir.functions.times import shift_timestamp
from eventweir.operators.chains import BLOCK_STATES, expected_visits
from eventweir.operators.payloads import extract_properties, has_event_name
from eventweir.operators.sessions import session_events
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    GroupWindow,
    count_before,
    following,
    transform_and_union,
    previous,
    split_by_size,
)
from eventweir.schema import EVENT_ORDER, SESSION_KEY

START, BOUGHT, LOST = "start", "bought", "lost"
FEATURE_PREFIX = "feature:"


def _extract_touchpoints(rows: DataFrame, window: GroupWindow) -> DataFrame:
    """Derive each purchase's touchpoints from the start and end markers of its lookback window."""
    is_touch = F.col("is_touch")
    markers = window.annotate(
        rows,
        earlier=count_before(is_touch),
        before=previous(F.when(is_touch, F.struct("feature_name", "at"))),
        after=following(F.col("feature_name")),
    ).filter(~is_touch)

    touch_count = F.max("earlier") - F.min("earlier")
    last_touch = F.when(touch_count > 0, F.max_by("before", "at"))
    return markers.groupBy("event_id", "user_id").agg(
        *alias_columns(
            purchase_ts=F.max("at"),
            touches=touch_count,
            first_feature=F.when(touch_count > 0, F.min_by("after", "at")),
            last_feature=last_touch["feature_name"],
            last_touch_ts=last_touch["at"],
        )
    )


def purchase_attribution(
    events: DataFrame,
    lookback: timedelta = timedelta(hours=168),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the first-touch and last-touch feature within each purchase's lookback window.

    Checkout is excluded because it precedes nearly every purchase. To avoid a range join to feature
    uses, each purchase adds marker rows to the user's timeline at the start and end of its window.
    """
    relevant_events = events.filter(has_event_name("purchase", "feature_use"))
    timestamps = F.when(F.col("is_touch"), F.array("event_ts")).otherwise(
        F.array(shift_timestamp("event_ts", -lookback), "event_ts")
    )
    order_cols = ("at", "is_touch", "event_id")
    rows = (
        extract_properties(relevant_events, "feature_name", only="feature_use")
        .withColumn("is_touch", has_event_name("feature_use"))
        .filter("not is_touch or feature_name != 'checkout'")
        .withColumn("at", F.explode(timestamps))
        .select("user_id", *order_cols, "feature_name")
    )
    splits = split_by_size(
        rows, ["user_id"], order_cols, relevant_events, max_group_rows
    )
    return transform_and_union(splits, _extract_touchpoints)


def _build_transitions(rows: DataFrame, window: GroupWindow) -> DataFrame:
    state = F.col("state")
    annotated = window.annotate(
        rows,
        events_before=count_before(F.lit(True)),
        purchases_before=count_before(state == BOUGHT),
        next_state=following(state),
    )
    initial = named_struct(
        source=START, target=F.coalesce(state, "next_state", F.lit(LOST))
    )
    outgoing = named_struct(source=state, target=F.coalesce("next_state", F.lit(LOST)))
    on_path = (state != BOUGHT) & (F.col("purchases_before") == 0)
    edges = explode_structs(
        F.when(F.col("events_before") == 0, initial), F.when(on_path, outgoing)
    )
    return annotated.select(edges).filter("source is not null")


def transition_shares(
    events: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return session transition probabilities `(source, target, chance)` up to first purchase."""
    events = session_events(events)
    state = F.when(has_event_name("purchase"), BOUGHT).otherwise(
        F.concat(F.lit(FEATURE_PREFIX), "feature_name")
    )
    rows = extract_properties(events, "feature_name", only="feature_use").select(
        *SESSION_KEY, *EVENT_ORDER, state.alias("state")
    )
    splits = split_by_size(rows, SESSION_KEY, EVENT_ORDER, events, max_group_rows)
    counts = (
        transform_and_union(splits, _build_transitions)
        .groupBy("source", "target")
        .count()
    )
    probability = F.col("count") / F.sum("count").over(Window.partitionBy("source"))
    return counts.select("source", "target", probability.alias("chance"))


def markov_attribution(
    events: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
    block_states: int = BLOCK_STATES,
) -> DataFrame:
    """Compute removal effects: the drop in purchase probability if a feature ended the session.

    The chain is solved once for all features. The drop is the probability of reaching the feature
    (expected visits from the start divided by expected visits once there) times the probability
    of purchasing from it.
    """
    visits = expected_visits(
        transition_shares(events, max_group_rows), START, BOUGHT, block_states
    )
    state = F.col("state")
    base_prob = visits.filter(state == START).agg(F.max("to_goal")).scalar()
    prob_drop = F.col("from_start") / (1 + F.col("returns")) * F.col("to_goal")
    features = visits.filter(state.startswith(FEATURE_PREFIX)).withColumn(
        "base_chance", base_prob
    )
    return features.select(
        F.substr(state, F.lit(len(FEATURE_PREFIX) + 1)).alias("feature_name"),
        "base_chance",
        F.col("to_goal").alias("chance_from"),
        F.greatest(F.col("base_chance") - prob_drop, F.lit(0)).alias("chance_without"),
    ).withColumn("removal_effect", 1 - F.try_divide("chance_without", "base_chance"))
