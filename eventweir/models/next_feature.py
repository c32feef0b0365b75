"""Predict which feature a user will use next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import prepare_skew_join, alias_columns, spread
from eventweir.models.learning import Evaluated, holdout_start, log_evaluation
from eventweir.operators.payloads import feature_uses, has_event_name
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    GroupWindow,
    transform_and_union,
    previous,
    split_by_size,
)
from eventweir.schema import EVENT_ORDER, SESSION_KEY
from eventweir.sources.scratch import written

# Prior strength: at this many uses, a user's history has the same weight as global usage.
PRIOR_USES = 50

# Approximate number of a user's contexts that one task joins to that user's preferences.
CONTEXTS_PER_TASK = 64


def _with_context(uses: DataFrame, window: GroupWindow) -> DataFrame:
    """Add a `context` column identifying the previous feature used in the session, if any."""
    context_label = F.concat(F.lit("after:"), "feature_name")
    return window.annotate(uses, context=previous(context_label)).fillna(
        {"context": "opening"}
    )


def _join_user_preferences(
    user_contexts: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Join contexts to preferences on `user_id`, salting by context for users with many of them."""
    num_salts = F.ceil(F.count("*") / CONTEXTS_PER_TASK)
    salt_counts = user_contexts.groupBy("user_id").agg(num_salts.alias("salts"))
    salted = user_contexts.join(salt_counts, "user_id").withColumn(
        "salt", F.pmod(F.xxhash64("context"), "salts")
    )
    replicated = preferences.join(salt_counts, "user_id").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    keys = ["user_id", "salt"]
    return (
        spread(salted, *keys)
        .join(spread(replicated, *keys), keys)
        .drop("salt", "salts")
    )


def _recommend(user_contexts: DataFrame, train: DataFrame) -> DataFrame:
    """Return the top-scoring `predicted_feature` for each `user_id` and `context`.

    A feature's score is its transition count from the context, boosted by the user's usage relative
    to global usage. Features the user has never used get no boost, so the only candidate among
    them is the context's most frequent feature.
    """
    transitions = written(
        train.groupBy("context", "feature_name").agg(*alias_columns(moves=F.count("*")))
    )
    preferences = train.groupBy("user_id", "feature_name").agg(
        *alias_columns(own_uses=F.count("*"))
    )
    feature_counts = transitions.groupBy("feature_name").agg(
        *alias_columns(moves=F.sum("moves"))
    )
    share = F.col("moves") / transitions.agg(F.sum("moves")).scalar()
    feature_shares = feature_counts.select("feature_name", share.alias("share"))

    most_common = F.min_by("feature_name", F.struct(-F.col("moves"), "feature_name"))
    top_features = transitions.groupBy("context").agg(most_common.alias("feature_name"))
    defaults = user_contexts.join(
        prepare_skew_join(top_features), "context", "left"
    ).withColumn(
        "feature_name",
        F.coalesce("feature_name", feature_counts.agg(most_common).scalar()),
    )
    score = (F.zeroifnull("moves") + F.col("share")) * (
        1 + F.zeroifnull("own_uses") / (PRIOR_USES * F.col("share"))
    )
    return (
        _join_user_preferences(user_contexts, preferences)
        .unionByName(defaults, allowMissingColumns=True)
        .join(transitions, ["context", "feature_name"], "left")
        .join(prepare_skew_join(feature_shares), "feature_name")
        .groupBy("user_id", "context")
        .agg(
            F.min_by("feature_name", F.struct(-score, "feature_name")).alias(
                "predicted_feature"
            )
        )
    )


def predict_next_feature(
    events: DataFrame, holdout_days: int = 14, max_group_rows: int = MAX_GROUP_ROWS
) -> Evaluated:
    """Predict each feature use in the holdout period from the previous use and usage history."""
    is_holdout = F.col("event_date") >= holdout_start(events, holdout_days)
    uses = feature_uses(events).select(
        *SESSION_KEY, *EVENT_ORDER, "feature_name", is_holdout.alias("held_out")
    )
    splits = split_by_size(
        uses,
        SESSION_KEY,
        EVENT_ORDER,
        events.filter(has_event_name("feature_use")),
        max_group_rows,
    )
    uses = written(
        transform_and_union(splits, _with_context).drop("session_id", "event_ts")
    )

    test = uses.filter("held_out").withColumnRenamed("feature_name", "actual_feature")
    predicted = _recommend(
        test.select("user_id", "context").distinct(), uses.filter("not held_out")
    )
    scored = test.join(written(predicted), ["user_id", "context"], "left").select(
        "event_id", "user_id", "actual_feature", "predicted_feature"
    )
    accuracy = scored.selectExpr(
        "avg(int(actual_feature <=> predicted_feature)) as accuracy"
    )
    return log_evaluation("next feature", scored, accuracy)
