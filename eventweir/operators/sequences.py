"""Mine frequent feature sequences across sessions with PrefixSpan."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import create_literal_df
from eventweir.operators.payloads import feature_uses, has_event_name
from eventweir.operators.timeline import (
    MAX_GROUP_ROWS,
    GroupedRows,
    GroupWindow,
    previous,
    split_by_size,
)
from eventweir.schema import (
    BIGINT,
    DOUBLE,
    EVENT_ORDER,
    INT,
    SESSION_KEY,
    STRING,
    build_schema,
)
from eventweir.sources.scratch import checkpoint_to_scratch, written

PATTERNS_SCHEMA = build_schema(
    pattern=STRING, pattern_length=INT, sessions=BIGINT, support=DOUBLE
)


def prune_sequences(uses: DataFrame, keys: Sequence[str], max_length: int) -> DataFrame:
    """Prune each sequence while preserving all of its patterns up to `max_length`.

    Any pattern can be matched greedily: the first feature at its first occurrence, and each later
    feature at its first occurrence after the matched prefix. All other rows can be dropped. The
    number of rows retained depends on the number of distinct features, not on the length of the
    sequence.
    """
    sort_key = F.struct(*EVENT_ORDER)
    feature_window = GroupWindow([*keys, "feature_name"], EVENT_ORDER)
    flagged = feature_window.annotate(
        uses.repartition(*keys), last_same=previous(sort_key)
    )
    flagged = flagged.withColumn("needed", F.isnull("last_same"))
    for _ in range(max_length - 1):
        flagged = GroupWindow(keys, EVENT_ORDER).annotate(
            flagged, last_needed=previous(F.when(F.col("needed"), sort_key))
        )
        flagged = flagged.withColumn(
            "needed", F.expr("needed or last_same <= last_needed")
        )
    return flagged.filter("needed").select(uses.columns)


def _build_sequences(uses: DataFrame) -> DataFrame:
    itemset = F.array("feature_name").alias("itemset")
    sorted_uses = F.sort_array(F.collect_list(F.struct(*EVENT_ORDER, itemset)))
    return (
        uses.groupBy(*SESSION_KEY)
        .agg(sorted_uses["itemset"].alias("sequence"))
        .select("sequence")
    )


def _prune_oversized_sessions(
    oversized: GroupedRows, frequent_features: DataFrame, max_length: int
) -> DataFrame:
    """Drop infrequent features, then prune oversized sessions per slice and again per session."""
    uses = oversized.rows.join(frequent_features, "feature_name", "left_semi")
    pruned_slices = prune_sequences(
        uses, [*SESSION_KEY, oversized.timeline.slice_by], max_length
    )
    return prune_sequences(pruned_slices, SESSION_KEY, max_length)


def frequent_feature_sequences(
    events: DataFrame,
    min_support: float = 0.01,
    min_sessions: int = 5,
    max_length: int = 5,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Find frequent in-session subsequences of two or more features, not necessarily adjacent."""

    def get_min_count(num_sessions: int) -> int:
        return max(min_sessions, math.ceil(num_sessions * Fraction(str(min_support))))

    uses = feature_uses(events).select(*SESSION_KEY, *EVENT_ORDER, "feature_name")
    regular, oversized = split_by_size(
        uses,
        SESSION_KEY,
        EVENT_ORDER,
        events.filter(has_event_name("feature_use")),
        max_group_rows,
    )
    sequences = checkpoint_to_scratch(_build_sequences(regular.rows))
    total_sessions = num_sequences = sequences.count()
    if oversized is not None:
        # Infrequent features cannot appear in a frequent pattern and would limit pruning.
        session_features = oversized.rows.select(
            *SESSION_KEY, "feature_name"
        ).distinct()
        total_sessions += session_features.select(*SESSION_KEY).distinct().count()
        feature_counts = (
            session_features.select("feature_name")
            .union(sequences.select(F.explode(F.array_distinct(F.flatten("sequence")))))
            .groupBy("feature_name")
            .count()
        )
        frequent_features = written(
            feature_counts.filter(F.col("count") >= get_min_count(total_sessions))
        )
        pruned = checkpoint_to_scratch(
            _build_sequences(
                _prune_oversized_sessions(oversized, frequent_features, max_length)
            )
        )
        sequences = sequences.union(pruned)
        num_sequences = num_sequences + pruned.count()

    if num_sequences < get_min_count(total_sessions):
        return create_literal_df(events.sparkSession, [], PATTERNS_SCHEMA)
    # PrefixSpan converts the support fraction back to a count; subtract 0.5 to allow for rounding.
    prefix_span = PrefixSpan(
        minSupport=(get_min_count(total_sessions) - 0.5) / num_sequences,
        maxPatternLength=max_length,
    )
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .filter("size(sequence) >= 2")
        .selectExpr(
            "array_join(flatten(sequence), '>') as pattern",
            "size(sequence) as pattern_length",
            "freq as sessions",
            f"freq / {total_sessions} as support",
        )
    )
