"""Tests comparing sequence mining and Markov attribution with brute-force implementations."""

import json
import math
from collections import Counter, defaultdict

import pytest

from eventweir.operators.attribution import markov_attribution
from eventweir.operators.sequences import prune_sequences, frequent_feature_sequences
from eventweir.schema import CLEAN_EVENTS_SCHEMA
from eventweir.sources.tables import event_history
from tests.builders import make_df, make_feature_use_event
from tests.comparing import run_sql

PURCHASE = object()
START = object()
LOST = object()


def get_feature_name(row: dict) -> str | None:
    try:
        name = json.loads(row["properties_json"]).get("feature_name")
    except (TypeError, ValueError, AttributeError):
        return None
    return (
        name if row["event_name"] == "feature_use" and isinstance(name, str) else None
    )


@pytest.fixture(scope="module")
def sessions(data_dir) -> list[list]:
    """Return each session's feature uses and purchases in event-time order."""
    steps_by_session = defaultdict(list)
    sql = "SELECT * FROM event_history WHERE event_name <> 'signup' ORDER BY event_ts, event_id"
    for row in run_sql(sql, data_dir):
        step = PURCHASE if row["event_name"] == "purchase" else get_feature_name(row)
        steps_by_session[row["user_id"], row["session_id"]].extend(
            [] if step is None else [step]
        )
    return list(steps_by_session.values())


def contains(sequence: list[str], pattern: tuple[str, ...]) -> bool:
    remaining = iter(sequence)
    return all(feature in remaining for feature in pattern)


@pytest.mark.parametrize("max_group_rows", [10_000, 6])
def test_frequent_sequences_match_exhaustive_search(
    spark, data_dir, sessions, max_group_rows
):
    sequences = [[step for step in steps if step is not PURCHASE] for steps in sessions]
    sequences = [sequence for sequence in sequences if sequence]
    features = {feature for sequence in sequences for feature in sequence}
    min_support_count = max(5, math.ceil(len(sequences) / 100))
    expected, patterns = {}, [()]
    for _ in range(5):
        candidates = [
            (*pattern, feature) for pattern in patterns for feature in features
        ]
        counts = {
            p: sum(contains(sequence, p) for sequence in sequences) for p in candidates
        }
        patterns = [
            pattern for pattern in candidates if counts[pattern] >= min_support_count
        ]
        expected |= {">".join(p): (len(p), counts[p]) for p in patterns if len(p) > 1}

    history_df = event_history(spark, data_dir)
    rows = frequent_feature_sequences(
        history_df, max_group_rows=max_group_rows
    ).collect()
    assert {row.pattern: (row.pattern_length, row.sessions) for row in rows} == expected
    assert all(row.support == row.sessions / len(sequences) for row in rows)
    assert max(row.pattern_length for row in rows) == 5


def test_pruning_drops_redundant_feature_uses_from_long_session(spark):
    feature_uses_df = spark.range(3000).selectExpr(
        "1 as session", "id as event_ts", "id as event_id", "id % 3 as feature_name"
    )
    assert prune_sequences(feature_uses_df, ["session"], max_length=5).count() == 15


def compute_conversion_probabilities(
    transitions: dict[object, Counter], removed_state: str | None = None
) -> Counter:
    probabilities = Counter({PURCHASE: 1.0})
    for _ in range(600):
        for state, targets in transitions.items():
            if state != removed_state:
                probabilities[state] = (
                    sum(probabilities[target] * n for target, n in targets.items())
                    / targets.total()
                )
    return probabilities


@pytest.mark.parametrize(
    "limits", [{}, {"max_group_rows": 8, "block_states": 4}], ids=str
)
def test_removal_effects_match_independently_solved_chains(
    spark, data_dir, sessions, limits
):
    transitions = defaultdict(Counter)
    for steps in sessions:
        path = [START, *steps, LOST]
        if PURCHASE in path:
            path = path[: path.index(PURCHASE) + 1]
        for source, target in zip(path, path[1:]):
            transitions[source][target] += 1
    probabilities = compute_conversion_probabilities(transitions)

    rows = markov_attribution(event_history(spark, data_dir), **limits).collect()
    assert sorted(row.feature_name for row in rows) == sorted(
        transitions.keys() - {START}
    )
    for feature, *values in rows:
        prob_without_feature = compute_conversion_probabilities(transitions, feature)[
            START
        ]
        expected = [
            probabilities[START],
            probabilities[feature],
            prob_without_feature,
            1 - prob_without_feature / probabilities[START],
        ]
        assert values == pytest.approx(expected, abs=1e-9)


def test_removal_effect_is_null_without_purchases(spark):
    rows = markov_attribution(
        make_df(spark, CLEAN_EVENTS_SCHEMA, [make_feature_use_event("a", 0, "search")])
    ).collect()
    assert [tuple(row) for row in rows] == [("search", 0, 0, 0, None)]
