"""Test that slicing a group does not change results, using low row limits to force slicing."""

import pytest
from pyspark.sql import functions as F

from eventweir.models.next_feature import predict_next_feature
from eventweir.operators import (
    attribution,
    journeys,
    linking,
    revenue,
    sketches,
    timeline,
    traffic,
)
from eventweir.operators.features import feature_affinity
from eventweir.operators.sessions import overlapping_sessions
from eventweir.queries.quality import DOUBLE_FIRED_SQL
from eventweir.queries.revenue import ATTRIBUTION_SQL, PLAN_HISTORY_SQL
from eventweir.queries.sessions import (
    FUNNEL_SQL,
    OVERLAPS_SQL,
    TOP_PATHS_SQL,
    TRANSITIONS_SQL,
)
from eventweir.queries.streams import LOGIN_ALERTS_SQL
from eventweir.queries.users import LINKED_USERS_SQL
from eventweir.schema import CLEAN_EVENTS_SCHEMA
from eventweir.sources.scratch import written
from eventweir.sources.tables import event_history
from eventweir.streaming.logins import LoginMonitor, count_failures_before_logins
from tests.builders import make_event, make_df, make_feature_use_event
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("operator", "sql", "limit"),
    [
        (journeys.session_funnel, FUNNEL_SQL, 8),
        (journeys.step_transitions, TRANSITIONS_SQL, 8),
        (journeys.top_session_paths, TOP_PATHS_SQL, 6),
        (traffic.double_fired_events, DOUBLE_FIRED_SQL, 8),
        (overlapping_sessions, OVERLAPS_SQL, 20),
        (revenue.plan_history, PLAN_HISTORY_SQL, 100),
        (attribution.purchase_attribution, ATTRIBUTION_SQL, 100),
        (linking.link_users_by_session, LINKED_USERS_SQL, 2),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_sliced_operator_matches_sql(spark, data_dir, operator, sql, limit):
    result = operator(event_history(spark, data_dir), max_group_rows=limit)
    assert_matches_sql(result, sql, data_dir)


def test_group_with_tied_timestamps_is_split_evenly_and_aggregated_across_slices(spark):
    df = spark.range(900).selectExpr(
        "if(id < 800, -1, id) as key",
        "0 as instant",
        "id",
        "if(id % 300 = 7, id, null) as rare",
    )
    regular, oversized = timeline.split_by_size(
        df, ["key"], ["instant", "id"], None, 50
    )
    assert regular.rows.count() == 100
    slice_sizes = oversized.rows.groupBy(oversized.timeline.slice_by).count().collect()
    assert max(size for _, size in slice_sizes) <= 150

    sparse_col = F.col("rare")
    annotated_rows = oversized.timeline.annotate(
        oversized.rows,
        before=timeline.previous(sparse_col),
        after=timeline.following(sparse_col),
        earlier=timeline.count_before(sparse_col > 0),
        total=timeline.group_count(sparse_col > 0),
        least=timeline.group_min(sparse_col),
        most=timeline.group_max(sparse_col),
    ).collect()
    assert len(annotated_rows) == 800
    for row in annotated_rows:
        earlier = [value for value in (7, 307, 607) if value < row.id]
        later = [value for value in (7, 307, 607) if value > row.id]
        assert (row.before, row.after) == (
            max(earlier, default=None),
            min(later, default=None),
        )
        assert (row.earlier, row.total, row.least, row.most) == (
            len(earlier),
            3,
            7,
            607,
        )


def test_long_path_outside_top_n_still_counts_towards_shares(spark):
    short_path_events = [
        make_event(f"short-{n}", session_id=f"short-{n}") for n in range(3)
    ]
    long_path_events = [
        make_feature_use_event(f"long-{n}", n, f"feature {n}", session_id="long")
        for n in range(20)
    ]
    ranked = journeys.top_session_paths(
        make_df(spark, CLEAN_EVENTS_SCHEMA, short_path_events + long_path_events), 1, 5
    )
    assert [tuple(row) for row in ranked.collect()] == [("ios", 1, "login", 3, 1, 0.75)]


def test_long_chain_of_linked_users_forms_one_connected_component(spark):
    chain = [(7 * n) % 41 for n in range(41)]
    linked_events = [
        make_event(f"{n}-{user_id}", user_id=user_id, session_id=f"link-{n}")
        for n, pair in enumerate(zip(chain, chain[1:]))
        for user_id in pair
    ]
    unlinked_events = [
        make_event(f"apart-{n}", user_id=n, session_id="undefined") for n in (0, 99)
    ]
    components = linking.link_users_by_session(
        make_df(spark, CLEAN_EVENTS_SCHEMA, linked_events + unlinked_events)
    )
    assert sorted(map(tuple, components.collect())) == [
        *((n, 0, 41) for n in range(41)),
        (99, 99, 1),
    ]


def test_sliced_login_attempts_match_sql(spark, data_dir):
    attempts = LoginMonitor(spark, "unused").signals_of(event_history(spark, data_dir))
    logins = count_failures_before_logins(attempts, max_group_rows=20)
    assert_matches_sql(logins.filter("failures >= 3"), LOGIN_ALERTS_SQL, data_dir)


FEATURES, LAPS = 2000, 30


@pytest.fixture(scope="module")
def endless_session(spark):
    """Return a single synthetic session that cycles through a large feature set once per day."""
    return spark.range(FEATURES * LAPS + 1).selectExpr(
        "string(id) as event_id",
        f"if(id < {FEATURES * LAPS}, 'feature_use', 'purchase') as event_name",
        "timestamp_seconds(id) as event_ts",
        f"date '2026-03-02' + int(id div {FEATURES}) as event_date",
        "1L as user_id",
        "'endless' as session_id",
        "'web' as platform",
        f"to_json(struct(concat('f', id % {FEATURES}) as feature_name)) as properties_json",
    )


def test_large_markov_chain_with_long_cycle_is_solved_exactly(endless_session):
    rows = attribution.markov_attribution(endless_session).collect()
    assert len(rows) == FEATURES
    assert all(row[1:] == pytest.approx((1, 1, 0, 1), abs=1e-9) for row in rows)


def test_very_long_path_is_not_truncated(endless_session):
    steps = [f"feature:f{number}" for number in range(FEATURES)] * LAPS
    (top_path,) = journeys.top_session_paths(endless_session).collect()
    assert top_path.path.split(">") == [*steps, "purchase"]


def test_high_cardinality_feature_pairs_are_generated_once(endless_session):
    assert feature_affinity(endless_session).count() == FEATURES * (FEATURES - 1)
    overlaps = sketches.overlaps_from_sketches(
        written(sketches.audience_sketches(endless_session))
    )
    pairs_per_partition = (
        overlaps.filter("audience_a < audience_b")
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = [row["count"] for row in pairs_per_partition.collect()]
    assert sum(pair_counts) == FEATURES * (FEATURES + 1) // 2 > 5 * max(pair_counts)


def test_next_feature_predictions_are_correct_for_user_with_many_features(
    endless_session,
):
    assert predict_next_feature(endless_session).metrics["accuracy"] == 1
