"""Test that estimates stay within their error bounds, with enough users that no sketch is exact."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, permutations

import pytest

from eventweir.operators import sketches
from eventweir.operators.features import feature_usage
from eventweir.plans import audiences
from eventweir.queries import estimates
from eventweir.queries.sql_parts import HISTORY_CTE
from eventweir.queries.users import ACTIVE_USERS_SQL
from eventweir.schema import CLEAN_EVENTS_SCHEMA
from tests.builders import DAY, date_at, make_event, make_df
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def events(spark):
    """Return synthetic events: one user has a third of the rows, two are near the heavy-hitter threshold."""
    return spark.range(0, 300_000, numPartitions=6).selectExpr(
        """case when id % 3 = 0 then -1 when id % 1000 = 1 or id % 1000 = 2 then -2
                when id % 2000 = 4 then -3 else pmod(hash(id), 150000) end + 0L as user_id""",
        "if(id % 1000 = 0, 'undefined', string(id div 5)) as session_id",
        "date_add(date '2026-03-02', pmod(hash(id, 1), 30)) as event_date",
        "if(pmod(hash(id, 2), 4) = 0, 'ios', 'web') as platform",
        "'feature_use' as event_name",
        "case when id < 3 then 'rare' when id % 2 = 0 then 'notes' else 'search' end as feature",
        "pmod(hash(id, 3), 1000) * pmod(hash(id, 4), 1000) - 5 as duration",
        "to_json(struct(feature as feature_name, duration as duration_ms)) as properties_json",
    )


@pytest.fixture(scope="module")
def rows(events):
    return events.drop("properties_json").toArrow().to_pylist()


def close(estimate: int, exact: int, tolerance: float) -> bool:
    return abs(estimate - exact) <= max(2, tolerance)


def test_active_user_estimates_are_within_five_percent(events, rows, tmp_path):
    users = defaultdict(set)
    for row in rows:
        for platform in (row["platform"], "all"):
            users[row["event_date"], platform].add(row["user_id"])

    result = audiences.approx_active_users(events, str(tmp_path)).collect()
    assert len(result) == 30 * 3
    for date, platform, *window_counts in result:
        for estimate, days in zip(window_counts, (1, 7, 28)):
            exact = len(
                set().union(
                    *(users[date - timedelta(n), platform] for n in range(days))
                )
            )
            assert close(estimate, exact, 0.05 * exact)


def test_inactive_dates_are_zero_filled_and_stored_dates_are_preserved(spark, tmp_path):
    audiences.approx_active_users(
        make_df(spark, CLEAN_EVENTS_SCHEMA, [make_event("a")]), str(tmp_path)
    )
    later_events = make_df(
        spark, CLEAN_EVENTS_SCHEMA, [make_event("b", 40 * DAY, platform="web")]
    )
    result = audiences.approx_active_users(later_events, str(tmp_path)).collect()
    window_counts = {
        (date, platform): tuple(counts) for date, platform, *counts in result
    }
    assert len(result) == len(window_counts) == 41 * 3
    assert (
        window_counts[date_at(0), "web"]
        == window_counts[date_at(30), "all"]
        == window_counts[date_at(40), "ios"]
        == (0, 0, 0)
    )
    assert (window_counts[date_at(7), "ios"], window_counts[date_at(40), "all"]) == (
        (0, 0, 1),
        (1, 1, 1),
    )


def test_audience_overlaps_are_within_error_bounds(events, rows, tmp_path):
    users = defaultdict(set)
    for row in rows:
        users[f"feature:{row['feature']}"].add(row["user_id"])
        users[f"platform:{row['platform']}"].add(row["user_id"])

    pairs = audiences.approx_audience_overlap(events, str(tmp_path)).collect()
    assert sorted(tuple(pair[:2]) for pair in pairs) == list(
        combinations(sorted(users), 2)
    )
    for pair in pairs:
        a = users[pair.audience_a]
        b = users[pair.audience_b]
        for estimate, exact in [
            (pair.users_a, a),
            (pair.users_b, b),
            (pair.users_either, a | b),
        ]:
            assert close(estimate, len(exact), 0.05 * len(exact))
        assert close(pair.users_both, len(a & b), 0.03 * len(a | b))


def test_quantiles_are_observed_values_within_rank_error(events, rows):
    durations = defaultdict(list)
    for row in rows:
        durations[row["feature"], row["platform"]].append(row["duration"])

    groups = sketches.approx_duration_quantiles(events).collect()
    assert len(groups) == len(durations)
    for feature, platform, size, min_ms, *quantiles, max_ms in groups:
        values = sorted(durations[feature, platform])
        assert (size, min_ms, max_ms) == (len(values), values[0], values[-1])
        for estimate, q in zip(quantiles, (0.5, 0.9, 0.99)):
            min_rank = math.floor((q - 0.002) * size)
            max_rank = math.ceil((q + 0.002) * size)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_durations_beyond_double_precision_stay_exact(spark):
    def make_duration_events(*durations: int):
        payloads = (
            {"feature_name": "notes", "duration_ms": value} for value in durations
        )
        rows = [
            make_event(str(n), n, "feature_use", payload)
            for n, payload in enumerate(payloads)
        ]
        return make_df(spark, CLEAN_EVENTS_SCHEMA, rows).coalesce(1)

    quantiles = sketches.approx_duration_quantiles(
        make_duration_events(1, 2**53 + 1, 2**60)
    )
    assert quantiles.first().p50_ms == 2**53 + 1
    for durations in permutations([2**63 - 1, 5, -10]):
        assert (
            feature_usage(make_duration_events(*durations)).first().total_duration_ms
            == 2**63 - 6
        )


def test_heavy_hitters_have_no_false_negatives_or_positives(events, rows):
    exact_counts = Counter(
        (key_kind, str(row[key_kind]))
        for row in rows
        for key_kind in ("user_id", "session_id")
    )
    heavy_hitters = sketches.approx_heavy_keys(events).collect()
    assert sorted(row.key_value for row in heavy_hitters) == ["-1", "-2", "undefined"]
    for key_kind, key_value, estimate, total in heavy_hitters:
        assert total == len(rows)
        assert close(estimate, exact_counts[key_kind, key_value], 0.0005 * total)


def test_estimates_are_exact_on_small_table(spark, data_dir):
    active_users = estimates.approx_active_users(spark, data_dir).filter(
        "platform = 'all'"
    )
    reference_sql = f"SELECT * EXCLUDE stickiness FROM ({ACTIVE_USERS_SQL})"
    assert_matches_sql(active_users.drop("platform"), reference_sql, data_dir)

    overlaps = estimates.approx_audience_overlap(spark, data_dir).filter(
        "users_both > 0"
    )
    reference_sql = f"""
        WITH {HISTORY_CTE},
        members AS (SELECT 'feature:' || feature_name AS audience, user_id FROM uses
                    UNION SELECT 'platform:' || platform, user_id FROM history)
        SELECT a.audience AS audience_a, b.audience AS audience_b, count(*) AS users_both
        FROM members AS a JOIN members AS b USING (user_id)
        WHERE a.audience < b.audience GROUP BY ALL"""
    assert_matches_sql(
        overlaps.select("audience_a", "audience_b", "users_both"),
        reference_sql,
        data_dir,
    )

    reference_sql = """
        SELECT key_kind, key_value, count(*) AS estimated_events, total_events
        FROM (UNPIVOT (SELECT user_id::VARCHAR AS user_id, session_id,
                              count(*) OVER () AS total_events FROM event_history)
              ON user_id, session_id INTO NAME key_kind VALUE key_value)
        GROUP BY ALL HAVING count(*) >= 0.00075 * total_events"""
    assert_matches_sql(
        estimates.approx_heavy_keys(spark, data_dir), reference_sql, data_dir
    )
