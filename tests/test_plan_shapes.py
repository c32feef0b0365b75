"""Test the physical plan properties that job performance depends on."""

import re

import pytest

from eventweir.operators.audits import check_feature_actions
from eventweir.operators.cleaning import MAX_BROADCAST_IDS, exclude_known_ids
from eventweir.operators.envelope import assign_session_ids
from eventweir.operators.users import signup_conversion
from eventweir.queries import cleaning, features, producing, quality, sessions, users
from eventweir.session import tuned
from eventweir.sources.tables import event_feed, event_history, feature_catalog
from eventweir.streaming.checkouts import find_abandoned_checkouts


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_scans_parses_and_shuffles_once(spark, data_dir, plan_of):
    plan = plan_of(cleaning.dedupe_events(spark, data_dir))
    for step in ("FileScan", "from_json", "gettimestamp", "partial_min", "Exchange"):
        assert plan.count(step) == 1, step
    assert "Python" not in plan


@pytest.mark.parametrize("query", [cleaning.stage_counts, cleaning.daily_event_counts])
def test_count_queries_do_not_parse_payloads(spark, data_dir, plan_of, query):
    assert "StructField(properties" not in plan_of(query(spark, data_dir))


def test_payload_is_parsed_once_for_multiple_keys(spark, data_dir, plan_of):
    typed_events = features.extract_properties(spark, data_dir).filter(
        "amount > 0 or plan = 'pro'"
    )
    assert plan_of(typed_events).count("parseJson") == 1


def test_session_summary_shuffles_once_without_window_or_collect_list(
    spark, data_dir, plan_of
):
    plan = plan_of(sessions.summarize_sessions(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("Window|collect_list|properties_json", plan)


def test_event_type_filters_are_pushed_down(spark, data_dir, plan_of):
    assert "EqualTo(event_name,signup)" in plan_of(users.first_signups(spark, data_dir))


def test_fault_injection_does_not_shuffle(spark, data_dir, plan_of):
    assert "Exchange" not in plan_of(producing.inject_faults(spark, data_dir))


def test_catalog_is_broadcast_only_below_threshold(spark, data_dir, plan_of):
    assert "BroadcastHashJoin" in plan_of(
        quality.check_feature_actions(spark, data_dir)
    )
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in plan_of(
            quality.check_feature_actions(spark, data_dir)
        )


def test_new_ids_are_broadcast_only_when_count_is_known_and_within_limit(
    spark, data_dir, plan_of
):
    new_events = event_feed(spark, data_dir)
    known_events = event_history(spark, data_dir)
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(exclude_known_ids(new_events, known_events, 1000))
        assert "Broadcast" not in plan_of(
            exclude_known_ids(new_events, known_events, MAX_BROADCAST_IDS + 1)
        )
        assert "Broadcast" not in plan_of(exclude_known_ids(new_events, known_events))


# Disable broadcast joins and lower AQE thresholds so a partition of a few hundred KB is skewed.
LOW_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
}

SKEWED_JOINS = {
    "feature_actions": check_feature_actions,
    "session_ids": lambda df, _: assign_session_ids(df, "event_ts"),
    "checkouts": lambda df, _: find_abandoned_checkouts(df, df.filter("id = 0")),
    "conversion": lambda df, _: signup_conversion(df),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_hot_join_key_triggers_skew_join_optimization(spark, data_dir, plan_of, name):
    skewed_events = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id",
        "string(id) as event_id",
        "if(id = 0, 'signup', 'feature_use') as event_name",
        "timestamp_micros(if(id = 1, 1e13, id)::long) as event_ts",
        "date '1970-01-01' + int(id = 1) as event_date",
        "bigint(id = 1) as user_id",
        "' ' as session_id",
        "'web' as platform",
        "to_json(struct(if(id = 1, 'notes', 'search') as feature_name)) as properties_json",
    )
    with tuned(spark, LOW_SKEW_THRESHOLDS):
        result = SKEWED_JOINS[name](skewed_events, feature_catalog(spark, data_dir))
        result.collect()
    assert "skew=true" in plan_of(result)
