"""Test that each model beats a simple baseline on holdout dates without target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventweir.models.churn import predict_user_churn
from eventweir.models.forecast import forecast_hourly_events
from eventweir.models.next_feature import predict_next_feature
from eventweir.models.outliers import detect_unusual_sessions
from eventweir.models.purchase import predict_session_purchase
from eventweir.models.segments import segment_users
from eventweir.queries.sql_parts import HISTORY_CTE
from eventweir.schema import CLEAN_EVENTS_SCHEMA, SESSION_KEY
from eventweir.sources import tables
from tests.builders import DAY, make_event, make_df, make_feature_use_event
from tests.comparing import collect_rows, run_sql

HOLDOUT_START = "(SELECT max(event_date) - 13 FROM history)"


@pytest.fixture(scope="module")
def sample_dir(sample_dirs):
    return str(sample_dirs / "sf0.1")


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return tables.event_history(spark, sample_dir)


@pytest.fixture(scope="module")
def held_out(history):
    return F.col("event_date") > F.date_sub(
        F.lit(history.agg(F.max("event_date")).first()[0]), 14
    )


def facts(sample_dir: str, query: str) -> pd.DataFrame:
    return pd.DataFrame(run_sql(f"WITH {HISTORY_CTE} {query}", sample_dir))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_purchase_model_beats_checkout_count_baseline(history, sample_dir):
    sessions = facts(
        sample_dir,
        f"""SELECT user_id, session_id, min(event_date) >= {HOLDOUT_START} AS held_out,
                   bool_or(event_name = 'purchase') AS bought,
                   count(*) FILTER (feature_name = 'checkout' AND paid = 0) AS checkouts
            FROM (SELECT *, count(*) FILTER (event_name = 'purchase') OVER (
                      PARTITION BY user_id, session_id ORDER BY event_ts, event_id) AS paid
                  FROM typed WHERE event_name <> 'signup')
            GROUP BY user_id, session_id""",
    )
    predictions, metrics = predict_session_purchase(history)
    scored = pd.DataFrame(collect_rows(predictions)).merge(
        sessions, on=list(SESSION_KEY)
    )

    assert len(scored) == scored.held_out.sum() == sessions.held_out.sum()
    assert scored.purchased.equals(scored.bought)
    assert scored.probability.between(0, 1, inclusive="neither").all()
    assert metrics["roc_auc"] == pytest.approx(
        roc_auc(scored.bought, scored.probability)
    )
    assert metrics["log_loss"] == pytest.approx(
        log_loss(scored.bought, scored.probability)
    )
    assert metrics["roc_auc"] > roc_auc(scored.bought, scored.checkouts)
    assert metrics["log_loss"] < log_loss(
        scored.bought, sessions[~sessions.held_out].bought.mean()
    )


def test_purchase_score_ignores_purchase_and_later_events(spark, sample_dirs):
    offset = 50 * DAY
    browse_events = [
        make_event("in", offset),
        make_feature_use_event("look", offset + 1, "search"),
    ]
    purchase_events = [
        make_event("pay", offset + 2, "purchase"),
        make_feature_use_event("receipt", offset + 3, "checkout"),
    ]
    paired_events = [
        {**row, "event_id": session_id + row["event_id"], "session_id": session_id}
        for session_id, rows in [
            ("browses", browse_events),
            ("buys", browse_events + purchase_events),
        ]
        for row in rows
    ]
    history = tables.event_history(spark, str(sample_dirs / "sf0.01"))
    scored = predict_session_purchase(
        history.union(make_df(spark, CLEAN_EVENTS_SCHEMA, paired_events))
    ).predictions
    browse_session, purchase_session = (
        scored.where("user_id = 7").orderBy("session_id").collect()
    )
    assert (browse_session.purchased, purchase_session.purchased) == (False, True)
    assert browse_session.probability == purchase_session.probability


def test_churn_model_beats_idle_days_baseline_without_leakage(
    history, held_out, sample_dir
):
    users = facts(
        sample_dir,
        f"""SELECT user_id, min(ago) FILTER (ago > 0) AS idle_days, min(ago) > 0 AS churned
            FROM (SELECT user_id, {HOLDOUT_START} - event_date AS ago FROM history)
            GROUP BY user_id HAVING idle_days <= 28 ORDER BY user_id""",
    )
    predictions, metrics = predict_user_churn(history)
    scored = pd.DataFrame(collect_rows(predictions.orderBy("user_id")))
    assert scored[users.columns].equals(users)
    assert metrics["roc_auc"] == pytest.approx(
        roc_auc(users.churned, scored.probability)
    )
    assert metrics["roc_auc"] > roc_auc(users.churned, users.idle_days)

    altered_history = history.where(~held_out | (F.col("platform") == "web"))
    rescored = collect_rows(
        predict_user_churn(altered_history).predictions.orderBy("user_id")
    )
    assert [row["probability"] for row in rescored] == pytest.approx(
        list(scored.probability)
    )


def test_next_feature_model_beats_most_used_feature_baseline(history, sample_dir):
    feature_uses = facts(
        sample_dir,
        f"""SELECT event_id, feature_name, coalesce(habit, mode(feature_name) OVER ()) AS habit
            FROM uses LEFT JOIN (SELECT user_id, mode(feature_name) AS habit FROM uses
                                 WHERE event_date < {HOLDOUT_START} GROUP BY user_id)
            USING (user_id) WHERE event_date >= {HOLDOUT_START}""",
    )
    predictions, metrics = predict_next_feature(history)
    scored = pd.DataFrame(collect_rows(predictions)).merge(
        feature_uses, on="event_id", how="outer"
    )
    assert len(scored) == len(feature_uses) and scored.actual_feature.equals(
        scored.feature_name
    )
    assert scored.predicted_feature.notna().all()
    accuracy = (scored.predicted_feature == scored.feature_name).mean()
    assert metrics["accuracy"] == pytest.approx(accuracy)
    assert accuracy > (feature_uses.habit == feature_uses.feature_name).mean()


def test_next_feature_model_uses_previous_feature_without_leakage(spark):
    train_sessions = [("search", "checkout"), ("notes", "export")] * 3
    holdout_sessions = [
        ("search", "notes"),
        ("search", "never seen"),
        ("notes", "notes"),
    ]
    feature_uses = [
        make_feature_use_event(
            f"{start}-{n}-{step}",
            start + step,
            feature,
            user_id=start + n,
            session_id=str(n),
        )
        for start, sessions in [(0, train_sessions), (30 * DAY, holdout_sessions)]
        for n, features in enumerate(sessions)
        for step, feature in enumerate(features)
    ]
    scored = predict_next_feature(
        make_df(spark, CLEAN_EVENTS_SCHEMA, feature_uses)
    ).predictions
    second_uses = scored.where("event_id like '%-1'").orderBy("event_id").collect()
    assert [row.predicted_feature for row in second_uses] == [
        "checkout",
        "checkout",
        "export",
    ]


@pytest.mark.parametrize("model", [predict_next_feature, predict_session_purchase])
def test_slicing_large_sessions_does_not_change_model_metrics(spark, data_dir, model):
    events = tables.event_history(spark, data_dir)
    assert model(events, max_group_rows=8).metrics == pytest.approx(
        model(events).metrics
    )


def test_forecast_beats_previous_week_baseline_without_leakage(history):
    predictions, metrics = forecast_hourly_events(history)
    hourly = pd.DataFrame(collect_rows(predictions.orderBy("platform", "hour_start")))
    in_test_week = F.col("event_date") >= hourly.hour_start.min().date()
    assert (
        len(hourly) == 3 * 168
        and hourly.actual_events.sum() == history.where(in_test_week).count()
    )
    assert (hourly.forecast_events >= 0).all()
    mae = (hourly.forecast_events - hourly.actual_events).abs().mean()
    assert metrics["mean_absolute_error"] == pytest.approx(mae)
    assert mae < metrics["baseline_mean_absolute_error"]

    rescored = forecast_hourly_events(
        history.union(history.where(in_test_week))
    ).predictions
    rescored_forecasts = [
        row.forecast_events
        for row in rescored.orderBy("platform", "hour_start").collect()
    ]
    assert rescored_forecasts == pytest.approx(list(hourly.forecast_events))


def test_forecast_is_robust_to_a_few_very_old_events(spark, history):
    old_events = [
        make_event(f"stray-{week}", (7 * week - 14 * 365) * DAY) for week in range(12)
    ]
    metrics = forecast_hourly_events(
        history.union(make_df(spark, CLEAN_EVENTS_SCHEMA, old_events))
    ).metrics
    assert metrics == pytest.approx(forecast_hourly_events(history).metrics, rel=0.01)


def test_segments_have_lower_inertia_than_most_used_feature_baseline(
    spark, history, sample_dir
):
    counts = facts(
        sample_dir,
        """SELECT user_id, feature_name, count(*) AS n FROM uses
           WHERE feature_name IN (SELECT feature_name FROM feature_catalog) GROUP BY ALL""",
    ).pivot_table(index="user_id", columns="feature_name", values="n", fill_value=0)
    usage_shares = counts.div(counts.sum(axis=1), axis=0)

    def compute_centroid_distances(labels: pd.Series) -> pd.Series:
        return (
            (usage_shares - usage_shares.groupby(labels).transform("mean")) ** 2
        ).sum(axis=1) ** 0.5

    result = segment_users(history, tables.feature_catalog(spark, sample_dir))
    users = pd.DataFrame(collect_rows(result.users)).set_index("user_id").sort_index()
    assert list(users.uses) == list(counts.sum(axis=1))
    assert list(users.distance) == pytest.approx(
        list(compute_centroid_distances(users.segment))
    )
    for segment, size, centroid in result.segments.collect():
        members = usage_shares[users.segment == segment]
        assert (size, centroid) == (
            len(members),
            pytest.approx(members.mean().to_dict()),
        )

    top_feature = usage_shares.idxmax(axis=1)
    baseline_labels = top_feature.where(
        top_feature.isin(top_feature.value_counts().index[:4]), "other"
    )
    assert set(users.segment) == set(range(5))
    assert (users.distance**2).sum() < (
        compute_centroid_distances(baseline_labels) ** 2
    ).sum()


def test_bot_session_gets_highest_anomaly_score(spark, history):
    bot_events = [
        make_event(f"script-{n}", n // 50, "purchase", session_id="script")
        for n in range(500)
    ]
    scored = detect_unusual_sessions(
        history.union(make_df(spark, CLEAN_EVENTS_SCHEMA, bot_events))
    )
    sessions = pd.DataFrame(collect_rows(scored)).sort_values("score")
    assert sessions.iloc[-1][["session_id", "unusual"]].tolist() == ["script", True]
    assert 0 < sessions.unusual.mean() <= 0.011


def test_abusive_sessions_rank_high_in_unfiltered_events(spark, sample_dir):
    abusive_sessions = run_sql(
        """SELECT user_id, session_id FROM recent_events WHERE session_id <> 'undefined'
           GROUP BY ALL
           HAVING count(*) FILTER (event_name = 'login' AND properties_json LIKE '%false%') > 9
               OR count(*) FILTER (event_name = 'purchase') > 4 OR count(DISTINCT platform) = 3
               OR count(*) FILTER (properties_json LIKE '%note_%') > 30""",
        sample_dir,
    )
    scored = pd.DataFrame(
        collect_rows(
            detect_unusual_sessions(tables.read_recent_events(spark, sample_dir))
        )
    )
    ranked = scored.assign(rank=scored.score.rank(pct=True)).merge(
        pd.DataFrame(abusive_sessions)
    )
    assert (
        len(ranked) > 10
        and ranked["rank"].min() > 0.95
        and ranked["rank"].median() > 0.98
    )


def test_models_handle_insufficient_training_data(spark, sample_dir):
    events = make_df(
        spark, CLEAN_EVENTS_SCHEMA, [make_feature_use_event("only", 0, "search")]
    )
    assert predict_session_purchase(events).predictions.first().probability == 0.5
    assert predict_next_feature(events).predictions.first().predicted_feature is None
    assert predict_user_churn(events).predictions.isEmpty()
    assert forecast_hourly_events(events).predictions.isEmpty()
    catalog = tables.feature_catalog(spark, sample_dir)
    assert segment_users(events, catalog).users.first().distance == 0
