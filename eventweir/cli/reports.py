"""The `report` command: run one read-only analysis, and show or store its result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from eventweir.cli.arguments import PATH_HELP, Arguments, Command
from eventweir.models import churn, forecast, next_feature, outliers, purchase, segments
from eventweir.models.learning import Evaluated
from eventweir.operators import (
    attribution,
    audits,
    cleaning,
    engagement,
    features,
    feed_quality,
    journeys,
    linking,
    payloads,
    revenue,
    schema_inference,
    sequences,
    sessions,
    sketches,
    traffic,
    users,
)

Report = Callable[[Arguments], DataFrame]


def _build_reports(
    inputs: Callable[[Arguments], tuple], *operators: Callable
) -> dict[str, Report]:
    """Reports named after operators that all take the same inputs."""

    def run(operator: Callable, args: Arguments) -> DataFrame:
        result = operator(*inputs(args))
        return result.predictions if isinstance(result, Evaluated) else result

    return {operator.__name__: partial(run, operator) for operator in operators}


REPORTS: dict[str, Report] = {
    "segment_users": lambda args: segments.segment_users(
        args.events(), args.features()
    ).users,
    **_build_reports(
        lambda args: (args.lines(),),
        schema_inference.infer_raw_schema,
        schema_inference.raw_schema_changes,
        traffic.daily_row_counts,
    ),
    **_build_reports(
        lambda args: (args.raw_envelopes(), args.contract),
        cleaning.stage_counts,
        traffic.daily_event_counts,
    ),
    **_build_reports(
        lambda args: (args.deliveries(),), feed_quality.profile_feed_columns
    ),
    **_build_reports(
        lambda args: (args.deliveries(), args.contract),
        feed_quality.duplicate_event_report,
        feed_quality.late_arrival_profile,
        feed_quality.rule_failure_rates,
    ),
    **_build_reports(
        lambda args: (args.deliveries(), args.events(), args.contract),
        feed_quality.reconcile_feed_with_history,
    ),
    **_build_reports(
        lambda args: (args.events(), args.features()), audits.check_feature_actions
    ),
    **_build_reports(
        lambda args: (args.events(),),
        attribution.markov_attribution,
        attribution.purchase_attribution,
        audits.audit_payloads,
        audits.payload_schema_drift,
        engagement.feature_retention_drivers,
        features.feature_adoption,
        features.feature_affinity,
        features.feature_usage,
        features.object_current_state,
        features.top_objects,
        journeys.session_funnel,
        journeys.step_transitions,
        journeys.top_session_paths,
        linking.link_users_by_session,
        outliers.detect_unusual_sessions,
        payloads.extract_properties,
        revenue.cohort_lifetime_value,
        revenue.plan_history,
        revenue.purchase_revenue,
        sequences.frequent_feature_sequences,
        sessions.daily_activity,
        sessions.overlapping_sessions,
        sessions.peak_concurrent_sessions,
        sessions.summarize_sessions,
        sketches.approx_duration_quantiles,
        sketches.approx_heavy_keys,
        traffic.automated_traffic_users,
        traffic.double_fired_events,
        traffic.event_cube,
        traffic.hourly_volume_anomalies,
        users.activity_streaks,
        users.first_signups,
        users.rolling_active_users,
        users.sample_user_events,
        users.signup_cohort_retention,
        users.signup_conversion,
        users.weekly_growth_accounting,
        churn.predict_user_churn,
        forecast.forecast_hourly_events,
        next_feature.predict_next_feature,
        purchase.predict_session_purchase,
    ),
}


def report(args: Arguments) -> DataFrame | None:
    """Show a report, or store all of it as Parquet in a folder that does not exist yet."""
    result = REPORTS[args.name](args)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


COMMANDS = [
    Command(
        report,
        paths=[],
        options={
            "name": {"required": True, "choices": sorted(REPORTS)},
            **{
                path: {"help": PATH_HELP[path]}
                for path in ("raw", "feed", "clean", "catalog", "output")
            },
        },
    )
]
