"""CLI commands for batch jobs."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.cli.arguments import Arguments, Command
from eventweir.operators import faults
from eventweir.plans import (
    audiences,
    consolidation,
    export,
    loading,
    maintenance,
    refresh,
    retention,
    summaries,
)
from eventweir.plans.warehouse import EventWarehouse

SUMMARIES = {
    "sessions": summaries.SESSION_SUMMARY,
    "profiles": summaries.PROFILE_SUMMARY,
}


def clean(args: Arguments) -> DataFrame:
    """Rebuild the clean table from the raw zone; report row counts, schema and schema changes."""
    report = refresh.refresh_clean_table(
        args.spark, args.raw, args.clean, args.contract
    )
    print(report.counts)
    changes_first_order = (
        F.col("change") == "same",
        F.desc("landing_date"),
        "field_path",
    )
    return report.raw_schema.changes().orderBy(*changes_first_order)


def load(args: Arguments) -> DataFrame:
    """Incrementally load the landing dates not yet recorded in the ledger."""
    loading.load_landing_days(
        args.spark, args.raw, args.clean, args.ledger, args.before, args.contract
    )
    return loading.read_ledger(args.spark, args.ledger)


def gate(args: Arguments) -> DataFrame:
    """Publish landing dates within the rejection threshold and quarantine the rest."""
    return loading.gate_landing_days(
        args.lines(), args.clean, args.quarantine, args.max_rejected, args.contract
    )


def backfill(args: Arguments) -> DataFrame:
    """Rebuild a range of event dates from the whole raw zone."""
    return refresh.backfill_event_dates(
        args.raw_events(), args.clean, args.first, args.last, args.contract
    )


def audit(args: Arguments) -> DataFrame:
    """List raw lines that violate the event schema and quarantine the rejected ones."""
    return refresh.audit_raw_lines(args.lines(), args.quarantine, args.contract)


def merge(args: Arguments) -> loading.MergeCounts:
    """Insert feed events that are not already in the clean table."""
    return loading.merge_new_events(args.deliveries(), args.clean, args.contract)


def recover(args: Arguments) -> str:
    """Recover feed events that were rejected only for their timestamp format."""
    added_count = loading.add_recovered_events(
        args.deliveries(), args.clean, args.contract
    )
    return f"{added_count} events added"


def upgrade(args: Arguments) -> loading.UpgradeCounts:
    """Upgrade and load feed events from all convertible schema versions."""
    return loading.add_upgraded_events(args.deliveries(), args.clean, args.contract)


def import_log(args: Arguments) -> loading.ImportCounts:
    """Import an application's activity table into the clean table."""
    return loading.import_app_log(args.activity(), args.clean, args.contract)


def export_log(args: Arguments) -> DataFrame:
    """Export an activity table as a raw zone, injecting faults and retries for testing."""
    rates = args.fault_rate, args.retry_rate
    return export.export_raw_zone(args.activity(), args.raw, *rates, args.seed)


def archive(args: Arguments) -> None:
    """Archive feed events to the raw zone unchanged."""
    export.archive_feed(args.deliveries(), args.raw)


def compact(args: Arguments) -> DataFrame:
    """Compact the clean table's date partitions that have too many files."""
    return maintenance.compact_clean_table(args.spark, args.clean)


def erase(args: Arguments) -> DataFrame:
    """Delete the events of users who requested erasure."""
    maintenance.erase_user_events(args.erasure_requests(), args.clean, args.receipts)
    return maintenance.read_receipts(args.spark, args.receipts)


def expire(args: Arguments) -> DataFrame:
    """Roll up expired events into monthly totals per user, then delete the events."""
    retention.expire_old_events(args.spark, args.clean, args.output, args.before)
    return retention.monthly_activity(args.spark, args.clean, args.output)


def consolidate(args: Arguments) -> DataFrame:
    """Consolidate clean, raw and feed events into one table, accounting for every row."""
    inputs = (
        args.events(),
        args.raw_events(),
        args.deliveries(),
        args.erasure_requests(),
    )
    consolidation.consolidate_event_sources(
        *inputs, args.output, args.ledger, args.contract
    )
    return consolidation.read_source_ledger(args.spark, args.ledger)


def warehouse(args: Arguments) -> str:
    """Load new event dates into a star schema of facts, users, sessions and features."""
    target = EventWarehouse(args.spark, args.output)
    return (
        f"{len(target.load(args.events(), args.features(), args.before))} dates loaded"
    )


def pseudonymize(args: Arguments) -> None:
    """Export the clean table with pseudonymous user and session ids and only known payload keys."""
    secret = args.secret_file.read_bytes().rstrip(b"\r\n")
    export.export_pseudonymous_events(args.events(), args.output, secret)


def snapshot_users(args: Arguments) -> None:
    """Write an end-of-day snapshot of each recently active user for every date."""
    audiences.store_user_snapshots(args.events(), args.output)


def build_summary(args: Arguments) -> None:
    """Rebuild a session or profile summary table from the clean table."""
    summaries.SummaryTable(args.spark, args.output, SUMMARIES[args.of]).build(
        args.events()
    )


def update_summary(args: Arguments) -> None:
    """Incrementally update a session or profile summary table with feed events."""
    table = summaries.SummaryTable(args.spark, args.output, SUMMARIES[args.of])
    table.fold(args.deliveries(), args.contract)


def sketch_users(args: Arguments) -> DataFrame:
    """Write daily user sketches and estimate active users from all stored sketches."""
    recent_events = args.events().filter(f"event_date >= date '{args.since}'")
    return audiences.approx_active_users(recent_events, args.output)


def sketch_audiences(args: Arguments) -> DataFrame:
    """Write a sketch per feature and platform, and estimate audience overlap."""
    return audiences.approx_audience_overlap(args.events(), args.output)


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_RATE_OPTION = {
    "type": float,
    "default": faults.DEFAULT_RATE,
    "help": "default: %(default)s",
}
_SUMMARY_OPTIONS = {"of": {"required": True, "choices": list(SUMMARIES)}}

COMMANDS = [
    Command(clean, ["raw", "clean"]),
    Command(
        load,
        ["raw", "clean", "ledger"],
        {
            "before": _DATE_OPTION
            | {"default": date.max, "help": "the first day that is not complete"}
        },
    ),
    Command(
        gate,
        ["raw", "clean", "quarantine"],
        {"max_rejected": _RATE_OPTION | {"default": loading.MAX_REJECTED_RATIO}},
    ),
    Command(
        backfill,
        ["raw", "clean"],
        {
            "first": _DATE_OPTION | {"required": True},
            "last": _DATE_OPTION | {"required": True},
        },
    ),
    Command(audit, ["raw", "quarantine"]),
    Command(merge, ["feed", "clean"]),
    Command(recover, ["feed", "clean"]),
    Command(upgrade, ["feed", "clean"]),
    Command(import_log, ["app_log", "clean"]),
    Command(
        export_log,
        ["app_log", "raw"],
        {
            "fault_rate": _RATE_OPTION,
            "retry_rate": _RATE_OPTION,
            "seed": {"type": int, "default": faults.DEFAULT_SEED},
        },
    ),
    Command(archive, ["feed", "raw"]),
    Command(compact, ["clean"]),
    Command(erase, ["requests", "clean", "receipts"]),
    Command(expire, ["clean", "output"], {"before": _DATE_OPTION | {"required": True}}),
    Command(consolidate, ["clean", "raw", "feed", "requests", "output", "ledger"]),
    Command(
        warehouse,
        ["clean", "catalog", "output"],
        {"before": _DATE_OPTION | {"help": "the first date that is not complete"}},
    ),
    Command(
        pseudonymize,
        ["clean", "output"],
        {"secret_file": {"required": True, "type": Path}},
    ),
    Command(snapshot_users, ["clean", "output"]),
    Command(build_summary, ["clean", "output"], _SUMMARY_OPTIONS),
    Command(update_summary, ["feed", "output"], _SUMMARY_OPTIONS),
    Command(
        sketch_users,
        ["clean", "output"],
        {
            "since": _DATE_OPTION
            | {"default": date.min, "help": "the first date to sketch again"}
        },
    ),
    Command(sketch_audiences, ["clean", "output"]),
]
