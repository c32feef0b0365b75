"""CLI commands for streaming jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from eventweir.cli.arguments import Arguments, Command
from eventweir.functions.times import EPOCH, end_of_day
from eventweir.streaming import activity, feed, runner
from eventweir.streaming.checkouts import CheckoutMonitor
from eventweir.streaming.logins import LoginMonitor
from eventweir.streaming.monitor import AlertMonitor


def _run_stream(args: Arguments, writer: DataStreamWriter) -> None:
    runner.run(args.spark, writer, args.progress, args.every)


def stream_clean(args: Arguments) -> None:
    """Validate and deduplicate feed events, then append them to the clean table."""
    paths = args.clean, args.late
    _run_stream(
        args,
        feed.clean_stream(
            args.delivery_stream(), *paths, args.allowed_delay, args.contract
        ),
    )


def stream_quarantine(args: Arguments) -> None:
    """Route invalid feed events to quarantine and valid ones to the output."""
    paths = args.quarantine, args.output
    _run_stream(
        args, feed.quarantine_stream(args.delivery_stream(), *paths, args.contract)
    )


def stream_counts(args: Arguments) -> None:
    """Maintain hourly counts of valid, deduplicated events."""
    deliveries = args.delivery_stream()
    writer = feed.hourly_counts_stream(
        deliveries, args.output, args.allowed_delay, args.contract
    )
    _run_stream(args, writer)


def stream_revenue(args: Arguments) -> None:
    """Keep the daily revenue table up to date."""
    _run_stream(
        args, feed.revenue_stream(args.delivery_stream(), args.output, args.contract)
    )


def stream_live_users(args: Arguments) -> DataFrame:
    """Count distinct users over a one-hour window that slides every 15 minutes."""
    _run_stream(args, activity.live_users_stream(args.event_stream(), args.output))
    return activity.read_live_users(args.spark, args.output)


def stream_visits(args: Arguments) -> None:
    """Sessionize events into visits separated by inactivity gaps."""
    _run_stream(args, activity.visits_stream(args.event_stream(), args.output))


def _run_monitor(args: Arguments, monitor: AlertMonitor) -> DataFrame:
    if args.complete_through is None and args.complete_after is None:
        raise SystemExit("alerts need --complete-through or --complete-after")
    _run_stream(args, monitor.stream(args.event_stream(), args.complete_after))
    if args.complete_through is not None:
        monitor.judge_through(end_of_day((args.complete_through - EPOCH.date()).days))
    return monitor.alerts()


def stream_checkouts(args: Arguments) -> DataFrame:
    """Raise an alert for each abandoned checkout (one with no subsequent purchase)."""
    return _run_monitor(args, CheckoutMonitor(args.spark, args.output))


def stream_logins(args: Arguments) -> DataFrame:
    """Raise an alert for each login that succeeds after repeated failures."""
    return _run_monitor(args, LoginMonitor(args.spark, args.output))


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


_RUN_OPTIONS = {
    "every": {
        "help": "keep running, such as '5 minutes'; by default, stop when caught up"
    }
}
_FEED_OPTIONS = _RUN_OPTIONS | {
    "max_files": {"type": int, "help": "the most input files in one batch"}
}
_DELAY_OPTIONS = {
    "allowed_delay": {"type": hours, "default": feed.ALLOWED_DELAY, "metavar": "HOURS"}
}
_COMPLETENESS_OPTIONS = {
    "complete_through": {
        "type": date.fromisoformat,
        "help": "the last date that is complete",
    },
    "complete_after": {
        "type": hours,
        "metavar": "HOURS",
        "help": "how soon all events arrive",
    },
}

COMMANDS = [
    Command(
        stream_clean,
        ["feed", "clean", "late", "progress"],
        _FEED_OPTIONS | _DELAY_OPTIONS,
    ),
    Command(
        stream_quarantine, ["feed", "quarantine", "output", "progress"], _FEED_OPTIONS
    ),
    Command(
        stream_counts, ["feed", "output", "progress"], _FEED_OPTIONS | _DELAY_OPTIONS
    ),
    Command(stream_revenue, ["feed", "output", "progress"], _FEED_OPTIONS),
    Command(stream_live_users, ["arrivals", "output", "progress"], _RUN_OPTIONS),
    Command(stream_visits, ["arrivals", "output", "progress"], _RUN_OPTIONS),
    Command(
        stream_checkouts,
        ["arrivals", "output", "progress"],
        _RUN_OPTIONS | _COMPLETENESS_OPTIONS,
    ),
    Command(
        stream_logins,
        ["arrivals", "output", "progress"],
        _RUN_OPTIONS | _COMPLETENESS_OPTIONS,
    ),
]
