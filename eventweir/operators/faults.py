"""Inject faults and duplicates into real events to test downstream jobs.

Sampling hashes the seed and row key, so it is deterministic across reordering and task retries.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns
from eventweir.functions.hashing import uniform_hash

DEFAULT_RATE = 0.01
DEFAULT_SEED = 42

# Number of histogram buckets used to find each day's lowest sampling hashes.
SAMPLING_BUCKETS = 4096


def _fault_definitions() -> dict[str, tuple[str, Column]]:
    """Map each standard fault to its target column and replacement value."""
    return {
        "missing_user": ("user_id", F.lit(None)),
        "bad_time": ("event_time", F.lit("2026-13-99T99:99:99Z")),
        "bad_platform": ("platform", F.lit(" WEB ")),
        "case_event": ("event_name", F.upper("event_name")),
        "blank_event_id": ("event_id", F.lit("")),
    }


def _check_rate(rate: float) -> None:
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must be between 0 and 1, not {rate}")


def inject_faults(
    events: DataFrame, key: str, rate: float = DEFAULT_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject one of five equally likely faults per row with probability `rate`, named in `fault`."""
    _check_rate(rate)
    faults = _fault_definitions()
    fault_index = F.floor(uniform_hash(seed, "kind", key) * len(faults)).cast("int")
    fault = F.when(
        uniform_hash(seed, "fault", key) < rate, F.lit(list(faults))[fault_index]
    )
    return events.withColumn("fault", fault).withColumns(
        {
            field: F.when(F.col("fault") == name, corrupt_value).otherwise(F.col(field))
            for name, (field, corrupt_value) in faults.items()
        }
    )


def _assign_sampling_buckets(events: DataFrame, key: str, seed: int) -> DataFrame:
    sampling_hash = uniform_hash(seed, "retry", key)
    return events.withColumns(
        {"_draw": sampling_hash, "_band": F.floor(sampling_hash * SAMPLING_BUCKETS)}
    )


def count_sampling_buckets(
    events: DataFrame, key: str, date_col: str, seed: int, *extra_aggs: Column
) -> DataFrame:
    """Compute the row `count` and any `extra_aggs` per day and sampling bucket."""
    grouped = _assign_sampling_buckets(events, key, seed).groupBy(date_col, "_band")
    return grouped.agg(F.count("*").alias("count"), *extra_aggs)


def sample_retries(
    events: DataFrame,
    key: str,
    date_col: str,
    rate: float = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    """Uniformly sample exactly `floor(n * rate)` of each day's `n` rows. `key` must be unique.

    Selects the rows with each day's lowest hashes. To avoid sorting the whole day, per-bucket
    counts determine the cutoff bucket and how many rows to take from it.
    Pass `bucket_counts` to reuse an existing result of `count_sampling_buckets`.
    """
    _check_rate(rate)
    bucketed = _assign_sampling_buckets(events, key, seed)
    if bucket_counts is None:
        bucket_counts = count_sampling_buckets(events, key, date_col, seed)

    day_window = Window.partitionBy(date_col)
    sample_size = F.floor(F.sum("count").over(day_window) * F.lit(Decimal(str(rate))))
    preceding_count = F.sum("count").over(day_window.orderBy("_band")) - F.col("count")
    cutoff_buckets = (
        bucket_counts.select(
            date_col,
            "count",
            *alias_columns(
                _last_band=F.col("_band"), _left=sample_size - preceding_count
            ),
        )
        .filter(F.col("_left").between(1, F.col("count")))
        .drop("count")
    )

    # Safe to broadcast: there is at most one cutoff bucket per day.
    candidates = bucketed.join(F.broadcast(cutoff_buckets), date_col).filter(
        "_band <= _last_band"
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(date_col, "_band").orderBy("_draw", key)
    )
    sampled = candidates.withColumn("_place", rank_in_bucket).filter(
        "_band < _last_band or _place <= _left"
    )
    return sampled.select(events.columns)


def inject_retries(
    events: DataFrame,
    key: str,
    date_col: str,
    rate: float = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append an exact duplicate of each row selected by `sample_retries`."""
    return events.unionByName(sample_retries(events, key, date_col, rate, seed))
