"""Window functions that stay parallel under data skew.

A standard window sorts each group in a single task, so one hot key (such as a guest account or
placeholder session ID) can stall it. This module splits such groups into contiguous slices.
Windows run within each slice, and a second window over one summary row per slice propagates
values across slice boundaries.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventweir.sources.scratch import written

# Maximum group size to sort or collect into an array in a single task.
MAX_GROUP_ROWS = 50_000

# Target rows per slice. Slices are smaller if there are more shuffle partitions to fill.
SLICE_ROWS = 5_000_000

# Oversized groups are tracked by hash bucket, which caps the list collected to the driver.
KEY_BUCKETS = 65_536


class Measure(NamedTuple):
    """A window function that can be computed slice by slice."""

    value: Column
    # Applies the window function, given the name of the column that holds `value`.
    over: Callable[[str, WindowSpec], Column]
    # Aggregates a slice to a single value, given its values and their sort keys.
    summary: Callable[[Column, Column], Column]
    # Combines the within-slice and cross-slice results into the final value.
    merge: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _group_aggregate(
    value: Column, agg_func: Callable[[Column | str], Column]
) -> Measure:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Measure(
        value,
        over=lambda name, window: agg_func(name).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda values, sort_key: agg_func(values),
        merge=lambda within_slice, cross_slice: cross_slice,
    )


def previous(value: Column) -> Measure:
    """Return a measure for the last non-null value before the current row in its group."""
    return Measure(
        value,
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def following(value: Column) -> Measure:
    """Return a measure for the first non-null value after the current row in its group."""
    return Measure(
        value,
        over=lambda name, window: F.expr(f"lead(`{name}`) ignore nulls").over(window),
        summary=lambda values, sort_key: F.min_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def count_before(condition: Column) -> Measure:
    """Return a measure that counts the preceding rows in the group that match `condition`."""
    return Measure(
        condition.cast("long"),
        over=lambda name, window: F.zeroifnull(
            F.sum(name).over(_preceding_rows(window))
        ),
        summary=lambda values, sort_key: F.sum(values),
        merge=operator.add,
    )


def group_count(condition: Column) -> Measure:
    """Return a measure that counts all rows in the group that match `condition`."""
    return _group_aggregate(F.when(condition, 1).otherwise(0), F.sum)


def group_min(value: Column) -> Measure:
    """Return a measure for the minimum value in the group."""
    return _group_aggregate(value, F.min)


def group_max(value: Column) -> Measure:
    """Return a measure for the maximum value in the group."""
    return _group_aggregate(value, F.max)


@dataclass(frozen=True)
class GroupWindow:
    """Window partition keys and ordering. Keys must be non-null and the order must have no ties.

    `slice_by` names a column that splits each group into slices. It must be non-decreasing in the
    sort order, unless only the `group_*` measures are used, in which case any salt works.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: str | None = None

    def annotate(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add a column for each measure."""
        df = df.withColumns({name: measure.value for name, measure in measures.items()})
        if self.slice_by is None:
            return _apply_window_measures(df, self.keys, self.order, measures)

        slice_keys = [*self.keys, self.slice_by]
        sort_key = F.struct(*self.order)
        summaries = df.groupBy(*slice_keys).agg(
            *(
                m.summary(F.col(name), sort_key).alias(name)
                for name, m in measures.items()
            )
        )
        cross_slice = _apply_window_measures(
            summaries, self.keys, [self.slice_by], measures
        )
        within_slice = _apply_window_measures(df, slice_keys, self.order, measures)
        joined = within_slice.join(
            cross_slice.select(*slice_keys, F.struct(*measures).alias("_among")),
            slice_keys,
        )
        merged_cols = {
            name: measure.merge(F.col(name), F.col(f"_among.{name}"))
            for name, measure in measures.items()
        }
        return joined.withColumns(merged_cols).drop("_among")


def _apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns({name: m.over(name, window) for name, m in measures.items()})


class GroupedRows(NamedTuple):
    """A DataFrame of complete groups, paired with the `GroupWindow` suited to their size."""

    rows: DataFrame
    timeline: GroupWindow


def split_by_size(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sizing_df: DataFrame | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> tuple[GroupedRows, GroupedRows | None]:
    """Split `df` into regular and oversized groups, with None for the latter if there are none.

    No regular group exceeds `max_group_rows`. Oversized groups are sliced by range partitioning,
    which balances them even if all their rows share one timestamp. The slices are then
    materialized, because recomputing them would resample the ranges and shift the boundaries.

    Group sizes are counted eagerly, from the key columns only. If `df` is expensive to compute,
    pass the cheaper DataFrame it was derived from as `sizing_df`.
    """
    key_hash = F.xxhash64(*keys)
    group_sizes = (
        (df if sizing_df is None else sizing_df).groupBy(key_hash.alias("key")).count()
    )
    oversized_keys = group_sizes.filter(F.col("count") > max_group_rows)
    bucket_sizes = oversized_keys.groupBy(F.pmod("key", F.lit(KEY_BUCKETS))).sum(
        "count"
    )
    skewed_buckets = dict(bucket_sizes.collect())
    if not skewed_buckets:
        return GroupedRows(df, GroupWindow(keys, order_by)), None

    # A small group that shares a bucket with an oversized one is also sliced, which is harmless.
    is_oversized = F.pmod(key_hash, F.lit(KEY_BUCKETS)).isin(list(skewed_buckets))
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = max(sum(skewed_buckets.values()) // SLICE_ROWS, shuffle_partitions)
    repartitioned = df.filter(is_oversized).repartitionByRange(
        num_slices, *keys, *order_by
    )
    sliced = written(repartitioned.withColumn("_slice", F.spark_partition_id()))
    return (
        GroupedRows(df.filter(~is_oversized), GroupWindow(keys, order_by)),
        GroupedRows(sliced, GroupWindow(keys, order_by, slice_by="_slice")),
    )


def transform_and_union(
    splits: tuple[GroupedRows, GroupedRows | None],
    transform: Callable[[DataFrame, GroupWindow], DataFrame],
) -> DataFrame:
    """Apply `transform` to both outputs of `split_by_size` and union the results."""
    regular, oversized = splits
    result = transform(*regular)
    if oversized is None:
        return result
    return result.unionByName(transform(*oversized).select(result.columns))
