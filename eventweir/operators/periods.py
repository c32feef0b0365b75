"""Gap filling for reports that need a row for every date, week or hour.

These helpers take data already aggregated by period. The row count depends on the date range
rather than on data volume, so all rows can safely share one window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def scalar_max(df: DataFrame, column: str = "event_date") -> Column:
    """Return the maximum of a column as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


def fill_gaps(
    df: DataFrame,
    period_col: str,
    keys: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing period after a key's first period.

    `period_col` names a date or integer column. Each series ends at `through` if given, otherwise
    at its last row.
    """
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    fill_end = F.coalesce(
        F.col("_next") - 1, period_col if through is None else through
    )
    filled = df.withColumn("_next", next_period).withColumn("_end", fill_end)
    filled = filled.select(
        "*", F.posexplode(F.sequence(period_col, "_end")).alias("_step", "_period")
    )

    metric_cols = [name for name in df.columns if name not in (period_col, *keys)]
    is_gap = F.col("_step") > 0
    metrics = [
        F.when(is_gap, 0).otherwise(F.col(name)).alias(name) for name in metric_cols
    ]
    return filled.select(*keys, F.col("_period").alias(period_col), *metrics)
