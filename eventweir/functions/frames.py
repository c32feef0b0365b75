"""Helpers for building DataFrames."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(**values: object) -> list[Column]:
    """Alias each column or literal to its keyword name, for use in `select` and `agg`."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def named_struct(**values: object) -> Column:
    """Build a struct from columns or literals, using the keywords as field names."""
    return F.struct(*alias_columns(**values))


def explode_structs(*structs: Column) -> Column:
    """Generate one row per struct. A null struct produces a row of nulls."""
    return F.inline(F.array(*structs))


def project_once(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it once per row. Use for expensive parsing.

    With a plain projection, Catalyst would push later filters down and re-evaluate the expression
    for every column they reference. A generator blocks that predicate pushdown.
    """
    return explode_structs(struct_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside higher-order function lambdas: an
    expression referenced there is re-evaluated for every element, unless it is a lambda variable.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to the configured shuffle partition count before a step with high fan-out.

    Adaptive query execution (AQE) sizes partitions by input, so it would run a small input in a
    single task regardless of fan-out.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def prepare_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its grouping keys.

    AQE splits a skewed partition only if both sides are shuffled for the join. Without the hint,
    the join would reuse the aggregate's existing partitioning.
    """
    return agg_df.hint("rebalance")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of literal rows whose size is known to the optimizer."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
