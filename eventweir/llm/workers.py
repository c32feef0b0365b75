"""Helpers for running Python functions on executors with bounded memory usage."""

from collections.abc import Callable, Iterator, Sized

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from eventweir.llm.expressions import text_or_empty
from eventweir.sources.shipping import ship_package

# Approximate number of input bytes converted to Python objects at a time.
SLICE_BYTES = 1 << 20


def map_values(
    df: DataFrame,
    value_col: Column,
    func: Callable[..., tuple],
    result_ddl: str,
    keep: tuple[Column | str, ...] = ("doc_id",),
) -> DataFrame:
    """Apply `func` to each value, returning the `keep` columns followed by its result fields."""
    ship_package(df.sparkSession)
    input_df = df.select(*keep, value_col.alias("value"))
    result_schema = StructType.fromDDL(result_ddl)
    schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])
    types = [to_arrow_type(field.dataType) for field in result_schema]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = max(
                1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1)
            )
            for offset in range(0, batch.num_rows, rows_per_slice):
                *passthrough, values = batch.slice(offset, rows_per_slice).columns
                results = zip(*map(func, values.to_pylist()))
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, results, types)], schema.names
                )

    return input_df.mapInArrow(map_batches, schema)


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


class BoundedCache(dict):
    """Memory-bounded memoization cache for a function of short strings.

    When full, it evicts the newest half, since frequent strings tend to be seen first.
    """

    MAX_BYTES = 180 << 20
    MAX_KEY_LENGTH = 40

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute
        self._bytes = 0

    def __reduce__(self):
        """Pickle without the cached entries, so copies sent to executors start empty."""
        return BoundedCache, (self._compute,)

    def __missing__(self, key: Sized):
        value = self._compute(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if self._bytes >= self.MAX_BYTES:
                while self._bytes > self.MAX_BYTES // 2:
                    self._bytes -= _entry_bytes(*self.popitem())
            self[key] = value
            self._bytes += _entry_bytes(key, value)
        return value


def _entry_bytes(key: object, value: object) -> int:
    """Estimate the size of a cache entry: key, value and dict slot overhead."""
    return key.__sizeof__() + value.__sizeof__() + 48
