"""Built-in Spark expressions for extracting words, regex matches and match offsets."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventweir.functions.frames import bind_once, named_struct

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Coalesce null text to an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Appending to an accumulator would copy O(n^2) elements. Scanning in blocks of size sqrt(n)
    reduces this to O(n * sqrt(n)).
    """

    def fold(items: Column, initial: Column) -> Column:
        return F.aggregate(items, initial, merge)

    def split_into_blocks(items: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(items) + 1)).cast("int")
        starts = F.sequence(F.lit(0), F.size(items), block_size)
        return F.transform(starts, lambda start: F.slice(items, start + 1, block_size))

    def scan_with_totals(blocks: Column, totals: Column) -> Column:
        def scan_block(block: Column, block_index: Column) -> Column:
            return bind_once(
                fold(F.slice(totals, 1, block_index), F.lit(0)),
                lambda base: F.transform(
                    block, lambda _, i: fold(F.slice(block, 1, i + 1), base)
                ),
            )

        return F.flatten(F.transform(blocks, scan_block))

    def scan_all_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: fold(block, F.lit(0)))
        return bind_once(totals, lambda totals: scan_with_totals(blocks, totals))

    return bind_once(bind_once(values, split_into_blocks), scan_all_blocks)


def find_match_spans(
    text: Column,
    pattern: Column,
    group: int = 0,
    measure: Callable[[Column], Column] = F.length,
) -> Column:
    """Return the leftmost non-overlapping matches as `(start, end, value)` structs.

    `value` is the given capture group, which must end where the full match ends. Offsets are
    zero-based, end-exclusive and in the units of the length function `measure` (code points by
    default). The pattern must not produce empty matches.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: measure(gap) + measure(match)
        )
        values = F.regexp_extract_all(text, pattern, group) if group else matches
        spans = F.zip_with(
            values,
            prefix_scan(offset_deltas, lambda acc, delta: acc + delta),
            lambda value, end: named_struct(
                start=end - measure(value), end=end, value=value
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, pattern, 0), build_spans)
