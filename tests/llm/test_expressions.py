import random
from itertools import accumulate

from pyspark.sql import functions as F

from eventweir.llm.expressions import find_match_spans, prefix_scan
from eventweir.llm.workers import BoundedCache
from tests.llm.corpora import make_df


def test_prefix_scan_computes_running_sum_and_max_across_block_shapes(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(50) for _ in range(size)] for size in (*range(20), 100, 1001)
    ]
    result_df = make_df(
        spark, [(values,) for values in arrays], "numbers array<int>"
    ).select(
        "numbers",
        prefix_scan(F.col("numbers"), lambda a, b: a + b),
        prefix_scan(F.col("numbers"), lambda a, b: F.greatest(a, b)),
    )
    for numbers, sums, maxima in result_df.collect():
        assert sums == list(accumulate(numbers))
        assert maxima == list(accumulate(numbers, max))


def test_match_spans_use_code_point_offsets(spark):
    df = make_df(spark, [("k=1😀k=22k=333",), ("",), ("nothing",)], "text string")
    rows = df.select(
        find_match_spans(F.col("text"), F.lit(r"k=(\d+)"), group=1)
    ).collect()
    assert [list(map(tuple, row[0])) for row in rows] == [
        [(2, 3, "1"), (6, 8, "22"), (10, 13, "333")],
        [],
        [],
    ]


def test_cache_stays_bounded_and_retains_oldest_entries(monkeypatch):
    monkeypatch.setattr(BoundedCache, "MAX_BYTES", 10_000)
    cache = BoundedCache(lambda key: key * 500)
    keys = [str(number) for number in range(10, 99)] + ["x" * 1000]
    assert [cache[key] for key in keys] == [key * 500 for key in keys]
    assert len(cache) <= 10 and list(cache)[:4] == keys[:4] and list(cache)[-1] == "98"
