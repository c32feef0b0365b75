import random
from itertools import combinations

import numpy as np
import pytest

from eventweir.llm import near_duplicates, queries, statements
from eventweir.llm.components import merge_components
from eventweir.llm.minhash import TensoredMinHash
from eventweir.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from eventweir.sources.scratch import scratch_tables
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    make_corpus,
    replace_random_words,
    collect_sorted,
    prose,
    make_df,
    split_words,
)


def shingles_of(text: str | None) -> set:
    words = [
        "".join(c.lower() if c.isascii() else c for c in word)
        for word in split_words(text)
    ]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def reference_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def assert_matches_brute_force(spark, texts):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]
    labels = reference_connected_components(len(texts), edges)
    expected = [
        (i, len(shingle_sets[i]), label, label == i) for i, label in enumerate(labels)
    ]
    assert (
        sorted(map(tuple, near_duplicate_groups(make_corpus(spark, texts)).collect()))
        == expected
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def test_groups_match_brute_force(spark):
    long_text = prose(9, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("TWO\twords", "É", "é", "a a a a a", "a a a a a a a"),
        # One pair exactly at the Jaccard threshold, and one pair a single shingle below it.
        *(
            make_numbered_words(0, 79),
            make_numbered_words(0, 104),
            make_numbered_words(200, 278),
            make_numbered_words(200, 304),
        ),
        # A transitive chain in which only adjacent documents are near-duplicates.
        *(
            make_numbered_words(1000 + 12 * step, 1100 + 12 * step)
            for step in range(40)
        ),
        *(replace_random_words(prose(i % 6), i, i % 7) for i in range(120)),
        *(f"{prose(7, 90)} {prose(100 + i, 1 + i % 40)}" for i in range(100)),
        *(
            long_text,
            replace_random_words(long_text, 1, 500),
            long_text[: len(long_text) // 2],
        ),
    ]
    random.Random(5).shuffle(texts)
    assert_matches_brute_force(spark, texts)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Return a list that records the number of candidate pairs compared in each pass."""
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    return pair_counts


def test_variants_without_original_match_brute_force_over_multiple_passes(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    monkeypatch.setattr(near_duplicates, "FIRST_EFFORT", 8)
    assert_matches_brute_force(
        spark, [replace_random_words(prose(1, 150), i, 3) for i in range(400)]
    )
    assert len(compared) > 3


def test_comparison_count_stays_linear_for_large_groups_and_shared_passages(
    spark, compared
):
    texts = [
        *(replace_random_words(prose(1, 150), i, i % 4) for i in range(1500)),
        *[prose(2)] * 1500,
        *(f"{prose(3, 100)} {prose(10 + i, 40)}" for i in range(1500)),
    ]
    groups = collect_by_id(near_duplicate_groups(make_corpus(spark, texts)))
    expected = [0] * 1500 + [1500] * 1500 + list(range(3000, 4500))
    assert [groups[i].component_id for i in range(4500)] == expected
    assert sum(compared) < len(texts)


def test_half_key_miss_rate_matches_theoretical_probability():
    minhash = TensoredMinHash(half_keys=4)
    misses = []
    for start in range(0, 600_000, 200):
        texts = (
            make_numbered_words(start, start + length).encode() for length in (79, 104)
        )
        left_keys, right_keys = (minhash.sketch(text)[2] for text in texts)
        misses.append((left_keys == right_keys).sum() < 2)
    assert np.mean(misses) == pytest.approx(minhash.miss_chance(0.75), abs=0.025)
    assert TensoredMinHash().miss_chance(0.75) < 1e-5


def test_connected_components_of_shuffled_path_and_random_edges(spark):
    rng = random.Random(6)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *(rng.sample(range(300, 600), 2) for _ in range(200)),
    ]
    with scratch_tables(spark) as store:
        empty_df = make_df(spark, [], "doc_id long, parent long")
        roots = dict(
            merge_components(
                empty_df, make_df(spark, edges, "doc_id long, other long"), store
            ).collect()
        )
    assert [roots.get(i, i) for i in range(600)] == reference_connected_components(
        600, edges
    )


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    texts = [prose(1), prose(1), prose(1), prose(1), None, None, prose(2), prose(3)]
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts, ids=[-4, -4, 9, None, 5, 6, 7, 7])
    )
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id", "kept")
    assert collect_sorted(groups_df) == [
        (-4, -4, True),
        (5, 5, True),
        (6, 6, True),
        (7, 7, True),
        (9, -4, False),
        (None, None, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert set(collect_by_id(deduplicated_df)) == {-4, 5, 6, 7, None}
    assert set(collect_sorted(deduplicated_df)) <= set(collect_sorted(docs_df))


def test_empty_corpus_has_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).isEmpty()


def test_query_matches_sql(spark, corpus_dir):
    groups_df = queries.near_duplicates(spark, corpus_dir)
    assert_matches_sql(groups_df, statements.NEAR_DUPLICATES_SQL, corpus_dir)
