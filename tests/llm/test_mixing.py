import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventweir.llm import queries
from eventweir.llm.mixing import MixTarget, mix_schedule, mix_sources, source_weights
from tests.llm.corpora import (
    collect_by_id,
    add_conflicting_columns,
    make_corpus,
    collect_sorted,
    get_physical_plan,
    prose,
)

SOURCE_SIZES = {"web": 3000, "books": 600, None: 200, "code": 40}
MAX_DOC_LENGTH = 30


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    texts = ["word " * (1 + i * 7 % MAX_DOC_LENGTH) for i in range(len(sources))]
    return make_corpus(spark, texts, sources=sources)


def compute_entropy(weights) -> float:
    return -sum(row.weight * math.log2(row.weight) for row in weights)


def test_exponent_achieves_target_entropy(docs):
    weights = source_weights(docs, MixTarget(entropy=1.6, max_epochs=100)).collect()
    assert compute_entropy(weights) == pytest.approx(1.6, abs=1e-5)
    raw_weights = [row.tokens**row.exponent for row in weights]
    assert [row.weight for row in weights] == pytest.approx(
        [w / sum(raw_weights) for w in raw_weights]
    )


def test_max_epochs_takes_precedence_over_target_entropy(docs):
    weights = source_weights(docs, MixTarget(entropy=2, max_epochs=3)).collect()
    assert compute_entropy(weights) < 1.5
    assert 2.99 < max(row.quota / row.tokens for row in weights) <= 3


@pytest.mark.parametrize("entropy, exponent", [(0.1, 1), (2, 0), (5, 0)])
def test_exponent_is_clamped_for_unreachable_entropy(docs, entropy, exponent):
    assert (
        source_weights(docs, MixTarget(entropy, max_epochs=100)).first().exponent
        == exponent
    )


@pytest.mark.parametrize("budget", [None, 9000, 150_000])
def test_schedule_fills_each_quota_by_epoch_and_block(docs, budget):
    target = MixTarget(budget=budget)
    weights = collect_by_id(source_weights(docs, target), "source")
    total_tokens = budget or sum(row.tokens for row in weights.values())
    assert sum(row.quota for row in weights.values()) == pytest.approx(
        total_tokens, abs=2
    )
    rows_by_source = defaultdict(list)
    for row in mix_schedule(docs, target).orderBy("position").collect():
        rows_by_source[row.source].append(row)

    for source, size in SOURCE_SIZES.items():
        rows, quota, cumulative_tokens = (
            rows_by_source[source],
            weights[source].quota,
            0,
        )
        for row in rows:
            assert row.position == pytest.approx(
                (cumulative_tokens + row.n_tokens / 2) / quota
            )
            cumulative_tokens += row.n_tokens
        assert abs(cumulative_tokens - quota) <= MAX_DOC_LENGTH / 2
        assert [row.epoch for row in rows] == [i // size for i in range(len(rows))]
        assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows) <= 4 * size
        block_keys = [(row.epoch, row.block) for row in rows]
        assert (
            sum(a != b for a, b in zip(block_keys, block_keys[1:]))
            == len(set(block_keys)) - 1
        )
        assert max(Counter(block_keys).values()) < 3 * math.sqrt(size)


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    baseline_df = docs.transform(mix_schedule).select("doc_id", "epoch")
    repartitioned_df = (
        docs.repartition(7).transform(mix_schedule).select("doc_id", "epoch")
    )
    reseeded_df = mix_schedule(docs, MixTarget(seed=1)).select("doc_id", "epoch")
    assert (
        collect_sorted(baseline_df)
        == collect_sorted(repartitioned_df)
        != collect_sorted(reseeded_df)
    )


def test_mixed_rows_are_unchanged_and_match_schedule(docs):
    mixed_df = mix_sources(add_conflicting_columns(docs))
    assert mixed_df.columns == add_conflicting_columns(docs).columns
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    assert set(collect_sorted(mixed_df)) <= set(
        collect_sorted(add_conflicting_columns(docs))
    )
    assert collect_sorted(mixed_df.select("doc_id")) == collect_sorted(
        mix_schedule(docs).select("doc_id")
    )


def test_duplicate_rows_are_sampled_together(docs):
    tripled_df = docs.union(docs).union(docs)
    sample_counts = Counter(collect_sorted(mix_sources(tripled_df).select("doc_id")))
    assert all(count % 3 == 0 for count in sample_counts.values())
    assert sample_counts == Counter(
        collect_sorted(mix_schedule(tripled_df).select("doc_id"))
    )


def test_token_count_column_overrides_word_count(docs):
    token_counts_df = docs.select("doc_id", "source", F.lit(2).alias("pieces"))
    weights_df = source_weights(token_counts_df, MixTarget(tokens="pieces"))
    assert {row.source: row.tokens / 2 for row in weights_df.collect()} == SOURCE_SIZES


def test_single_source_keeps_all_edge_case_rows_with_tokens(spark):
    texts = [None, "", " ", "same", "same", "no id", prose(1, 200_000)]
    docs_df = make_corpus(spark, texts, ids=[1, 2, 3, 4, 4, None, 5])
    sampled = collect_sorted(mix_schedule(docs_df).select("doc_id", "n_tokens"))
    assert sampled == [(4, 1), (4, 1), (5, 200_000), (None, 2)]


def test_accepts_empty_corpus_and_rejects_infeasible_budget(spark, docs):
    assert mix_sources(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="cannot give"):
        mix_schedule(docs, MixTarget(budget=10**9))


def test_query_token_total_matches_corpus(spark, corpus_dir):
    schedule_df = queries.temperature_mix(spark, corpus_dir)
    assert not any(
        node in get_physical_plan(schedule_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )
    total_words = (
        queries.quality_verdicts(spark, corpus_dir).agg(F.sum("n_words")).first()[0]
    )
    assert schedule_df.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        total_words, rel=0.02
    )
