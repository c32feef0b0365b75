import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventweir.llm import queries, statements, tables
from eventweir.llm.decision_lists import Condition, Rule, learn_rules
from eventweir.llm.quality_rules import (
    drop_rejected,
    apply_quality_rules,
    learn_quality_rules,
    clean_labels,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    make_corpus,
    collect_sorted,
    make_labels,
    get_physical_plan,
    prose,
    with_symbols,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_random_and_very_long_texts(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("aAb#<  \n\t", k=size)) for size in range(0, 400, 4)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, prose(1, 300_000)]
    results = collect_by_id(apply_quality_rules(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(
            results[doc_id][name] for name in COUNT_COLUMNS
        ) == reference_quality_counts(text)


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(num_repeated: int, num_unique: int) -> str:
        return " ".join(["x"] * num_repeated + [f"w{i}" for i in range(num_unique)])

    texts = [
        make_text(0, 49),
        make_text(0, 50),
        make_text(50, 50),
        make_text(51, 50),
        None,
    ]
    results = collect_by_id(apply_quality_rules(make_corpus(spark, texts)))
    assert [results[i].rejected_by for i in range(5)] == [
        "n_words < 50",
        None,
        None,
        "repeat_share > 0.5",
        "n_words < 50",
    ]
    assert all(row.base_failed != row.kept for row in results.values())


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(3)

    def make_dataset():
        features = {name: rng.random(6000) for name in "abcd"}
        return features, (features["a"] > 0.8) | (
            (features["b"] < 0.3) & (features["c"] > 0.6)
        )

    train_features, train_labels = make_dataset()
    rules = learn_rules(train_features, train_labels ^ (rng.random(6000) < 0.05))
    test_features, test_labels = make_dataset()
    predicted = np.any([rule.holds(test_features.get) for rule in rules], axis=0)
    assert (predicted == test_labels).mean() > 0.98
    assert len(rules) <= 4
    assert any(
        {"b", "c"} <= {condition.measure for condition in rule.conditions}
        for rule in rules
    )


def test_learns_no_rules_from_noise_or_constant_features():
    rng = np.random.default_rng(4)
    target = rng.random(5000) < 0.1
    assert learn_rules({"a": rng.random(5000)}, target) == ()
    assert learn_rules({"a": np.ones(5000)}, target) == ()


def test_learns_one_rule_per_corruption_type(spark):
    transforms = (str, str, with_symbols, str.upper)
    docs_df = make_corpus(spark, [transforms[i % 4](prose(i)) for i in range(240)])
    labels_df = make_labels(spark, [(i, int(i % 4 < 2)) for i in range(160)])
    rules = learn_quality_rules(
        add_conflicting_columns(docs_df), labels_df, max_rows=100
    )
    assert len(rules) == 2
    assert rules == learn_quality_rules(docs_df.repartition(5), labels_df, max_rows=100)
    assert set(collect_by_id(drop_rejected(docs_df, rules))) == {
        i for i in range(240) if i % 4 < 2
    }


def test_first_matching_rule_sets_rejection_reason(spark):
    rules = tuple(
        Rule((Condition("n_words", True, threshold),)) for threshold in (100, 60)
    )
    results = collect_by_id(
        apply_quality_rules(make_corpus(spark, [prose(1, 120), prose(2, 80)]), rules)
    )
    assert [results[i].rejected_by for i in (0, 1)] == ["n_words > 100", "n_words > 60"]


def test_cleans_null_duplicate_and_conflicting_labels(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 0),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert collect_sorted(clean_labels(make_labels(spark, labels))) == [(1, 1), (5, 0)]


def test_null_ids_duplicate_rows_and_extra_columns_pass_through(spark):
    docs_df = add_conflicting_columns(
        make_corpus(spark, [prose(1), prose(1), prose(2), None], ids=[7, 7, None, 8])
    )
    assert collect_sorted(drop_rejected(docs_df)) == collect_sorted(
        docs_df.filter("text is not null")
    )
    results = collect_sorted(apply_quality_rules(docs_df).select("doc_id", "kept"))
    assert results == [(7, True), (7, True), (8, False), (None, True)]


def test_empty_tables_produce_no_rules_and_no_rows(spark):
    assert (
        learn_quality_rules(make_corpus(spark, []), make_labels(spark, [(1, 0)])) == ()
    )
    assert (
        learn_quality_rules(make_corpus(spark, [prose(1)]), make_labels(spark, []))
        == ()
    )
    assert apply_quality_rules(make_corpus(spark, [])).isEmpty()


def test_rules_generalize_to_held_out_labels(spark, corpus_dir):
    docs_df = tables.read_documents(spark, corpus_dir)
    labels_df = tables.read_quality_labels(spark, corpus_dir)
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = apply_quality_rules(docs_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = (F.col("kept").cast("int") == F.col("label")).cast("int")
    assert (
        held_out_df.filter("not base_failed").agg(F.avg(is_correct)).first()[0] > 0.98
    )


def test_query_matches_sql_without_shuffle_or_python_udfs(spark, corpus_dir):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert not any(
        node in get_physical_plan(result_df) for node in ("Exchange", "Python", "Arrow")
    )
    assert_matches_sql(
        result_df.drop("kept", "rejected_by"), statements.TEXT_COUNTS_SQL, corpus_dir
    )
