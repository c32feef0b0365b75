"""Filter out low-quality documents with an interpretable rule list, mostly learned from labels.

The rules compile to a single conditional expression over text statistics, so applying them takes
one scan, with no shuffle or Python UDFs.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.frames import bind_once, project_once, named_struct
from eventweir.functions.hashing import uniform_hash
from eventweir.llm.decision_lists import Condition, Rule, first_match, learn_rules
from eventweir.llm.expressions import text_or_empty
from eventweir.llm.text_statistics import RATIOS, measure, text_statistics

# These rules apply regardless of the labels and are evaluated before the learned rules.
BASE_RULES = (
    Rule((Condition("n_words", above=False, threshold=50),)),
    Rule((Condition("repeat_share", above=True, threshold=0.5),)),
)

MAX_TRAINING_ROWS = 20_000


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` per `doc_id`, dropping labels other than 0 or 1 and ids that have both."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return mean_labels.filter("label in (0, 1)").withColumn(
        "label", F.col("label").cast("int")
    )


def _rejection_reason(stats: Column, rules: tuple[Rule, ...]) -> Column:
    return first_match(rules, partial(measure, stats))


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> np.ndarray:
    """Collect the labels and ratios of at most `max_rows` documents that pass the base rules."""
    labelled = clean_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    labelled = labelled.withColumn("draw", uniform_hash(seed, "training", "doc_id"))
    # Downsample first to keep the sort input close to the sample size.
    fraction = 2 * max_rows / max(labelled.count(), 1)
    sampled_labels = (
        labelled.filter(F.col("draw") < fraction).orderBy("draw").limit(max_rows)
    )

    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    with_stats = texts.select(
        "draw",
        "label",
        project_once(named_struct(counts=text_statistics(text_or_empty()))),
    )
    stats = F.col("counts")
    valid_docs = with_stats.filter(_rejection_reason(stats, BASE_RULES).isNull())
    features = valid_docs.select(
        "draw", "label", *(measure(stats, name).alias(name) for name in RATIOS)
    )
    sample = (
        features.distinct()
        .orderBy(*features.columns)
        .limit(max_rows)
        .drop("draw")
        .collect()
    )
    return np.array(sample, float).reshape(-1, 1 + len(RATIOS))


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> tuple[Rule, ...]:
    """Learn rules to reject the bad documents that pass the base rules.

    `labels` has `doc_id` and `label`: 1 for good, 0 for bad. The rules are fitted on a
    deterministic sample of at most `max_rows` labelled documents. Duplicate rows count once.
    Only ratios are used as features, so no rule penalises texts longer than those in the sample.
    Returns no rules if there are no documents or no bad examples.
    """
    label, *feature_columns = _sample_training_rows(docs, labels, max_rows, seed).T
    return learn_rules(dict(zip(RATIOS, feature_columns)), label == 0)


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = ()) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed`, `kept` and `rejected_by`.

    `rejected_by` describes the first matching rule. A null or empty text has no words and fails
    the base rules. Texts are never truncated, and each row is evaluated independently, even if
    its id is null or duplicated.
    """
    stats = F.col("counts")
    reason = _rejection_reason(stats, BASE_RULES + rules)
    return docs.select(
        "doc_id", project_once(named_struct(counts=text_statistics(text_or_empty())))
    ).select(
        "doc_id",
        "counts.*",
        _rejection_reason(stats, BASE_RULES).isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("rejected_by"),
    )


def drop_rejected(docs: DataFrame, rules: tuple[Rule, ...] = ()) -> DataFrame:
    """Return the rows that `apply_quality_rules` keeps, unchanged."""
    reason = bind_once(
        text_statistics(text_or_empty()),
        lambda stats: _rejection_reason(stats, BASE_RULES + rules),
    )
    return docs.filter(reason.isNull())
