"""Mix sources with temperature sampling: flatten their token shares, then sample to match.

A source with a fraction p of all tokens gets a weight proportional to p^exponent. An exponent of 1
preserves the corpus distribution and 0 makes it uniform. The weights are converted to token quotas,
which are filled by reading each source's document blocks in a new random order for every epoch.

A source with n documents has sqrt(n) blocks, which limits window partitions to about sqrt(n) rows.
No per-source data is collected to the driver, so the number of sources is unbounded. Only built-in
expressions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns, project_once, named_struct
from eventweir.llm.expressions import WORD_PATTERN, text_or_empty
from eventweir.sources.scratch import Materializer, scratch_tables, written

# Each scan of the sources covers this many bisection steps by evaluating all possible midpoints.
BISECTION_STEPS_PER_PASS = 7
BISECTION_PASSES = 3

# Default target entropy, as a fraction of the way from the corpus entropy to the uniform entropy.
DEFAULT_FLATTENING = 0.9


@dataclass(frozen=True)
class MixTarget:
    """Configuration of the target mix. `max_epochs` takes precedence over `entropy`.

    `entropy` is the target entropy of the weights, in bits. `budget` is the number of tokens to
    sample and defaults to the corpus size. `tokens` names a token count column; if it is unset,
    word counts are used.
    """

    entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    source: str = "source"
    tokens: str | None = None
    seed: int = 0


DEFAULT_TARGET = MixTarget()


def _sampling_keys(target: MixTarget) -> list[Column]:
    """Return the source, wrapped in a struct for null-safe joins, and the seeded hash `draw`."""
    row_hash = F.xxhash64(F.lit(target.seed), "doc_id", target.tokens or "text")
    return alias_columns(
        origin=named_struct(source=F.col(target.source)),
        draw=F.shiftrightunsigned(row_hash, 1),
    )


def _get_token_counts(docs: DataFrame, target: MixTarget) -> DataFrame:
    """Return the id, sampling keys and token count of each row that has tokens."""
    token_count = (
        F.col(target.tokens)
        if target.tokens
        else F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
    )
    n_tokens_col = project_once(named_struct(n_tokens=token_count.cast("long")))
    return docs.select("doc_id", *_sampling_keys(target), n_tokens_col).filter(
        "n_tokens > 0"
    )


def _evaluate_exponents(source_sizes: DataFrame, exponents: list[float]) -> list[Row]:
    """Compute each exponent's normalising constant, entropy and maximum sampling rate.

    The rate is measured in epochs per budget token and is highest for the smallest source.
    """
    exponent_grid = source_sizes.select(
        "tokens", F.explode(F.lit(exponents)).alias("exponent")
    )
    raw_weight = F.pow("tokens", "exponent")
    total_weight = F.sum(raw_weight)
    metrics = alias_columns(
        total=total_weight,
        entropy=F.log2(total_weight)
        - F.sum(raw_weight * F.log2(raw_weight)) / total_weight,
        rate=F.max(raw_weight / F.col("tokens")) / total_weight,
    )
    return sorted(exponent_grid.groupBy("exponent").agg(*metrics).collect())


def _bisect_exponent(
    source_sizes: DataFrame, max_entropy: float, max_rate: float
) -> Row:
    """Find the smallest exponent within both limits. Entropy and rate decrease as it increases."""
    low, high, n_intervals = 0.0, 1.0, 2**BISECTION_STEPS_PER_PASS
    for _ in range(BISECTION_PASSES):
        mixes = _evaluate_exponents(
            source_sizes,
            [low + (high - low) * i / n_intervals for i in range(n_intervals + 1)],
        )
        feasible = (
            mix
            for mix in mixes
            if mix.entropy <= max_entropy + 1e-12 and mix.rate <= max_rate
        )
        best = next(feasible, mixes[-1])
        if best.exponent == low:
            break
        low, high = best.exponent - (high - low) / n_intervals, best.exponent
    return best


def _compute_weights(source_sizes: DataFrame, target: MixTarget) -> DataFrame:
    tokens = F.col("tokens")
    entropy_expr = F.log2(F.sum(tokens)) - F.sum(tokens * F.log2(tokens)) / F.sum(
        tokens
    )
    n_sources, total_tokens, corpus_entropy = source_sizes.agg(
        F.count("*"), F.sum(tokens), entropy_expr
    ).first()
    budget, mix = 0, Row(exponent=1.0, total=1.0)
    if n_sources:
        budget = total_tokens if target.budget is None else target.budget
        if not 0 < budget <= target.max_epochs * total_tokens:
            raise ValueError(
                f"{target.max_epochs} epochs of {total_tokens} tokens cannot give {budget}"
            )
        default_entropy = corpus_entropy + DEFAULT_FLATTENING * (
            math.log2(n_sources) - corpus_entropy
        )
        target_entropy = default_entropy if target.entropy is None else target.entropy
        mix = _bisect_exponent(source_sizes, target_entropy, target.max_epochs / budget)
    weight = F.pow(tokens, mix.exponent) / mix.total
    quota = F.round(weight * budget).cast("long")
    return source_sizes.select(
        "*", *alias_columns(exponent=mix.exponent, weight=weight, quota=quota)
    )


def _aggregate_source_sizes(token_counts: DataFrame) -> DataFrame:
    return token_counts.groupBy("origin").agg(
        *alias_columns(documents=F.count("*"), tokens=F.sum("n_tokens"))
    )


def source_weights(docs: DataFrame, target: MixTarget = DEFAULT_TARGET) -> DataFrame:
    """Return each `source` with its `documents`, `tokens`, `exponent`, `weight` and token `quota`."""
    weights = _compute_weights(
        written(_aggregate_source_sizes(_get_token_counts(docs, target))), target
    )
    return weights.select("origin.source", *weights.columns[1:])


def _assign_blocks(docs: DataFrame, source_stats: DataFrame) -> DataFrame:
    block = F.pmod("draw", F.ceil(F.sqrt("documents")))
    return docs.join(source_stats, "origin").withColumn("block", block)


def _block_sort_key(seed: int) -> Column:
    """Return a sort key that permutes a source's blocks differently in each epoch."""
    return named_struct(
        order=F.xxhash64(F.lit(seed), "origin", "epoch", "block"), block=F.col("block")
    )


def _schedule_blocks(docs: DataFrame, seed: int) -> DataFrame:
    """Return each block's starting token offset per epoch, if it is within the source's quota."""
    block_size = F.sum("n_tokens").alias("size")
    blocks = docs.groupBy("origin", "tokens", "quota", "block").agg(block_size)
    epochs = F.sequence(F.lit(0), F.expr("greatest(quota - 1, 0) div tokens"))
    running_total = F.sum("size").over(
        Window.partitionBy("origin", "epoch").orderBy(_block_sort_key(seed))
    )
    return (
        blocks.withColumn("epoch", F.explode(epochs))
        .withColumn(
            "block_start",
            F.col("epoch") * F.col("tokens") + running_total - F.col("size"),
        )
        .filter("block_start < quota")
        .select("origin", "block", "epoch", "block_start")
    )


def _sample_documents(
    docs: DataFrame, target: MixTarget, materialize: Materializer
) -> DataFrame:
    token_counts = materialize(_get_token_counts(docs, target))
    doc_blocks = _assign_blocks(
        token_counts,
        _compute_weights(materialize(_aggregate_source_sizes(token_counts)), target),
    )
    block_window = Window.partitionBy("origin", "block").orderBy("draw")
    offset_in_block = F.sum("n_tokens").over(
        block_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    midpoint = F.col("block_start") + F.col("inside") + F.col("n_tokens") / 2
    return (
        doc_blocks.withColumn("inside", F.zeroifnull(offset_in_block))
        .join(_schedule_blocks(doc_blocks, target.seed), ["origin", "block"])
        .filter(midpoint < F.col("quota"))
        .withColumn("position", midpoint / F.col("quota"))
    )


def mix_schedule(docs: DataFrame, target: MixTarget = DEFAULT_TARGET) -> DataFrame:
    """Return a row for each time a document is sampled. Sort by `position` to interleave sources.

    The columns are `doc_id`, `source`, `n_tokens`, `epoch`, `block`, `position` (0 to 1), and the
    source's `weight`, `quota` and `exponent`. A document of any length is sampled in full if its
    midpoint falls within the quota, so a source deviates from its quota by at most half a document.
    Sampling is deterministic, and no document repeats until its source has completed an epoch.

    Null is treated as a regular source. Rows without tokens are never sampled. Ids may be null or
    duplicated, but rows with the same id and text are sampled together, which can exceed the quota.
    Raises `ValueError` if the budget requires more than `max_epochs`.
    """
    columns = ("n_tokens", "epoch", "block", "position", "weight", "quota", "exponent")
    return _sample_documents(docs, target, written).select(
        "doc_id", "origin.source", *columns
    )


def mix_sources(docs: DataFrame, target: MixTarget = DEFAULT_TARGET) -> DataFrame:
    """Return each input row, unchanged, as many times as `mix_schedule` samples it.

    The number of copies is derived from the last sample of the row's source, so the texts are only
    shuffled if there are too many sources for Spark to broadcast.
    """
    sort_key = named_struct(
        epoch=F.col("epoch"), turn=_block_sort_key(target.seed), draw=F.col("draw")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        samples_by_source = _sample_documents(docs, target, materialize).groupBy(
            "origin", "documents"
        )
        cutoffs = written(samples_by_source.agg(F.max(sort_key).alias("last")))

    has_tokens = (
        F.col(target.tokens) >= 1
        if target.tokens
        else F.col("text").rlike(WORD_PATTERN)
    )
    keyed_docs = docs.filter(has_tokens).select(
        *_sampling_keys(target), F.struct("*").alias("row")
    )
    n_copies = F.col("epoch").cast("int") + (sort_key <= F.col("last")).cast("int")
    doc_blocks = _assign_blocks(keyed_docs, cutoffs).withColumn(
        "epoch", F.col("last.epoch")
    )
    return doc_blocks.select(F.inline(F.array_repeat("row", n_copies)))
