"""Corpus operators configured with their standard parameters and input tables.

Each function takes `(spark, data_dir)` and returns a DataFrame. Large outputs such as token ids
are returned as digests, which makes runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.frames import alias_columns
from eventweir.llm import tables
from eventweir.llm.byte_bpe import ByteBpe, encode_documents
from eventweir.llm.license_scan import scan_licenses
from eventweir.llm.mixing import mix_schedule
from eventweir.llm.near_duplicates import near_duplicate_groups
from eventweir.llm.prefix_forest import nearest_neighbours
from eventweir.llm.quality_classifier import (
    fit_discriminant,
    quality_features,
    score_quality,
)
from eventweir.llm.quality_rules import apply_quality_rules, learn_quality_rules
from eventweir.llm.secret_scan import BASE_DETECTORS, scan_secrets
from eventweir.llm.token_counts import WordPieceCounter, count_tokens
from eventweir.llm.vocabularies import read_ranks, read_word_pieces, tokenizer_file
from eventweir.llm.warc import read_warc, resolve_revisits, write_warc
from eventweir.sources.files import OwnedDirectory
from eventweir.sources.scratch import new_scratch_path, written

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES_FILE = "piece_bpe_32k.model"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    docs = tables.read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, tables.read_quality_labels(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict_cols = ("base_failed", "kept", "rejected_by")
    return apply_quality_rules(docs, rules).select("doc_id", *count_cols, *verdict_cols)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(tables.read_documents(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = tables.read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back with verification, and return record metadata."""
    scratch_dir = OwnedDirectory(spark, new_scratch_path(spark, "archives"))
    try:
        write_warc(tables.read_pages(spark, data_dir), (scratch_dir / "pages").path)
        records = written(
            read_warc(spark, (scratch_dir / "pages").path, payloads=False)
        )
    finally:
        scratch_dir.remove()
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", "problem"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    bpe = ByteBpe(read_ranks(tokenizer_file(BPE_RANKS_FILE)))
    return encode_documents(
        tables.read_documents(spark, data_dir), bpe, decoded=True
    ).select(
        "doc_id",
        *alias_columns(
            n_tokens=F.size("token_ids").cast("long"),
            ids_sha256=F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
            ),
            decoded_sha256=F.sha2("decoded", 256),
        ),
    )


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    )


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return F.size(F.filter(spans, lambda span: span[field] == value)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, using `source` as the owner."""
    spans = F.col("spans")
    return scan_secrets(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        *alias_columns(
            **{
                f"n_{detector.kind}": _count_spans(spans, "kind", detector.kind)
                for detector in BASE_DETECTORS
            },
            base_sha256=F.sha2(
                _format_spans(F.filter(spans, lambda span: span.base)), 256
            ),
            spans=_format_spans(spans),
            n_live=_count_spans(spans, "verdict", "live"),
            n_examples=_count_spans(spans, "verdict", "example"),
        ),
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    counter = WordPieceCounter(read_word_pieces(tokenizer_file(WORD_PIECES_FILE)))
    return count_tokens(tables.read_documents(spark, data_dir), counter)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and its first and last base phrase positions."""
    base_detections = F.filter("detections", lambda detection: detection.base)
    return scan_licenses(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=F.size(base_detections).cast("long"),
            first_word=F.array_min(base_detections["start"]).cast("long"),
            last_word=F.array_max(base_detections["start"]).cast("long"),
            base_labels=F.concat_ws(
                ",", F.sort_array(F.array_distinct(base_detections["label"]))
            ),
            labels=F.concat_ws(",", "labels"),
        ),
        "score",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a temperature sampling schedule that rebalances sources at the same corpus size."""
    return mix_schedule(tables.read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of high quality, holding out 20% of labels for testing."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    features = written(quality_features(tables.read_documents(spark, data_dir)))
    model = fit_discriminant(
        features, tables.read_quality_labels(spark, data_dir).filter(~is_held_out)
    )
    scores = score_quality(features, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
