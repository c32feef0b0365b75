"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
stages but the last preserve their input columns, regardless of name. Empty input produces empty
output. See each operator's docstring for how it handles null, duplicate and very long rows.

Usage: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT`.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from eventweir.llm import tables
from eventweir.llm.byte_bpe import ByteBpe, encode_documents
from eventweir.llm.mixing import mix_sources
from eventweir.llm.near_duplicates import drop_near_duplicates
from eventweir.llm.quality_rules import drop_rejected, learn_quality_rules
from eventweir.llm.queries import BPE_RANKS_FILE
from eventweir.llm.secret_scan import redact_secrets
from eventweir.llm.vocabularies import read_ranks, tokenizer_file
from eventweir.session import get_session
from eventweir.sources.scratch import scratch_tables, written


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the base rules or those learned from labels."""
    return drop_rejected(
        docs, learn_quality_rules(docs, tables.read_quality_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, keeping every row. Documents without credentials are unchanged."""
    return redact_secrets(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for each row. Null text yields no tokens."""
    encoded_df = encode_documents(
        docs, ByteBpe(read_ranks(tokenizer_file(BPE_RANKS_FILE)))
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) as n_tokens", "token_ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", balance_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. Only the final output is retained.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = tables.read_documents(spark, sf_dir)
    with scratch_tables(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description="Turn a folder's documents into token ids.")
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
