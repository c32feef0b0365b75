"""Readers for the corpus tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: `doc_id` and `label` (1 for high quality, 0 for low quality)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", "quality as label"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
