"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.functions.frames import create_literal_df

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sta",
    "vor",
    "é",
    "ün",
    "the",
    "qua",
    "bel",
    "dor",
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "value row row_key counts kept label score spans labels tokens n_tokens n_words origin block "
    "epoch weight quota draw digest text_hash group copy start end kind masked payload content "
    "width shard query rank component_id token_ids position owner Decoded odd.name"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003spaces\u0085stay\x1cinside",
    "😀 astral 𝔘𝔫𝔦 letters, İ and \u212a; ß",
    "a a a a",
    "line\nline\n\n \n \nline\r\nline",
    "nul\x00inside and it's   spaced  \n\n",
)


def prose(seed: int, length: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [18, 1, 1])[0] for word in words
    ).strip()


def with_symbols(text: str) -> str:
    return text.replace(" ", " | ")


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema_ddl))


def make_corpus(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    """Build a document DataFrame, defaulting to sequential IDs from 0 and a single source."""
    texts = list(texts)
    rows = zip(
        range(len(texts)) if ids is None else ids,
        texts,
        sources or ["web"] * len(texts),
    )
    return make_df(spark, rows, "doc_id long, text string, source string")


def make_labels(spark: SparkSession, pairs) -> DataFrame:
    return make_df(spark, pairs, "doc_id long, label int")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with those an operator uses."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
