from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from eventweir.llm.byte_bpe import ByteBpe
from eventweir.llm.queries import BPE_RANKS_FILE
from eventweir.llm.vocabularies import read_ranks, tokenizer_file
from eventweir.sources.scratch import written
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    make_corpus,
    replace_random_words,
    make_labels,
    prose,
    with_symbols,
)


def write_tables(data_dir, docs_df, labels_df) -> str:
    enriched_df = docs_df.withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text")}
    )
    add_conflicting_columns(enriched_df).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels_df.withColumnRenamed("label", "quality").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(i, prose(i), "web" if i < 70 else None) for i in range(80)]
    # This password is synthetic test data.
    row_with_secret = (80, f"{prose(80)} password=Tr0ub4dor-3", "books")
    valid_rows = [
        *clean_rows,
        row_with_secret,
        (81, prose(81, 20_000), "web"),
        (None, prose(82), "books"),
    ]
    duplicate_rows = [
        clean_rows[3],
        (90, prose(1), "web"),
        (91, replace_random_words(prose(2), 1, 2), "web"),
    ]
    low_quality_rows = [
        (100 + i, with_symbols(prose(100 + i)), "web") for i in range(12)
    ]
    low_quality_rows += [
        (200 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    ids, texts, sources = zip(*valid_rows, *duplicate_rows, *low_quality_rows)
    labels_df = make_labels(
        spark, [(i, int(i < 100)) for i in (*range(40), *range(100, 109))]
    )
    data_dir = write_tables(
        tmp_path, make_corpus(spark, texts, ids, sources), labels_df
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = written(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(
            Counter(map(tuple, docs_df.select("doc_id", "text", "source").collect()))
        )
    filtered, deduplicated, masked, mixed = stage_outputs
    assert filtered == Counter(valid_rows + duplicate_rows)
    assert deduplicated == Counter(valid_rows)
    assert list(masked - deduplicated) == [
        (80, f"{prose(80)} password=[SECRET]", "books")
    ]
    assert mixed.keys() < masked.keys()
    assert all(
        (count > 1) == (source != "web") for (*_, source), count in mixed.items()
    )

    bpe = ByteBpe(read_ranks(tokenizer_file(BPE_RANKS_FILE)))
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    decoded = Counter(
        (row.doc_id, bpe.decode(row.token_ids).decode()) for row in encoded
    )
    assert decoded == Counter(row[:2] for row in mixed.elements())


def test_empty_tables_produce_empty_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, make_corpus(spark, []), make_labels(spark, []))
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids"] and result_df.isEmpty()
    )
