import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from eventweir.llm import queries, tables, vocabularies
from eventweir.llm.token_counts import WordPieceCounter, count_tokens
from eventweir.llm.vocabularies import read_word_pieces, tokenizer_file
from tests.llm.corpora import (
    collect_by_id,
    add_conflicting_columns,
    make_corpus,
    collect_sorted,
)


def count_tokens_greedy(word: str, vocab: set[str]) -> int | None:
    start = count = 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in vocab
        ]
        if not ends:
            return None
        start, count = ends[-1], count + 1
    return count


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.from_regex("(##)?[ab]{1,5}", fullmatch=True), max_size=25),
    st.booleans(),
    st.lists(st.text("ab", max_size=14), min_size=10),
)
def test_automaton_counts_match_greedy_longest_match_first(
    vocab, include_letters, words
):
    vocab = vocab | {"a", "b", "##a", "##b"} if include_letters else vocab
    counter = WordPieceCounter(vocab)
    assert list(map(counter.count_word, words)) == [
        count_tokens_greedy(word, vocab) for word in words
    ]


def test_handles_edge_case_rows_and_very_long_words(spark):
    counter = WordPieceCounter(["un", "##aff", "##able", "a", "##a", "##aaaab", "!"])
    texts = [
        None,
        "",
        " \n",
        "unaffable!! un?",
        "a" * 500_000,
        "a " * 500_000,
        *["unaff x"] * 2,
    ]
    docs_df = add_conflicting_columns(
        make_corpus(spark, texts, ids=[None, 1, 2, 3, 4, 5, 6, 6])
    )
    assert collect_sorted(count_tokens(docs_df, counter)) == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 5, 7, 1),
        (4, 1, 500_000, 0),
        (5, 500_000, 500_000, 0),
        (6, 2, 3, 1),
        (6, 2, 3, 1),
        (None, 0, 0, 0),
    ]
    assert count_tokens(make_corpus(spark, []), counter).isEmpty()


def test_reads_plain_text_vocabulary_and_enforces_size_limit(tmp_path, monkeypatch):
    path = tmp_path / "vocab.txt"
    path.write_text("[UNK]\nun\n##é\n", encoding="utf-8")
    assert read_word_pieces(path) == ["[UNK]", "un", "##é"]
    monkeypatch.setattr(vocabularies, "MAX_FILE_BYTES", 5)
    with pytest.raises(ValueError, match="too large"):
        read_word_pieces(path)


def test_query_matches_tokenizers_library(spark, corpus_dir):
    pieces = ["[UNK]", *read_word_pieces(tokenizer_file(queries.WORD_PIECES_FILE))]
    vocab = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(
        WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = BertPreTokenizer()
    actual = collect_by_id(queries.word_piece_counts(spark, corpus_dir))
    for doc in tables.read_documents(spark, corpus_dir).collect():
        encoding = tokenizer.encode(doc.text)
        expected = len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)
        assert tuple(actual[doc.doc_id])[1:] == expected
