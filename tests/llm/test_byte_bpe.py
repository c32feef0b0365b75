import heapq
import random
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import queries, tables
from eventweir.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    RankQueue,
    decode_documents,
    encode_documents,
)
from eventweir.llm.vocabularies import read_ranks, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    add_conflicting_columns,
    make_corpus,
    collect_sorted,
    prose,
    make_df,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_encoders(ranks: dict[bytes, int]):
    reference = tiktoken.Encoding(
        "x", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(ranks), reference.encode_ordinary


@pytest.fixture(scope="module")
def encoders():
    return make_encoders(read_ranks(tokenizer_file(queries.BPE_RANKS_FILE)))


@pytest.mark.parametrize("ranks", [1, 256, 257, 4097, 300_000])
def test_rank_queue_order_matches_heapq(ranks):
    rng = random.Random(ranks)
    queue = RankQueue(ranks)
    heap = []
    drained = queue.drain()
    for _ in range(5000):
        if heap and rng.random() < 0.48:
            assert next(drained) == heapq.heappop(heap)
        else:
            entry = rng.choice([0, ranks - 1, rng.randrange(ranks)]), rng.randrange(99)
            queue.push(*entry)
            heapq.heappush(heap, entry)
    assert list(drained) == sorted(heap)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text("ab 's\n\t\u00a0\u0085\x1c1é"))
def test_encoding_matches_tiktoken_and_round_trips(encoders, text):
    bpe, reference_encode = encoders
    ids = bpe.encode(text.encode()).tolist()
    assert ids == reference_encode(text) and bpe.decode(ids) == text.encode()


def test_merge_order_is_correct_when_merges_create_lower_rank_pairs():
    rng = random.Random(9)
    for _ in range(30):
        tokens = dict.fromkeys(
            bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
        )
        bpe, reference_encode = make_encoders(
            SINGLE_BYTE_RANKS | {t: 256 + i for i, t in enumerate(tokens)}
        )
        for size in range(1, 60):
            text = "".join(rng.choices("ab", k=size))
            assert bpe.merge(text.encode()) == reference_encode(text)


def test_encodes_very_long_pre_tokens(encoders):
    bpe, reference_encode = encoders
    letters = "".join(random.Random(10).choices("etaoinshr", k=400_000))
    for text in (letters[:20_000], "a" * 20_001, "=" * 9999, " " * 9999):
        assert bpe.encode(text.encode()).tolist() == reference_encode(text)
    assert bpe.decode(bpe.merge(letters.encode())) == letters.encode()


def test_malformed_utf8_round_trips(encoders):
    bpe, _ = encoders
    # These invalid UTF-8 bytes are synthetic test data.
    text = b"cut \xf0\x9f here \xff\xfe"
    assert bpe.decode(bpe.encode(text).tolist()) == text


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe({b"a": 0})


def test_encodes_and_decodes_edge_case_rows(spark, encoders):
    bpe, reference_encode = encoders
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", prose(1, 300_000), "same", "same"]
    ids = [None, *range(len(texts) - 3), 99, 99]
    encoded_df = encode_documents(
        add_conflicting_columns(make_corpus(spark, texts, ids)), bpe
    )
    rows = [(doc_id, text or "") for doc_id, text in zip(ids, texts)]
    assert collect_sorted(encoded_df) == sorted(
        ((i, reference_encode(text)) for i, text in rows), key=repr
    )
    decoded = collect_sorted(decode_documents(encoded_df, bpe))
    assert decoded == sorted(((i, text.encode()) for i, text in rows), key=repr)
    assert encode_documents(make_corpus(spark, []), bpe).isEmpty()


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [None, [97, None], [-1], [256], [], [97]]
    encoded_df = make_df(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = [
        row[1]
        for row in collect_sorted(
            decode_documents(encoded_df, ByteBpe(SINGLE_BYTE_RANKS))
        )
    ]
    assert decoded == [None, None, None, None, b"", b"a"]


def test_query_matches_tiktoken(spark, corpus_dir, encoders):
    _, reference_encode = encoders
    actual = collect_by_id(queries.bpe_round_trip(spark, corpus_dir))
    for doc in tables.read_documents(spark, corpus_dir).collect():
        ids = reference_encode(doc.text)
        joined_ids = ",".join(map(str, ids))
        digests = [sha256(text.encode()).hexdigest() for text in (joined_ids, doc.text)]
        assert tuple(actual[doc.doc_id]) == (doc.doc_id, len(ids), *digests)
