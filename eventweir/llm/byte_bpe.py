"""Byte-level BPE tokenizer that runs in near-linear time in the pre-token length.

Each pre-token is stored as a linked list of segments. Mergeable adjacent pairs are queued in
buckets by merge rank, and a hierarchical bitmap finds the lowest-ranked non-empty bucket.
"""

from array import array
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.workers import BoundedCache, map_values, text_bytes

# Pre-tokenization regex used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RankQueue:
    """Bucket priority queue of positions, ordered by ascending merge rank and then position.

    A two-level bitmap tracks non-empty buckets: each rank has a bit in a 256-bit word, and each
    word has a bit in the summary.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._words = [0] * ((num_ranks + 255) >> 8)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            self._words[rank >> 8] |= 1 << (rank & 255)
            self._summary |= 1 << (rank >> 8)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop every `(rank, position)` in order, including entries pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            word_index = (summary & -summary).bit_length() - 1
            word = words[word_index]
            lowest_bit = word & -word
            rank = (word_index << 8) + lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                words[word_index] = word ^ lowest_bit
                if word == lowest_bit:
                    self._summary = summary & (summary - 1)
            yield rank, position


class ByteBpe:
    """Byte-level BPE tokenizer over a vocabulary of byte strings ranked by merge order."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = dict(ranks)
        self._splitter = regex.compile(split_pattern)
        self._tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._packed_ids = BoundedCache(self._pack)

    def _pack(self, pre_token: str) -> bytes:
        return array(
            "i", self.merge(pre_token.encode(errors="surrogateescape"))
        ).tobytes()

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids."""
        get_rank, size = self._ranks.get, len(piece)
        if piece in self._ranks:
            return [get_rank(piece)]
        # Segments are indexed by their starting byte offset, and pairs by their left segment.
        next_offsets = [*range(1, size + 1)]
        prev_offsets = [*range(-1, size)]
        pair_ranks = [
            *[get_rank(piece[left : left + 2]) for left in range(size - 1)],
            None,
        ]
        queue = RankQueue(len(self._tokens))
        for left, rank in enumerate(pair_ranks):
            if rank is not None:
                queue.push(rank, left)

        for rank, left in queue.drain():
            if pair_ranks[left] != rank:
                # Stale entry: one of the two segments was merged after this pair was queued.
                continue
            right = next_offsets[left]
            end = next_offsets[left] = next_offsets[right]
            prev_offsets[end] = left
            pair_ranks[left] = pair_ranks[right] = None
            for start in (prev_offsets[left], left):
                if start >= 0 and (middle := next_offsets[start]) < size:
                    rank = pair_ranks[start] = get_rank(
                        piece[start : next_offsets[middle]]
                    )
                    if rank is not None:
                        queue.push(rank, start)

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_offsets[start]]))
            start = next_offsets[start]
        return ids

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids. Malformed bytes are kept and treated as punctuation."""
        # Releasing the GIL on every match would double the runtime.
        pre_tokens = self._splitter.findall(
            text.decode(errors="surrogateescape"), concurrent=False
        )
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, pre_tokens)), np.int32
        )

    def decode(self, ids: Sequence[int]) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is not in the vocabulary."""
        tokens = self._tokens
        try:
            return b"".join([tokens[rank] if rank >= 0 else None for rank in ids])
        except (IndexError, TypeError):
            return None


def encode_documents(docs: DataFrame, bpe: ByteBpe, decoded: bool = False) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row. Adds no special tokens and does not shuffle.

    If `decoded` is true, also return a `decoded` column with the token ids decoded back to bytes.
    Null or empty text yields no tokens. Texts are never truncated, and null or duplicate document
    ids are preserved.
    """
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode(text: bytes) -> tuple:
        ids = broadcast_bpe.value.encode(text)
        return (ids, broadcast_bpe.value.decode(ids.tolist())) if decoded else (ids,)

    output_schema = (
        "token_ids array<int>, decoded binary" if decoded else "token_ids array<int>"
    )
    return map_values(docs, text_bytes(), encode, output_schema)


def decode_documents(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode each row's `token_ids` to bytes, returning `doc_id` and `decoded`.

    `decoded` is null if the array is null or contains a null or unknown token id.
    """
    broadcast_bpe = encoded_df.sparkSession.sparkContext.broadcast(bpe)

    def decode(ids: list[int] | None) -> tuple:
        return (None if ids is None else broadcast_bpe.value.decode(ids),)

    return map_values(encoded_df, F.col("token_ids"), decode, "decoded binary")
