"""Count greedy WordPiece tokens in a single pass over each word, without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), except that each node
stores the number of failure pops rather than the tokens themselves.
"""

from collections import deque
from collections.abc import Iterable

import regex
from pyspark.sql import DataFrame

from eventweir.llm.vocabularies import CONTINUATION_PREFIX
from eventweir.llm.workers import BoundedCache, map_values, text_bytes

# Each punctuation mark is a separate word. All ASCII symbols count as punctuation.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_PRETOKENIZE_PATTERN = regex.compile(f"[^{_PUNCTUATION}]+|[{_PUNCTUATION}]")

# Trie roots for word-initial pieces and continuation pieces.
_BEGIN, _CONTINUE = 0, 1


class WordPieceCounter:
    """A WordPiece trie with failure links. Continuation pieces start with `##`."""

    def __init__(self, pieces: Iterable[str]):
        self._chunk_counts = BoundedCache(self._count_chunk)
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)

        queue = deque([_BEGIN, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUE, 1
                else:
                    self._failure[node], n_popped = self._step(
                        self._failure[parent], char
                    )
                    self._popped[node] = self._popped[parent] + n_popped

    def _insert(self, piece: str) -> int:
        chars = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _BEGIN if chars == piece else _CONTINUE
        for char in chars:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
            node = self._children[node][char]
        return node

    def _step(self, node: int | None, char: str) -> tuple[int | None, int]:
        """Return the next node for `char` (None if there is no transition) and the pop count."""
        n_popped = 0
        while node is not None and char not in self._children[node]:
            n_popped += self._popped[node]
            node = self._failure[node]
        return (None if node is None else self._children[node][char]), n_popped

    def count_word(self, word: str) -> int | None:
        """Return a word's longest-match-first token count, or None if it cannot be tokenized."""
        node, n_tokens = _BEGIN, 0
        for char in word:
            node, n_popped = self._step(node, char)
            n_tokens += n_popped
        while node not in (None, _BEGIN, _CONTINUE):
            n_tokens += self._popped[node]
            node = self._failure[node]
        return None if node is None else n_tokens

    def _count_chunk(self, chunk: str) -> tuple[int, int, int]:
        counts = [self.count_word(word) for word in _PRETOKENIZE_PATTERN.findall(chunk)]
        return len(counts), sum(count or 1 for count in counts), counts.count(None)

    def count_text(self, text: str) -> tuple[int, ...]:
        """Count words, tokens and unknown words. An unknown word counts as one token."""
        counts = map(self._chunk_counts.__getitem__, text.split())
        return tuple(map(sum, zip((0, 0, 0), *counts)))


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row, without a shuffle.

    Words are split on whitespace and around punctuation, with case preserved. All counts are 0 for
    null or empty text. There is no limit on text or word length, and null or duplicate ids pass
    through.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def compute_counts(text: bytes) -> tuple:
        return broadcast_counter.value.count_text(text.decode(errors="replace"))

    return map_values(
        docs,
        text_bytes(),
        compute_counts,
        "n_words long, n_tokens long, n_unknown long",
    )
