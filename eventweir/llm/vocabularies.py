"""Readers for the vocabulary files of published tokenizers."""

import base64
import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# Vocabularies are broadcast to every executor, so the file size is checked before reading.
MAX_FILE_BYTES = 32 << 20

# Prefixes for WordPiece continuation tokens and SentencePiece word-initial tokens.
CONTINUATION_PREFIX = "##"
WORD_START_PREFIX = "▁"


def tokenizer_file(name: str) -> Path:
    """Resolve a file name against the directory in the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def _read_bytes(path: str | Path) -> bytes:
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a `.tiktoken` file as a mapping from token to merge rank, which is also the token id."""
    entries = (line.split() for line in _read_bytes(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def read_word_pieces(path: str | Path) -> list[str]:
    """Read a WordPiece vocabulary (one piece per line) or a SentencePiece `.model` file.

    SentencePiece tokens are converted to WordPiece notation. Single characters are added in both
    word-initial and continuation form.
    """
    if Path(path).suffix != ".model":
        return _read_bytes(path).decode().split()
    model = SentencePieceProcessor(model_proto=_read_bytes(path))
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        chars = piece.removeprefix(WORD_START_PREFIX)
        if not chars or WORD_START_PREFIX in chars:
            continue
        if chars != piece or len(chars) == 1:
            pieces.add(chars)
        if chars == piece or len(chars) == 1:
            pieces.add(CONTINUATION_PREFIX + chars)
    return sorted(pieces)
