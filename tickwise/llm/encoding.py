"""Whole texts to token ids with the tokenizers library, fast on repeated words.

A byte-level BPE tokenizer never joins text across a space that precedes a
visible character. Texts are therefore cut there, each distinct piece goes
through the library once, and the ids of a text are the ids of its pieces in
order. Tokenizers of another build get whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

CACHED_PIECES = 250_000
CACHED_LENGTH = 64  # characters of the longest piece that is kept
SEEN_SLOTS = 1 << 22
BEFORE_WORD = re.compile(r" (?=\S)")
SPACE_RUN = re.compile(r"\s\s")
_BEYOND_LATIN = re.compile("[^\x00-\u024f]")
# The split pattern of byte-level tokenizers with their default expression.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Ids of pieces that follow a space; new ones are encoded when first asked for.

    A piece is kept when it is asked for again: most distinct pieces of a corpus
    occur only once, and would take the room of those that return.
    """

    def __init__(self, encoder: TextEncoder):
        super().__init__()
        self.encoder = encoder
        self.characters = byte_characters()
        self.seen = bytearray(SEEN_SLOTS)

    def __missing__(self, piece: str) -> bytes:
        text = " " + piece
        if _BEYOND_LATIN.search(piece):
            found = self.encoder.library([text])[0]
        else:
            tokenize = self.encoder.tokenizer.model.tokenize
            ids = []
            for part in (text,) if piece.isalpha() else PARTS.findall(text):
                ids += [token.id for token in tokenize(part.encode().decode("latin-1").translate(self.characters))]
            found = array(self.encoder.code, ids).tobytes()
        slot = hash(piece) % SEEN_SLOTS
        if not self.seen[slot]:
            self.seen[slot] = 1
        elif len(self) < CACHED_PIECES and len(piece) <= CACHED_LENGTH:
            self[piece] = found
        return found


class TextEncoder:
    """Encodes texts as little-endian ids, two bytes each if the vocabulary allows, else four.

    Special tokens are not added; their strings inside a text become their ids,
    as the library does by default.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.id_type = np.dtype("<u2" if self.code == "H" else "<u4")
        self.special = [token["content"] for token in spec.get("added_tokens", [])]
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and spec.get("normalizer") is None
            and spec["model"]["type"] == "BPE"
        )
        self.pieces = _Pieces(self)

    def library(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype=self.id_type).tobytes() for one in encoded]

    def _cut(self, text: str) -> list[str] | None:
        if not self.by_piece or any(token in text for token in self.special):
            return None
        if SPACE_RUN.search(text):
            return BEFORE_WORD.split(text)
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text; an empty text has none."""
        cut = [self._cut(text) for text in texts]
        first = self.library([parts[0] if parts else text for text, parts in zip(texts, cut, strict=True)])
        piece = self.pieces.__getitem__
        return [
            head + b"".join(map(piece, parts[1:])) if parts else head for head, parts in zip(first, cut, strict=True)
        ]


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a tokenizer definition, kept by the worker process between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition)
