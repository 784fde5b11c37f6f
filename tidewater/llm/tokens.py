"""Token ids of texts, encoded inside Spark tasks."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np

END_ID = 1
# Byte-level tokenizers always begin a new piece at a space between two other characters,
# so what lies between such places can be encoded by itself.
PIECE_START = re.compile(r"(?<=\S)(?= \S)")
# Without such a space every space begins a piece.
LOOSE_SPACE = re.compile(r" (?!\S)")
# They also begin one where a word ends, and after a single line break.
PART_START = re.compile(r"(?<=[A-Za-z])(?=[!-/:-@\[-`{-~\n])|(?<=\S\n)(?=\S)")
MOST_HELD = 1 << 25  # characters of remembered pieces, with 32 more for each


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class Encoder:
    """A tokenizer that remembers the ids of words, up to ``MOST_HELD``.

    Texts of a tokenizer that is not byte-level are encoded in one go.
    """

    def __init__(self, path: str):
        # Spark runs a task on every core; threads of the tokenizer would only compete with them
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.by_piece = "ByteLevel" in str(self.tokenizer.pre_tokenizer)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def remember(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet."""
        for first in range(0, len(pieces), 4096):
            some = pieces[first:first + 4096]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            for piece, ids in zip(some, (f.ids for f in found)):
                self.known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        self.held += sum(map(len, pieces)) + 32 * len(pieces)

    def ids(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if self.held > MOST_HELD:  # common words come up early, so the first half stays
            self.known = dict(islice(self.known.items(), len(self.known) // 2))
            self.held = sum(map(len, self.known)) + 32 * len(self.known)
        if not self.by_piece:
            pieces = [text]
        elif LOOSE_SPACE.search(text):
            pieces = PIECE_START.split(text)
        else:
            first, *others = text.split(" ")
            pieces = [first, *map(" ".__add__, others)]
        known = self.known
        found = [*map(known.get, pieces)]
        if None in found:
            new = {piece for piece, ids in zip(pieces, found) if ids is None}
            parts = {piece: PART_START.split(piece) if self.by_piece else [piece] for piece in new}
            self.remember(list({p for some in parts.values() for p in some}.difference(known)))
            joined = {piece: b"".join(map(known.__getitem__, some))
                      for piece, some in parts.items() if len(some) > 1}
            known.update(joined)
            self.held += sum(map(len, joined)) + 32 * len(joined)
            found = map(known.__getitem__, pieces)
        return b"".join(found)


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file. Tasks that follow each other in a process share it."""
    return Encoder(path)


def encode(texts: Iterable[str | None], path: str) -> Iterator[np.ndarray]:
    """The ids of every text, each followed by ``END_ID``; a null text is empty."""
    words, end = encoder(path), struct.pack("<I", END_ID)
    for text in texts:
        yield np.frombuffer(words.ids(text or "") + end, dtype="<u4")
