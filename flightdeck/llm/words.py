"""Words of texts inside tasks: splitting, numbering and work done once per distinct word.

Words are runs of bytes other than space and the control characters 9 to 13,
which is what ``bytes.split`` gives; ``bytes.lower`` touches A-Z alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text handled at once, which bounds the temporary arrays of a task.
BLOCK_BYTES = 4_000_000


def raw_texts(texts: pa.Array) -> pa.Array:
    """A string column as bytes."""
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order (null: empty), in lists of about ``size`` bytes; a longer text is a list of its own."""
    block: list[bytes] = []
    held = 0
    for text in raw_texts(texts):
        text = text.as_py() or b""
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text)
    if block:
        yield block


_PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of letters and digits, A-Z in lower case."""
    return text.translate(_PLAIN).split()


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def segment_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments, which end before the given positions; an empty segment gives 0."""
    running = np.concatenate([np.zeros(1, np.result_type(values, np.int64)), np.cumsum(values)])
    return np.diff(running[ends], prepend=0)


class WordTable(dict):
    """Describes each distinct word once: numbers words as they come and keeps an array row for each.

    ``describe`` turns a list of new words into an array with a row for each.
    The table starts anew when it holds more than ``limit`` words.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], limit: int = 400_000):
        super().__init__()
        self.describe, self.limit = describe, limit
        self.fresh: list[bytes] = []
        self.rows = describe([])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def look_up(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """For texts given as lists of words: each word's number, and where each text ends."""
        if len(self) > self.limit:
            self.clear()
            self.rows = self.rows[:0]
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.int64, int(ends[-1]) if len(texts) else 0)
        if self.fresh:
            self.rows = np.concatenate([self.rows, self.describe(self.fresh)])
            self.fresh = []
        return numbers, ends
