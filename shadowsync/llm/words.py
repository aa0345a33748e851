"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

Unless told otherwise, a word is a run of characters other than space and the control
characters from tab to carriage return. These are single bytes in UTF-8, so words are found
and hashed on the raw bytes, without a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together up to so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: By byte: does it part words? SPACES leave punctuation on them, NON_LETTERS doesn't.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NON_LETTERS = np.ones(256, dtype=bool)
NON_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: By byte: A-Z as a-z, others as they are.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_CODES = _BYTE_CODES[FOLDED]


class _Powers:
    """Powers of an odd number modulo 2^64, extended as longer blocks appear."""

    def __init__(self, base: np.uint64):
        self.base, self.known = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            grown = np.full(max(n, BLOCK_BYTES + 1), self.base, dtype=np.uint64)
            grown[0] = 1
            self.known = np.cumprod(grown, dtype=np.uint64)
        return self.known[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class WordBlock:
    """Some consecutive texts: `first` is the row of the first one.

    Word w spans data[starts[w]:ends[w]]; the words of text i are bounds[i]:bounds[i + 1].
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """One word index for each distinct word, and for every word its place among them."""
        _, first, place = np.unique(self.hashes, return_index=True, return_inverse=True)
        return first, place

    def strings(self, chosen: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode() for a, b in zip(self.starts[chosen].tolist(), self.ends[chosen].tolist(), strict=True)]


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """The column as one array with 64-bit offsets; null becomes the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def byte_spans(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column, and the offsets of its texts in them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def blocks(offsets: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most block_bytes, or of one longer text."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        end = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        end = min(max(end, at + 1), rows)
        yield at, end
        at = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each data[starts[i]:ends[i]]. With fold_case, A-Z hash as a-z."""
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    return sequence_hashes(codes[data], starts, ends)


def sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run codes[starts[i]:ends[i]] of 64-bit codes, from prefix sums."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _POWERS.upto(len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES.upto(len(codes) + 1)[starts])


def word_blocks(texts: pa.LargeStringArray, fold_case: bool = False, parting: np.ndarray = SPACES) -> Iterator[WordBlock]:
    """Find and hash the words of every text."""
    if not len(texts):
        return
    everything, offsets = byte_spans(texts)
    for at, end in blocks(offsets):
        data = everything[offsets[at] : offsets[end]]
        cuts = offsets[at : end + 1] - offsets[at]
        n = len(data)
        if not n:
            none = np.zeros(0, dtype=np.int64)
            yield WordBlock(at, data, none, none, np.zeros(end - at + 1, dtype=np.int64), none.astype(np.uint64))
            continue
        space = parting[data]
        opens = np.ones(n, dtype=bool)
        opens[1:] = space[:-1]
        opens[cuts[cuts < n]] = True
        closes = np.ones(n, dtype=bool)
        closes[:-1] = space[1:]
        closes[cuts[cuts > 0] - 1] = True
        word = ~space
        starts, ends = np.flatnonzero(word & opens), np.flatnonzero(word & closes) + 1
        yield WordBlock(at, data, starts, ends, np.searchsorted(starts, cuts), span_hashes(data, starts, ends, fold_case))


class Growing:
    """A numpy array that is added to often: its room doubles when full, so that it is seldom copied."""

    def __init__(self, *first: int, dtype: type):
        self.room, self.size = np.array(first, dtype=dtype), len(first)

    def add(self, more: np.ndarray) -> None:
        end = self.size + len(more)
        if end > len(self.room):
            grown = np.empty(2 * end, dtype=self.room.dtype)
            grown[: self.size] = self.room[: self.size]
            self.room = grown
        self.room[self.size : end] = more
        self.size = end

    def cut(self, size: int) -> None:
        self.size = size


class WordMemory:
    """Numbers the distinct words that a worker has met, so that each is worked out once.

    Beyond `limit` words it forgets all and starts afresh, which bounds its memory: 16 bytes a word,
    as hashes in order with their numbers. Words met last are kept apart, so that few are moved when some are added.
    """

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        none = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.size, self.parts = 0, [none, none]

    def new(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
        """The numbers of the given distinct words, which of them are new, and whether all before are forgotten.

        New words get the next numbers, in order.
        """
        forgotten = self.size > self.limit
        if forgotten:
            self.forget()
        numbers = np.full(len(hashes), -1, dtype=np.int64)
        for known, own in self.parts:
            if len(known):
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                numbers = np.where(known[place] == hashes, own[place], numbers)
        fresh = np.flatnonzero(numbers < 0)
        numbers[fresh] = np.arange(self.size, self.size + len(fresh))
        self.size += len(fresh)
        old, last = self.parts
        last = self._merged(last, (hashes[fresh], numbers[fresh]))
        if 8 * len(last[0]) > len(old[0]):
            old, last = self._merged(old, last), (last[0][:0], last[1][:0])
        self.parts = [old, last]
        return numbers, fresh, forgotten

    @staticmethod
    def _merged(some: tuple[np.ndarray, np.ndarray], more: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.concatenate([some[0], more[0]])
        order = np.argsort(hashes, kind="stable")
        return hashes[order], np.concatenate([some[1], more[1]])[order]
