"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of bytes other than space and the control characters 9 to 13 (`[^\\x20\\x09-\\x0D]+`).
All of them are single bytes in UTF-8, so texts are cut and hashed as bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
#: Bytes hashed at once; a block is cut at white space, so longer texts span several blocks.
BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; other seeds give independent hashes."""
    x = values + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each text starts (one more entry than texts); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[starts[0] : starts[-1]], starts - starts[0]


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so that memory doesn't follow the batch size.

    Arrays over a batch's bytes and words take tens of times its size, in every Python worker of an executor.

    A text is never split: one that is longer makes a batch of its own.
    """
    for batch in batches:
        starts, at = text_bytes(batch.column(column))[1], 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


class Words:
    """The words of a text column: `hashes`, byte ranges `begin` and `end`, and `rows`, where each text's words start."""

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.texts = text_bytes(column)
        word = ~_SPACE[self.data]
        before = np.zeros(len(word) + 1, bool)
        before[1:] = word
        before[self.texts] = False
        self.begin = np.flatnonzero(word & ~before[:-1])
        after = np.zeros(len(word) + 1, bool)
        after[:-1] = word
        after[self.texts] = False
        self.end = np.flatnonzero(word & ~after[1:]) + 1
        self.rows = np.searchsorted(self.begin, self.texts)
        self.hashes = self._hash(_LOWER if lower else None)

    def _hash(self, fold: np.ndarray | None) -> np.ndarray:
        values = _BYTE if fold is None else _BYTE[fold]
        out, at = np.empty(len(self.begin), np.uint64), 0
        while at < len(self.begin):
            first = self.begin[at]
            to = max(at + 1, int(np.searchsorted(self.end, first + BLOCK, "right")))
            body = self.data[first : self.end[to - 1]]
            power, inverse = _powers(len(body))
            sums = np.zeros(len(body) + 1, np.uint64)
            np.cumsum(values[body] * power[: len(body)], out=sums[1:])
            begin, end = self.begin[at:to] - first, self.end[at:to] - first
            out[at:to] = mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
            at = to
        return out

    def runs(self, length: int) -> np.ndarray:
        """A hash for each run of `length` words, by its first word, even where it goes on into the next text."""
        runs, have = self.hashes, 1
        while have < length:
            step = min(have, length - have)
            runs = mix(runs[: len(runs) - step] * np.uint64(_BASE) + runs[step:], have) if len(runs) > step else runs[:0]
            have += step
        return runs

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of `length` words within one text, and where each text's runs start."""
        counts = np.maximum(np.diff(self.rows) - length + 1, 0)
        rows = np.concatenate([[0], np.cumsum(counts)])
        return np.arange(rows[-1]) + np.repeat(self.rows[:-1] - rows[:-1], counts), rows

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each run of `length` words within one text, and where each text's runs start."""
        at, rows = self.windows(length)
        return self.runs(length)[at], rows


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of `length` words, and where each text starts; a shorter text is one run."""
    runs, starts = words.sequences(length)
    count, short = np.diff(starts), np.flatnonzero((np.diff(words.rows) > 0) & (np.diff(starts) == 0))
    if not len(short):
        return runs, starts
    whole = np.zeros(len(count), np.uint64)
    for size in range(1, length):
        of = short[np.diff(words.rows)[short] == size]
        found, at = words.sequences(size)
        whole[of] = found[at[of]]
    count[short] = 1
    new = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(new[-1], np.uint64)
    is_short = np.zeros(len(out), bool)
    is_short[new[short]] = True
    out[is_short], out[~is_short] = whole[short], runs
    return out, new


_TABLES: list[np.ndarray] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if not _TABLES or len(_TABLES[0]) < size:
        size = max(size, BLOCK)
        _TABLES[:] = [_power_table(_BASE, size), _power_table(pow(_BASE, -1, 2**64), size)]
    return _TABLES[0], _TABLES[1]


def _power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def joined(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words, A-Z as a-z, with one space after each word; and each word's begin and end there.

    So the bytes from one word's begin to a later one's end are these words, joined by single spaces.
    """
    sizes = words.end - words.begin
    end = np.cumsum(sizes + 1)
    body = np.full(end[-1] if len(end) else 0, 32, np.uint8)
    letters = words.data[~_SPACE[words.data]]
    body[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = _LOWER[letters]
    return body, end - sizes - 1, end - 1
