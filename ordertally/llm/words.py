"""Words of whole texts and hashes of word sequences, computed on Arrow buffers.

A text column arrives in Python tasks as one UTF-8 buffer with offsets. Splitting it
with byte masks and hashing it with prefix sums costs a few array operations for a
whole batch instead of a Python step for every word.

Hashes are 64-bit polynomials: a sequence hashes to the same value wherever it stands,
in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts of one batch are handled in slices of about this many bytes, so that the
# working arrays stay small whatever the batch holds. A longer text is a slice alone.
SLICE_BYTES = 4 << 20

_BYTE_FACTOR = 0x9E3779B97F4A7C13
_WORD_FACTOR = 0xC2B2AE3D27D4EB4B

# Which bytes belong to words; bytes from 0x80 on are parts of non-ASCII letters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that equal low bits mean nothing."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of(factor: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd factor and of its inverse, modulo 2**64."""
    if factor not in _powers or len(_powers[factor][0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        pair = []
        for base in (factor, pow(factor, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps))
        _powers[factor] = (pair[0], pair[1])
    return _powers[factor]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  factor: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, independent of where it stands."""
    up, down = _powers_of(factor, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of a slice of texts, in order.

    ``data`` holds the (folded) bytes of all texts; word ``i`` is
    ``data[starts[i]:ends[i]]``; text ``d`` has the words ``bounds[d]`` to ``bounds[d + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """For each word the text it belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """For each word how many words its text has from there on, itself included."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """A hash of each word's bytes."""
        out = np.empty(len(self), dtype=np.uint64)
        first = 0
        while first < len(self):
            last = int(np.searchsorted(self.ends, self.starts[first] + (1 << 20), "right"))
            last = max(last, first + 1)
            base = self.starts[first]
            values = _BYTE_VALUES[self.data[base:self.ends[last - 1]]]
            out[first:last] = _range_hashes(values, self.starts[first:last] - base,
                                            self.ends[first:last] - base, _BYTE_FACTOR)
            first = last
        return out

    def ids(self) -> np.ndarray:
        """A number for each word, from 0 on; two words have the same one only if they are equal."""
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)
        inside[self.starts] += 1
        inside[self.ends] -= 1
        letters = self.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
        offsets = np.concatenate(([0], np.cumsum(self.ends - self.starts)))
        spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self), [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
        return number(spelled)


def number(values: pa.Array | np.ndarray) -> np.ndarray:
    """Number equal values alike, from 0 on."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; the last positions, which have
    fewer words after them, are left out. Sequences may cross from one text to the next:
    select positions with ``Words.remaining() >= length``."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    starts = np.arange(n)
    return _range_hashes(hashes, starts, starts + length, _WORD_FACTOR)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each text in them; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE,
                fold: np.ndarray | None = None) -> Words:
    """Split texts into runs of word bytes, after replacing bytes by the table ``fold``."""
    data, offsets = buffers(texts)
    data = fold[data] if fold is not None else data
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets, "left"))


def slices(batch: pa.RecordBatch, column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive parts whose texts take about ``most`` bytes."""
    _, offsets = buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def join_words(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the words of each text, or those that ``keep`` marks, with one space.

    Returns the bytes of the joined texts one after the other, the offsets of each text
    in them, and the offset at which each joined word starts.
    """
    keep = np.ones(len(words), dtype=bool) if keep is None else keep
    lengths = (words.ends - words.starts)[keep]
    text = words.texts()[keep]
    gap = np.zeros(len(lengths), dtype=np.int64)  # a space before all but a text's first word
    gap[1:] = text[1:] == text[:-1]
    ends = np.cumsum(lengths + gap)
    starts = ends - lengths
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.starts[keep]] += 1
    inside[words.ends[keep]] -= 1
    source = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    out = np.full(int(ends[-1]) if len(ends) else 0, 0x20, dtype=np.uint8)
    letters = np.ones(len(out), dtype=bool)
    letters[starts[gap == 1] - 1] = False
    out[letters] = words.data[source]
    bounds = np.searchsorted(text, np.arange(len(words.bounds)), "left")
    offsets = np.append(ends, 0)[bounds - 1]
    offsets[bounds == 0] = 0
    return out, offsets, starts


def text_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts from their bytes and offsets."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(np.ascontiguousarray(data)))
