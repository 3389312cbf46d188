"""Words of Arrow text columns as 64-bit hashes, computed over whole batches with numpy.

A text is a row of UTF-8 bytes. A 256-entry table says which bytes separate words and folds A-Z to a-z,
so a word's hash depends on its lower-case bytes alone and is the same in every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = b" \t\n\x0b\x0c\r"
#: Bytes of text handled at once; bounds the memory of the temporary arrays.
CHUNK_BYTES = 1_500_000
#: Words of more bytes than this are hashed one by one.
LONG_WORD = 256


def byte_table(separators: bytes) -> np.ndarray:
    """Lower-case byte for each byte value, 0 for separators and NUL."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


SPACED = byte_table(WHITE)
SPACED[0] = 1  # NUL is an ordinary character between white space
#: Only ASCII letters, digits and characters outside ASCII make words.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows with about CHUNK_BYTES of text."""
    raw, at = text_buffer(texts)
    first = 0
    while first < len(at) - 1:
        last = int(np.searchsorted(at, at[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(at) - 1)
        yield first, raw[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(raw: np.ndarray, at: np.ndarray, table: np.ndarray):
    """Lower-case bytes, and the start and end of each word; a word never crosses a row."""
    low = table[raw]
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = low != 0
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return low, starts, ends


def span_hashes(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    lengths = ends - starts
    padded = np.concatenate([low, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.as_strided(
        padded[:8].view("<u8"), shape=(len(low) + 1,), strides=(1,), writeable=False
    )
    out = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    todo = np.flatnonzero((lengths > 0) & (lengths <= LONG_WORD))
    done = 0
    while len(todo):
        left = np.minimum(lengths[todo] - done, 8).astype(np.uint64)
        keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8))
        out[todo] = mix(out[todo] ^ (eights[starts[todo] + done] & keep)) + np.uint64(done + 1)
        done += 8
        todo = todo[lengths[todo] > done]
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = hashlib.blake2b(low[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return mix(out)


def hashed_words(texts: pa.Array, table: np.ndarray = SPACED):
    """Yields (first row, word hashes, offsets of each row's words) for consecutive rows."""
    for first, raw, at in chunks(texts):
        low, starts, ends = word_spans(raw, at, table)
        yield first, span_hashes(low, starts, ends), np.searchsorted(starts, at)


def windows(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``size`` consecutive words of a row, and the offsets of each row's windows.

    A row with fewer words, but at least one, has a single window of all its words.
    """
    counts = np.diff(at)
    wide = np.maximum(counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(wide)])
    begins = np.repeat(at[:-1] - offsets[:-1], wide) + np.arange(offsets[-1])
    ends = np.repeat(at[1:], wide)
    out = np.zeros(len(begins), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for j in range(size):
        word = np.where(begins + j < ends, padded[begins + j], np.uint64(0))
        out = (out ^ word) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(29)
    return mix(out), offsets
