"""Letter runs of texts as counted words, with a share of them misspelt by a missing letter.

A speller has to be tried on words that are known to be wrong. So from about one run in 31, chosen by a
hash of the document and the run, one letter is taken out; the rest of the corpus stays as it is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablesync.llm.words import chunks, span_hashes

#: One run in so many loses a letter.
MISSPELT_ONE_IN = 31
#: Counted words that a task gathers before it hands them on.
MOST_WORDS = 1_000_000
_LEAD = 0xC3  # the first byte of U+00C0 to U+00FF
_ASCII = np.zeros(256, dtype=bool)
_ASCII[65:91] = _ASCII[97:123] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    """The change of a CRC-32 register for each value of its last byte."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1).astype(np.uint32)
    return value


_CRC = _crc_table()


def letter_runs(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, code points) of each maximal run of A-Z, a-z and U+00C0 to U+00FF within a row."""
    second = np.append(False, raw[:-1] == _LEAD)[: len(raw)]
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = _ASCII[raw] | (raw == _LEAD) | second
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[at] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    seconds = np.concatenate([[0], np.cumsum(second)])
    return starts, ends, ends - starts - (seconds[ends] - seconds[starts])


def run_checksums(low: np.ndarray, starts: np.ndarray, ends: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """CRC-32 of each run's bytes after a head whose CRC-32 is given, one byte of all runs at a time."""
    state = heads.astype(np.uint32) ^ np.uint32(0xFFFFFFFF)
    todo, done = np.arange(len(starts)), 0
    while len(todo):
        now = state[todo]
        state[todo] = _CRC[(now ^ low[starts[todo] + done]) & np.uint32(0xFF)] ^ (now >> np.uint32(8))
        done += 1
        todo = todo[ends[todo] - starts[todo] > done]
    return state ^ np.uint32(0xFFFFFFFF)


def _without_letter(word: bytes, place: int) -> str:
    text = word.decode("utf-8")
    return text[:place] + text[place + 1 :]


def _counted(words: pa.Array, counts: pa.Array) -> pa.Table:
    return pa.table({"word": words, "n": counts}).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])


def words_of(doc_ids: pa.Array, texts: pa.Array, least_letters: int) -> Iterator[pa.Table]:
    """(``word``, ``n``) of the runs in consecutive rows; see the module text."""
    names = doc_ids.to_pylist()
    for first, raw, at in chunks(texts):
        starts, ends, letters = letter_runs(raw, at)
        long = letters >= least_letters
        starts, ends, letters = starts[long], ends[long], letters[long]
        low = _LOWER[raw]
        heads = np.array(
            [zlib.crc32(f"{'' if n is None else n}:".encode()) for n in names[first : first + len(at) - 1]], dtype=np.uint32
        )
        sums = run_checksums(low, starts, ends, heads[np.searchsorted(at, starts, side="right") - 1])
        wrong = sums % MISSPELT_ONE_IN == 0
        _, sample, counts = np.unique(
            span_hashes(low, starts[~wrong], ends[~wrong]), return_index=True, return_counts=True
        )
        data = low.tobytes()
        begin, end = starts[~wrong][sample], ends[~wrong][sample]
        right = [data[b:e].decode("utf-8") for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
        places = (sums % np.maximum(letters, 1).astype(np.uint32))[wrong]
        typos = [
            _without_letter(data[b:e], p)
            for b, e, p, count in zip(starts[wrong].tolist(), ends[wrong].tolist(), places.tolist(), letters[wrong].tolist(), strict=True)
            if count > least_letters
        ]
        yield _counted(pa.array(right + typos, pa.string()), pa.array(np.append(counts, np.ones(len(typos), np.int64))))


def counted_words(batches: Iterator[pa.RecordBatch], least_letters: int) -> Iterator[pa.RecordBatch]:
    """The words of a whole task with their counts, handed on whenever ``MOST_WORDS`` have come together."""
    held: list[pa.Table] = []
    for batch in batches:
        for table in words_of(batch["doc_id"], batch["text"], least_letters):
            held.append(table)
            if sum(map(len, held)) > MOST_WORDS:
                merged = pa.concat_tables(held).combine_chunks()
                held = [_counted(merged["word"], merged["n"])]
                if len(held[0]) > MOST_WORDS // 2:
                    yield from held.pop().to_batches()
    if held:
        merged = pa.concat_tables(held).combine_chunks()
        yield from _counted(merged["word"], merged["n"]).to_batches()
