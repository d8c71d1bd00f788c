"""Hashes of the words and of all stretches of words of many texts at once, as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Odd multipliers with well spread bits.
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Bytes of a word that are hashed beside those of the others; longer words are hashed by themselves.
SHORT = 64
#: Bytes of text that are taken at once, but at least one whole text.
PART = 2_000_000


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * MIX
    return values ^ values >> np.uint64(29)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and how many words each text has; NULL has none.

    Words are runs of characters other than ASCII white space.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.zeros(last - first + 8, np.uint8)
    if last > first:
        data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    offsets, letters = offsets - first, np.zeros(last - first + 2, bool)
    body = data[:-8]
    letters[1:-1] = (body != 32) & (body - np.uint8(9) > 4)
    start = letters[1:-1] & ~letters[:-2]
    edges = offsets[offsets < last - first]
    start[edges] = letters[1:-1][edges]
    starts = np.flatnonzero(start)
    end = letters[1:-1] & ~letters[2:]
    edges = offsets[offsets > 0] - 1
    end[edges] = letters[1:-1][edges]
    size = np.flatnonzero(end) + 1 - starts
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    hashes = _mixed(size.astype(np.uint64) * STEP ^ blocks[starts] & keep[np.minimum(size, 8)])
    for done in range(8, SHORT, 8):
        more = np.flatnonzero((size > done) & (size <= SHORT))
        if not len(more):
            break
        hashes[more] = _mixed(hashes[more] * STEP ^ blocks[starts[more] + done] & keep[np.minimum(size[more] - done, 8)])
    for long in np.flatnonzero(size > SHORT).tolist():
        hashes[long] = xxhash.xxh64_intdigest(body[starts[long]:starts[long] + size[long]].tobytes())
    return hashes, np.diff(np.searchsorted(starts, offsets))


def stretch_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, put together from stretches of 1, 2, 4, ... words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    found, done, part, size = np.zeros(count, np.uint64), 0, words, 1
    while True:
        factor = np.uint64(pow(int(STEP), size, 1 << 64))
        if length & size:
            found = found * factor + part[done:done + count]
            done += size
        if done == length:
            return _mixed(found)
        part, size = part[:-size] * factor + part[size:], 2 * size


def inside(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stretch of ``length`` words starts and ends in one text, and the number of that text."""
    text = np.repeat(np.arange(len(counts)), counts)
    places = np.flatnonzero(np.arange(len(text)) + length <= np.cumsum(counts)[text])
    return places, text[places]


def parts(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices with about ``PART`` bytes in the column ``texts``."""
    sizes = batch.column(texts).cast(pa.large_string())
    group = (np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(sizes)]) // PART
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
