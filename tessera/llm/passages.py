"""Remove passages that a corpus repeats, word for word: seed and extend.

The words of a text are hashed in grams of ``GRAM``.  Of all grams in a stretch
of ``length`` words, the one with the smallest hash is its anchor, so equal
stretches have equal anchors, and neighbouring stretches mostly share theirs.

1. Documents meet on their anchors.  Anchors that occur once in the corpus end
   here, with the stretches they stand for.
2. Every other anchor is extended to the left and to the right, to each stretch
   of ``length`` words around it that it stands for.  Equal extensions meet, and
   the one with the smallest document id, and there the earliest, is the first.
3. A document keeps the words that no stretch but first ones cover.  Overlapping
   stretches make up the maximal repeats, which are given as spans.

All meetings are aggregates that start before the shuffle, so a passage that
stands in a third of all documents is no larger for one task than any other, and
no pairs of documents are listed.  Of documents with equal texts only the one
with the smallest id is searched.

Stretches are equal if their 64-bit hashes are; among 10^12 different ones, one
in 2 * 10^7 is taken for a repeat by chance.

Null and empty texts have no words.  Rows without an id stay whole and make no
other row repeat them.  Equal rows count as one document and stay alike.  If
different texts have one id, no first passage goes, but some repeats can stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stretches import inside, parts, stretch_hashes, word_hashes
from tessera.sources.tables import read_table

#: Words of a gram; the fewer, the fewer anchors there are, and the more of them meet by chance.
GRAM = 6
#: ``place`` holds where a run of stretches starts, times ``length``, plus how many follow its first.
PLACES = "hash long, doc_id long, place long"


def anchors(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all stretches of some texts: hash, first stretch that each stands for, and how many there are."""
    places, text = inside(counts, length)
    if not len(places):
        return np.empty(0, np.uint64), places, places
    grams = length - min(GRAM, length) + 1
    hashed = least = stretch_hashes(words, min(GRAM, length))
    reach = 1
    while 2 * reach <= grams:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < grams:
        least = np.minimum(least[:reach - grams], least[grams - reach:])
    own, before = least[places], hashed[places]
    # A stretch has a new anchor if another gram is the smallest, or if the old one was its predecessor's first gram.
    new = (own[1:] != own[:-1]) | (before[:-1] == own[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(np.append(True, new))
    return own[first], places[first], np.diff(np.append(first, len(places)))


def unmarked(counts: np.ndarray, known: list[pa.Array], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and texts of all stretches that no run marks; ``known`` has lists of runs for every text, as in ``PLACES``."""
    places, text = inside(counts, length)
    starts, edge = np.cumsum(counts) - counts, np.zeros(len(text) + counts.sum() + 1, np.int64)
    for lists in known:
        lists = lists.cast(pa.large_list(pa.int64())).fill_null([])
        codes = lists.flatten().to_numpy()
        of = np.repeat(np.arange(len(counts)), lists.value_lengths().to_numpy())
        # Runs of a different text with the same id can reach beyond this one.
        for sign, at in ((1, codes // length), (-1, codes // length + codes % length + 1)):
            edge += sign * np.bincount(starts[of] + np.minimum(at, counts[of]), minlength=len(edge))
    free = np.cumsum(edge)[places] == 0
    return places[free], text[free]


def _places(find: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]], length: int):
    """A function for ``mapInArrow``: hashes and places that ``find`` gives for the words of some texts."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 1):
                words, counts = word_hashes(part.column(1))
                hashes, at, size = find(words, counts, *part.columns[2:])
                text = np.searchsorted(np.cumsum(counts), at, "right")
                code = (at - (np.cumsum(counts) - counts)[text]) * length + size - 1
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), part.column(0).take(pa.array(text)),
                                                  pa.array(code)], names=["hash", "doc_id", "place"])

    return places


def new_stretches(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Per document, the runs of stretches whose anchor occurs once, and the first ones of all others.

    ``texts`` has ``doc_id`` and ``text``.  The results are ``doc_id`` and ``single``, and ``doc_id`` and ``first``.
    """
    ids = texts.where("doc_id IS NOT NULL")
    different = ids.groupBy(F.xxhash64("text"), F.hash("text"), F.length("text")).agg(
        F.min("doc_id").alias("doc_id"))
    searched = ids.join(different, "doc_id", "left_semi")

    def seeds(words: np.ndarray, counts: np.ndarray):
        return anchors(words, counts, length)

    def extensions(words: np.ndarray, counts: np.ndarray, single: pa.Array):
        at, text = unmarked(counts, [single], length)
        hashes = stretch_hashes(words, length)[at]
        order = np.argsort(hashes, kind="stable")
        hashes, at, text = hashes[order], at[order], text[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(at)]
        return hashes[new], at[new], np.ones(np.count_nonzero(new), np.int64)

    met = searched.mapInArrow(_places(seeds, length), PLACES).groupBy("hash").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("place").alias("place"))
    single = met.where("n = 1").groupBy("doc_id").agg(F.collect_list("place").alias("single"))
    extended = searched.join(single, "doc_id", "left").select("doc_id", "text", "single").mapInArrow(
        _places(extensions, length), PLACES)
    first = extended.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.min_by("place", "doc_id").alias("place"))
    return single, first.groupBy("doc_id").agg(F.collect_list("place").alias("first"))


def _without_repeats(length: int):
    """A column function: text, whether it takes part, and its new stretches to what is left of it."""

    def judge(part: pa.RecordBatch) -> Iterator[tuple]:
        words, counts = word_hashes(part.column(0))
        at, text = unmarked(np.where(part.column(1).to_numpy(zero_copy_only=False), counts, 0), part.columns[2:], length)
        cut = np.flatnonzero((np.diff(at) > length) | (np.diff(text) > 0))
        spans: dict[int, list[tuple[int, int]]] = {}
        if len(at):
            for of, start, end in zip(text[np.append(0, cut + 1)].tolist(), at[np.append(0, cut + 1)].tolist(),
                                      (at[np.append(cut, -1)] + length).tolist()):
                spans.setdefault(of, []).append((start, end))
        first = np.cumsum(np.where(part.column(1).to_numpy(zero_copy_only=False), counts, 0))
        for i, (value, count) in enumerate(zip(part.column(0), counts.tolist())):
            own = (value.as_py() or "").encode().split()
            before = int(first[i]) - count
            gone = [(a - before, b - before) for a, b in spans.get(i, ())]
            for a, b in reversed(gone):
                del own[a:b]
            yield (None if not value.is_valid else b" ".join(own).decode(), count, count - len(own),
                   [{"start": a, "size": b - a} for a, b in gone])

    def kept(texts: pa.Array, known: pa.Array, single: pa.Array, first: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, known, single, first], names=["text", "known", "single", "first"])
        rows = [row for part in parts(batch, 0) for row in judge(part)]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))]
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)] if rows else
                                          [pa.array([], t) for t in kinds], names=["text", "n_words", "n_removed", "repeats"])

    return F.arrow_udf(kept, "text string, n_words long, n_removed long, repeats array<struct<start: long, size: long>>")


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc`` (the row as it came) and ``kept``: its remaining text and the word spans that went.

    A word goes if it lies in ``length`` consecutive words that also start
    earlier: in a document with a smaller id, or further up in its own.
    """
    texts = docs.select("doc_id", "text")
    single, first = new_stretches(texts, length)
    # Where no other columns are asked for, these are the rows that were searched, and their shuffle is used again.
    rows = texts if docs.columns == texts.columns else docs.select("doc_id", "text", F.struct("*").alias("doc"))
    known = rows.where("doc_id IS NOT NULL").join(single, "doc_id", "left").join(first, "doc_id", "left")
    doc = F.col("doc") if "doc" in rows.columns else F.struct("doc_id", "text").alias("doc")
    return known.unionByName(rows.where("doc_id IS NULL"), allowMissingColumns=True).select(
        doc, _without_repeats(length)(F.col("text"), F.col("doc_id").isNotNull(), "single", "first").alias("kept"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier passage of 20 words, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc.doc_id", "kept.n_words", "kept.n_removed",
        F.sha2(F.coalesce("kept.text", F.lit("")), 256).alias("kept_sha256"))
