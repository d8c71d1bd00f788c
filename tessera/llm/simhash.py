"""Find near copies of documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their word shingles differ
in few of them.  Fingerprints within ``most_bits`` bits are linked, and linked
documents form a group named by its smallest document id.

Two fingerprints that differ in at most 3 bits agree on at least 3 of 6 blocks
of bits, so they meet under one of 20 keys.  Within a key, the distances of
every fingerprint to a set of reference fingerprints are worked out first.  A
pair whose distances to any reference differ by more than the limit can't be
close and is discarded; the rest is compared bit by bit.  Equal fingerprints
are compared once, and a crowded key is split into cells of bounded size, each
of which returns a spanning forest of its links instead of all of them.

Null and empty texts have the fingerprint 0.  Documents without an id get a
fingerprint and the group of those with the same one, or NULL; they link no
others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.components import smallest_reachable
from tessera.session import reliable_checkpoint
from tessera.sources.tables import read_table, spread

SEED = 42
BLOCKS = 6
REFERENCES = np.random.default_rng(11).integers(0, 2 ** 64, 16, dtype=np.uint64)
#: Fingerprints of one key that are compared in one piece.
CELL = 1_024


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's word shingles, as an unsigned number."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    size = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(size + 1) - 1
    last = max(1, len(found) - words + 1)
    starts, ends = (ends - size)[:last].tolist(), ends[min(words, len(found)) - 1:].tolist()
    hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    bits = np.zeros(64, np.int64)
    for i in range(0, last, 65_536):
        part = hashed[i:i + 65_536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > last, bitorder="little").view(np.uint64)[0])


def simhash(words: int):
    """A column function: text to its fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return column


def block_keys(print_: Column, most_bits: int) -> Column:
    """All choices of blocks on which two close fingerprints can agree, each with the bits of its blocks."""
    edges = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - most_bits)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        keys.append(F.struct(F.lit(n).alias("choice"),
                             print_.bitwiseAND(F.lit(mask - (mask >> 63 << 64)).cast("long")).alias("bits")))
    return F.array(*keys)


def _linked(near: np.ndarray, prints: np.ndarray, nodes: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join the close fingerprints of one cell, ordered by their distance to the first reference."""
    root = np.arange(len(prints))
    links = []
    for step in range(1, len(prints)):
        if (near[step:, 0] - near[:-step, 0]).min() > most_bits:
            break
        a = np.flatnonzero((np.abs(near[step:] - near[:-step]).max(axis=1) <= most_bits)
                           & (root[step:] != root[:-step]))
        for i in a[np.bitwise_count(prints[a] ^ prints[a + step]) <= most_bits].tolist():
            x, y = root[i], root[i + step]
            if x != y:
                root[root == y] = x
                links.append((int(nodes[i]), int(nodes[i + step])))
    return links


def _compare(most_bits: int):
    schema = pa.schema([("node", pa.int64()), ("other", pa.int64())])

    def links_of(table: pa.Table) -> Iterator[pa.RecordBatch]:
        prints = table["print"].to_numpy().view(np.uint64)
        nodes = table["node"].to_numpy()
        near = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int16)
        cells = np.stack([table[c].to_numpy() for c in CELL_KEY])
        cuts = np.flatnonzero((cells[:, 1:] != cells[:, :-1]).any(axis=0)) + 1
        found = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(prints)]):
            if b - a > 1:
                order = a + np.argsort(near[a:b, 0], kind="stable")
                found += _linked(near[order], prints[order], nodes[order], most_bits)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A batch's last cell can go on in the next one and waits for it."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            if not len(table):
                continue
            same = np.logical_and.reduce([table[c].to_numpy() == table[c][-1].as_py() for c in CELL_KEY])
            start = int(np.argmax(same))
            yield from links_of(table.slice(0, start)) if start else ()
            held = table.slice(start).combine_chunks()
        if held is not None:
            yield from links_of(held)

    return compare


CELL_KEY = ["choice", "bits", "first", "second"]


def close_links(prints: DataFrame, most_bits: int = 3) -> DataFrame:
    """Links between different fingerprints within ``most_bits`` bits, enough to join every group.

    ``prints`` has ``print``, all different, and ``node``, the number to link.
    """
    keyed = prints.select("print", "node", F.explode(block_keys(F.col("print"), most_bits)).alias("key")).select(
        "print", "node", "key.choice", "key.bits")
    crowds = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / CELL).cast("int")
    own = F.pmod(F.hash("print"), parts)
    cell = F.explode(F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(
        F.least(i, own).alias("first"), F.greatest(i, own).alias("second"))))
    cells = (keyed.join(crowds, ["choice", "bits"]).withColumn("cell", cell)
             .select("print", "node", "choice", "bits", "cell.first", "cell.second"))
    return (cells.repartition(*CELL_KEY).sortWithinPartitions(*CELL_KEY)
            .mapInArrow(_compare(most_bits), "node long, other long"))


def near_copies(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every row of ``docs``."""
    prints = reliable_checkpoint(docs.select("doc_id", simhash(words)("text").alias("print")))
    texts = reliable_checkpoint(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    groups = smallest_reachable(close_links(texts.where("node IS NOT NULL"), most_bits))
    named = texts.join(groups, "node", "left").select(
        F.col("print").alias("of"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, F.col("print") == F.col("of")).select("doc_id", "print", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """The documents without near copies: of every group, the one with the smallest id stays.

    Rows that repeat the id that stays are dropped; rows without an id all stay.
    """
    kept = near_copies(docs, words, most_bits).where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return rows.unionByName(docs.where("doc_id IS NULL"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copies(spread(docs)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
