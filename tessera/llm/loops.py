"""Find stretches of text that loop, such as a model or a scraper stuck on a phrase, and keep one turn of each.

A run is a stretch of consecutive words with a smallest period, at least three
times as long as it, that can't be extended.  Runs are found in the suffix array
of the words, without a tree:

1. The ranks of all stretches of 1, 2, 4, ... words give the suffix array, its
   inverse and the common prefixes (LCP) of neighbours.
2. The LCP array splits every interval where its common prefix is shortest.  For
   each suffix ``i`` on the smaller side, the inverse array tells whether
   ``i - depth`` or ``i + depth`` lies on the other side.  If so, two equal
   stretches of ``depth`` words follow each other and no third one does.
3. Such a square is moved to the left as long as it stays one.  Squares that
   reach the same stretch are one run; the shortest is its period.

Each suffix is on the smaller side at most log(n) times, so a text of n words
takes about n log(n) steps, whatever it repeats.  Texts in which no ``LEAST * 2 / 3``
words occur twice have no run and skip the suffix array.  Documents are searched
where they are stored; nothing is shuffled.  A task needs about 350 bytes for
each word of its longest text.

Null and empty texts have no words and no runs.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stretches import stretch_hashes

#: Least words of a run, and least times that its period fits in.
LEAST, TURNS = 24, 3
#: Words of several texts that are searched together, and candidates that are tested at once.
WORDS, TESTS = 200_000, 1_000_000


def stretch_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words from every place, until all differ."""
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    size = 1
    while ranks[-1].max() < len(words) - 1:
        after = np.zeros(len(words), np.int64)
        after[:-size] = ranks[-1][size:] + 1
        ranks.append(np.unique(ranks[-1] * (len(words) + 1) + after, return_inverse=True)[1].astype(np.int64))
        size *= 2
    return ranks


def common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """Number of equal words from places ``a`` and ``b`` on, or before them."""
    length, last = np.zeros(len(a), np.int64), len(ranks[0]) - 1
    for level in range(len(ranks) - 1, -1, -1):
        size = 1 << level
        x, y = (a - length - size, b - length - size) if back else (a + length, b + length)
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) <= last)
        same = ranks[level][np.clip(x, 0, last)] == ranks[level][np.clip(y, 0, last)]
        length += np.where(inside & same, size, 0)
    return length


def splits(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place in the LCP array, the interval of suffixes that it splits: first one, and one after the last."""
    first, after, open_ = [0] * len(lcp), [len(lcp)] * len(lcp), []
    for at, depth in enumerate(lcp.tolist()):
        while open_ and open_[-1][1] > depth:
            after[open_.pop()[0]] = at
        first[at] = open_[-1][0] if open_ else 0
        open_.append((at, depth))
    return np.array(first, np.int64), np.array(after, np.int64)


def _smaller_sides(lcp: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Suffixes on the smaller side of every split, by their place in the suffix array.

    Each comes with the depth of the split and the bounds of the other side.
    """
    first, after = splits(lcp)
    at = np.flatnonzero(lcp)
    left = at - first[at] <= after[at] - at
    own = np.where(left, first[at], at), np.where(left, at, after[at])
    other = np.where(left, at, first[at]), np.where(left, after[at], at)
    size = own[1] - own[0]
    group = np.cumsum(size) // TESTS
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(group)) + 1):
        each = np.repeat(part, size[part])
        place = np.arange(len(each)) - np.repeat(np.cumsum(size[part]) - size[part], size[part]) + own[0][each]
        yield place, lcp[at[each]], other[0][each], other[1][each]


def runs_of(words: np.ndarray) -> np.ndarray:
    """Start, length and period of every run of at least ``LEAST`` words and ``TURNS`` periods, in this order."""
    if len(words) < LEAST:
        return np.empty((0, 3), np.int64)
    ranks = stretch_ranks(words)
    inverse = ranks[-1]
    suffixes = np.argsort(inverse)
    lcp = np.append(0, common(ranks, suffixes[:-1], suffixes[1:]))
    found = []
    for place, depth, low, high in _smaller_sides(lcp):
        for partner in (suffixes[place] - depth, suffixes[place] + depth):
            there = np.flatnonzero((partner >= 0) & (partner < len(words)))
            rank = inverse[partner[there]]
            there = there[(rank >= low[there]) & (rank < high[there])]
            start, period = np.minimum(partner, suffixes[place])[there], depth[there]
            turned = common(ranks, start, start + period, back=True)
            run = np.stack([start - turned, turned + 2 * period, period], axis=1)
            found.append(run[run[:, 1] >= np.maximum(LEAST, TURNS * period)])
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    again = np.append(False, (runs[1:, :2] == runs[:-1, :2]).all(axis=1)) if len(runs) else []
    return runs[~np.asarray(again, bool)]


def _search(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The runs of every text.  No two texts share a number for a word, so they can be searched as one."""
    number = count().__next__
    coded = [np.fromiter(map(defaultdict(number).__getitem__, words), np.int64, len(words)) for words in texts]
    twice = -(-LEAST * (TURNS - 1) // TURNS)
    looping = []
    for words in coded:
        hashes = np.sort(stretch_hashes(words.astype(np.uint64), twice))
        looping.append(bool((hashes[1:] == hashes[:-1]).any()))
    joined = [words for words, loops in zip(coded, looping) if loops]
    runs = runs_of(np.concatenate(joined)) if joined else np.empty((0, 3), np.int64)
    end = 0
    for words, loops in zip(coded, looping):
        start, end = end, end + len(words) * loops
        own = runs[np.searchsorted(runs[:, 0], start):np.searchsorted(runs[:, 0], end)] if loops else runs[:0]
        yield own - [start, 0, 0]


def _one_turn(words: list[bytes], runs: np.ndarray) -> str:
    """The text without the words that a run holds after its first period."""
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edge)[:-1] == 0
    return b" ".join(w for w, keep in zip(words, kept.tolist()) if keep).decode()


def _judge(texts: pd.Series) -> pd.DataFrame:
    """Runs and remaining text of every text, some ``WORDS`` at a time."""
    rows, waiting, size = [], [], 0

    def search() -> None:
        for words, runs in zip(waiting, _search(waiting)):
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs.tolist()],
                         _one_turn(words, runs) if len(runs) else b" ".join(words).decode()))
        waiting.clear()

    for text in texts:
        waiting.append((text or "").encode().split())
        size += len(waiting[-1])
        if size >= WORDS:
            search()
            size = 0
    search()
    return pd.DataFrame(rows, columns=["runs", "text"])


def find_loops(docs: DataFrame) -> DataFrame:
    """``doc`` (the row as it came) and ``found``: its runs by place, and its words with one turn of each run."""
    judge = F.pandas_udf(_judge, "runs array<struct<start: long, length: long, period: long>>, text string")
    return docs.select(F.struct("*").alias("doc"), judge(F.col("text")).alias("found"))


def _tightest(runs: Column) -> Column:
    """The run with the most turns; of several, the first."""
    better = lambda best, run: F.coalesce(run["length"] * best["period"] > best["length"] * run["period"], F.lit(True))
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.reduce(runs, none, lambda best, run: F.when(better(best, run), run).otherwise(best))


def loop_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, the one with the most turns, and digests of all runs and the remaining text."""
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    lines = F.array_join(F.transform("found.runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return find_loops(docs).withColumn("most", _tightest(F.col("found.runs"))).select(
        "doc.doc_id", F.size("found.runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("found.text", 256).alias("collapsed_sha256"))
