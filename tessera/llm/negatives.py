"""Mine hard negatives: for an anchor and a row like it, rows of other labels that score nearly as high.

Scores are inner products.  Rows are found by threshold joins on an inverted
index, in blocks of bounded size:

1. The index lists the components of the vectors by dimension, the heaviest
   dimension first.  A vector's last components stay out of it once their norm
   is too small to reach the threshold alone.
2. Partial scores are added up dimension by dimension.  A vector leaves as soon
   as its score so far and the norms of what remains can't reach any threshold.
   The others are scored in full.
3. An anchor starts with a high threshold.  It is lowered, and the join run
   again, until every window of scores that the anchor asks for is full or has
   been searched to its end.

The first join finds the positives, the second one the negatives, whose windows
follow from the positives' scores.  Each block returns no more rows per window
than are asked for.

Rows without an id or a label, and vectors that are null, of another length than
most, or hold a null or non-finite component take no part.  Of rows that share
an id, the one with the smallest vector counts, then the smallest label.  Ties
go to the smaller id.  An anchor without positives, or a positive without
negatives, gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint

#: Most rows and anchors that meet in one task, and dimensions that are added up between two prunings.
ROWS, ANCHORS, STEP = 8_192, 1_024, 8
#: Thresholds tried, as shares of the highest score that the lengths allow; after these, all scores.
LEVELS = (0.5, 0.3, 0.2, 0.1, 0.0)
FOUND = "anchor_id long, of long, vec_id long, score double"


def _remaining(vectors: np.ndarray) -> np.ndarray:
    """Norm of every vector from each dimension on."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.append(np.sqrt(squares), np.zeros((len(vectors), 1)), axis=1)


def threshold_join(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an anchor and a row that can score ``least`` of the anchor or more; no such pair is left out."""
    heavy = np.argsort(-(rows ** 2).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, heavy], rows[:, heavy]
    asked, rest = _remaining(anchors), _remaining(rows)
    # Rounding must not cost a pair that lies exactly on its threshold.
    least = least - 1e-9 * (1 + asked[:, 0] * rest[:, 0].max(initial=0))
    lengths = asked[:, 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.where(lengths > 0, least / lengths, -np.inf).min()
    # A row is listed in the dimensions before the first one from which its remaining norm stays below the reach.
    listed = (rest[:, :-1] >= reach).sum(axis=1)
    at = np.argsort(-listed, kind="stable")
    found, score = [], np.zeros((len(anchors), len(at)))
    for start in range(0, rows.shape[1] + STEP, STEP):
        possible = score + asked[:, min(start, rows.shape[1])][:, None] * rest[at, min(start, rows.shape[1])]
        possible = possible >= least[:, None]
        ended = listed[at] <= start
        pairs = np.nonzero(possible[:, ended])
        found.append((pairs[0], at[ended][pairs[1]]))
        stay = ~ended & possible.any(axis=0)
        at, score = at[stay], score[:, stay]
        if not len(at):
            break
        part = slice(start, start + STEP)
        score += anchors[:, part] @ rows[at, part].T
    return tuple(np.concatenate(x) for x in zip(*found))


def fill_windows(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], alike: bool, k: int,
                 share: float) -> Iterator[tuple[int, int, int, float]]:
    """The ``k`` highest rows of every window of every anchor: anchor, window, row and score.

    ``anchors`` and ``rows`` have ``id``, ``label`` and ``vector``.  A window
    ``of`` an anchor reaches from its ``top`` down to ``share`` percent of it.
    """
    longest = np.sqrt((rows["vector"] ** 2).sum(axis=1)).max(initial=0)
    lengths = np.sqrt((anchors["vector"] ** 2).sum(axis=1))
    ends = np.array([min(share * top / 100 for top in tops) for tops in anchors["top"]])
    waiting = np.arange(len(lengths))
    for level in (*LEVELS, -np.inf):
        least = np.full(len(waiting), -np.inf) if np.isinf(level) else level * lengths[waiting] * longest
        least = np.maximum(least, ends[waiting])
        a, r = threshold_join(anchors["vector"][waiting], rows["vector"], least)
        fits = (anchors["label"][waiting[a]] == rows["label"][r]) == alike
        fits &= anchors["id"][waiting[a]] != rows["id"][r]
        a, r = a[fits], r[fits]
        score = (anchors["vector"][waiting[a]] * rows["vector"][r]).sum(axis=1)
        sure = score >= least[a]
        a, r, score = a[sure], r[sure], score[sure]
        order = np.lexsort((rows["id"][r], -score, a))
        a, r, score = a[order], r[order], score[order]
        still = []
        for n, (start, end) in enumerate(zip(np.searchsorted(a, range(len(waiting))),
                                             np.searchsorted(a, range(len(waiting)), "right"))):
            own, full = waiting[n], []
            for of, top in zip(anchors["of"][own], anchors["top"][own]):
                first = start + np.searchsorted(-score[start:end], -top)
                best = [i for i in range(first, min(first + k, end)) if 100 * score[i] >= share * top]
                full.append((of, best, len(best) == k or least[n] <= share * top / 100))
            if all(done for *_, done in full):
                yield from ((anchors["id"][own], of, rows["id"][r[i]], score[i]) for of, best, _ in full for i in best)
            else:
                still.append(own)
        waiting = np.array(still, np.int64)
        if not len(waiting):
            return


def _columns(table: pa.Table) -> dict[str, np.ndarray]:
    found = {name: table[name].to_numpy() for name in ("id", "label")}
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    found["vector"] = flat.reshape(len(table), -1)
    return found | {name: table[name].to_pylist() for name in ("of", "top") if name in table.column_names}


def _best(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], alike: bool, k: int, share: float) -> DataFrame:
    """The ``k`` highest rows of every window over all blocks, with their ``rank``."""
    parts, asking = (max(1, -(-n // most)) for n, most in zip(counts, (ROWS, ANCHORS)))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = rows.select("*", block(parts).alias("part"), every(asking).alias("asks"))
    asked = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], every(parts).alias("part"),
                           block(asking).alias("asks"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(fill_windows(_columns(right), _columns(left), alike, k, share)) if len(left) and len(right) else []
        columns = zip(*found) if found else [[]] * 4
        return pa.table([pa.array(x, t) for x, t in zip(columns, [pa.int64()] * 3 + [pa.float64()])],
                        names=["anchor_id", "of", "vec_id", "score"])

    best = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return (stored.groupBy("part", "asks").cogroup(asked.groupBy("part", "asks")).applyInArrow(search, FOUND)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   share: float = 80) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Per anchor, its
    ``positives`` highest rows of the same label are taken, and per positive the
    ``negatives`` highest rows of other labels that score no more than it and at
    least ``share`` percent of it.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.struct(F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("long").alias("label"))
        .alias("own")).groupBy("id").agg(F.min("own").alias("own"), F.max("asks").alias("asks"))
    rows = reliable_checkpoint(rows.select("id", "own.*", "asks"))
    size = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").first()
    size, *counts = size or (0, 0, 0)
    rows = rows.where((F.size("vector") == size) & (F.size("vector") > 0))
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    all_scores = anchors.withColumns({"of": F.array(F.lit(0).cast("long")), "top": F.array(F.lit(float("inf")))})
    like = reliable_checkpoint(_best(rows, all_scores, counts, True, positives, float("-inf")))
    windows = like.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("like"))
    asked = anchors.join(windows, "id").select(
        "id", "vector", "label", F.col("like.vec_id").alias("of"), F.col("like.score").alias("top"))
    unlike = _best(rows, asked, counts, False, negatives, share)
    scores = like.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return unlike.withColumnRenamed("of", "positive_id").join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
