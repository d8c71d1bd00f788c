"""Looping stretches against a brute-force search, on made-up texts."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from tessera.llm import loops


def expected(words, least=24):
    """All runs, by trying every period and extending every place where it holds."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(least, 3 * period):
                    found.setdefault((start, at - start), period)
                start = at - period + 1
    return sorted((*place, period) for place, period in found.items())


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("ab" if seed % 3 == 0 else "abcdefghijkl")
    words = []
    while len(words) < 40 + seed % 200:
        part = [word() for _ in range(rng.randint(1, 12))]
        words += part * rng.choice([1, 1, 2, 3, 7, 20]) + part[:rng.randint(0, len(part))]
    return words


@pytest.fixture(scope="module")
def texts():
    texts = {i: " ".join(made_up(i)) for i in range(150)}
    texts |= {500: None, 501: "", 502: " \n", 503: "la " * 20_000, 504: "la " * 23, 505: "la\n" * 24, 506: texts[7],
              507: "tu ba " * 12, 508: " ".join(map(str, range(300))), 509: "x " * 30 + "y " * 30}
    return texts


def test_runs_equal_brute_force():
    for seed in range(300):
        words = np.array([ord(w) for w in made_up(seed)])
        assert loops.runs_of(words).tolist() == [list(r) for r in expected(words.tolist())]


def test_report_equals_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()],
                                 "doc_id long, text string, runs string, doc int").repartition(3)
    rows = loops.loop_report(docs.union(docs.where("doc_id = 3"))).collect()
    assert len(rows) == len(texts) + 1
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        runs = expected(words) if row.doc_id != 503 else [(0, 20_000, 1)]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert tuple(row) == (
            row.doc_id, len(runs), *best, best[2] and 1000 * best[1] // best[2],
            digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in gone)))
    assert loops.loop_report(docs.limit(0)).count() == 0


def test_texts_searched_together_do_not_mix(monkeypatch):
    texts = [[w.encode() for w in made_up(i)] for i in range(60)]
    together = [runs.tolist() for runs in loops._search(texts)]
    assert together == [next(loops._search([words])).tolist() for words in texts]
    monkeypatch.setattr(loops, "TESTS", 7)
    assert together == [runs.tolist() for runs in loops._search(texts)]
