"""Repeated passages against a brute-force search, on made-up texts."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import passages, stretches

DOCS = "doc_id long, text string, single string, kept long"


def expected(rows, length):
    """Words, removed words and remaining text of every document, by comparing all stretches."""
    split = {i: (t or "").encode().split() for i, t in rows}
    seen, result = set(), {}
    for i in sorted(split):
        words, gone = split[i], set()
        for at in range(len(words) - length + 1):
            stretch = tuple(words[at:at + length])
            if stretch in seen:
                gone |= set(range(at, at + length))
            seen.add(stretch)
        result[i] = len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    word = lambda n: "".join(rng.choices("abcde", k=n))
    prose = lambda n: " ".join(word(rng.randint(1, 3)) for _ in range(n))
    notice, parts = prose(60), [prose(25) for _ in range(12)]
    rows = [(i, prose(rng.randint(0, 80)) + "\n" + " ".join(rng.sample(parts, rng.randint(0, 3))) + "\t"
             + (notice if i % 3 == 0 else "")) for i in range(150)]
    rows += [(200 + i, rows[6][1]) for i in range(40)]
    near = rows[9][1].split(" ")
    rows += [(300 + i, " ".join(near[:i] + ["new"] + near[i + 1:])) for i in range(30)]
    rows += [(400, None), (401, ""), (402, " \n "), (403, "la " * 5_000), (404, "la " * 19), (405, "x y " * 30),
             (406, "tu ba la " * 400), (407, rows[3][1] + " " + rows[3][1]), (-1, notice)]
    return rows


@pytest.mark.parametrize("length", [20, 8, 3])
def test_words_and_texts_equal_brute_force(spark, rows, length):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS).repartition(5)
    found = passages.remove_repeated_passages(docs, length).select("doc.*", "kept").collect()
    want = expected(rows, length)
    assert len(found) == len(rows)
    for row in found:
        kept = row[-1]
        assert (kept.n_words, kept.n_removed, kept.text or "") == want[row.doc_id]
        assert sum(r["size"] for r in kept.repeats) == kept.n_removed and (kept.text is None) == (row.text is None)


def test_rows_without_id_or_with_a_repeated_one(spark, rows):
    text = rows[0][1] + rows[3][1]
    odd = [(None, text, "", 0), (None, text, "", 0), (5, text, "", 0), (5, text, "", 0), (5, rows[9][1], "", 0)]
    found = passages.remove_repeated_passages(spark.createDataFrame(odd, DOCS)).select("doc.doc_id", "kept.*").collect()
    assert len(found) == 5 and all(r.n_removed == 0 for r in found if r.doc_id is None)
    equal = [r.text for r in found if r.doc_id == 5 and r.n_words == len(text.split())]
    assert len(equal) == 2 and equal[0] == equal[1]
    assert passages.remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_query_gives_counts_and_digest_of_the_kept_text(spark, rows, tmp_path):
    spark.createDataFrame([(i, t, "", 0) for i, t in rows], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
             for r in passages.unrepeated_passages(spark, str(tmp_path)).collect()}
    assert found == {i: (n, gone, hashlib.sha256(text.encode()).hexdigest())
                     for i, (n, gone, text) in expected(rows, 20).items()}


def test_equal_stretches_have_equal_anchors():
    words = np.random.default_rng(1).integers(0, 50, 3_000).astype(np.uint64)
    twice = np.concatenate([words, words[100:900]])
    hashes, first, size = passages.anchors(twice, np.array([len(twice)]), 20)
    of = np.repeat(hashes, size)
    assert len(of) == len(twice) - 19 and (of[3_000:] == of[100:881]).all()


def test_word_hashes_tell_words_apart_and_texts_do_not_touch():
    texts = ["ab c\tab", None, "", "c", "x\x00 x", "é" * 40 + " " + "é" * 41, "  ab\x85c ", "12345678 123456789", "w" * 17]
    for start in (0, 2):
        hashes, counts = stretches.word_hashes(pa.array(texts).slice(start))
        words = [(t or "").encode().split() for t in texts[start:]]
        assert counts.tolist() == [len(w) for w in words]
        flat = [w for own in words for w in own]
        assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))
    assert stretches.word_hashes(pa.array([], pa.string()))[1].tolist() == []
