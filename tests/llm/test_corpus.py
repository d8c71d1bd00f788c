"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import (language, lines, mixing, neighbours, packing, preference, pseudonyms, quality_rules, simhash,
                         url_lists)
from tessera.operators.components import smallest_reachable

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the and ing er on th ou re", "es": "ción de los ado que ue os ar"}


def prose(seed, words, lang="en"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose in two languages over twelve sources, copies, a shared notice, and odd rows."""
    notice = "All rights are reserved here"
    rows = []
    for i in range(240):
        lang = "es" if i % 3 == 0 else "en"
        text = prose(i, 60 + i % 50, lang) + ("\n" + notice if i % 5 == 0 else "")
        rows.append((i, text, lang, f"site{i % 12}", len(text)))
    rows += [(1000 + i, rows[7][1], "en", "site1", None) for i in range(5)]
    rows += [(2000, None, "en", "site1", 0), (2001, "", None, None, 0), (2002, "?! 12", "en", None, 5),
             (2003, "word " * 30_000, "en", "site2", 150_000), (None, prose(1, 60), "en", "site3", 1)]
    return spark.createDataFrame(rows + [rows[3]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_reaches_targets_and_reruns_agree(corpus, empty):
    rows = mixing.weighted_mix(corpus).select("doc.*", "size", "source_size", "target", "copies").collect()
    assert len(rows) == corpus.count() and all(0 <= r.copies <= 3 for r in rows)
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(sum(r.source_size for r in sources.values()))
    for name, one in sources.items():
        taken = sum(r.copies * r.size for r in rows if r.source == name)
        assert one.target <= 3 * one.source_size and abs(taken - one.target) <= max(
            0.1 * one.target, *[r.size for r in rows if r.source == name])
    again = mixing.weighted_mix(corpus.repartition(7)).select("doc.doc_id", "copies").collect()
    assert sorted(map(str, again)) == sorted(str(type(again[0])(doc_id=r.doc_id, copies=r.copies)) for r in rows)
    assert mixing.weighted_mix(empty).count() == 0


def test_targets_share_what_a_small_source_cannot_take(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)],
                                    "source string, source_size long, weight double")
    assert {r.source: r.target for r in mixing.target_sizes(sources).collect()} == pytest.approx(
        {"a": 30.0, "b": 120.0, "c": 60.0})


def test_pieces_rebuild_every_document_without_padding(corpus, empty, spark):
    texts = ["a b", " two  blanks ", "line\n next", "x <|endoftext|> y", "don't 12 ça,  va", "", "tab\t end "]
    odd = spark.createDataFrame([(5000 + i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    docs = corpus.where("doc_id != 3").union(odd)
    pieces = packing.pack_documents(docs.coalesce(2), packing.ranks_path(), capacity=256).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, sequences = {}, {}
    for p in pieces:
        found.setdefault(p.doc_id, {})[p.start] = np.frombuffer(p.token_ids, "<u4")
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for row in docs.collect():
        ids = np.concatenate([found[row.doc_id][k] for k in sorted(found[row.doc_id])]).tolist()
        assert ids == reference.encode(row.text or "", add_special_tokens=False).ids + [1]
    for places in sequences.values():
        total = 0
        for offset, length in sorted(places):
            assert offset == total
            total += length
        assert total <= 256 and total & total - 1 == 0
    assert packing.pack_documents(empty, packing.ranks_path()).count() == 0


def test_very_long_white_space_is_packed(spark):
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_500_000]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], DOCS)
    pieces = packing.pack_documents(docs.coalesce(1), packing.ranks_path()).collect()
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = b"".join(p.token_ids for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids + [1]


def test_best_fill_equals_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        room, sums = rng.randint(0, 80), {0}
        for length, n in counts.items():
            sums |= {s + length * k for s in sums for k in range(n + 1)}
        used = packing.best_fill(counts, room)
        assert all(n <= counts[x] for x, n in used.items())
        assert sum(x * n for x, n in used.items()) == max(s for s in sums if s <= room)


def test_language_of_unseen_documents(corpus, empty):
    rows = language.predict_languages(corpus).select(
        "doc.doc_id", "doc.lang", F.col("found.lang").alias("guess"), "found.rejected").collect()
    told = [r for r in rows if r.doc_id is not None and r.doc_id < 1000]
    assert np.mean([r.guess == r.lang for r in told]) > 0.97
    assert {r.doc_id for r in rows if r.rejected} >= {2000, 2001, 2002}
    assert language.predict_languages(empty).count() == 0


def test_language_with_few_texts_among_many_copies_is_learned(spark):
    copies = spark.range(20_000).select(F.lit("es").alias("lang"), F.lit(prose(1, 60, "es")).alias("text"))
    others = spark.createDataFrame([("en", prose(i, 60)) for i in range(50)], "lang string, text string")
    assert language.fit_dictionaries(copies.union(others)).keys() == {"en", "es"}


def test_repeated_lines_stay_in_one_document(corpus, empty):
    rows = lines.remove_repeated_lines(corpus, least_sites=12).select("doc.doc_id", "text", "doc.text").collect()
    assert [r.doc_id for r in rows if "All rights" in (r[1] or "")] == [0]
    assert all(r[1] == r[2] for r in rows if r[2] is None or "All rights" not in r[2])
    assert lines.remove_repeated_lines(empty).count() == 0


def test_long_lines_need_few_sites_and_short_ones_many(spark):
    def left(sites, line, on):
        docs = spark.createDataFrame([(i, f"{prose(i, 9)}\n{line if i < on else i}", "en", f"site{i}", 0)
                                      for i in range(sites)], DOCS)
        return sum(line in r.text for r in lines.remove_repeated_lines(docs).select("text").collect())

    notice, reply = "Released under the MIT License.", "I do not know."
    assert [left(20, notice, 4), left(4, notice, 3), left(20, notice, 2)] == [1, 1, 2]
    assert [left(20, reply, 9), left(20, reply, 10), left(6, reply, 4)] == [9, 1, 1]
    passage = "本网站的所有内容均受版权保护未经书面许可不得转载或复制"
    assert [left(20, passage, 3), left(20, "Home", 10), left(20, "Home", 11), left(6, "}", 6)] == [1, 10, 1, 6]


def test_simhash_groups_equal_brute_force(spark, corpus, empty):
    near = [(3000 + i, prose(7, 400) + f" {i}", "en", "s", 0) for i in range(40)]
    docs = corpus.union(spark.createDataFrame(near, DOCS))
    rows = simhash.near_copies(docs).collect()

    def plain(text):
        words = (text or "").lower().split()
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    wanted = {r.doc_id: plain(r.text) for r in docs.collect() if r.doc_id != 2003}
    assert all(r["print"] % 2 ** 64 == wanted[r.doc_id] for r in rows if r.doc_id != 2003)
    prints = {r["print"] % 2 ** 64 for r in rows}
    group = {p: p for p in prints}
    for _ in range(len(prints)):
        new = {p: min(group[q] for q in prints if (p ^ q).bit_count() <= 3) for p in prints}
        if new == group:
            break
        group = new
    least = {}
    for r in rows:
        if r.doc_id is not None:
            own = group[r["print"] % 2 ** 64]
            least[own] = min(least.get(own, r.doc_id), r.doc_id)
    assert all(r.component_id == least[group[r["print"] % 2 ** 64]] for r in rows if r.doc_id is not None)
    kept = simhash.keep_one_of_each(docs)
    assert kept.where("doc_id IS NOT NULL").count() == len(least) and kept.columns == docs.columns
    assert simhash.near_copies(empty).count() == 0


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)
    rng = random.Random(2)
    prints = list({sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(200)})
    rows = spark.createDataFrame([(p - (p >> 63 << 64), i) for i, p in enumerate(prints)], "print long, node long")
    reached = {r.node: r.component for r in smallest_reachable(simhash.close_links(rows)).collect()}
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [reached.get(i, i) for i in range(len(prints))] == group


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 48)) * rng.uniform(0.5, 2, (600, 1))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 48), (902, [None] * 48), (903, [float("nan")] * 48), (904, [1.0]), (None, rows[1][1])]
    found = neighbours.nearest_vectors(spark.createDataFrame(rows + odd + rows[:40], "vec_id long, embedding array<double>"),
                                       F.col("vec_id") % 20 == 0, k=20).collect()
    assert len(found) == 30 * 20
    hits = 0
    for q in range(0, 600, 20):
        score = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:20]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.98 * len(found)


def test_certified_cutoffs_reject_few_good_documents(spark, empty):
    # made-up documents: good ones are prose, bad ones carry symbols
    good = [(i, prose(i, 60), "en", "s", 0) for i in range(3000)]
    bad = [(9000 + i, prose(i, 60).replace(" ", "### "), "en", "s", 0) for i in range(30)]
    docs = spark.createDataFrame(good + bad, DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") < 9000).cast("int").alias("quality"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert np.mean([kept[i] for i in range(3000)]) >= 0.98 and not any(kept[9000 + i] for i in range(30))
    assert all(r.kept for r in quality_rules.judge_quality(docs, labels.limit(0)).collect())
    assert quality_rules.judge_quality(empty, labels).count() == 0


def test_certified_limit_on_false_rejections_holds(spark):
    # 400 made-up strata of 600 good documents each; how many a step rejects in truth is known
    draw = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(2.0 ** 53)
    good = spark.range(400 * 600).select((F.col("id") % 400).alias("stratum"), F.array(
        F.lit(0.0), F.lit(0.0), F.lit(0.0), 15 * F.pow(F.lit(1 / 3), 20 * draw)).alias("values"))
    strata = quality_rules.certified_cutoffs(good, most_rejected=0.02, error=0.05 * 400).collect()
    truth = [np.log(15 / r.cutoffs[3]) / np.log(3) / 20 for r in strata if r.cutoffs]
    assert len(truth) > 350 and np.mean(np.array(truth) > 0.02) * len(truth) / 400 <= 0.08
    few = quality_rules.certified_cutoffs(good.where("id < 40000"), 0.02, 0.05).collect()
    assert all(r.cutoffs is None for r in few)


def test_measures_and_binomial_bound(spark):
    text = "a b c d\na b c e\n\n a b c d\na b c d #x"
    row = spark.createDataFrame([(text,)], "text string").select(quality_rules.measures(F.col("text")).alias("m")).first().m
    words = text.split()
    twice = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(twice) if twice.count(w) > 1 for k in range(3)}
    assert tuple(row) == (len(words), sum(map(len, words)), 1, 0, len(covered))
    limits = spark.createDataFrame([(n,) for n in (0, 10, 500, 40_000)], "n long").select(
        "n", quality_rules.most_failures(F.col("n"), 0.02, F.lit(0.01)).alias("k")).collect()
    for n, k in limits:
        chance, total, exact = 0.98 ** n if n < 5000 else None, 0.0, -1
        if chance is None:
            logs = np.cumsum([n * np.log(0.98)] + [np.log((n - i) / (i + 1) * 0.02 / 0.98) for i in range(1000)])
            exact = int(np.flatnonzero(np.cumsum(np.exp(logs)) <= 0.01)[-1])
        else:
            for i in range(n + 1):
                total += chance
                chance *= (n - i) / (i + 1) * 0.02 / 0.98
                if total > 0.01:
                    break
                exact = i
        assert k == exact


def test_preferences_rank_held_out_documents(spark, empty):
    # made-up documents: the bad half shouts
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper() + "!!", "en", "s", 0) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, 0), (901, "", None, None, 0)], DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 100")
    model = preference.learn_preference(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", preference.quality_score(model)("text").alias("s")).collect()}
    assert min(scores[i] for i in range(101, 200, 2)) > max(scores[i] for i in range(100, 200, 2))
    assert all(0 <= s <= 1 for s in scores.values())
    unlearned = preference.quality_score(preference.learn_preference(docs, labels.limit(0)))
    assert all(r.s == pytest.approx(0.3) for r in docs.select(unlearned("text").alias("s")).collect())


def test_preferences_are_learned_from_every_labelled_document(spark):
    rows = spark.range(3_000).select(F.col("id").alias("doc_id"), F.array(F.col("id").cast("double")).alias("x"),
                                     (F.col("id") % 300 != 0).alias("good"))
    groups = preference.groups_of_both(rows, 2_990, 10).collect()
    assert sorted(x[0] for g in groups for x in g.better) == [i for i in range(3_000) if i % 300]
    assert {x[0] for g in groups for x in g.worse} == set(range(0, 3_000, 300))
    assert all(len(g.worse) == 10 for g in groups)


def test_pseudonyms_keep_formats_and_links():
    # made-up personal data
    key = b"test"
    first, n = pseudonyms.pseudonymize("card 4111 1111 1111 1111, born 1980-02-29, mail Jo.Doe7@x.org, ip 10.0.0.7", key)
    second, _ = pseudonyms.pseudonymize("4111-1111-1111-1111 and 29.02.1980", key)
    assert n == 4 and "4111" not in first and "1980-02-29" not in first and "Jo.Doe7" not in first
    digits = first[5:24].replace(" ", "")
    assert second[:19].replace("-", "") == digits and pseudonyms._check_digit(digits[:-1]) == digits[-1]
    day = first.split("born ")[1][:10].split("-")
    assert second.endswith(".".join(reversed(day)))
    for text in ("4111 1111 1111 1112", "1980-02-31", "300.1.1.1", "version 3.0", "", None):
        assert pseudonyms.pseudonymize(text, key) == (text, 0)
    for size in (1, 10, 97, 1000):
        assert sorted(pseudonyms.permute(i, size, key, "x") for i in range(size)) == list(range(size))


def test_phone_numbers_of_four_languages_get_pseudonyms():
    # made-up phone numbers
    for text in ("+33 1 23 45 67 89", "01 23 45 67 89", "0612345678", "+49 30 1234567", "+49 (0)30 1234567", "030 12345678",
                 "(030) 123 45 67", "0049 30 12345678", "612 34 56 78", "+34 91 234 56 78", "+1 (301) 555-0346", "301-555-0346"):
        new, n = pseudonyms.pseudonymize(f"call {text}, 24 hours", b"test")
        assert n == 1 and text not in new and new.endswith(", 24 hours")
        assert [c.isdigit() or c for c in new[5:-10]] == [c.isdigit() or c for c in text]
    for text in ("+33 1 23 45 67 89", "01 23 45 67 89", "0612345678", "+49 30 1234567", "612 34 56 78"):
        assert pseudonyms.pseudonymize(f"{text} 24 hours", b"test")[0] == pseudonyms.pseudonymize(text, b"test")[0] + " 24 hours"
    home, abroad = (pseudonyms.pseudonymize(x, b"test")[0] for x in ("01 23 45 67 89", "+33 1 23 45 67 89"))
    assert home[1:] == abroad[4:]
    for text in ("02139-4307", "01-02-2024 10:30", "0.123456789", "0054994038693466", "00 12 13"):
        assert pseudonyms.pseudonymize(text, b"test") == (text, 0)


def test_cards_beside_other_digits_get_pseudonyms():
    # made-up card and account numbers
    card, account = "4111 1111 1111 1111", "BE68 5390 0754 7034"
    for number in (card, card.replace(" ", "-"), account):
        alone, _ = pseudonyms.pseudonymize(number, b"test")
        assert alone != number
        for after in (" 123", " 12/26", " 2026"):
            assert pseudonyms.pseudonymize(number + after, b"test") == (alone + after, 1)
    alone, _ = pseudonyms.pseudonymize(card, b"test")
    assert pseudonyms.pseudonymize(f"{card}-123", b"test") == (f"{alone}-123", 1)
    assert pseudonyms.pseudonymize(f"123 {card}", b"test") == (f"123 {alone}", 1)
    assert pseudonyms.pseudonymize(f"{card} 123 {card}", b"test") == (f"{alone} 123 {alone}", 2)


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame(
        [("bad.org", "2024-01-10", True), ("bad.org", "2024-01-10", True), ("bad.org", "2024-02-01", False),
         ("ok.org/ads", "2024-01-01", True), (None, "2024-01-01", True)],
        "pattern string, changed_at string, added boolean").withColumn("changed_at", F.to_timestamp("changed_at"))
    captures = spark.createDataFrame(
        [(1, "http://bad.org/x", "2024-01-09"), (2, "https://www.Bad.org:80/x?q", "2024-01-10"), (3, "http://bad.org", "2024-02-01"),
         (4, "http://ok.org/ads/1", "2024-03-01"), (5, "http://ok.org/adsense", "2024-03-01"), (6, None, "2024-03-01"),
         (7, "http://notbad.org", "2024-01-20"), (8, "http://bad.org/x", None)],
        "id int, url string, fetched_at string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    found = url_lists.judge_captures(captures, entries).select("capture.id", "blocked").collect()
    assert {r.id for r in found if r.blocked} == {2, 4} and len(found) == 8


def test_stages_keep_columns(spark, corpus, empty):
    for docs in (corpus.withColumn("size", F.lit(1)).withColumn("removed", F.lit("x")), empty):
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == columns
        corpus_pipeline.STAGES[-1][1](spark, docs, "").count()
