"""Tell the language of a text by how well known text of each language helps to compress it.

Passages of labelled documents form one zstandard dictionary per language.  A
text is compressed with each of them; the smallest result names the language,
and a narrow lead over the second smallest rejects the document.

Null texts, empty ones and texts without a letter are ``und`` and rejected.
Without any labelled passage every text is.  Ties go to the first language in
code point order, and count as rejected.
"""

from __future__ import annotations

import math
import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table, spread

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
LEVEL = 5
#: Bytes compressed at once; longer texts are taken piece by piece, to the end.
PIECE = 16_384
#: A lead of this share of the second smallest size gives a score of about 0.63.
CLEAR_LEAD = 0.03


def plain(text: str) -> bytes:
    """Lower-case letters and single blanks, so that case, digits and symbols don't count."""
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode()


def fit_dictionaries(labelled: DataFrame, passages: int = 100, chars: int = 1_000) -> dict[str, bytes]:
    """One dictionary per value of ``lang``: up to ``passages`` passages of ``chars`` characters.

    The documents, and the place of the passage in each, are chosen by a hash
    of the text, so all of the labelled rows can be drawn.  Copies of a text
    are drawn together and count once.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = F.approx_count_distinct(F.xxhash64("text"))
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(texts.alias("n")).collect()}
    if not counts:
        return {}
    share = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(2.0 * passages / n))])
    draw = F.xxhash64("text")
    start = F.pmod(draw, F.ceil(F.length("text") / chars)) * chars + 1
    rows = (known.where(F.shiftrightunsigned(draw, 11) / F.lit(2.0 ** 53) < F.element_at(share, F.col("lang")))
            .select("lang", F.hash("text").alias("place"), F.substring("text", start, F.lit(chars)).alias("passage"))
            .distinct().collect())
    found: dict[str, dict[bytes, None]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.place, r.passage)):
        own = found.setdefault(row.lang, {})
        if len(own) < passages:
            own[plain(row.passage)] = None
    return {lang: b" ".join(own) for lang, own in found.items() if any(own)}


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, content in sorted(dictionaries.items()):
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        made[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                              write_checksum=False, write_dict_id=False)
    return made


def language_of(dictionaries: dict[str, bytes], least_lead: float = 0.002):
    """A column function: text to a struct of ``lang``, ``lead``, ``score`` and ``rejected``.

    ``lead`` is how much smaller the best result is than the second, as a share
    of the second.  A document is rejected below ``least_lead``.
    """

    def judge(text: str | None, known: dict) -> tuple[str, float, float, bool]:
        text = text or ""
        data = plain(text)
        if not any(map(str.isalpha, text)) or not known:
            return UNKNOWN, 0.0, 0.0, True
        sizes = sorted((sum(len(c.compress(data[i:i + PIECE])) for i in range(0, len(data), PIECE)), lang)
                       for lang, c in known.items())
        lead = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], lead, 1 - math.exp(-lead / CLEAR_LEAD), lead < least_lead

    @F.pandas_udf("lang string, lead double, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = compressors(dictionaries)
        return pd.DataFrame([judge(t, known) for t in texts], columns=["lang", "lead", "score", "rejected"])

    return predict


def training_row(doc_id: str = "doc_id") -> Column:
    """Three quarters of the documents, by their id, from which languages are learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 != 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """``doc`` (the row as it came) and ``found``, what :func:`language_of` says of its text."""
    judge = language_of(fit_dictionaries(docs.where(training_row()).select("lang", "text")))
    return docs.select(F.struct("*").alias("doc"), judge(F.col("text")).alias("found"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language and its score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return predict_languages(spread(docs)).select(
        "doc.doc_id", F.coalesce(~training_row("doc.doc_id"), F.lit(False)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"), "found.score", "found.lead", "found.rejected")
