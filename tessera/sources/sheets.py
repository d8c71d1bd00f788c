"""Sheets exported as CSV for people to read: a title and notes around the table, each sheet in its own encoding."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a sheet that a task hands on at once.
ROWS = 10_000


def decoded(content: bytes) -> str:
    """UTF-8 if the sheet begins with a byte order mark, else Windows-1252."""
    if content.startswith(b"\xef\xbb\xbf"):
        return content[3:].decode("utf-8")
    return content.decode("cp1252", errors="replace")


def table_of(text: str, header: list[str]) -> Iterator[list[str | None]]:
    """The rows below the line that holds ``header``, however many lines stand above it.

    An empty field is None, a quoted empty one an empty text.  Lines with
    another number of fields, such as notes and blank lines, are left out.
    """
    start = 0
    while start < len(text):
        end = text.find("\n", start)
        end = len(text) if end < 0 else end
        # One line at a time, as a stray quote in a title would otherwise take in the header.
        if next(csv.reader([text[start:end].rstrip("\r")]), []) == header:
            rows = csv.reader(io.StringIO(text[end + 1:], newline=""), quoting=csv.QUOTE_NOTNULL)
            yield from (row for row in rows if len(row) == len(header))
            return
        start = end + 1


def read_sheets(spark: SparkSession, folder: str, header: list[str], tag: str = "sheet") -> DataFrame:
    """All rows of the sheets in ``folder`` as text columns, with the name of each row's sheet in ``tag``.

    A sheet is a sub-folder, named after it or ``<key>=<name>``, with one file.
    Sheets are read side by side, each as a whole by one task.  A sheet without
    the header has no rows.
    """
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*/*").select(
        F.url_decode(F.regexp_extract("path", "([^/=]+)/[^/]*$", 1)).alias("name"), "content")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                held = []
                for row in table_of(decoded(content), header):
                    held.append([name, *row])
                    if len(held) == ROWS:
                        yield pd.DataFrame(held, columns=[tag, *header], dtype=object)
                        held = []
                if held:
                    yield pd.DataFrame(held, columns=[tag, *header], dtype=object)

    return files.mapInPandas(rows, ", ".join(f"`{c}` string" for c in [tag, *header]))
