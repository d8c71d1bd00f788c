"""Pack tokenized documents into sequences of fixed length with minimum slack.

Every document is cut into full sequences and a rest.  The rests wait in a
pool.  A sequence starts with the longest rest that fits; a subset-sum over
the lengths in the pool, kept as the bits of one number, finds the rests that
fill the remainder best, and the lengths used are traced back with their
counts.  If no choice fills it, another rest is cut to close the gap.  What is
left at the end of a task fills sequences whose lengths are powers of two.

Each task packs the documents it reads, so nothing is shuffled, and a task
that is run again packs the same way.  A null or empty text is a document of
only the end token; repeated rows are packed as often as they come.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.sources.tables import read_table, spread

#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Words whose ids a process keeps, and rests that wait in a task.
KNOWN_WORDS, POOL = 500_000, 4_096
#: Bytes of token ids that are handed on together.
BATCH = 2_000_000
SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of words after a blank.

    A blank between two other characters always starts a new token, so a text
    can be encoded word by word.  Where a blank touches other white space it
    may not; such words are None and their text is encoded as a whole.  Texts
    with white space too long for the splitting pattern are encoded from the
    vocabulary's full description, which lies beside its ranks.
    """

    def __init__(self, ranks_file: str):
        super().__init__()
        self.description = os.path.splitext(ranks_file)[0] + ".json"
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def ids(self, text: str) -> bytes:
        try:
            found = self.encoding.encode(text, allowed_special="all")
        except ValueError:
            found = Tokenizer.from_file(self.description).encode(text, add_special_tokens=False).ids
        return np.array(found, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = None if not word or word[0].isspace() or word[-1].isspace() else self.ids(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        found = [self[w] for w in words]
        if None in found or first[-1:].isspace():
            return self.ids(text)
        return self.ids(first) + b"".join(found)


_encoders: dict[str, WordIds] = {}


def encoder(ranks_file: str) -> Callable[[str], bytes]:
    """The process's encoder for a file of ranks."""
    if ranks_file not in _encoders:
        _encoders[ranks_file] = WordIds(ranks_file)
    return _encoders[ranks_file].encode


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length come closest to ``room`` without exceeding it."""
    reach, mask, taken = 1, (1 << room + 1) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        most, part = min(counts[length], room // length), 1
        while most:
            part = min(part, most)
            taken.append((reach, length, part))
            reach |= reach << length * part & mask
            most, part = most - part, part * 2
        if reach >> room:
            break
    at, used = reach.bit_length() - 1, {}
    for before, length, part in reversed(taken):
        if not before >> at & 1:
            at -= length * part
            used[length] = used.get(length, 0) + part
    return used


class Pool:
    """Rests of documents by their length: (doc_id, start, ids, tokens of the document)."""

    def __init__(self):
        self.by_length: dict[int, list[tuple]] = {}
        self.pieces = self.tokens = 0

    def add(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.by_length.setdefault(length, []).append(piece)
        self.pieces, self.tokens = self.pieces + 1, self.tokens + length

    def take(self, length: int) -> tuple:
        own = self.by_length[length]
        piece = own.pop()
        if not own:
            del self.by_length[length]
        self.pieces, self.tokens = self.pieces - 1, self.tokens - length
        return piece

    def fill(self, room: int) -> list[tuple]:
        """Pieces of ``room`` tokens together; the pool holds at least as many."""
        found = []
        if longest := max((x for x in self.by_length if x <= room), default=0):
            found.append(self.take(longest))
            room -= longest
        for length, n in best_fill({x: len(p) for x, p in self.by_length.items()}, room).items():
            found += [self.take(length) for _ in range(n)]
            room -= length * n
        while room:
            doc, start, ids, total = self.take(min((x for x in self.by_length if x > room),
                                                   default=max(self.by_length)))
            found.append((doc, start, ids[:4 * room], total))
            if len(ids) > 4 * room:
                self.add((doc, start + room, ids[4 * room:], total))
            room -= len(found[-1][2]) // 4
        return found


def _pack(ranks_file: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        encode, pool = encoder(ranks_file), Pool()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = doc, start, ids[4 * start:4 * (start + capacity)], total
                    if total - start >= capacity:
                        yield [piece]
                    else:
                        pool.add(piece)
                while pool.pieces > POOL and pool.tokens >= capacity:
                    yield pool.fill(capacity)
        while pool.tokens >= capacity:
            yield pool.fill(capacity)
        while pool.tokens:
            yield pool.fill(1 << pool.tokens.bit_length() - 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [tuple(x.split()) for x in SCHEMA.split(", ")]
        schema = pa.schema([(n, pa.binary() if kind == "binary" else pa.int64()) for n, kind in fields])

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

        rows, size, number = [], 0, TaskContext.get().partitionId() << 36
        for number, sequence in enumerate(sequences(batches), number):
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids) // 4, ids, total, number, offset))
                offset += len(ids) // 4
            size += 4 * offset
            if size >= BATCH:
                yield table()
                rows, size = [], 0
        if rows:
            yield table()

    return pack


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its ids, where it starts there, its sequence and its place in it."""
    return docs.select("doc_id", "text").mapInArrow(_pack(ranks_file, capacity, end_id), SCHEMA)


def ranks_path(folder: str | None = None) -> str:
    """The byte-level vocabulary's file of ranks in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document is packed, with a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(spread(docs), ranks_path()).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
