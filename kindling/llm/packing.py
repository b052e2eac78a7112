"""Packing of tokenised documents into training sequences of one length.

Documents are tokenised in parallel.  Packing needs their lengths only: the
lengths are counted, best-fit decreasing runs once over the counts (equal
lengths together, so its work depends on the sequence length and not on the
number of documents), and each piece finds its place by its rank among the
pieces of its length.  The result is that of best-fit decreasing over the whole
corpus, with no group of documents in one task.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kindling.llm.common import column, saved

# How byte-level BPE splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = 100_000  # tiktoken fails on about a million white-space characters in a row
ROWS_PER_TASK = 50_000


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer's JSON file, in the library that runs it fastest.

    Such files write bytes that can't be printed as the characters from 256 on.
    Ids follow the order of the merges, so they serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in found["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in found["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("documents", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(path: str) -> Callable[[str], list[int]]:
    """A function from a text to its token ids.

    Texts with very long runs of white space go to the slower library, which
    gives the same ids and has no limit on such runs.
    """
    encoding, unlimited = byte_level_encoding(path), None

    def encode(text: str) -> list[int]:
        nonlocal unlimited
        if len(text) < LONG_BLANK or all(run.end() - run.start() < LONG_BLANK for run in re.finditer(r"\s+", text)):
            return encoding.encode(text, allowed_special="all")
        unlimited = unlimited or Tokenizer.from_file(path)
        return unlimited.encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(documents: DataFrame, capacity: int, tokenizer: str | None = None, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise texts, end each with ``end_id`` and cut those longer than ``capacity``.

    One row per piece: the document's id, ``piece`` (from 0), ``start`` (tokens
    before it), ``length`` and ``ids_crc32``, the checksum of its token ids as
    little-endian 32-bit numbers.  Of a document that is cut, all pieces but the
    first are full.  A null text is empty: its one piece is the end id.
    ``tokenizer`` is a file that every executor can read; by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names there.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                total = len(ids)
                start = 0
                for piece in range(-(-total // capacity)):
                    stop = start + ((total - start) % capacity or capacity)
                    rows.append((row, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    start = stop
            order, *values = (pa.array(list(v), pa.int64()) for v in (zip(*rows, strict=True) if rows else [()] * 5))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(order), values[0].cast(pa.int32()), *values[1:]], ["id", "piece", "start", "length", "ids_crc32"])

    kind = documents.select(column(id_column)).schema[0].dataType.simpleString()
    found = documents.select(column(id_column).alias("id"), column(text_column).alias("text")).mapInArrow(pieces, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")
    return found.withColumnRenamed("id", id_column)


class Placement(NamedTuple):
    """Where the pieces of one length with ranks from ``first_rank`` go: ``per_bin`` to each of ``bins`` sequences."""

    length: int
    first_rank: int
    bins: int
    per_bin: int
    first_bin: int
    offset: int


class OpenBins:
    """Open sequences by remaining capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences, numbered from ``first``, that have ``room`` left."""
        if room and count:
            self.ranges[room].append((first, count))
            self._count(room, 1)

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take the sequences with the least room that holds ``length``: room, first number and count."""
        node = length + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, *self.ranges[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node //= 2


def best_fit_decreasing(lengths: dict[int, int], capacity: int) -> list[Placement]:
    """Best-fit decreasing over counted lengths.

    The longest pieces come first; each goes to the open sequence with the least
    room that holds it.  That sequence stays the tightest while it holds another
    piece of the length, so it takes as many as fit before the next one does.
    """
    bins, placed, opened = OpenBins(capacity), [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            found = bins.tightest(length)
            if found is None:
                found = capacity, opened, -(-left // (capacity // length))
                opened += found[2]
            room, first, count = found
            each = room // length
            full = min(count, left // each)
            extra = left - full * each if full < count else 0
            for number, per_bin, at in ((full, each, first), (1, extra, first + full)):
                if number and per_bin:
                    placed.append(Placement(length, rank, number, per_bin, at, capacity - room))
                    bins.add(room - per_bin * length, at, number)
                    rank += number * per_bin
                    left -= number * per_bin
            used = full + (extra > 0)
            bins.add(room, first + used, count - used)
    return placed


def pack_pieces(pieces: DataFrame, capacity: int, keys: tuple[str, ...] = ("doc_id", "piece"), length_column: str = "length") -> DataFrame:
    """Place pieces of at most ``capacity`` tokens into as few sequences as best-fit decreasing finds.

    Adds ``sequence_id`` and ``offset``, the place in the sequence, gapless from
    0; they replace columns of the same names.  ``keys`` tell pieces apart and
    order those of equal length; rows that agree in them are placed one by one.
    The frame is read several times, so pass one that was written.  Null and
    non-positive lengths are an error.
    """
    spark = pieces.sparkSession
    length = column(length_column)
    counts = {row[0]: row[1] for row in pieces.groupBy(length.cast("long")).count().collect()}
    if any(size is None or not 0 < size <= capacity for size in counts):
        raise ValueError(f"pieces need lengths from 1 to {capacity}")
    placed = best_fit_decreasing(counts, capacity)
    plan = F.broadcast(spark.createDataFrame(placed, "plan_length long, first_rank long, bins long, per_bin long, first_bin long, bin_offset long"))

    parts = -(-max(counts.values(), default=1) // ROWS_PER_TASK)
    own = pieces.select(F.struct(*[column(name) for name in pieces.columns]).alias("row"), length.cast("long").alias("size"), F.pmod(F.xxhash64(*[column(key) for key in keys]), F.lit(parts)).alias("part"))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = own.groupBy("size", "part").count().select(F.col("size").alias("start_size"), F.col("part").alias("start_part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rows_before"))
    within = Window.partitionBy("size", "part").orderBy(*[F.col("row").getField(key) for key in keys])
    ranked = own.withColumn("number", F.row_number().over(within) - 1).join(starts, (F.col("size") == F.col("start_size")) & (F.col("part") == F.col("start_part"))).withColumn("rank", F.col("number") + F.col("rows_before"))
    index = F.col("rank") - F.col("first_rank")
    found = ranked.join(plan, (F.col("size") == F.col("plan_length")) & (index >= 0) & (index < F.col("bins") * F.col("per_bin")))
    results = {"sequence_id": F.col("first_bin") + F.floor(index / F.col("per_bin")), "offset": F.col("bin_offset") + index % F.col("per_bin") * F.col("size")}
    kept = [name for name in pieces.columns if name not in results]
    return found.select(*(F.col("row").getField(name).alias(name) for name in kept), *(value.cast("long").alias(name) for name, value in results.items()))


def pack_documents(documents: DataFrame, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Tokenise documents and pack them; see ``token_pieces`` and ``pack_pieces``."""
    return pack_pieces(saved(token_pieces(documents, capacity, tokenizer), "token-pieces"), capacity)
