"""Removal of long passages that an earlier document already has.

Texts are compressed in rounds that name runs of equal symbols and then pairs of
neighbours.  A name is a hash of what it stands for, so it is the same in every
task and no round needs a shuffle.  A symbol far enough inside a passage depends
on the passage alone: wherever the passage is repeated, the same symbols appear.

1. Every window of 50 words is represented by one of the symbols that depend on
   nothing outside it.  Equal windows have equal representatives, and a few
   representatives stand for all the windows of a text.
2. Only windows whose representative occurs in several documents are looked at
   one by one: they are hashed, and the first document is found for each hash.
3. A document loses the words in windows that start in an earlier document.

Exact copies are recognised by a hash of the whole text and skip all this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.common import column, packed, saved, unpacked
from kindling.llm.near_duplicates import WordHashes, _mixed

ROUNDS = 4
BATCH_WORDS = 300_000
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class RollingHash:
    """Hashes of any stretch of a sequence in constant time, by polynomials modulo 2^64."""

    def __init__(self, words: np.ndarray, base: int):
        powers = np.full(len(words) + 1, base, np.uint64)
        powers[0] = 1
        inverse = np.full(len(words) + 1, pow(base, -1, 2**64), np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers, dtype=np.uint64)[:-1], dtype=np.uint64)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def compress(names: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: name runs of equal symbols, then pairs.

    ``lows`` and ``highs`` bound the words on which each symbol depends.  A run
    depends on both neighbours, which end it.  Two neighbours become a pair if
    the first one's name is even and the second one's odd, so no symbol is
    wanted by two pairs; one that stays alone depends on the neighbour that
    didn't match.
    """
    first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    last = np.concatenate((first[1:], [len(names)])) - 1
    lengths = (last - first + 1).astype(np.uint64)
    names = np.where(lengths > 1, _mixed(names[first] + lengths), names[first])
    lows, highs = lows[np.maximum(first - 1, 0)], highs[np.minimum(last + 1, len(highs) - 1)]

    odd = (_mixed(names) & np.uint64(1)).astype(bool)
    paired = np.concatenate((~odd[:-1] & odd[1:], [False]))
    second = np.concatenate(([False], paired[:-1]))
    following = np.minimum(np.arange(len(names)) + 1, len(names) - 1)
    previous = np.maximum(np.arange(len(names)) - 1, 0)
    named = np.where(paired, _mixed(_mixed(names) + names[following]), names)
    low = np.where(odd, lows[previous], lows)
    high = np.where(odd, highs, highs[following])
    return named[~second], low[~second], high[~second]


def representatives(words: np.ndarray, window: int) -> np.ndarray:
    """A value for each window of the sequence that depends on the window's words alone.

    It is the least hash among the contexts of the symbols that the window
    determines; a window without such a symbol is represented by its own hash.
    """
    rolling = RollingHash(words, BASES[0])
    starts = np.arange(len(words) - window + 1)
    places = np.arange(len(words))
    names, lows, highs = words, places, places + 1
    for _ in range(ROUNDS):
        names, lows, highs = compress(names, lows, highs)
    left = np.searchsorted(lows, starts, "left")
    right = np.searchsorted(highs, starts + window, "right")
    found = np.flatnonzero(right > left)
    least = rolling.of(starts, starts + window)
    if len(found):
        values = rolling.of(lows, highs)
        level = np.frexp((right - left)[found])[1] - 1
        for power in range(level.max() + 1):
            if power:
                half = 1 << power - 1
                values = np.minimum(values[:-half], values[half:]) if len(values) > half else values
            mine = found[level == power]
            least[mine] = np.minimum(values[left[mine]], values[right[mine] - (1 << power)])
    return least


def _ranges(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of stretches of equal values."""
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    return first, np.concatenate((first[1:], [len(values)])) - 1


def _profiles(documents: DataFrame, window: int) -> DataFrame:
    """Words, a fingerprint of all words, and the windows' representatives with the windows each stands for."""
    mark = pa.struct([("key", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            start = 0
            while start < len(texts):
                sequences, stop, total = [], start, 0
                while stop < len(texts) and total < BATCH_WORDS:
                    sequences.append(hashes.of((texts[stop] or b"").split()))
                    total += len(sequences[-1]) + 1
                    stop += 1
                yield pa.RecordBatch.from_arrays([ids.slice(start, stop - start), *_profile(sequences, window, mark)], ["id", "n_words", "print", "marks"])
                start = stop

    return documents.mapInArrow(profile, f"id {documents.schema['id'].dataType.simpleString()}, n_words bigint, print binary, marks array<struct<key: bigint, first: int, last: int>>")


def _profile(sequences: list[np.ndarray], window: int, mark: pa.DataType) -> list[pa.Array]:
    """The columns for texts that are worked on as one sequence, with a symbol of its own before, between and after them."""
    ends = _mixed(np.arange(1, len(sequences) + 2, dtype=np.uint64))
    joined = np.concatenate([ends[:1], *(part for place, words in enumerate(sequences, 1) for part in (words, ends[place : place + 1]))])
    values = representatives(joined, window) if len(joined) >= window else np.zeros(0, np.uint64)
    keys, firsts, lasts, offsets, place = [], [], [], [0], 1
    for words in sequences:
        if len(words) >= window:
            own = values[place : place + len(words) - window + 1]
            first, last = _ranges(own)
            keys.append(own[first])
            firsts.append(first)
            lasts.append(last)
        offsets.append(offsets[-1] + (len(first) if len(words) >= window else 0))
        place += len(words) + 1
    joined_keys = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
    marks = pa.StructArray.from_arrays([pa.array(joined_keys), *(pa.array(np.concatenate([np.zeros(0, np.int64), *part]).astype(np.int32)) for part in (firsts, lasts))], fields=list(mark))
    return [pa.array([len(words) for words in sequences], pa.int64()), pa.array([xxhash.xxh3_128_digest(words.tobytes()) for words in sequences], pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), marks)]


def drop_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Drop each word covered by a run of ``window`` words that also starts in a document with a smaller id.

    Words are what ASCII white space separates.  Runs are judged on the texts as
    given, not on what is left of them.  Returns the input's columns with the
    text that is left, its words joined by single spaces, and ``n_words``
    (before) and ``n_removed``; these replace columns of the same names.  A null
    text has no words and becomes the empty text.  Rows that repeat an id don't
    count as earlier than each other.  A row without an id is compared with
    nothing and stays whole.
    """
    source = documents.select(column(id_column).alias("id"), column(text_column).cast("binary").alias("text"), packed(documents, text_column).alias("rest"))
    texts = source.select("id", "text")
    profiles = saved(_profiles(texts.where("id is not null"), window), "profiles").where(F.col("n_words") >= window)
    first = profiles.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = saved(profiles.select("id", "print").join(first, "print").where("id > first").select("id").distinct(), "copies")

    marks = profiles.join(copies, "id", "left_anti").select("id", F.explode("marks").alias("mark")).select("id", "mark.*")
    shared = marks.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("key")
    suspects = saved(marks.join(shared, "key").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "suspects")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for row, (text, ranges) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                words = hashes.of((text or b"").split())
                places = np.unique(np.concatenate([np.arange(one["first"], one["last"] + 1) for one in ranges]))
                places = places[places <= len(words) - window]
                found = [pa.array(RollingHash(words, base).of(places, places + window).view(np.int64)) for base in BASES]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(len(places), row))), pa.array(places.astype(np.int32)), *found], ["id", "place", "h1", "h2"])

    kind = source.schema["id"].dataType.simpleString()
    seen = saved(texts.join(suspects.hint("shuffle_hash"), "id").mapInArrow(windows, f"id {kind}, place int, h1 bigint, h2 bigint"), "windows")
    earliest = seen.groupBy("h1", "h2").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").drop("most")
    repeated = seen.join(earliest, ["h1", "h2"]).where("id > least").groupBy("id").agg(F.collect_set("place").alias("places"))
    gone = repeated.join(copies, "id", "left_anti").select(F.col("id").alias("gone_id"), "places").union(copies.select("id", F.lit(None).cast("array<int>")))
    joined = source.join(gone.withColumn("hit", F.lit(True)).hint("shuffle_hash"), F.col("id") == F.col("gone_id"), "left").select("text", "places", "hit", "rest")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, counts, removed = [], [], []
            for text, places, hit in zip(*(batch.column(name).to_pylist() for name in ("text", "places", "hit")), strict=True):
                words = (text or b"").split()
                kept = words
                if hit and places is None:
                    kept = []
                elif hit:
                    changes = np.zeros(len(words) + 1, np.int64)
                    places = np.array(places)
                    changes[places] += 1
                    changes[places + window] -= 1
                    kept = [words[place] for place in np.flatnonzero(np.cumsum(changes[:-1]) == 0)]
                left.append(b" ".join(kept))
                counts.append(len(words))
                removed.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), batch.column("rest")], ["text", "n_words", "n_removed", "rest"])

    schema = joined.select("text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), "rest").schema
    results = {text_column: F.col("text").cast("string"), "n_words": F.col("n_words"), "n_removed": F.col("n_removed")}
    return unpacked(joined.mapInArrow(remove, schema), documents.columns, "rest", **results)
