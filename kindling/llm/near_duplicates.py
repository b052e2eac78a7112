"""Near-duplicate documents by b-bit MinHash.

1. Each text's word shingles are hashed and reduced to 256 minima.  Two low bits
   of each are packed into a signature of 64 bytes; bands of whole minima give
   the candidates.
2. Texts with equal shingle sets are one class, of which only the first goes on.
3. Sharing a band joins documents into families.  Every band links its members
   to its smallest one only, so a band held by a third of all documents gives as
   many links as it has members.
4. Within a family, counting equal bits of the signatures, corrected for chance
   collisions, rules out most pairs; what is left is compared on full sets, and
   so are all pairs with a small set, for which that count says too little.
   Pairs that are already connected are skipped.  A large family is dealt out in
   blocks, and each pair of blocks is one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.common import column, saved
from kindling.llm.components import connected_components

MINIMA = 256
MISSED = 1e-6
SMALL_SET = 64
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 1_000
LANES = np.uint64(0x5555555555555555)
MIX = np.uint64(0x9E3779B97F4A7C15)
PERMUTATIONS = np.random.default_rng(7).integers(0, 2**32, (2, MINIMA, 1), np.uint32) | np.array([[[1]], [[0]]], np.uint32)
CACHED_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, computed once per word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles: ``size`` words in a row, A-Z in lower case; a shorter text is one shingle."""
    words = hashes.of((text or b"").lower().split())
    if not len(words):
        return words
    count = max(len(words) - size + 1, 1)
    total = np.zeros(count, np.uint64)
    for place in range(min(size, len(words))):
        total = _mixed(total + words[place : place + count])
    return np.unique(total)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each permutation."""
    low = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 2048):
        np.minimum(low, (values[start : start + 2048] * PERMUTATIONS[0] + PERMUTATIONS[1]).min(axis=1), out=low)
    return low


def packed_bits(minima: np.ndarray) -> bytes:
    """The two low bits of every minimum."""
    bits = np.unpackbits((minima & 3).astype(np.uint8)[:, None], axis=1)[:, -2:]
    return np.packbits(bits).tobytes()


def estimated_similarity(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity by equal pairs of bits; a quarter of unequal minima agree in theirs by chance."""
    differ = signature ^ others
    unequal = np.bitwise_count((differ | (differ >> np.uint64(1))) & LANES).sum(axis=1)
    return 1 - unequal / MINIMA / 0.75


def band_rows(percent: int) -> int:
    """The most minima per band with which a pair at the threshold shares no band in at most one of a million cases."""
    return max([1, *(rows for rows in range(1, 33) if (1 - (percent / 100) ** rows) ** (MINIMA // rows) <= MISSED)])


def _signatures(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Id, size and fingerprint of each document's set, with band keys and packed bits."""
    rows = band_rows(percent)
    bands = MINIMA // rows
    weights = _mixed(np.arange(1, rows * bands + 1, dtype=np.uint64) * MIX) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, prints, keys, bits = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingle_set(text, shingle_words, hashes)
                sizes.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                if len(found):
                    minima = min_hashes(found)
                    keys.append(_mixed((minima[: rows * bands] * weights).reshape(bands, rows).sum(axis=1)).view(np.int64))
                    bits.append(packed_bits(minima))
                else:
                    keys.append(None)
                    bits.append(None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.binary())], ["id", "n_shingles", "print", "bands", "bits"])

    return documents.mapInArrow(sign, f"id {_kind(documents)}, n_shingles bigint, print binary, bands array<bigint>, bits binary")


def _kind(documents: DataFrame) -> str:
    return documents.schema["id"].dataType.simpleString()


def _linked(sets: list[np.ndarray], bits: np.ndarray, sides: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches the threshold, directly or through others."""
    count = len(sets)
    lengths = np.array([len(one) for one in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    marked = np.zeros(codes.max() + 1, np.uint8)
    likely = percent / 100 - 5 * (0.1 / MINIMA) ** 0.5 / 0.75 - 0.02
    component = np.arange(count)
    links = []
    for one in range(count - 1):
        open_ = component[one + 1 :] != component[one]
        if sides is not None:
            open_ &= sides[one + 1 :] != sides[one]
        others = np.flatnonzero(open_) + one + 1
        others = others[100 * np.minimum(lengths[others], lengths[one]) >= percent * np.maximum(lengths[others], lengths[one])]
        if len(others):
            small = np.minimum(lengths[others], lengths[one]) <= SMALL_SET
            others = others[small | (estimated_similarity(bits[one], bits[others]) >= likely)]
        if not len(others):
            continue
        own = codes[starts[one] : starts[one + 1]]
        marked[own] = 1
        if len(others) * 4 > count:
            common = np.add.reduceat(marked[codes], starts[:-1], dtype=np.int64)[others]
        else:
            common = np.array([np.count_nonzero(marked[codes[starts[other] : starts[other + 1]]]) for other in others])
        marked[own] = 0
        for other in others[100 * common >= percent * (lengths[others] + lengths[one] - common)]:
            if component[other] != component[one]:
                component[component == component[other]] = component[one]
                links.append((one, int(other)))
    return links


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` percent similar (Jaccard).

    Groups are connected through any number of links.  Returns, for each row,
    the id, ``n_shingles``, ``component_id`` (the smallest id of its group) and
    ``kept`` (whether it is that document).  A text without words, or a null one,
    has no shingles and is linked with nothing, and so is a row without an id.
    Rows that repeat an id are one document in the groups and stay together.
    A link is missed only if the two share no band, or if their signatures differ
    by over five standard deviations: about one pair at the threshold in a million.
    """
    source = documents.select(column(id_column).alias("id"), column(text_column).cast("binary").alias("text"))
    signatures = saved(_signatures(source, shingle_words, percent), "signatures")
    usable = signatures.where("id is not null and n_shingles > 0")
    # Classes and leaders are written first: a join on fresh partitions lets Spark split those of very large groups.
    classes = saved(usable.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    copies = usable.select("id", "print").join(classes.where("copies > 1"), "print").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    firsts = usable.join(classes.select(F.col("first").alias("id"), "print"), ["id", "print"])

    buckets = firsts.select("id", F.posexplode("bands").alias("band", "key"))
    leaders = saved(buckets.groupBy("band", "key").agg(F.min("id").alias("leader"), F.count("*").alias("members")).where("members > 1"), "leaders")
    families = connected_components(buckets.join(leaders, ["band", "key"]).where("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")))
    families = families.union(families.select("component", "component").distinct())

    members = firsts.select("id", "bits", "n_shingles").join(families, F.col("id") == F.col("node")).drop("node")
    blocks = members.groupBy("component").agg(F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.hash("id"), F.col("blocks")))
    texts = source.join(members.hint("shuffle_hash"), "id")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text, shingle_words, hashes).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("id", "component", "blocks", "block", "bits")), pa.array(sets, pa.binary())], ["id", "component", "blocks", "block", "bits", "shingles"])

    kind = _kind(source)
    sets = texts.mapInArrow(shingled, f"id {kind}, component {kind}, blocks int, block int, bits binary, shingles binary")
    dealt = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "bits", "shingles")

    def link(table: pa.Table) -> pa.Table:
        ids, sides = table.column("id").to_pylist(), table.column("block").to_numpy()
        found = [np.frombuffer(one, np.uint64) for one in table.column("shingles").to_pylist()]
        bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
        within = table.column("low")[0] == table.column("high")[0]
        links = _linked(found, bits, None if within else sides, percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in links], table.schema.field("id").type), "b": pa.array([ids[b] for _, b in links], table.schema.field("id").type)})

    links = saved(dealt.groupBy("component", "low", "high").applyInArrow(link, f"a {kind}, b {kind}"), "links")
    groups = connected_components(links.union(copies))
    component = F.coalesce("component", "id")
    return signatures.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left").select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
