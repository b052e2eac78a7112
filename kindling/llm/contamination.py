"""Documents that contain test items of a benchmark.

The items form a BM25 inverted index, which is broadcast.  Every document is cut
into overlapping passages, long enough that each item fits into one, and every
passage is a query for the items above a score.  The search is block-max WAND,
a weighted AND on upper bounds, made for thousands of passages at once: a passage
whose terms can't reach the score anywhere is done, then whole blocks of items
are passed over by the largest scores in them, and only what is left is scored.
Matches are then verified word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.common import column, saved

INDEXED_BYTES = 16_000_000
BLOCK = 8
K1, B = 1.2, 0.75
WORDS_AT_ONCE = 250_000
BOUNDS_AT_ONCE = 4_000_000
DIGITS = 9
LETTERS = bytes(code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32 for code in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    text = text or b""
    if not text.isascii():
        text = text.decode("utf-8", "replace").lower().encode()
    return text.translate(LETTERS).split()


def split_item(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """Question and answer: the answer is the last sentence, if there are several."""
    body = text.rstrip(b" .?!\n\t\r")
    cut = max(body.rfind(mark) for mark in (b". ", b"? ", b"! ", b".\n", b"?\n", b"!\n", b"\n"))
    return (terms(body[: cut + 1]), terms(body[cut + 1 :])) if cut > 0 else (terms(body), [])


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys starts in sorted rows."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def _ranges(first: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``first[i]`` up to ``first[i + 1]`` for each picked i, and which pick each belongs to."""
    counts = first[picked + 1] - first[picked]
    owners = np.repeat(np.arange(len(picked)), counts)
    return owners, np.arange(len(owners)) + (first[picked] - np.cumsum(counts) + counts)[owners]


class ItemIndex:
    """BM25 index of test items; scores are shares of the score that the item itself would get.

    Postings are sorted by term and item.  Those of one term in one block of
    ``BLOCK`` items form an entry, which has the largest share among them.
    """

    def __init__(self, items: pa.Table, weights: dict[bytes, float], mean_words: float):
        words = items["words"].combine_chunks()
        lengths = words.value_lengths().to_numpy().astype(np.int64)
        encoded = words.flatten().dictionary_encode()
        known = encoded.dictionary.to_pylist()
        self.ids = items["item"].combine_chunks()
        self.questions = items["question_words"].to_numpy()
        self.numbers = {term: number for number, term in enumerate(known, 1)}
        self.words = encoded.indices.to_numpy().astype(np.int32) + 1
        self.first_word = np.append(0, np.cumsum(lengths))
        size = max(len(lengths), 1)
        postings, times = np.unique(self.words.astype(np.int64) * size + np.repeat(np.arange(len(lengths)), lengths), return_counts=True)
        term, self.items = postings // size, postings % size
        weight = np.array([0.0, *(weights[one] for one in known)])
        share = weight[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[self.items] / mean_words))
        self.shares = share / np.bincount(self.items, share, size)[self.items]
        self.blocks = size // BLOCK + 1
        entries = _starts(term, self.items // BLOCK)
        self.first_posting = np.append(entries, len(term))
        self.entry_block = self.items[entries] // BLOCK
        self.entry_most = np.maximum.reduceat(self.shares, entries) if len(entries) else self.shares
        self.first_entry = np.searchsorted(term[entries], np.arange(len(known) + 2))
        self.most = np.zeros(len(known) + 1)
        np.maximum.at(self.most, term, self.shares)

    def search(self, passages: np.ndarray, present: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """Passage, item and score of all that reach ``least``; the arguments are the distinct pairs of passage and term, sorted."""
        step = max(BOUNDS_AT_ONCE // self.blocks, 1)
        for start in range(0, int(passages[-1]) + 1 if len(passages) else 0, step):
            part = slice(*np.searchsorted(passages, (start, start + step)))
            yield from self._search(passages[part] - start, present[part], least, start)

    def _search(self, passages: np.ndarray, present: np.ndarray, least: float, start: int) -> Iterator[tuple[int, int, float]]:
        enough = least - 10.0**-DIGITS
        reach = np.bincount(passages, self.most[present])[passages] >= enough
        passages, present = passages[reach], present[reach]
        owners, entries = _ranges(self.first_entry, present)
        places = passages[owners] * self.blocks + self.entry_block[entries]
        reach = np.bincount(places, self.entry_most[entries])[places] >= enough
        passages = passages[owners[reach]]
        owners, postings = _ranges(self.first_posting, entries[reach])
        pairs, pair = np.unique(passages[owners] * len(self.ids) + self.items[postings], return_inverse=True)
        scores = np.bincount(pair, self.shares[postings], len(pairs)).round(DIGITS)
        for found in np.flatnonzero(scores >= least).tolist():
            passage, item = divmod(int(pairs[found]), len(self.ids))
            yield passage + start, item, float(scores[found])

    def overlaps(self, item: int, passage: list[int], run_words: int) -> tuple[float, float, float]:
        """Shares of the item's runs of words, and of the question's and the answer's words, in the passage."""
        whole = self.words[self.first_word[item] : self.first_word[item + 1]].tolist()
        size = min(run_words, len(whole))
        runs = {tuple(passage[start : start + size]) for start in range(len(passage) - size + 1)}
        common = [tuple(whole[start : start + size]) in runs for start in range(len(whole) - size + 1)]
        present, cut = set(passage), self.questions[item]
        question, answer = ([word in present for word in part] or [True] for part in (whole[:cut], whole[cut:]))
        return sum(common) / len(common), sum(question) / len(question), sum(answer) / len(answer)


def find_contamination(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id_column: str = "item_id", item_text_column: str = "text", min_score: float = 0.5, min_overlap: float = 0.8, shingle_words: int = 5, index_bytes: int = INDEXED_BYTES) -> DataFrame:
    """Find every test item that a document contains.

    Returns a row per document and item found: the ids, ``score`` (BM25 score of
    the best passage as a share of the item's own), ``overlap`` (share of the
    item's runs of ``shingle_words`` words in that passage, at least
    ``min_overlap``), ``question_overlap`` and ``answer_overlap`` (shares of the
    words of either part in the passage, at least half each; the answer is the
    last sentence).  Case and ASCII punctuation don't count.  Items shorter
    than ``shingle_words`` words are compared as one run; items and documents
    without words match nothing.  Documents that share an id, or have none, are
    reported together, and so are such items.

    The index is broadcast.  Items over ``index_bytes`` bytes of text are indexed
    in several parts, with a pass over the documents for each; term weights and
    passages come from all items, so results don't depend on the parts.
    """
    tests = items.select(column(item_id_column).alias("item"), column(item_text_column).cast("binary").alias("text")).distinct()
    item_type = tests.schema["item"].dataType.simpleString()
    split = saved(tests.mapInArrow(_split_items, f"item {item_type}, words array<binary>, question_words int, bytes long").where("size(words) > 0"), "test-items")
    total = split.agg(F.count("*").alias("items"), F.avg(F.size("words")).alias("mean"), F.max(F.size("words")).alias("longest"), F.sum("bytes").alias("bytes")).first()
    held = split.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    weights = held.select("term", F.log(1 + (total["items"] - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    parts = (total["bytes"] or 0) // index_bytes + 1

    source = documents.select(column(id_column).alias("id"), column(text_column).cast("binary").alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, item {item_type}, score double, overlap double, question_overlap double, answer_overlap double"
    found = None
    for part in range(parts):
        own = split.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part)
        used = own.select(F.explode("words").alias("term")).distinct()
        index = ItemIndex(own.toArrow(), dict(map(tuple, weights.join(used, "term").collect())), total["mean"] or 1.0)
        matches = source.mapInArrow(_matcher(documents.sparkSession.sparkContext.broadcast(index), total["longest"] or 1, min_score, min_overlap, shingle_words), schema)
        found = matches if found is None else found.union(matches)
    best = found.groupBy("id", "item").agg(F.max(F.struct("overlap", "score", "question_overlap", "answer_overlap")).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_id_column), "best.score", "best.overlap", "best.question_overlap", "best.answer_overlap")


def _split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's words, and how many of them belong to the question."""
    for batch in batches:
        texts = [text or b"" for text in batch.column(1).to_pylist()]
        parts = [split_item(text) for text in texts]
        words = pa.array([question + answer for question, answer in parts], pa.list_(pa.binary()))
        sizes = pa.array([len(question) for question, _ in parts], pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), words, sizes, pa.array(map(len, texts), pa.int64())], ["item", "words", "question_words", "bytes"])


def passage_terms(lengths: np.ndarray, numbers: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of passage and known term, and where each passage starts.

    ``numbers`` has the words of several texts, one after the other; 0 is an
    unknown word.  A passage has ``2 * half`` words of one text, and the next
    one starts ``half`` words later, so any ``half`` words are within one.
    """
    counts = np.maximum(-(-lengths // half) - 1, 1)
    first, begins = np.cumsum(counts) - counts, np.cumsum(lengths) - lengths
    places = np.flatnonzero(numbers)
    text = np.repeat(np.arange(len(lengths)), lengths)[places]
    piece = (places - begins[text]) // half
    both = np.concatenate((first[text] + np.minimum(piece, counts[text] - 1), first[text] + np.maximum(piece - 1, 0)))
    size = int(numbers.max(initial=0)) + 1
    pairs = np.sort(both * size + np.tile(numbers[places], 2))
    pairs = pairs[_starts(pairs)]
    owner = np.repeat(np.arange(len(lengths)), counts)
    return pairs // size, pairs % size, np.stack((owner, begins[owner] + (np.arange(len(owner)) - first[owner]) * half), 1)


def _matcher(index, half: int, min_score: float, min_overlap: float, run_words: int):
    """The function that searches batches of documents."""

    def matches(tests: ItemIndex, sequences: list[np.ndarray]) -> Iterator[tuple]:
        lengths, numbers = np.array([len(words) for words in sequences]), np.concatenate(sequences)
        passages, present, starts = passage_terms(lengths, numbers, half)
        ends = np.cumsum(lengths)
        for passage, item, score in tests.search(passages, present, min_score):
            text, start = starts[passage].tolist()
            shares = tests.overlaps(item, numbers[start : min(start + 2 * half, ends[text])].tolist(), run_words)
            if shares[0] >= min_overlap and min(shares[1:]) >= 0.5:
                yield text, item, score, *shares

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests: ItemIndex = index.value
        for batch in batches:
            rows, sequences, waiting = [], [], 0
            for row in range(batch.num_rows):
                words = terms(batch.column(1)[row].as_py())
                sequences.append(np.fromiter(map(tests.numbers.get, words, repeat(0)), np.int64, len(words)))
                waiting += len(words)
                if waiting >= WORDS_AT_ONCE or row == batch.num_rows - 1:
                    first = row + 1 - len(sequences)
                    rows += [(first + text, *rest) for text, *rest in matches(tests, sequences)]
                    sequences, waiting = [], 0
            order, found, *values = zip(*rows, strict=True) if rows else [()] * 6
            picked = [batch.column(0).take(pa.array(order, pa.int64())), tests.ids.take(pa.array(found, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*picked, *(pa.array(value, pa.float64()) for value in values)], ["id", "item", "score", "overlap", "question_overlap", "answer_overlap"])

    return match
