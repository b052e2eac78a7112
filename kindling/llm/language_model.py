"""A log-bilinear language model over all words of the corpus, in two levels.

Every token belongs to one of 512 classes.  Each of the most frequent tokens is a
class of its own; the others share classes with tokens that are about as frequent.
The first level predicts the next token's class: its vector is a weighted sum of
the vectors of the last two tokens' classes.  It learns by noise-contrastive
estimation from the counts of all three-class sequences: every task improves the
model on its share of them, and the results are averaged by row.

The second level predicts which token of the class it is, from the last frequent
token before it.  Each token has a vector for this, so the model grows with the
vocabulary: it is one Newton step of noise-contrastive estimation, with the class's
token shares as noise, and follows from the contexts that the token occurs in.
Vectors of rare tokens stay in a table that is joined to the texts.

Scores are normalised at both levels: contexts are few, so the normalisers of all
of them fit into tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.llm.common import column, saved

WORDS = 512  # classes: 0 for tokens outside the head, then bands of similar counts, then single tokens
BANDS = 64  # classes that several tokens share
HEAD = 100_000  # at most so many of the most frequent tokens are broadcast; the others are joined
HEAD_BYTES = 64
SIZE = 24
NOISE = 64
BATCH = 512
LEAST_STEPS = 400
ROUNDS = 4
END = b""
FLUSH = 300_000
HELD = 3_000_000  # tokens whose sequences a task holds before it counts them
PIECE_BYTES = 4_000_000  # texts that a task works on at once, unless one is longer
PRIOR = 10  # occurrences after which a token's contexts weigh as much as the prior, in the direction in which contexts vary most
VECTOR = np.dtype(np.float16)


def tokens(text: bytes | None) -> list[bytes]:
    """Words as ASCII white space separates them, A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches in pieces of about ``PIECE_BYTES`` bytes of text, which bounds a task's memory."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES, prepend=-1))
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def _word_counts(documents: DataFrame) -> DataFrame:
    """How often each token occurs."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(tokens(text))
                if len(counts) > FLUSH:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    return documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _contexts(classes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two places back in texts that follow each other; before each stands the class of an end."""
    one = np.concatenate((classes[-1:], classes[:-1]))
    two = np.concatenate((one[-1:], one[:-1]))
    starts = np.concatenate(([True], ends[:-1]))
    two[starts] = one[starts]
    return one, two


def _last_frequent(classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of the last token before each one that is a class of its own, or of the end before the text."""
    places = np.maximum.accumulate(np.where((classes >= BANDS) | ends, np.arange(len(classes)), -1))
    return classes[np.concatenate(([-1], places[:-1]))]


class Head:
    """The most frequent tokens: their places from 1 on, and by place their counts and classes; place 0 is for all others."""

    def __init__(self, words: list[tuple[bytes, int]]):
        words = sorted(words, key=lambda pair: (-pair[1], pair[0]))
        self.places = {word: place for place, (word, _) in enumerate(words, 1)}
        self.counts = np.array([0, *(n for _, n in words)], np.int64)
        self.classes = np.zeros(len(words) + 1, np.int64)
        own = min(len(words), WORDS - BANDS)
        self.classes[1 : own + 1] = BANDS + np.arange(own)
        if len(words) > own:
            self.classes[own + 1 :] = 1 + np.minimum(2 * np.log2(self.counts[own + 1 :] / self.counts[-1]), BANDS - 2).astype(np.int64)

    @classmethod
    def of(cls, counts: DataFrame) -> Head:
        """All tokens above the lowest count at which they are no more than ``HEAD``."""
        short = counts.where(F.octet_length("word") <= HEAD_BYTES).withColumn("level", F.floor(F.log2("n") * 8))
        number, least = 0, None
        for level, more in sorted(short.groupBy("level").count().collect(), reverse=True):
            number += more
            if number > HEAD:
                break
            least = level
        return cls([] if least is None else [(bytes(row.word), row.n) for row in short.where(F.col("level") >= least).collect()])

    def find(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.places.get, words, repeat(0)), np.int64, len(words))

    def places_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The places of all texts' tokens one after another, each text's number of tokens, and the tokens outside the head."""
        found, outside = [], []
        for words in map(tokens, texts.to_pylist()):
            places = self.find(words)
            found.append(places)
            outside += [words[place] for place in np.flatnonzero(places == 0).tolist()]
        return np.concatenate(found), np.array([len(places) for places in found]), outside


def _sequence_counts(documents: DataFrame, head: Head) -> DataFrame:
    """How often each sequence of three classes occurs, and each token of a shared class after each frequent token.

    A sequence is one number, nine bits for each class.  A token and its context
    are a negative number: -1 - (place * 512 + context), with the word itself if
    it is outside the head.
    """
    known = documents.sparkSession.sparkContext.broadcast(head)

    def batch_of(codes: np.ndarray, words: pa.Array, numbers: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), words, pa.array(numbers, pa.int64())], ["code", "word", "n"])

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        codes, numbers = np.unique(np.concatenate(held), return_counts=True)
        return batch_of(codes, pa.nulls(len(codes), pa.binary()), numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, held, number = known.value, [], 0
        for batch in _pieces(batches):
            places, lengths, words = head.places_of(batch.column(0))
            ends = np.zeros(len(places), bool)
            ends[np.cumsum(lengths) - 1] = True
            classes = head.classes[places]
            one, two = _contexts(classes, ends)
            frequent = _last_frequent(classes, ends)
            held += [(two * WORDS + one) * WORDS + classes, -1 - (places * WORDS + frequent)[(places > 0) & (classes < BANDS)]]
            number += len(places)
            if number > HELD:
                yield counted(held)
                held, number = [], 0
            rare = Counter(zip(words, frequent[places == 0].tolist(), strict=True))
            yield batch_of(np.array([-1 - context for _, context in rare], np.int64), pa.array([word for word, _ in rare], pa.binary()), np.array(list(rare.values()), np.int64))
        if held:
            yield counted(held)

    return documents.select("text").mapInArrow(count, "code bigint, word binary, n bigint").groupBy("code", "word").agg(F.sum("n").alias("n"))


def _add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add values to rows of a table; a row may come several times."""
    order = np.argsort(rows)
    different, starts = np.unique(rows[order], return_index=True)
    table[different] += np.add.reduceat(values[order], starts)


class LogBilinear:
    """Vectors of context words and of predicted words, weights by position, and a bias per word, as rows of one table."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.context, self.word, self.position = table[:WORDS, :SIZE], table[WORDS : 2 * WORDS, :SIZE], table[2 * WORDS :, :SIZE]
        self.bias = table[WORDS : 2 * WORDS, SIZE]

    @classmethod
    def start(cls, shares: np.ndarray) -> LogBilinear:
        """Small random vectors; the biases make it the unigram model."""
        table = np.random.default_rng(11).normal(0, 0.1, (2 * WORDS + 2, SIZE + 1)).astype(np.float32)
        table[2 * WORDS :] = 1
        table[WORDS : 2 * WORDS, SIZE] = np.log(shares)
        return cls(table)

    def predicted(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return self.context[one] * self.position[0] + self.context[two] * self.position[1]

    def train(self, codes: np.ndarray, counts: np.ndarray, shares: np.ndarray, seed: int, rate: float = 0.1) -> None:
        """Noise-contrastive estimation on sequences drawn by their counts: twice as many as there are different ones, and no fewer than LEAST_STEPS batches."""
        random = np.random.default_rng(seed)
        cumulated, noise = np.cumsum(counts), np.cumsum(shares)
        squares, offsets = np.full_like(self.table, 1e-3), np.log(NOISE * shares).astype(np.float32)
        steps = max(2 * len(codes) // BATCH, LEAST_STEPS)
        for _ in range(steps):
            code = codes[np.searchsorted(cumulated, random.integers(0, cumulated[-1], BATCH), "right")]
            two, one, word = code // WORDS**2, code // WORDS % WORDS, code % WORDS
            other = np.minimum(np.searchsorted(noise, random.random(NOISE)), WORDS - 1)
            vectors = self.predicted(one, two)
            true = (vectors * self.word[word]).sum(axis=1) + self.bias[word] - offsets[word]
            false = vectors @ self.word[other].T + self.bias[other] - offsets[other]
            up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
            down = -1 / (1 + np.exp(np.clip(-false, -30, 30)))
            change = up[:, None] * self.word[word] + down @ self.word[other]
            step = np.zeros_like(self.table)
            target = step[WORDS : 2 * WORDS]
            _add(target, word, np.column_stack((up[:, None] * vectors, up)))
            _add(target, other, np.column_stack((down.T @ vectors, down.sum(axis=0))))
            _add(step[:, :SIZE], one, change * self.position[0])
            _add(step[:, :SIZE], two, change * self.position[1])
            step[2 * WORDS, :SIZE] = (change * self.context[one]).sum(axis=0)
            step[2 * WORDS + 1, :SIZE] = (change * self.context[two]).sum(axis=0)
            step /= BATCH
            squares += step * step
            self.table += (rate * step / np.sqrt(squares)).astype(np.float32)

    def normalisers(self) -> np.ndarray:
        """The logarithm of the sum over all words, for each pair of context words (two back, one back)."""
        found = np.empty((WORDS, WORDS), np.float32)
        every = np.arange(WORDS)
        for two in range(WORDS):
            scores = self.predicted(every, np.full(WORDS, two)) @ self.word.T + self.bias
            most = scores.max(axis=1)
            found[two] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))
        return found


def _trained(sequences: DataFrame, shares: np.ndarray) -> LogBilinear:
    """Train on all counted sequences, every task on its share, and average the rows after each round.

    There are at most 512 ** 3 different sequences however large the corpus is,
    so a task's share fits into memory.
    """
    model = LogBilinear.start(shares)
    for turn in range(ROUNDS):
        current = sequences.sparkSession.sparkContext.broadcast(model.table)

        def improve(batches: Iterator[pa.RecordBatch], current=current, turn=turn) -> Iterator[pa.RecordBatch]:
            filled = [batch for batch in batches if batch.num_rows]
            if filled:
                share = pa.Table.from_batches(filled)
                own, counts = LogBilinear(current.value.copy()), share.column("n").to_numpy()
                own.train(share.column("code").to_numpy(), counts, shares, turn)
                seen = int(counts.sum())
                yield pa.RecordBatch.from_arrays([pa.array(range(len(own.table)), pa.int32()), pa.array([seen] * len(own.table), pa.int64()), pa.array([row.tobytes() for row in own.table], pa.binary())], ["row", "seen", "values"])

        def mean(table: pa.Table) -> pa.Table:
            rows = np.frombuffer(b"".join(table.column("values").to_pylist()), np.float32).reshape(table.num_rows, -1)
            weights = table.column("seen").to_numpy().astype(float)
            return pa.table({"row": table.column("row").slice(0, 1), "values": pa.array([np.average(rows, axis=0, weights=weights).astype(np.float32).tobytes()], pa.binary())})

        rows = sequences.mapInArrow(improve, "row int, seen bigint, values binary").groupBy("row").applyInArrow(mean, "row int, values binary").collect()
        if not rows:
            break
        model = LogBilinear(np.frombuffer(b"".join(bytes(row["values"]) for row in sorted(rows, key=lambda row: row["row"])), np.float32).reshape(model.table.shape).copy())
    return model


class Directions:
    """The frequent tokens' vectors as contexts, centred and scaled to equal variance in all directions."""

    def __init__(self, model: LogBilinear, seen: np.ndarray):
        shares = (seen + 1e-9) / (seen + 1e-9).sum()
        vectors = (model.context * model.position[0]).astype(float)
        vectors -= shares @ vectors
        variance, axes = np.linalg.eigh((vectors * shares[:, None]).T @ vectors)
        variance = np.maximum(variance, variance.max() * 1e-4 + 1e-12)
        self.contexts = (vectors @ axes / np.sqrt(variance)).astype(np.float32)
        self.prior = PRIOR * variance.max() / variance

    def vectors(self, contexts: np.ndarray, times: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count and vector from its contexts, which begin at ``starts``."""
        counts = np.add.reduceat(times, starts)
        sums = np.add.reduceat(self.contexts[contexts] * times[:, None].astype(float), starts)
        return counts, (sums / (counts[:, None] + self.prior)).astype(VECTOR)


def _weights(counts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The part of tokens' scores within their class that doesn't depend on the context."""
    return np.log(counts + 0.5) - 0.5 * (vectors.astype(float) ** 2).sum(axis=1)


def _unpacked(vectors: pa.Array) -> np.ndarray:
    """Vectors from their bytes; null is the zero vector."""
    return np.frombuffer(b"".join(vectors.fill_null(bytes(SIZE * VECTOR.itemsize)).to_pylist()), VECTOR).reshape(-1, SIZE).astype(np.float32)


def _token_vectors(sequences: DataFrame, directions: Directions) -> DataFrame:
    """Count and vector of every token of a shared class, by place, and by word outside the head."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = batch.column("contexts")
                pairs, starts = lists.flatten(), lists.offsets.to_numpy()[:-1]
                counts, vectors = directions.vectors(pairs.field("context").to_numpy(), pairs.field("n").to_numpy(), starts - starts[0])
                yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("word"), pa.array(counts), pa.array([row.tobytes() for row in vectors], pa.binary())], ["place", "word", "n", "vector"])

    pair = -1 - F.col("code")
    pairs = sequences.where("code < 0").select(F.shiftright(pair, 9).alias("place"), "word", F.struct((pair % WORDS).cast("int").alias("context"), "n").alias("pair"))
    grouped = pairs.groupBy("place", "word").agg(F.sort_array(F.collect_list("pair")).alias("contexts"))
    return grouped.mapInArrow(fit, "place bigint, word binary, n bigint, vector binary")


def _class_normalisers(vectors: DataFrame, head: Head, directions: Directions) -> np.ndarray:
    """For each shared class and context, the logarithm of the sum over the class's tokens; class 0 has one more for all unseen ones."""
    classes = vectors.sparkSession.sparkContext.broadcast(head.classes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BANDS, WORDS))
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                own = _unpacked(batch.column("vector"))
                scores = np.exp(own @ directions.contexts.T + _weights(batch.column("n").to_numpy(), own)[:, None])
                _add(sums, classes.value[batch.column("place").to_numpy()], scores)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    found = np.zeros(BANDS * WORDS)
    found[:WORDS] = 0.5
    for cell, total in vectors.select("place", "n", "vector").mapInArrow(add, "cell bigint, total double").groupBy("cell").agg(F.sum("total")).collect():
        found[cell] += total
    return np.log(np.maximum(found, 1e-300)).reshape(BANDS, WORDS)


class WordModel:
    """Both levels, with the vectors of the head's tokens."""

    def __init__(self, head: Head, model: LogBilinear, directions: Directions, vectors: np.ndarray, within: np.ndarray):
        self.head, self.normalisers = head, model.normalisers()
        # A class's score after each class one and two places back.
        self.one = (model.context * model.position[0]) @ model.word.T + model.bias
        self.two = (model.context * model.position[1]) @ model.word.T
        self.contexts, self.vectors, self.within = directions.contexts, vectors, within
        self.weights = _weights(head.counts, vectors)

    def score(self, places: np.ndarray, lengths: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural logarithms of the probabilities of the tokens of texts that follow each other, and their contexts.

        Without ``lengths`` the tokens are one text.  Outside the head, ``outside`` has to be added for each token.
        """
        classes = self.head.classes[places]
        ends = np.zeros(len(classes), bool)
        ends[-1 if lengths is None else np.cumsum(lengths) - 1] = True
        one, two = _contexts(classes, ends)
        found = (self.one[one, classes] + self.two[two, classes] - self.normalisers[two, one]).astype(float)
        contexts = _last_frequent(classes, ends)
        shared = np.flatnonzero(classes < BANDS)
        found[shared] -= self.within[classes[shared], contexts[shared]]
        known = shared[places[shared] > 0]
        found[known] += np.einsum("ij,ij->i", self.vectors[places[known]], self.contexts[contexts[known]]) + self.weights[places[known]]
        return found, contexts

    def outside(self, counts: np.ndarray, vectors: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """What tokens outside the head add to their logarithms; unseen ones have count 0 and the zero vector."""
        return np.einsum("ij,ij->i", vectors, self.contexts[contexts]) + _weights(counts, vectors)


def learn_words(documents: DataFrame, counts: DataFrame) -> tuple[WordModel, DataFrame]:
    """Train on the column ``text``; ``counts`` holds its tokens' counts.

    Returns the model, and ``word``, ``n`` and ``vector`` of the tokens outside its head.
    """
    head = Head.of(counts)
    sequences = saved(_sequence_counts(documents, head), "sequence-counts")
    triples = sequences.where("code >= 0").select("code", "n")
    shares = np.full(WORDS, 1e-6)
    shares[0] = 0.5
    for row in triples.groupBy((F.col("code") % WORDS).alias("class")).agg(F.sum("n").alias("n")).collect():
        shares[row["class"]] += row.n
    model = _trained(triples, shares / shares.sum())
    seen = np.zeros(WORDS)
    for context, n in sequences.where("code < 0").groupBy((-1 - F.col("code")) % WORDS).agg(F.sum("n")).collect():
        seen[context] = n
    directions = Directions(model, seen)
    vectors = saved(_token_vectors(sequences, directions), "token-vectors")
    own = np.zeros((len(head.counts), SIZE), np.float32)
    for place, vector in vectors.where("place > 0").select("place", "vector").collect():
        own[place] = np.frombuffer(vector, VECTOR)
    return WordModel(head, model, directions, own, _class_normalisers(vectors, head, directions)), vectors.where("place = 0").select("word", "n", "vector")


def score_documents(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the rows where ``training`` is true and score all.

    Returns, for each row, the id, ``held_out`` (not learned from), ``n_tokens``
    (words and one end), ``n_known`` (tokens that occur in the training rows),
    ``train_tokens`` (of all training rows), ``base_score`` and ``score``: the
    text's logarithm of probability, to base 10, under smoothed counts of single
    tokens and under the model.  A null text is empty; a null ``training``
    counts as false.  Without training rows both scores treat all tokens alike.
    """
    spark = documents.sparkSession
    source = documents.select(column(id_column).alias("id"), column(text_column).cast("binary").alias("text"), (~F.coalesce(training, F.lit(False))).alias("held_out"))
    learned = source.where(~F.col("held_out"))
    counts = saved(_word_counts(learned), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model, others = learn_words(learned, counts)
    shared = spark.sparkContext.broadcast(model)
    base_total = np.log10(total + 0.5 * (different + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        logs = np.log10(model.head.counts + 0.5)
        for batch in _pieces(batches):
            places, lengths, words = model.head.places_of(batch.column("text"))
            modelled, contexts = model.score(places, lengths)
            known, starts = places > 0, np.cumsum(lengths) - lengths
            n_head = np.add.reduceat(known, starts, dtype=np.int64)
            base = np.add.reduceat(np.where(known, logs[places], 0), starts) - lengths * base_total
            outside = zip(words, contexts[~known].tolist(), strict=True)
            rare_words, rare_contexts, rare_times, ends = [], [], [], [0]
            for number in (lengths - n_head).tolist():
                rare = Counter(islice(outside, number))
                rare_words += [word for word, _ in rare]
                rare_contexts += [context for _, context in rare]
                rare_times += rare.values()
                ends.append(len(rare_words))
            rare_parts = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(rare_contexts, pa.int32()), pa.array(rare_times, pa.int64())], ["word", "context", "times"])
            values = [pa.array(lengths), pa.array(n_head), pa.array(base), pa.array(np.add.reduceat(modelled, starts) / np.log(10))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), *values, pa.ListArray.from_arrays(ends, rare_parts)], ["id", "held_out", "n_tokens", "n_head", "base", "modelled", "rare"])

    def score_outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, times = batch.column("n").to_numpy(), batch.column("times").to_numpy()
            modelled = shared.value.outside(counts, _unpacked(batch.column("vector")), batch.column("context").to_numpy()) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.where(counts > 0, times, 0)), pa.array(times * np.log10(counts + 0.5)), pa.array(times * modelled)], ["row", "known", "base", "modelled"])

    schema = f"id {source.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_head bigint, base double, modelled double, rare array<struct<word: binary, context: int, times: bigint>>"
    scored = saved(source.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(others, "word", "left")
    parts = rare.select("row", "context", "times", F.coalesce("n", F.lit(0)).alias("n"), "vector").mapInArrow(score_outside, "row bigint, known bigint, base double, modelled double")
    sums = parts.groupBy("row").agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("modelled").alias("more_modelled"))

    def with_more(name: str, more: str) -> Column:
        return F.col(name) + F.coalesce(F.col(more), F.lit(0))

    return scored.join(sums, "row", "left").select(F.col("id").alias(id_column), "held_out", "n_tokens", with_more("n_head", "more_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), with_more("base", "more_base").alias("base_score"), with_more("modelled", "more_modelled").alias("score"))
