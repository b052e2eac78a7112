"""Hard negatives for contrastive training: rows of other classes that score nearly as high as a positive.

1. One pass over all rows finds each anchor's best rows of its own class, the positives.
2. A negative for a positive may score at most as high as it, and not much lower.
   These windows overlap, but their upper limits split the scores into disjoint
   slots.  A second pass keeps the best few rows of every slot.
3. The rows at or below a positive's limit are its own slot and all lower ones, so
   the best of them are the head of that suffix of the slots, and serve every window.

Anchors go to the tasks in batches of bounded size; each task multiplies them with
blocks of its own rows and hands on only the best few per slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindling.llm.common import column, saved

ANCHORS_PER_BATCH = 50_000
FIRST_BLOCK, LAST_BLOCK = 256, 4_096
ANCHOR_BLOCK = 1_024
LARGEST = 1 << 27


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; short ones end in zeros."""
    offsets = vectors.offsets.to_numpy()
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.values.to_numpy()[offsets[0] : offsets[-1]]
    return matrix


def _exact_type(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest type in which all inner products of the rows are exact: no partial sum exceeds the product of their lengths."""
    bound = np.prod([np.sqrt((side.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for side in (left, right)])
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


class _Best:
    """The best few rows seen so far for every slot: higher scores first, then smaller ids."""

    def __init__(self, keep: int):
        self.keep = keep
        self.slots, self.scores, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        slots, scores, ids = (np.concatenate(pair) for pair in ((self.slots, slots), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, slots))
        slots = slots[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        best = order[place < self.keep]
        self.slots, self.scores, self.ids = slots[place < self.keep], scores[best], ids[best]

    def floors(self, count: int) -> np.ndarray:
        """For every slot, the score of its last row if it is full; lower ones can't enter."""
        floors = np.full(count, np.iinfo(np.int64).min)
        full = np.bincount(self.slots, minlength=count) == self.keep
        np.minimum.at(lowest := np.full(count, np.iinfo(np.int64).max), self.slots, self.scores)
        floors[full] = lowest[full]
        return floors


def _best_rows(rows: DataFrame, anchors: pa.Table, limits: np.ndarray, lows: np.ndarray, same_label: bool, keep: int, width: int) -> DataFrame:
    """Each task's best ``keep`` rows for every anchor and slot, as (anchor, slot, score, vec_id).

    ``limits`` has each anchor's upper limits, highest first; slot j takes scores
    up to limit j that are above limit j + 1 and not below ``lows``.
    """
    context = rows.sparkSession.sparkContext
    shared = context.broadcast((anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector").combine_chunks(), width), limits, lows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_ids, own_labels, own, limits, lows = shared.value
        slots = limits.shape[1]
        bests = {start: _Best(keep) for start in range(0, len(own_ids), ANCHOR_BLOCK)}
        size = FIRST_BLOCK
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                part = batch.slice(start, size)
                start, size = start + size, min(2 * size, LAST_BLOCK)
                ids, labels, vectors = part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), width)
                for first, best in bests.items():
                    block = slice(first, first + ANCHOR_BLOCK)
                    kind = _exact_type(own[block], vectors)
                    scores = own[block].astype(kind) @ vectors.astype(kind).T
                    tops = limits[block].astype(kind)
                    fits = own_labels[block, None] == labels
                    fits = fits & (own_ids[block, None] != ids) if same_label else ~fits
                    floors = best.floors(scores.shape[0] * slots).reshape(-1, slots)
                    for slot in range(slots):
                        above = np.maximum(lows[block, slot], floors[:, slot])
                        within = fits & (scores >= above[:, None].astype(kind)) & (scores <= tops[:, slot, None])
                        if slot + 1 < slots:
                            within &= scores > tops[:, slot + 1, None]
                        anchor, row = np.nonzero(within)
                        if len(anchor):
                            best.add(anchor * slots + slot, scores[anchor, row].astype(np.int64), ids[row])
        for first, best in bests.items():
            anchor, slot = np.divmod(best.slots, slots)
            yield pa.RecordBatch.from_arrays([pa.array(one) for one in (own_ids[first + anchor], slot, best.scores, best.ids)], ["anchor_id", "slot", "score", "id"])

    return rows.mapInArrow(search, "anchor_id long, slot long, score long, id long")


def _first(frame: DataFrame, keep: int, *group: str) -> DataFrame:
    """The first ``keep`` rows of each group with their rank."""
    by_score = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return frame.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= keep)


def mine_hard_negatives(embeddings: DataFrame, anchors: str, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``least_percent`` to 100 percent of the positive.

    Each component x becomes the whole number floor(``scale`` * x), and scores are
    inner products of these; higher ones come first, ties by smaller id.
    ``anchors`` is an SQL condition on the input that picks the anchors.  An
    anchor's positives are its first ``positives`` other rows of the same label;
    for each, the first ``negatives`` rows of its window are returned, or all if
    there are fewer: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component take no part, nor do those
    with a component that isn't finite.  Of rows that repeat an id, the one with
    the smallest label and vector counts.  A shorter vector ends in zeros, and
    whole numbers beyond 2 to the 27th count as that.  A positive that scores
    below 0 has no window.
    """
    own = {id_column: "id", label_column: "label", vector_column: "vector"}
    named = embeddings.select(*[column(name).alias(alias) for name, alias in own.items()], F.coalesce(F.expr(anchors), F.lit(False)).alias("is_anchor"))
    usable = named.where("id is not null and label is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    whole = F.expr(f"transform(vector, x -> cast(greatest(least(floor({scale}D * x), {LARGEST}), -{LARGEST}) as int))")
    rows = saved(usable.select(F.col("id").cast("long"), F.col("label").cast("long"), "is_anchor", whole.alias("vector")).groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")

    count, width = rows.agg(F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    batches = max(1, -(-count // ANCHORS_PER_BATCH))
    batch = F.pmod(F.xxhash64("id"), F.lit(batches))
    results = [_mine(rows.drop("is_anchor"), rows.where(F.col("is_anchor") & (batch == number)).drop("is_anchor").toArrow(), width, positives, negatives, least_percent) for number in range(batches)]
    return reduce(DataFrame.union, results)


def _mine(rows: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The result for one batch of anchors."""
    ends = np.iinfo(np.int64)
    one_slot = (len(anchors), 1)
    pairs = saved(_first(_best_rows(rows, anchors, np.full(one_slot, ends.max), np.full(one_slot, ends.min), True, positives, width), positives, "anchor_id"), "positives")
    pairs = pairs.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))

    # An anchor's limits are its positives' scores, highest first; slots left over are empty.
    limits = np.full((len(anchors), positives), -1, np.int64)
    place = {anchor: number for number, anchor in enumerate(anchors.column("id").to_pylist())}
    for row in pairs.where("positive_score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("scores")).toLocalIterator():
        limits[place[row.anchor_id], : len(row.scores)] = row.scores
    lows = np.where(limits < 0, ends.max, -(-limits * least_percent // 100))

    kept = _first(_best_rows(rows, anchors, limits, lows, False, negatives, width), negatives, "anchor_id", "slot")
    # At most `positives` times `negatives` rows per anchor, best first.
    slots = kept.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "id"))).alias("rows"))
    suffix = F.slice(F.filter("rows", lambda row: -row["order"] <= F.col("positive_score")), 1, negatives)
    window = F.filter(suffix, lambda row: -row["order"] * 100 >= F.col("positive_score") * least_percent)
    found = pairs.join(slots, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "row"))
    return saved(found.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.id").alias("negative_id"), "positive_score", (-F.col("row.order")).alias("negative_score")), "hard-negatives")
