"""CSV records whose quoted fields hold line breaks, read by many tasks.

A task that starts in the middle of a file can't see whether it starts inside a
quoted field.  So each block of a file is first reduced to two answers: does it end
inside a field if it starts outside one, and if it starts inside?  Chaining the
answers of a file's blocks tells where each block starts.  A second pass then cuts
every block into records, and only records that cross a border are put together.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.sources.tables import write_and_read

# A field is quoted or doesn't start with a quote; text may follow its closing quote.
_QUOTED = r'"(?:[^"]|"")*'
_FIELD = rf'(?:{_QUOTED}"(?:[^",][^,]*)?|[^",][^,]*)?'
# Lines after which a field is still open, for lines that start outside or inside of one.
OPENS = rf"^(?:{_FIELD},)*{_QUOTED}$"
STAYS = rf'^(?:[^"]|"")*(?:"(?:[^",][^,]*)?(?:,{_FIELD})*,{_QUOTED})?$'
HEADER_SEPARATOR = "\x1f"


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The physical lines of text files with the file and block that each comes from."""
    return with_block(spark.read.option("lineSep", "\n").text(path))


def with_block(lines: DataFrame) -> DataFrame:
    return lines.select("value", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("source_block"))


def _answers(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each line: is a field open after it, if none was before, and if one was?"""
    opens, stays = np.zeros(len(lines), bool), np.ones(len(lines), bool)
    quoted = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))
    if len(quoted):
        some = lines.take(pa.array(quoted))
        opens[quoted] = pc.match_substring_regex(some, OPENS).to_numpy(zero_copy_only=False)
        stays[quoted] = pc.match_substring_regex(some, STAYS).to_numpy(zero_copy_only=False)
    return opens, stays


def chain(opens: np.ndarray, stays: np.ndarray, start: bool) -> np.ndarray:
    """Whether a field is open after each step, from each step's two answers."""
    fixed, flips = opens == stays, np.cumsum(opens & ~stays)
    last = np.maximum.accumulate(np.where(fixed, np.arange(len(opens)), -1))
    known = last >= 0
    return np.where(known, opens[last], start) ^ ((flips - np.where(known, flips[last], 0)) % 2 == 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut where the next file or block starts."""
    for batch in batches:
        files, blocks = batch.column("source_file"), batch.column("source_block").to_numpy()
        if not len(blocks):
            continue
        changed = (blocks[1:] != blocks[:-1]) | pc.not_equal(files[1:], files[:-1]).to_numpy(zero_copy_only=False)
        borders = [0, *(np.flatnonzero(changed) + 1), len(blocks)]
        yield from (batch.slice(low, high - low) for low, high in zip(borders, borders[1:]))


def _place(run: pa.RecordBatch) -> tuple[str, int]:
    return run.column("source_file")[0].as_py(), run.column("source_block")[0].as_py()


def _block_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[str, int], tuple[bool, bool]] = {}
    for run in _runs(batches):
        before = found.get(_place(run), (False, True))
        found[_place(run)] = tuple(bool(chain(*_answers(run.column("value")), start)[-1]) for start in before)
    yield pa.RecordBatch.from_pylist([{"source_file": file, "source_block": block, "opens": opens, "stays": stays} for (file, block), (opens, stays) in found.items()], pa.schema({"source_file": pa.string(), "source_block": pa.int64(), "opens": pa.bool_(), "stays": pa.bool_()}))


def _open_blocks(blocks: pa.Table) -> pa.Table:
    """Of one file's blocks, those that start inside a field."""
    blocks = blocks.sort_by("source_block")
    after = chain(*(blocks.column(name).to_numpy(zero_copy_only=False) for name in ("opens", "stays")), False)
    return blocks.filter(pa.array(np.concatenate(([False], after[:-1])))).select(["source_file", "source_block"])


RECORD = {"source_file": pa.string(), "source_block": pa.int64(), "source_row": pa.int64(), "text": pa.string(), "begins": pa.bool_(), "ends": pa.bool_(), "is_header": pa.bool_()}


class _Cutter:
    """Cuts the lines of one block into records; the last one is held back, as it may go on."""

    def __init__(self, place: tuple[str, int], inside: bool):
        self.place, self.inside, self.lines, self.header_due = place, inside, 0, place[1] == 0
        self.held: tuple[int, list[str], bool] | None = (0, [], False) if inside else None

    def add(self, lines: pa.Array) -> pa.RecordBatch:
        after = chain(*_answers(lines), self.inside)
        begins = np.flatnonzero(~np.concatenate(([self.inside], after[:-1])))
        self.inside = bool(after[-1])
        own = pa.ListArray.from_arrays(pa.array(np.append(begins, len(lines)), pa.int32()), lines)
        texts = pc.binary_join(own, "\n").to_pylist()
        rows = (begins + self.lines).tolist()
        self.lines += len(lines)
        if self.held is not None:
            row, parts, whole = self.held
            parts += lines[: begins[0] if len(begins) else len(lines)].to_pylist()
            if not len(begins):
                return self._batch([], [], whole)
            rows, texts = [row, *rows], ["\n".join(parts), *texts]
        else:
            whole = True
        self.held = (rows.pop(), [texts.pop()], whole or len(rows) > 0)
        return self._batch(rows, texts, whole)

    def finish(self) -> pa.RecordBatch:
        row, parts, begins = self.held
        return self._batch([row], ["\n".join(parts)], begins, not self.inside)

    def _batch(self, rows: list[int], texts: list[str], first_begins: bool, last_ends: bool = True) -> pa.RecordBatch:
        """Records with their place; blank lines are none, and the file's first record is its header."""
        found = []
        for number, (row, text) in enumerate(zip(rows, texts, strict=True)):
            begins, ends = first_begins or number > 0, last_ends or number < len(rows) - 1
            text = text.removesuffix("\r") if ends else text
            if text or not (begins and ends):
                if self.header_due:
                    text = HEADER_SEPARATOR.join(next(csv.reader(io.StringIO(text, newline=""))))
                found.append((*self.place, row, text, begins, ends, self.header_due))
                self.header_due = False
        columns = zip(*found, strict=True) if found else [[]] * len(RECORD)
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, RECORD.values(), strict=True)], list(RECORD))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cutter = None
    for run in _runs(batches):
        if cutter is None or cutter.place != _place(run):
            if cutter is not None:
                yield cutter.finish()
            cutter = _Cutter(_place(run), run.column("inside")[0].as_py())
        yield cutter.add(run.column("value"))
    if cutter is not None:
        yield cutter.finish()


def csv_records(lines: DataFrame) -> DataFrame:
    """Lines of CSV files put together to records: ``source_file``, ``source_block``, ``source_row``, ``text``, ``is_header``.

    Ordering by the first three follows each file.  Lines have to arrive as a
    scan gives them, in file order.  A quote opens a field only where a field
    starts.  A header's fields are separated by ``HEADER_SEPARATOR``.
    """
    place = "source_file string, source_block long"
    answers = lines.mapInArrow(_block_answers, f"{place}, opens boolean, stays boolean")
    inside = write_and_read(answers.groupBy("source_file").applyInArrow(_open_blocks, place), "open-blocks")
    # One short row per block that starts inside a field, so a hundred terabytes have less than a million; the join must not reorder the lines.
    known = lines.join(F.broadcast(inside.withColumn("inside", F.lit(True))), ["source_file", "source_block"], "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    records = known.mapInArrow(_cut, f"{place}, source_row long, text string, begins boolean, ends boolean, is_header boolean")
    columns = ["source_file", "source_block", "source_row", "text", "is_header"]
    if inside.isEmpty():
        return records.select(columns)
    in_order = Window.partitionBy("source_file").orderBy("source_block", "source_row")
    pieces = records.where("not (begins and ends)").withColumn("record", F.count_if("begins").over(in_order))
    first = F.min(F.struct("source_block", "source_row")).alias("first")
    texts = F.sort_array(F.collect_list(F.struct("source_block", "source_row", "text"))).getField("text")
    crossing = pieces.groupBy("source_file", "record").agg(first, F.array_join(texts, "\n").alias("text"), F.bool_or("is_header").alias("is_header"))
    return records.where("begins and ends").select(columns).union(crossing.select("source_file", "first.*", "text", "is_header"))
