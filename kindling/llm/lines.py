"""Removal of lines that many documents share (menus, licence lines, footers).

Lines are split, normalised and hashed in parallel; the documents per hash are
counted with a partial count before the shuffle, so a line found in a third of
all documents costs no more than any other.  Only hashes travel: a document's
text moves once, when it meets the list of its own lines to drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.llm.common import column, packed, saved, unpacked


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return line.strip().lower()


def _is_long(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)


def _line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct long line: the line key's 128-bit hash."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys = {line_key(line) for line in (text or b"").split(b"\n")}
                found = [xxhash.xxh3_128_digest(key) for key in keys if _is_long(key, min_chars)]
                lines += found
                ids += [doc_id] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(lines, pa.binary())], ["id", "line"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", "text").mapInArrow(hashes, f"id {kind}, line binary")


def drop_common_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Drop long lines that many documents hold from all but the document with the largest id.

    Lines are compared without ASCII white space at their ends and without
    regard to ASCII case.  A line of at least ``min_chars`` characters in at
    least ``min_documents`` rows goes, with all its repetitions, from every
    document but the one with the largest id among those that hold it.  The
    other lines stay as they are, in their order.

    Returns the input's columns with the shortened text, and ``n_lines`` (before
    dropping) and ``n_dropped``; these replace columns of the same names.  A
    null or empty text is one empty line and becomes the empty text.  Each row
    counts as a document; rows with equal ids keep or lose a line together.  A
    null id is smaller than any other.
    """
    source = documents.select(column(id_column).alias("id"), column(text_column).cast("binary").alias("text"), packed(documents, text_column).alias("rest"))
    hashes = _line_hashes(source, min_chars)
    # Written first: a join on fresh partitions lets Spark split those of very common lines.
    common = saved(hashes.groupBy("line").agg(F.count("*").alias("documents"), F.max("id").alias("keeper")).where(F.col("documents") >= min_documents).select("line", "keeper"), "common-lines")
    drops = hashes.join(common, "line").where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy(F.col("id").alias("drop_id")).agg(F.collect_set("line").alias("drops"))
    joined = source.join(drops.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("drop_id")), "left").select("text", "drops", "rest")

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, drops in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                lines = (text or b"").split(b"\n")
                kept = lines
                if drops:
                    gone = set(drops)
                    kept = [line for line in lines if not (_is_long(key := line_key(line), min_chars) and xxhash.xxh3_128_digest(key) in gone)]
                texts.append(b"\n".join(kept))
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), batch.column(2)], ["text", "n_lines", "n_dropped", "rest"])

    schema = joined.select("text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"), "rest").schema
    rebuilt = joined.mapInArrow(rebuild, schema)
    return unpacked(rebuilt, documents.columns, "rest", **{text_column: F.col("text").cast("string"), "n_lines": F.col("n_lines"), "n_dropped": F.col("n_dropped")})
