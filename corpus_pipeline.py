"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written before the next one starts, so a run that lost executors goes on from
the last table.  All stages but the last return the columns of ``documents``
and ``document_row``, a number of each row's own in the order of the ids.  The
first stage gives it, and verdicts are applied by it, so rows that have no id or
share one are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.common import saved
from kindling.llm.contamination import find_contamination
from kindling.llm.lines import drop_common_lines
from kindling.llm.near_duplicates import near_duplicates
from kindling.llm.packing import pack_documents
from kindling.llm.quality import judge_quality
from kindling.sources.tables import read_table


ROW = "document_row"


def keep_good_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop texts that the quality rules reject, and number the others by id; rows without an id come first."""
    rows = saved(documents.withColumn(ROW, F.monotonically_increasing_id()), "rows")
    good = judge_quality(rows, id_column=ROW).where("kept").select(ROW)
    ordered = rows.select(ROW, "doc_id").join(good, ROW).orderBy("doc_id", ROW)
    numbers = saved(ordered.select(ROW, F.monotonically_increasing_id().alias("number")), "row-numbers")
    return rows.join(numbers, ROW).withColumn(ROW, F.col("number")).select(rows.columns)


def drop_shared_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Shorten texts by the lines that many documents share; ``n_chars`` follows the text."""
    kept = drop_common_lines(documents, id_column=ROW)
    lengths = {"n_chars": F.length("text").cast(documents.schema["n_chars"].dataType)} if "n_chars" in documents.columns else {}
    return kept.withColumns(lengths).select(documents.columns)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return documents.join(near_duplicates(documents, id_column=ROW).where("kept"), ROW, "left_semi").select(documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return documents.join(find_contamination(documents, read_table(spark, folder, "benchmark"), id_column=ROW), ROW, "left_anti").select(documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return pack_documents(documents)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the last one's result."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
