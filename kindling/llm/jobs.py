"""Runnable corpus jobs: each takes ``(spark, folder)`` and works on the whole of its table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.llm.contamination import find_contamination
from kindling.llm.language_model import score_documents
from kindling.llm.licenses import find_licenses
from kindling.llm.lines import drop_common_lines
from kindling.llm.near_duplicates import near_duplicates
from kindling.llm.packing import pack_documents
from kindling.llm.quality import judge_quality
from kindling.llm.repeats import drop_repeated_passages
from kindling.llm.shards import kd_tree_shards
from kindling.llm.url_rules import UrlRule, judge_urls
from kindling.llm.warc import read_warc, write_warc
from kindling.session import work_dir
from kindling.sources.tables import read_table

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SHARDS = 16
SEQUENCE_TOKENS = 2048


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal bytes."""
    documents = read_table(spark, folder, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    placed = kd_tree_shards(documents, shards=SHARDS, size=size, carry={"text_crc32": checksum})
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and the checksum of its text without the lines that many documents share."""
    kept = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return judge_quality(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training sequence."""
    return pack_documents(read_table(spark, folder, "documents"), SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives that were written in the shared work folder."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    records = read_warc(write_warc(pages, f"{work_dir(spark)}/warc-{uuid.uuid4().hex}"))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts whose three-word shingles are at least 85 percent similar."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and the checksum of its text without passages of earlier documents."""
    left = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from four fifths of the documents."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return score_documents(read_table(spark, folder, "documents"), training)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licenses, found by phrases that name them and by their notices."""
    return find_licenses(read_table(spark, folder, "documents"))
