"""License statements in texts, found by voting on diagonals.

Every run of two (or four) words of a text is joined to the places where the
known phrases and notices have the same run.  A match votes for the diagonal
"place in the text less place in the notice".  A phrase stands where one diagonal
has a vote for each of its runs.  A longer notice may have been edited, which
shifts its rest to a diagonal nearby, so neighbouring diagonals are merged, and
the span counts if it holds most of the notice's runs within a similar length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.llm.common import column

# Words are runs of digits, lower-case letters and characters beyond ASCII.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of the notices that licenses ask for, with the license's label.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution": "cc-by",
}

PHRASE_RUN, NOTICE_RUN = 2, 4
MAX_RUNS = 64


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def _runs(words: str, length: int) -> Column:
    """For every word, the ``length`` words from it on; missing ones are null."""
    later = [F.slice(words, i + 1, F.size(words)).alias(f"w{i}") for i in range(length)]
    return F.arrays_zip(*later)


def _run(length: int) -> list[Column]:
    return [F.col(f"run.w{i}") for i in range(length)]


def _hash(length: int) -> Column:
    """The hash of a run, null where the text ends within it."""
    return F.when(_run(length)[-1].isNotNull(), F.xxhash64(*_run(length)))


def _places(spark: SparkSession, templates: dict[str, str], length: int, base: bool) -> DataFrame:
    """Each run of words in the templates with all places where it stands."""
    rows = ", ".join(f"({number}, '{_quoted(text)}', '{_quoted(label)}')" for number, (text, label) in enumerate(templates.items()))
    if not rows:
        rows = "(0, '', '')"
    words = spark.sql(f"SELECT number, text, label FROM VALUES {rows} AS templates(number, text, label)").withColumn("words", _words("text"))
    runs = words.select("number", "label", (F.size("words") - length + 1).alias("runs"), F.posexplode(_runs("words", length)).alias("place", "run"))
    template = F.struct(F.lit(base).alias("base"), "number", "label", "runs")
    return runs.select(_hash(length).alias("hash"), F.struct(template.alias("template"), "place", F.array(*_run(length)).alias("words")).alias("at")).where("hash is not null").groupBy("hash").agg(F.collect_list("at").alias("places"))


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, id_column: str = "doc_id", text_column: str = "text", max_shift: int = 4, min_share: float = 0.6) -> DataFrame:
    """Find license phrases and notices in every text.

    Letters count in lower case.  ``phrases`` (two words at least) have to stand
    as they are; ``notices`` (4 to 67 words) may be edited: a span is one if it
    holds ``min_share`` of the notice's runs of four words, each edit moving the
    rest by up to ``max_shift`` words, in at most twice the notice's length.

    Returns for each row: the id, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, words from
    0; null without any), ``base_labels`` (of phrases), ``labels`` (of notices
    too; both distinct, sorted and joined by commas) and ``score``, the largest
    share found of any phrase or notice that counts, else 0.  A null text has no
    words.  Rows that repeat an id are judged one by one.
    """
    spark = documents.sparkSession
    for texts, least, most in ((phrases, PHRASE_RUN, PHRASE_RUN + MAX_RUNS), (notices, NOTICE_RUN, NOTICE_RUN + MAX_RUNS)):
        if any(not least <= len(text.split()) < most for text in texts):
            raise ValueError(f"phrases have 2 to {PHRASE_RUN + MAX_RUNS - 1} words, notices 4 to {NOTICE_RUN + MAX_RUNS - 1}")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), column(id_column).alias("id"), _words(column(text_column)).alias("words"))
    runs = texts.select("row", "id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(_runs("words", NOTICE_RUN)).alias("word", "run"))
    # The known runs are a fixed list of a few hundred, so they are broadcast.
    for name, length, known in (("two", PHRASE_RUN, _places(spark, phrases, PHRASE_RUN, True)), ("four", NOTICE_RUN, _places(spark, notices, NOTICE_RUN, False))):
        runs = runs.join(F.broadcast(known.select(F.col("hash").alias(f"hash_{name}"), F.col("places").alias(name))), _hash(length) == F.col(f"hash_{name}"), "left")
    # A text's first word stays in any case, so that texts without a match are in the result.
    matches = runs.where("two is not null or four is not null or coalesce(word, 0) = 0")
    same_words = lambda at: at.words == F.slice(F.array(*_run(NOTICE_RUN)), 1, F.size(at.words))
    found = F.filter(F.concat(F.coalesce("two", F.array()), F.coalesce("four", F.array())), same_words)
    votes = matches.select("row", "id", "n_words", "word", F.explode_outer(found).alias("at"))
    diagonals = votes.groupBy("row", "id", "n_words", F.col("at.template").alias("template"), (F.col("word") - F.col("at.place")).alias("diagonal")).agg(
        F.bit_or(F.expr("shiftleft(1L, at.place)")).alias("found"), F.min("word").alias("first"), F.max("word").alias("last")
    )
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(in_order)
    apart = F.when(F.col("template.base") | (gap > max_shift), 1).otherwise(0)
    islands = diagonals.withColumn("apart", apart).withColumn("island", F.sum("apart").over(in_order))
    spans = islands.groupBy("row", "id", "n_words", "template", "island").agg(
        F.min("diagonal").alias("start"), (F.bit_count(F.bit_or("found")) / F.first("template.runs")).alias("share"), (F.max("last") - F.min("first") + 1).alias("length")
    )
    is_phrase = F.col("template.base") & (F.col("share") == 1)
    is_notice = ~F.col("template.base") & (F.col("share") >= min_share) & (F.col("length") <= 2 * (F.col("template.runs") + NOTICE_RUN))
    judged = spans.select("row", "id", "n_words", "start", F.col("template.label").alias("label"), "share", is_phrase.alias("is_phrase"), (is_phrase | is_notice).alias("counts"))
    joined = lambda chosen: F.array_join(F.sort_array(F.collect_set(F.when(F.col(chosen), F.col("label")))), ",")
    return judged.groupBy("row", "id", "n_words").agg(
        F.count_if("is_phrase").alias("n_base"), F.min(F.when(F.col("is_phrase"), F.col("start"))).cast("long").alias("first_word"), F.max(F.when(F.col("is_phrase"), F.col("start"))).cast("long").alias("last_word"),
        joined("is_phrase").alias("base_labels"), joined("counts").alias("labels"), F.coalesce(F.max(F.when(F.col("counts"), F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_column)
