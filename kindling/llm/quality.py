"""Rules that keep prose and reject junk, as SQL expressions over whole texts.

Base rules look at a text alone: too few words, or too many words in repeated
phrases.  The divergence rule compares a text with its language: the shares of
its character classes, and of the language's common words among all words,
should be close to those of all texts in that language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.llm.common import column, saved

WORD_BREAK = r"[\x20\x09-\x0D]+"
PHRASE = 8
MAX_CHAR_DIVERGENCE = 0.35
MAX_WORD_DIVERGENCE = 0.2
# A text of n words differs from its language by chance alone; the square of the limit grows by this over n.
WORD_CHANCE = 4

# Frequent short words of English, French, German and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "be", "with", "as", "by", "this",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "que", "est", "pour", "dans", "pas",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "sich", "auf",
    "el", "los", "las", "y", "se", "del", "por", "con", "no", "su", "para", "es",
)

# Digits, punctuation and symbols of ASCII. Characters beyond ASCII are counted by their further bytes; letters are the rest of the words.
CHAR_CLASSES = ("[0-9]+", "[.,;:!?'\"()-]+", "[#$%&*+/<=>@\\[\\\\\\]^_`{|}~]+")


def _shares(counts: str) -> Column:
    return F.expr(f"transform({counts}, x -> x / greatest(aggregate({counts}, 0D, (a, b) -> a + b), 1D))")


def text_measures(documents: DataFrame) -> DataFrame:
    """Add the measures of ``text`` that the rules need; each step is a projection, so no step runs twice.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in phrases of eight words found more than once),
    ``chars`` (counts by character class) and ``commons`` (counts by common word,
    and last of all other words).
    """
    kept = [column(name) for name in documents.columns if name != "text"]
    common = ", ".join(f"'{word}'" for word in COMMON_WORDS)
    longest = max(map(len, COMMON_WORDS))
    split = documents.select(
        *kept,
        F.expr(rf"filter(split(coalesce(text, ''), '{_sql(WORD_BREAK)}'), w -> w != '')").alias("words"),
        F.expr(rf"filter(split(coalesce(text, ''), '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("lines"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        F.array(*[F.length("text") - F.length(F.regexp_replace("text", pattern, "")) for pattern in CHAR_CLASSES], F.octet_length("text") - F.length("text")).alias("classes"),
    )
    hashed = split.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.expr("aggregate(words, 0L, (total, w) -> total + length(w))").alias("word_chars"),
        F.coalesce("n_symbols", F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "classes",
        F.expr(f"filter(transform(filter(words, w -> length(w) <= {longest}), w -> array_position(array({common}), lower(w))), p -> p > 0)").alias("found"),
        F.expr("transform(words, w -> xxhash64(w))").alias("h1"),
    )
    # Hashes of two, four and then eight words in a row.
    paired = hashed.withColumn("h2", F.expr("zip_with(h1, slice(h1, 2, greatest(size(h1) - 1, 0)), (a, b) -> xxhash64(a, b))")).drop("h1")
    paired = paired.withColumn("h4", F.expr("zip_with(h2, slice(h2, 3, greatest(size(h2) - 2, 0)), (a, b) -> xxhash64(a, b))")).drop("h2")
    paired = paired.withColumn("h8", F.expr("zip_with(h4, slice(h4, 5, greatest(size(h4) - 4, 0)), (a, b) -> xxhash64(a, b))")).drop("h4")
    paired = paired.withColumn("phrases", F.expr(f"slice(h8, 1, greatest(size(h8) - {PHRASE - 1}, 0))")).drop("h8")
    # Equal phrases stand side by side once sorted; most texts have none and skip this.
    sorted_ = paired.withColumn("sorted", F.expr("if(size(array_distinct(phrases)) = size(phrases), cast(array() as array<struct<h: bigint, i: int>>), sort_array(transform(phrases, (h, i) -> struct(h, i))))")).drop("phrases")
    twins = sorted_.withColumn("twins", F.expr("filter(zip_with(sorted, slice(sorted, 2, greatest(size(sorted) - 1, 0)), (a, b) -> if(a.h = b.h, array(a.i, b.i), null)), t -> t is not null)")).drop("sorted")
    starts = twins.withColumn("starts", F.expr("sort_array(array_distinct(flatten(twins)))")).drop("twins")
    covered = f"aggregate(zip_with(starts, slice(starts, 2, greatest(size(starts) - 1, 0)), (a, b) -> least({PHRASE}, coalesce(b - a, {PHRASE}))), 0L, (total, n) -> total + n)"
    words = len(COMMON_WORDS)
    return starts.select(
        *kept, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.expr(covered).alias("n_repeat_words"),
        F.expr("transform(concat(classes, array(greatest(word_chars - aggregate(classes, 0L, (a, b) -> a + coalesce(b, 0)), 0))), n -> cast(coalesce(n, 0) as double))").alias("chars"),
        F.expr(f"transform(concat(transform(sequence(1, {words}), k -> size(found) - size(array_remove(found, k))), array(n_words - size(found))), n -> cast(n as double))").alias("commons"),
    )


def _divergence(own: str, reference: str) -> Column:
    """Jensen-Shannon distance, from 0 (equal) to 1, between two arrays of shares."""
    part = "if(a > 0, a * log2(2 * a / (a + b)), 0D) + if(b > 0, b * log2(2 * b / (a + b)), 0D)"
    return F.expr(f"sqrt(greatest(aggregate(zip_with({own}, {reference}, (a, b) -> {part}), 0D, (x, y) -> x + y) / 2, 0D))")


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", min_words: int = 20, max_repeated: int = 30, min_judged_words: int = 50, max_char_divergence: float = MAX_CHAR_DIVERGENCE, max_word_divergence: float = MAX_WORD_DIVERGENCE) -> DataFrame:
    """Measure every text and decide whether it is kept.

    A text fails the base rules (``base_failed``) with fewer than ``min_words``
    words, or with more than ``max_repeated`` percent of them in phrases of
    eight words that the text repeats.  Others are compared with the mean shares
    of all texts of their language that pass the base rules.  The comparison by
    common words needs ``min_judged_words`` words of any kind; a shorter text
    isn't judged by them, as its shares say little.  From there on, the limit
    ``max_word_divergence`` is that of a long text, and shorter ones may differ
    more.

    Returns the id, the measures of ``text_measures`` that are single numbers,
    ``base_failed``, ``kept``, ``char_divergence`` and ``word_divergence`` (null
    where not judged).  A null text has no words; texts without a
    language are compared with each other.
    """
    own = documents.select(column(id_column).alias("id"), column(text_column).alias("text"), column(lang_column).alias("lang"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measures = saved(text_measures(own).withColumn("base_failed", failed), "text-measures")
    shares = measures.select("*", _shares("chars").alias("char_shares"), _shares("commons").alias("word_shares"))
    usable = shares.where(~F.col("base_failed"))
    means = [F.array(*[F.coalesce(F.avg(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(size)]).alias(f"usual_{name}") for name, size in (("char_shares", len(CHAR_CLASSES) + 2), ("word_shares", len(COMMON_WORDS) + 1))]
    usual = usable.groupBy(F.col("lang").alias("usual_lang")).agg(*means)
    compared = shares.join(usual, F.col("lang").eqNullSafe(F.col("usual_lang")), "left").select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        _divergence("char_shares", "usual_char_shares").alias("char_divergence"),
        F.when(F.col("n_words") >= min_judged_words, _divergence("word_shares", "usual_word_shares")).alias("word_divergence"),
    )
    word_limit = F.sqrt(max_word_divergence**2 + WORD_CHANCE / F.greatest("n_words", F.lit(1)))
    far = (F.coalesce("char_divergence", F.lit(0.0)) > max_char_divergence) | (F.coalesce("word_divergence", F.lit(0.0)) > word_limit)
    judged = compared.withColumn("kept", ~F.col("base_failed") & ~far)
    divergences = ["char_divergence", "word_divergence"]
    return judged.select(*[name for name in judged.columns if name not in divergences], *divergences).withColumnRenamed("id", id_column)


def _sql(pattern: str) -> str:
    """A pattern as it has to stand in a SQL string."""
    return pattern.replace("\\", "\\\\")
