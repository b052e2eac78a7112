"""Each corpus operator against a plain version of its rule, on made-up rows that include odd ones."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kindling.llm.contamination import find_contamination
from kindling.llm.language_model import _unpacked, _word_counts, learn_words, score_documents
from kindling.llm.lines import drop_common_lines
from kindling.llm.near_duplicates import near_duplicates
from kindling.llm.packing import best_fit_decreasing, byte_level_encoding, pack_documents
from kindling.llm.quality import judge_quality
from kindling.llm.repeats import drop_repeated_passages
from kindling.llm.shards import kd_tree_shards
from kindling.llm.url_rules import RuleTrie, UrlRule, judge_urls
from kindling.llm.warc import read_warc, write_warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id int, rest string, line string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Prose from a small vocabulary with copies, near copies, shared lines and passages, and odd texts."""
    random_ = random.Random(5)
    vocabulary = ["".join(random_.choices("abdefghiklmnorstué", k=random_.randint(1, 8))) for _ in range(3000)]
    make = lambda n: " ".join(random_.choices(vocabulary, k=n))
    shared_line, passage, base = "All rights reserved by the owners of this page", make(70), make(200).split()
    found = [make(random_.randint(5, 300)) for _ in range(40)]
    found += [f"{make(30)}\n \t{shared_line.upper()} \n{make(20)}" for _ in range(7)]
    found += [f"{make(n)} {passage} {make(9)}" for n in range(12)]
    for changes in range(14):
        copy = list(base)
        for place in random_.sample(range(200), changes):
            copy[place] = make(1)
        found.append(" ".join(copy))
    found += [found[3]] * 6 + [None, "", " \n\t", "one", "one two", "la la " * 200, "x" * 50_000, "a\n\nb\n", make(20_000)]
    random_.shuffle(found)
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, None, i, "r", "l") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id int, text string")
    for result in (
        drop_common_lines(empty), near_duplicates(empty), drop_repeated_passages(empty), judge_quality(empty), pack_documents(empty), kd_tree_shards(empty, shards=4),
        score_documents(empty, F.lit(True)), find_contamination(empty, items), judge_urls(empty.withColumnRenamed("text", "url"), []),
    ):
        assert result.count() == 0


def test_urls(spark):
    rules = [UrlRule("allow", "com", "/"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"), UrlRule("block", "net", "/es"), UrlRule("block", "org")]
    cases = {
        "http://Example.com/en/a?x": ("example.com", "/en/a", "example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.example.com/en": ("a.example.com", "/en", "com/", "allow"), "http://x.com": ("x.com", "", None, "allow"), "http://x.net/essay#f": ("x.net", "/essay", "net/es", "block"),
        "ftp://org?/q": ("org", "", "org", "block"), "x.org/": ("", "", None, "allow"), "http:///p": ("", "/p", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "clash") for url in cases], "url string, host string")
    assert {row.url: (row.host, row.path, row.rule, row.verdict) for row in judge_urls(pages, rules).collect()} == cases


def test_urls_equal_a_search_through_all_rules():
    random_ = random.Random(4)
    hosts, segments = ["", "com", "a.com", "b.a.com", "org"], ["", "x", "xy", "xyz", "y"]
    rules = [UrlRule(random_.choice(("allow", "block")), random_.choice(hosts), random_.choice(("", "/")) + "/".join(random_.choices(segments, k=random_.randint(0, 3)))) for _ in range(60)]
    trie = RuleTrie(rules)
    for _ in range(2000):
        host, path = random_.choice([*hosts, "c.b.a.com", "xa.com"]), "/" + "/".join(random_.choices([*segments, "xyzz"], k=random_.randint(0, 4)))
        fits = [rule for rule in rules if path.startswith(rule.path) and (not rule.host or f".{host}".endswith(f".{rule.host}"))]
        best = max(fits, key=lambda rule: (len(rule.host), len(rule.path), rule.verdict == "block"), default=None)
        assert trie.find(host, path) == best


def test_lines(documents, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    held = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    got = {row.doc_id: row for row in drop_common_lines(documents).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not (len(key(line)) >= 40 and len(held[key(line)]) >= 5 and i != max(held[key(line)]))]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped, got[i].line) == ("\n".join(kept), len(lines), len(lines) - len(kept), "l")
    assert sum(row.n_dropped for row in got.values()) >= 6


def test_passages(documents, texts):
    first = {}
    got = {row.doc_id: row for row in drop_repeated_passages(documents).collect()}
    for i in sorted(texts):
        words = _words(texts[i])
        gone = set()
        for start in range(len(words) - 49):
            if first.setdefault(tuple(words[start : start + 50]), i) < i:
                gone.update(range(start, start + 50))
        assert got[i].text == " ".join(word for place, word in enumerate(words) if place not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
    assert sum(row.n_removed > 0 for row in got.values()) > 15


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(documents, texts, size, percent):
    sets = {i: {tuple(words[place : place + size]) for place in range(max(len(words) - size + 1, 1))} if (words := [word.lower() for word in _words(text)]) else set() for i, text in texts.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if own == high else own for i, own in group.items()}
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates(documents, shingle_words=size, percent=percent).collect()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_of_few_words(spark):
    # Five shingles against four of them: pairs at the threshold whose signatures happen to differ a lot.
    pairs = [[f"w{i}x{place}" for place in range(9)] for i in (398, 1187, 1455, 2574)]
    rows = [(2 * i + cut, " ".join(words[: 9 - cut])) for i, words in enumerate(pairs) for cut in (0, 1)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=5, percent=80).collect()
    assert {row.doc_id: row.component_id for row in got} == {i: i - i % 2 for i in range(8)}


def test_rows_without_an_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((row.doc_id or 0, row.component_id or 0, row.kept) for row in near_duplicates(rows).collect()) == [(0, 0, True), (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert sorted((row.doc_id or 0, row.n_removed) for row in drop_repeated_passages(rows).collect()) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 80)]
    assert drop_common_lines(rows).count() == pack_documents(rows).count() == judge_quality(rows.withColumn("lang", F.lit("en"))).count() == 5
    assert sorted(row.slot for row in kd_tree_shards(rows, shards=1, dimensions=("doc_id",)).collect()) == list(range(5))


def test_quality(documents, texts):
    got = {row.doc_id: row for row in judge_quality(documents).collect()}
    for i, text in texts.items():
        words = _words(text)
        seen = collections.Counter(tuple(words[place : place + 8]) for place in range(len(words) - 7))
        repeated = {place + step for place in range(len(words) - 7) if seen[tuple(words[place : place + 8])] > 1 for step in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (got[i].base_failed and got[i].kept)


def test_quality_rejects_texts_without_common_words(spark):
    random_ = random.Random(4)
    others = [f"word{i}" for i in range(500)]
    common = ["the", "of", "and", "to", "in", "a", "is"]
    prose = [" ".join(random_.choice(common if random_.random() < 0.3 else others) for _ in range(200)) for _ in range(40)]
    # Made up for the test: long texts without any common word, and one too short to be judged by them.
    junk = [" ".join(random_.choices(others, k=n)) for n in (100, 400, 30)]
    rows = spark.createDataFrame([(i, text, "en") for i, text in enumerate(prose + junk)], "doc_id long, text string, lang string")
    got = {row.doc_id: row for row in judge_quality(rows).collect()}
    assert {i for i, row in got.items() if not row.kept} == {40, 41}
    assert got[42].word_divergence is None


def test_shards(documents, texts):
    rows = kd_tree_shards(documents, shards=5, size=F.coalesce(F.octet_length("text"), F.lit(0)) + 1).collect()
    sizes = collections.Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert len(rows) == len(texts)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(row.size for row in rows)
    for shard in sizes:
        assert sorted(row.slot for row in rows if row.shard == shard) == list(range(sum(row.shard == shard for row in rows)))


def test_packing(documents, texts):
    rows = pack_documents(documents, capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for i, text in texts.items():
        ids = b"".join(number.to_bytes(4, "little") for number in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        pieces = sorted(by_document[i], key=lambda row: row.piece)
        assert [(row.start, row.ids_crc32) for row in pieces] == [(row.start, zlib.crc32(ids[4 * row.start : 4 * (row.start + row.length)])) for row in pieces]
        assert sum(row.length for row in pieces) == len(ids) // 4
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_token_ids_are_those_of_the_tokenizer_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    random_ = random.Random(1)
    texts = ["".join(random_.choices("abé  \n\t'sñ1. 漢", k=random_.randint(0, 40))) for _ in range(3000)] + ["a <|endoftext|> b", "I'll we've", "x" * 3000]
    ours = byte_level_encoding(path)
    assert [ours.encode(text, allowed_special="all") for text in texts] == [one.ids for one in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_packing_of_very_long_white_space(spark):
    # Made up for the test: runs of two million blanks or line ends, within and at the end of a text.
    texts = ["a" + " " * 2_000_000 + "b", "a" + "\n" * 2_000_000]
    ids = [one.ids for one in Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)]
    lengths = collections.Counter()
    for row in pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        lengths[row.doc_id] += row.length
    assert lengths == {i: len(one) + 1 for i, one in enumerate(ids)}


def test_best_fit_decreasing_over_counts_packs_as_one_by_one():
    random_ = random.Random(3)
    for _ in range(50):
        lengths = collections.Counter(random_.choices(range(1, 41), k=random_.randint(1, 300)))
        rooms = []
        for length in sorted(lengths.elements(), reverse=True):
            fitting = [place for place, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=lambda place: rooms[place])] -= length
            else:
                rooms.append(40 - length)
        filled = collections.Counter()
        for part in best_fit_decreasing(dict(lengths), 40):
            for number in range(part.bins):
                filled[part.first_bin + number] += part.length * part.per_bin
        assert sorted(40 - size for size in filled.values()) == sorted(rooms)


def test_archives(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://a/1", long), (2, None, long), (3, "http://a/ü x", long), (4, "http://a/4", "short"), (5, "http://a/5", "short"), (6, "http://a/6", None), (None, "http://a/7", "x\r\n\r\ny")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = write_warc(pages, str(tmp_path / "warc"), max_bytes=600)
    got = {row.record_id: row for row in read_warc(manifest, payloads=True).collect()}
    assert {key: (row.record_type, row.refers_to) for key, row in got.items()} == {"1": ("revisit", "3"), "2": ("revisit", "3"), **{key: ("response", None) for key in ("3", "4", "5", "6", None)}}
    assert [bytes(got[key].payload).decode() for key in ("3", "4", "6", None)] == [long, "short", "", "x\r\n\r\ny"]
    assert got["1"].payload_bytes == 1200
    assert manifest.count() > 1
    assert not list((tmp_path / "warc").glob("*.tmp"))
    assert write_warc(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_the_same_pages_give_the_same_archives(spark, tmp_path):
    rows = [(i * 7 % 4001, f"http://a/{i}", f"{i % 1500} " * 300) for i in range(4001)]
    found = []
    for number, partitions in enumerate(("3", "11")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            pages = spark.createDataFrame(rows[:: 1 - 2 * number], "page_id long, url string, html string").repartition(2 + number)
            manifest = write_warc(pages, str(tmp_path / f"warc{number}"), max_bytes=50_000).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        found.append({row.path.rpartition("/")[2]: (row.records, row.bytes, row.sha1) for row in manifest})
    assert found[0] == found[1] and len(found[0]) > 4
    assert sum(records for records, _, _ in found[0].values()) == 4001


def test_contamination(spark, documents, texts):
    question, answer = "Which of these rivers runs through the old town of Port Alder", "The long river Sedge, north of it"
    item = f"{question}? {answer}."
    leaks = {500: texts[0] or "", 501: "a b c", 502: "w " * 3000, 503: "v " * 77}
    rows = [(i, f"{text} {item.upper()} {text}") for i, text in leaks.items()] + [(600, question), (601, answer), (602, None)]
    more = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "..."), (5, "quite another item that no text has at all")], "item_id int, text string")
    assert {(row.doc_id, row.item_id) for row in find_contamination(more, items).collect()} == {(i, item_id) for i in leaks for item_id in (1, 2)}


def test_language_model_beats_single_tokens_on_held_out_texts(spark):
    random_ = random.Random(2)
    cycle = [f"w{i}" for i in range(30)]
    made = []
    for i in range(300):
        start = random_.randrange(30)
        made.append((i, " ".join(cycle[(start + step) % 30] if random_.random() < 0.9 else random_.choice(cycle) for step in range(60))))
    made += [(300, None), (303, "unseen words"), (302, "w1")]
    scored = score_documents(spark.createDataFrame(made, "doc_id long, text string"), F.col("doc_id") % 3 != 0).collect()
    held_out = [row for row in scored if row.held_out and row.n_tokens > 2]
    assert len(scored) == 303
    assert sum(row.score for row in held_out) > 0.8 * sum(row.base_score for row in held_out)
    assert {row.doc_id: (row.n_tokens, row.n_known) for row in scored if row.doc_id >= 300} == {300: (1, 1), 303: (3, 1), 302: (2, 2)}


def test_language_model_probabilities_sum_to_one(spark):
    random_ = random.Random(5)
    # More words than have a class of their own, and some too long to be broadcast.
    words = [f"w{i}" for i in range(700)] + [f"{i}" * 70 for i in range(10, 30)]
    texts = [" ".join(words[min(int(random_.paretovariate(0.4)) - 1, 10**6) % len(words)] for _ in range(50)) for _ in range(200)]
    documents = spark.createDataFrame([(text.encode(),) for text in [*texts, " ".join(words)]], "text binary")
    model, others = learn_words(documents, _word_counts(documents))
    rows = [(row.word, row.n, row.vector) for row in others.collect()]
    assert {bytes(word).decode() for word, _, _ in rows} == set(words[700:])
    vectors = _unpacked(pa.array([*(bytes(vector) for _, _, vector in rows), None], pa.binary()))
    counts = np.array([*(n for _, n, _ in rows), 0])
    classes = len(set(model.head.classes.tolist()))
    for before in ([1, 2], [600, 3], [5, 650], [0, 0]):
        total = 0.0
        for place in range(len(model.head.counts)):
            found, contexts = model.score(np.array([*before, place]))
            more = np.exp(model.outside(counts, vectors, np.full(len(counts), contexts[-1]))).sum() if place == 0 else 1
            total += np.exp(found[-1]) * more
        assert classes > 449 and total == pytest.approx(1, abs=1e-3)
    # Texts that are scored together don't see each other.
    parts = [np.array(places) for places in ([3, 600, 1], [1], [0, 650, 2, 1])]
    together, contexts = model.score(np.concatenate(parts), np.array([3, 1, 4]))
    alone = [model.score(places) for places in parts]
    assert together == pytest.approx(np.concatenate([found for found, _ in alone]))


def test_language_model_counts_equal_their_formula(spark, documents, texts):
    training = {i: zlib.crc32(str(i).encode()) % 5 != 1 for i in texts}
    split = {i: [*(word.translate({code: code + 32 for code in range(65, 91)}) for word in _words(text)), ""] for i, text in texts.items()}
    counts = collections.Counter(word for i, words in split.items() if training[i] for word in words)
    total = sum(counts.values())
    scored = score_documents(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1).collect()
    assert len(scored) == len(texts)
    for row in scored:
        words = split[row.doc_id]
        base = sum(np.log10((counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))) for word in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (not training[row.doc_id], len(words), sum(word in counts for word in words), total)
        assert row.base_score == pytest.approx(base)
