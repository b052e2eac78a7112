"""Test items in documents, hard negatives, license statements and shared first turns, each against a plain version, on made-up rows with odd ones."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from kindling.llm.contamination import find_contamination
from kindling.llm.hard_negatives import mine_hard_negatives
from kindling.llm.licenses import NOTICES, PHRASES, find_licenses
from kindling.llm.prefix_trie import conversation_prefixes, shard_nodes

VECTORS = "vec_id long, embedding array<float>, label int, id long, score string"
TURNS = "conv_id long, turn long, role string, text string, shard string"


def _negatives(rows, anchors, least=80):
    """Hard negatives by sorting all rows for each anchor; vectors are whole numbers already."""
    expected = []
    for anchor, own, label in rows:
        if not anchors(anchor):
            continue
        scored = sorted((-int(np.dot(own, vector)), other, kind) for other, vector, kind in rows if other != anchor)
        for minus, positive, _ in [row for row in scored if row[2] == label][:5]:
            window = [row for row in scored if row[2] != label and least * -minus <= 100 * -row[0] <= 100 * -minus][:5]
            expected += [(anchor, positive, rank + 1, row[1], -minus, -row[0]) for rank, row in enumerate(window)]
    return sorted(expected)


@pytest.mark.parametrize("size", [3, 100_000])
def test_hard_negatives_equal_a_full_sort(spark, size):
    """Few different small values give many ties; large ones need whole-number arithmetic."""
    draw = np.random.default_rng(size)
    rows = [(i, draw.integers(-size, size + 1, 4).tolist(), int(draw.integers(0, 3))) for i in range(400)]
    odd = [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")], 1), (1030, [float("inf")], 1), (1040, [1.0], None), (None, [1.0], 1)]
    table = [(i, vector and [x if x is None else float(x) for x in vector], label, 0, "clash") for i, vector, label in rows + odd + rows[:20]]
    found = mine_hard_negatives(spark.createDataFrame(table, VECTORS).repartition(5), "vec_id % 10 = 0", scale=1)
    assert sorted(map(tuple, found.collect())) == _negatives(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_short_vectors_and_few_rows(spark):
    rows = [(0, [0.999, 0.5], 1, 0, ""), (1, [1.0], 1, 0, ""), (2, [0.9], 2, 0, ""), (3, [], 2, 0, ""), (4, [0.2], 2, 0, "")]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), "vec_id = 0")
    assert [tuple(row) for row in found.collect()] == [(0, 1, 1, 2, 255 * 256, 255 * 230)]
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), "true").count() == 0


def _phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_license_phrases_equal_a_plain_search(spark):
    pick = random.Random(3)
    texts = [" ".join(pick.choices("gnu General PUBLIC license apache cc by mit - , é".split(), k=n)) for n in range(80)]
    texts += [None, "", "--", "cc", "CC-BY", "x cc by", "cc by " * 5000, "mit licenses", *texts[:5]]
    table = spark.createDataFrame([(i % 40, text, "x", "y") for i, text in enumerate(texts)], "doc_id int, text string, words string, row string").repartition(3)
    found = [(row.doc_id, row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) for row in find_licenses(table).collect()]
    assert collections.Counter(found) == collections.Counter((i % 40, *_phrases(text)) for i, text in enumerate(texts))
    assert find_licenses(table.limit(0)).count() == 0


def test_license_notices_may_be_edited(spark):
    mit = next(notice for notice, label in NOTICES.items() if label == "mit")
    words = mit.split()
    edited = " ".join(words[:9] + ["new", "words"] + words[9:20] + words[21:])
    texts = [mit.upper(), f"Some code. {edited} and more", " ".join(words[:8]), " ".join(word + " filler" for word in words), "see the mit license"]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(row.labels, row.base_labels) for row in found] == [("mit", ""), ("mit", ""), ("", ""), ("", ""), ("mit", "mit")]
    assert [row.score == 1 for row in found] == [True, False, False, False, True] and 0.6 <= found[1].score < 1 and found[2].score == 0
    with pytest.raises(ValueError):
        find_licenses(spark.createDataFrame([], "doc_id int, text string"), {"mit": "mit"})


def _trie(conversations):
    """Every distinct sequence of first turns with its figures, straight from the definition."""
    members, ends = collections.defaultdict(set), collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv)
        ends[turns].append(conv)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, own in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(own) - 1) * len(path[-1][1].encode()) if path else 0
    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
    return collections.Counter((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path], leaves[path], saved[path], digest(path)) for path, own in members.items())


def test_prefix_trie_equals_its_definition(spark):
    """2,500 conversations fill several shards; a third are copies of one, and one is long."""
    pick = random.Random(4)
    turn = lambda: (pick.choice(["user", ""]), pick.choice(["a", "é", "", "hello"]))
    conversations = {i: tuple(turn() for _ in range(pick.randint(0, 6))) if i % 3 else (("user", "hello"), ("", "é")) for i in range(0, 5000, 2)}
    conversations[7] = conversations[9] = tuple(turn() for _ in range(600))
    rows = [(conv, None if place == 0 else place, role or None, text or None, "clash") for conv, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    found = conversation_prefixes(spark.createDataFrame([*rows, (None, 1, "user", "no id", "")], TURNS).repartition(7), ids)
    assert collections.Counter(map(tuple, found.collect())) == _trie(conversations)


def test_prefix_trie_of_nothing(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversation_prefixes(empty).count() == 0
    root = conversation_prefixes(empty, spark.createDataFrame([(4,), (4,), (10,)], "conv_id long")).first()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.ends_sha256) == (4, 0, 2, 1, hashlib.sha256(b"4,10").hexdigest())


def test_shard_nodes_come_depth_first():
    nodes = shard_nodes([5, 6, 8], [[(b"a", 1), (b"b", 2)], [(b"a", 1)], [(b"c", 3)]])
    assert [(node[1], node[2], node[3], node[8], node[10]) for node in nodes] == [(0, 4, -1, 3, ""), (1, 3, 0, 2, "6"), (2, 3, 1, 1, "5"), (3, 4, 0, 1, "8")]


def _contained(texts, items, least=0.5, run=5):
    """Items in texts by BM25 scores of every passage for every item; items are (id, question, answer)."""
    split = {key: (question.split(), answer.split()) for key, question, answer in items}
    words = {key: question + answer for key, (question, answer) in split.items()}
    half, mean = max(map(len, words.values())), sum(map(len, words.values())) / len(words)
    held = collections.Counter(word for item in words.values() for word in set(item))
    weight = {word: math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) for word, n in held.items()}
    worth = {key: {word: weight[word] * item.count(word) * 2.2 / (item.count(word) + 1.2 * (0.25 + 0.75 * len(item) / mean)) for word in item} for key, item in words.items()}
    runs = lambda part, size: [tuple(part[i : i + size]) for i in range(len(part) - size + 1)]
    share = lambda part, held: sum(one in held for one in part) / len(part) if part else 1.0
    best = {}
    for i, text in texts:
        found = (text or "").split()
        for start in range(0, max(len(found) - half, 1), half):
            passage = found[start : start + 2 * half]
            for key, item in words.items():
                size = min(run, len(item))
                score = sum(value for word, value in worth[key].items() if word in passage) / sum(worth[key].values())
                shares = share(runs(item, size), set(runs(passage, size))), share(split[key][0], passage), share(split[key][1], passage)
                if score >= least and shares[0] >= 0.6 and min(shares[1:]) >= 0.5:
                    best[i, key] = max(best.get((i, key), ()), (shares[0], score, *shares[1:]))
    return best


@pytest.mark.parametrize("index_bytes", [10**6, 500])
def test_contamination_equals_scoring_every_item(spark, index_bytes):
    """Changed copies of items from a small vocabulary, so that many scores and overlaps are partial; one index and several."""
    pick = random.Random(8)
    vocabulary = [f"w{n}" for n in range(60)]
    items = [(n, " ".join(pick.choices(vocabulary, k=pick.randint(3, 20))), " ".join(pick.choices(vocabulary, k=pick.randint(1, 9)))) for n in range(50)]
    texts = [(900, None), (901, ""), (902, "w1"), (903, " ".join(pick.choices(vocabulary, k=3000)))]
    for i in range(400):
        copy = " ".join(pick.choice(items)[1:]).split()
        for _ in range(pick.randint(0, 4)):
            copy[pick.randrange(len(copy))] = pick.choice([*vocabulary, "other"])
        texts.append((i, " ".join(pick.choices(vocabulary, k=pick.randint(0, 90)) + copy + pick.choices(vocabulary, k=pick.randint(0, 90)))))
    documents = spark.createDataFrame([(i, text, "clash", 0.0) for i, text in texts + texts[:9]], "doc_id long, text string, item string, score double").repartition(3)
    tests = spark.createDataFrame([(n, f"{question}? {answer}.", "clash") for n, question, answer in items + items[:5]], "item_id int, text string, id string")
    found = find_contamination(documents, tests, min_overlap=0.6, index_bytes=index_bytes).collect()
    expected = _contained(texts, items)
    assert len(expected) > 100 and any(row[0] < 0.9 for row in expected.values())
    assert {(row.doc_id, row.item_id): (row.overlap, row.score, row.question_overlap, row.answer_overlap) for row in found} == {key: pytest.approx(row, abs=1e-8) for key, row in expected.items()}
