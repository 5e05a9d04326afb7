"""Phrase search, vector codes and the conversation trie against brute force on small tables
that each test builds.  All texts, turns and vectors are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from facetwise.llm import ball_codes, phrase_index, prefix_trie
from facetwise.llm.tables import Stage, prepare

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


# ---------------------------------------------------------------- phrases


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "the", "THE", "a"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.randint(1, 30))) for i in range(30)] + [(90, None), (91, "..."), (92, "the the the the")]
    docs = [(i, text(rng.randint(0, 200))) for i in range(60)]
    for i in range(40):
        item = rng.choice(items)[1] or ""
        cut = rng.randint(0, 20)
        docs.append((100 + i, f"{text(rng.randint(0, 9))} {item[cut:].upper()}! {text(5)}"))
    docs += [(200, None), (201, ""), (202, text(20_000)), (203, "the " * 5000), docs[3], (None, docs[70][1])]
    return docs, items


@pytest.mark.parametrize("size", [3, 10])
def test_phrase_hits_equal_brute_force(spark, texts, size):
    docs, items = texts
    want = []
    for doc_id, text in docs:
        found, hit, ids = words(text), set(), set()
        for item_id, item in items:
            phrase = words(item)
            n = min(size, len(phrase))
            windows = {tuple(phrase[k : k + n]) for k in range(len(phrase) - n + 1)} if n else set()
            for k in range(len(found) - n + 1):
                if tuple(found[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids.add(str(item_id))
        want.append((doc_id, len(found), len(hit), tuple(sorted(ids))))
    got = phrase_index.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), size
    )
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in got.collect()) == Counter(want)


def test_blocks_and_small_steps_change_nothing(spark, texts, monkeypatch):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    whole = Counter(map(tuple, phrase_index.contaminated_documents(docs, items, 3).select("doc_id", "n_hit").collect()))
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 400)
    cut = phrase_index.contaminated_documents(docs, items, 3)
    assert Counter(map(tuple, cut.select("doc_id", "n_hit").collect())) == whole


def test_near_phrases(spark):
    stage = Stage(prepare(spark), "near")
    texts = ["x one two three", "one new two three", "one a b c two three", "two one three", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    index = phrase_index.build_index(docs, stage)
    found = {s: {r["doc_id"]: r["begin"] for r in phrase_index.find_items(index, items, stage, 3, s).collect()} for s in (0, 1, 2)}
    assert found == {0: {0: 1}, 1: {0: 1, 1: 0}, 2: {0: 1, 1: 0, 3: 1}}


# ---------------------------------------------------------------- vector codes


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(5)
    data = np.round(rng.normal(size=(3000, 8)) + rng.integers(0, 5, size=(3000, 1)), 2)
    data[1000:1600] = data[7]  # copies
    data[3] = data[2]  # two equal entries at the start
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(-1, None, "x"), (-2, [1.0] * 7 + [None], "x"), (-3, [float("nan")] * 8, "x"), (-4, [float("inf")] * 8, "x"), (-5, [], "x")]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, code string").repartition(3)
    coded, books = ball_codes.encode_vectors(frame, parts=4, entries=12, rounds=3, scale=100)

    steps = np.split(np.floor(data * 100).astype(np.int64), 4, axis=1)
    entries = [part[:12].copy() for part in steps]

    def nearest(part, book):
        squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        return squares.argmin(axis=1), squares.min(axis=1)

    for _ in range(3):
        for part, book in zip(steps, entries):
            chosen, _ = nearest(part, book)
            for e in set(chosen.tolist()):
                book[e] = part[chosen == e].sum(axis=0) // (chosen == e).sum()
    final = [nearest(part, book) for part, book in zip(steps, entries)]
    assert all((a == b).all() for a, b in zip(books.entries, entries))
    got = {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()}
    assert got == {i: (bytes(int(c[i]) for c, _ in final), int(sum(e[i] for _, e in final))) for i in range(3000)}


def test_most_parts_are_counted_by_whole_balls():
    rng = np.random.default_rng(1)
    parts = np.concatenate([rng.integers(-60, 60, size=(600, 4)) + 5000 * c for c in range(5)])
    tree = ball_codes.build_tree(parts)
    entries = np.array([[5000 * c] * 4 for c in range(5)])
    single = sum(len(where) for where, _ in ball_codes.owned_balls(tree, entries) if where[0] < 0)
    counts, sums = ball_codes.entry_totals(tree, entries)
    assert single == 0 and counts.tolist() == [600] * 5 and (sums.sum(axis=0) == parts.sum(axis=0)).all()


def test_codes_of_no_or_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    coded, books = ball_codes.encode_vectors(spark.createDataFrame([(1, None)], schema))
    assert coded.count() == 0 and books.entries == []
    coded, _ = ball_codes.encode_vectors(spark.createDataFrame([(1, [0.5] * 8), (2, [0.25] * 8)], schema))
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in coded.collect()) == [(1, bytes(8), 0), (2, bytes([1] * 8), 0)]


# ---------------------------------------------------------------- trie


def test_trie_equals_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for c in range(60):
        rows += [(c, t, rng.choice(["user", None]), rng.choice(["hi", "", "how are you", None])) for t in range(rng.randint(1, 9))]
    rows += [(70, t, "user", "again") for t in range(70)] + [(71, None, "user", "again"), (71, 5, "user", "again")]
    rows += [(None, 1, "user", "hi"), rows[0]]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    talks = defaultdict(list)
    for c, t, role, text in rows:
        if c is not None:
            talks[c].append((t is not None, t or 0, role or "", text or ""))
    talks = {c: [turn[2:] for turn in sorted(turns)] for c, turns in talks.items()} | {99: []}

    members = defaultdict(list)
    for c, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    want = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(talks[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        want.append((min(inside), len(node), above, len(inside), children, len(leaves), saved, digest))
    turns = prefix_trie.number_turns(frame, Stage(prepare(spark), "turns"))
    trie = prefix_trie.build_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    assert Counter(map(tuple, trie.collect())) == Counter(want)


def test_many_members_of_one_node(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MEMBERS_PER_TEXT", 7)
    members = spark.range(100).withColumnRenamed("id", "conv_id")
    none = spark.createDataFrame([], "conv_id long, position long, role string, text string")
    (root,) = prefix_trie.build_trie(none, members).collect()
    assert root["ends_sha256"] == hashlib.sha256(",".join(map(str, range(100))).encode()).hexdigest()
    assert prefix_trie.build_trie(none, members.limit(0)).count() == 0
