"""Text operators against brute force on small tables that each test builds.  All texts are
made up for the tests."""

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetwise.llm import ngram_join, packing, piece_bpe, quality_rules
from facetwise.llm.paragraph_dedup import remove_passages, repeated_passages
from facetwise.llm.sharding import shard_documents
from facetwise.llm.tables import Stage, prepare

SCHEMA = "doc_id long, text string, lang string, source string, key long"
WORDS = [f"w{i}" for i in range(300)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    base = [sentence(rng, rng.randint(1, 90)) for _ in range(25)]
    out = [(i, t, "en", "a", 0) for i, t in enumerate(base)]
    for i in range(60):  # edited copies, and copies of copies
        words = out[rng.randrange(len(out))][1].split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        out.append((100 + i, " ".join(words), None, "b", 0))
    out += [(200, None, None, None, None), (201, "", "en", "a", 0), (202, " \n\t", "en", "a", 0)]
    out += [(203, "x" * 50_000 + " end", "en", "a", 0), (204, sentence(rng, 20_000), "en", "a", 0)]
    return out + [out[3], out[3], (None, out[5][1], "en", "a", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("rule", [ngram_join.Similarity(4, 85, 100), ngram_join.Similarity(), ngram_join.Similarity(2, 60, 100, 2)])
def test_linked_groups_equal_brute_force(docs, rows, rule):
    sets = [shingles(r[1], rule.words) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and rule.den * len(a & b) >= rule.num * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = [min((rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None), default=None) for g in group]
    want = sorted((str(r[0]), len(s), m) for r, s, m in zip(rows, sets, smallest))
    got = ngram_join.link_documents(docs, rule).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in got) == want
    kept = [r["doc_id"] for r in ngram_join.keep_one_per_group(docs, rule).collect()]
    assert sorted(kept) == sorted({m for s, m in zip(sets, smallest) if s} | {200, 201, 202})


@pytest.mark.parametrize("rule", [ngram_join.Similarity(4, 85, 100), ngram_join.Similarity()])
def test_unrelated_short_texts_rarely_meet(rule):
    """Comparisons stay near the number of texts, where one full bucket would need its square."""
    rng = np.random.default_rng(3)
    for size in (3, 4, 6, 9, 12):
        buckets = Counter()
        for _ in range(4000):
            members = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            buckets.update(ngram_join.signatures(members, rule).tolist())
        assert sum(n * (n - 1) // 2 for n in buckets.values()) < 4000


def test_unrelated_long_texts_meet_in_no_bucket_but_linked_ones_do():
    rng = np.random.default_rng(3)
    rule = ngram_join.Similarity()
    buckets = Counter()
    for _ in range(60):
        members = np.unique(rng.integers(0, 1 << 63, int(rng.integers(900, 1100))).astype(np.uint64))
        buckets.update(ngram_join.signatures(members, rule).tolist())
    assert max(buckets.values()) == 1

    # Pairs that link only just: as many members differ as the rule allows, on one side or on both.
    for size in [*range(20, 60), *range(60, 900, 21)]:
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        swapped, dropped = size // 9, size // 5
        b = np.union1d(a[swapped:], rng.integers(0, 1 << 63, swapped).astype(np.uint64))
        for other in (b, a[dropped:]):
            assert rule.linked(a, other)
            assert len(np.intersect1d(ngram_join.signatures(a, rule), ngram_join.signatures(other, rule)))


def test_large_group_of_edited_copies_is_one_component(spark):
    rng = random.Random(9)
    base = sentence(rng, 200).split()
    data = []
    for i in range(300):
        words = list(base)
        words[rng.randrange(200)] = f"edit{i}"
        data.append((i, " ".join(words)))
    got = ngram_join.link_documents(spark.createDataFrame(data, "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == {0}


def test_quality_counts_and_verdict(docs, rows, spark):
    got = {r["doc_id"]: r["quality"] for r in quality_rules.judge_documents(docs).collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        seen = {}
        for i in range(len(words) - 7):
            seen.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {k for v in seen.values() if len(v) > 1 for i in v for k in range(i, i + 8)}
        q = got[doc_id]
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    clean = "The cat sat on the mat and looked at the door for a long time, as it was waiting for the rain to stop."
    texts = {1: clean, 2: clean.replace(" ", "### "), 3: clean.upper(), 4: "the cat " * 40, 5: None}
    judged = quality_rules.judge_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r["doc_id"] for r in judged.filter("quality.kept").collect()} == {1}


def test_packing_loses_no_token(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    for doc_id in set(texts) - {rows[3][0]}:
        ids = np.array([*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        pieces = sorted((r["start"], bytes(r["ids"])) for r in got if r["doc_id"] == doc_id)
        assert b"".join(p for _, p in pieces) == ids
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["sequence_tokens"]))
    for pieces in by_sequence.values():
        end = 0
        for offset, length, size in sorted(pieces):
            assert offset == end
            end += length
        assert end == size <= 4096 and size & (size - 1) == 0


def test_pieces_equal_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        model = piece_bpe.PieceModel(f.read())
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("ab  ▁<>s\n\n\té中🎉\x00the ing") for _ in range(rng.randint(0, 30)))
        want = library.encode(text, add_bos=True, add_eos=True)
        ids, decoded = model.encode(text)
        assert np.frombuffer(ids, dtype="<u4").tolist() == want and decoded.decode() == library.decode(want)
        assert all(model.merge(w) == library.encode("\n" + w)[2:] for w in model.words.findall("▁" + text.replace(" ", "▁")) if text)


def test_repeated_paragraphs_go_and_the_first_stays(spark):
    rng = random.Random(6)
    shared, own = sentence(rng, 60), [sentence(rng, 40) for _ in range(6)]
    near = " ".join([*shared.split()[:30], "changed", *shared.split()[31:]])
    texts = [f"{own[0]}\n{shared}", f"{shared}\n{own[1]}", f"{own[2]}\n{near}\nshort line", own[3], None, "", "short line"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removals = repeated_passages(docs)
    assert sorted((r["doc_id"], r["kept_doc_id"]) for r in removals.collect()) == [(1, 0), (2, 0)]
    after = {r["doc_id"]: r["text"] for r in remove_passages(docs, removals).collect()}
    assert after == dict(enumerate([texts[0], own[1], f"{own[2]}\nshort line", own[3], None, "", "short line"]))


def test_repeated_passage_of_wrapped_lines_goes(spark):
    rng = random.Random(7)

    def wrapped(text, size):
        words = text.split()
        return "\n".join(" ".join(words[i : i + size]) for i in range(0, len(words), size))

    shared, own = sentence(rng, 200), [sentence(rng, 50) for _ in range(3)]
    texts = [f"{wrapped(own[0], 12)}\n\n{wrapped(shared, 12)}", f"{wrapped(shared, 9)}\n\n{wrapped(own[1], 12)}", f"{own[2]}\n{shared}\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    after = {r["doc_id"]: r["text"] for r in remove_passages(docs, repeated_passages(docs)).collect()}
    assert after == {0: texts[0], 1: wrapped(own[1], 12), 2: f"{own[2]}\nend"}


def test_shared_runs_of_fifty_words_are_found_anywhere(spark):
    """Against brute force: every pair of texts with 50 words in a row in common, inside lines
    that differ otherwise, loses them in one of the two, and nothing else is removed."""
    rng = random.Random(10)
    vocabulary = [f"é{i}" for i in range(3000)]

    def text(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passages = [text(rng.randint(52, 90)) for _ in range(30)]
    docs = [" ".join(text(rng.randint(0, 80)) + (rng.choice(passages) if i % 2 else []) + text(rng.randint(0, 80))) for i in range(120)]

    def runs(text):
        words = text.split()
        return {tuple(words[i : i + 50]) for i in range(len(words) - 49)}

    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    after = {r["doc_id"]: r["text"] for r in remove_passages(frame, repeated_passages(frame)).collect()}
    before, left = [runs(t) for t in docs], [runs(after[i]) for i in range(len(docs))]
    pairs = [(i, j) for i in range(len(docs)) for j in range(i) if before[i] & before[j]]
    assert len(pairs) > 40 and sum(bool(left[i] & left[j]) for i, j in pairs) <= 0.02 * len(pairs)
    alone = [i for i in range(len(docs)) if not any(i in p for p in pairs)]
    assert all(after[i] == docs[i] for i in alone)


def test_written_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = blocks.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert Stage(prepare(spark), "test").write(counts).count() == 7
    for _ in range(50):  # files are removed in the background
        left = {name for name in shuffled() - before if name.endswith(".data")}
        if len(left) <= 1:  # that of the count above
            break
        time.sleep(0.1)
    assert len(left) <= 1


def test_shards_are_balanced_and_numbered(spark):
    rng = random.Random(8)
    data = [(i, "same text" if i % 3 == 0 else sentence(rng, rng.randint(1, 60)), "en", rng.choice("abc"), i) for i in range(4000)]
    got = shard_documents(spark.createDataFrame([*data, (None, None, None, None, None)], SCHEMA), 7).toPandas()
    assert len(got) == 4001
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert zlib.crc32(b"same text") in set(got["text_crc32"])


def test_empty_tables(docs):
    none = docs.filter(F.lit(False))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        ngram_join.link_documents(none), ngram_join.keep_one_per_group(none), quality_rules.judge_documents(none),
        packing.pack_documents(none, tokenizer), repeated_passages(none), remove_passages(none, repeated_passages(none)), shard_documents(none, 5),
    ):
        assert result.count() == 0
