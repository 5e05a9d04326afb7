"""Trained operators: held-out accuracy, gradients and recall on small made-up tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from facetwise.llm import class_lm
from facetwise.llm.class_lm import score_documents, train_class_model
from facetwise.llm.html_text import MARKED, Block, BlockReader, Labeller, extract_text, train_labeller, training_page
from facetwise.llm.nn_descent import nearest_neighbours
from facetwise.llm.toxicity import fit_label_model, score_toxicity, train_toxicity


def test_label_model_recovers_voters_without_labels():
    """Made-up voters of known accuracy, the last one copying the first."""
    rng = np.random.default_rng(3)
    truth = rng.random(40_000) < 0.2
    hits, slips = np.array([0.9, 0.7, 0.6, 0.8]), np.array([0.02, 0.05, 0.01, 0.1])
    votes = rng.random((len(truth), 4)) < np.where(truth[:, None], hits, slips)
    patterns, counts = np.unique(np.c_[votes, votes[:, 0]].astype(float), axis=0, return_counts=True)
    model = fit_label_model(patterns[:, :4], counts, np.full(len(patterns), np.nan), passes=200)
    assert np.allclose(model.rates[:, 1], hits, atol=0.05) and np.allclose(model.rates[:, 0], slips, atol=0.02)
    assert abs(model.prior - 0.2) < 0.02
    copied = fit_label_model(patterns, counts, np.full(len(patterns), np.nan))
    assert copied.weights[0] < 0.6 < copied.weights[1]


def test_votes_can_overrule_a_label():
    rng = np.random.default_rng(4)
    truth = rng.random(20_000) < 0.3
    votes = (rng.random((len(truth), 6)) < np.where(truth[:, None], 0.85, 0.03)).astype(float)
    labels = np.where(rng.random(len(truth)) < 0.995, truth, ~truth).astype(float)
    labels[::2] = np.nan
    model = fit_label_model(votes, np.ones(len(truth)), labels)
    judged = model.posterior(np.array([[1.0] * 6, [0.0] * 6, [0.0] * 6]), np.array([0, 0, np.nan]))
    assert judged[0] > 0.5 > judged[2] > judged[1]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    plain = [f"word{i}" for i in range(200)]
    data = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(30)]
        toxic = i % 4 == 0
        if toxic:  # insults made up for the test; the second is in no lexicon
            words[rng.randrange(30)] = rng.choice(["idiot", "zargnoob"])
        data.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*data, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = train_toxicity(docs.filter("doc_id < 400"), docs.filter("doc_id < 400"))
    scored = score_toxicity(docs, model).filter("doc_id >= 400").collect()
    assert len(scored) == 202 and all(0 <= r["toxicity"] <= 1 for r in scored)
    known = [r for r in scored if r["toxic"] is not None]
    assert sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in known) >= 0.95 * len(known)
    unseen = " ".join(f"q{i:x}" for i in range(200_000))
    pair = spark.createDataFrame([(1, "word1 word2"), (2, f"word1 word2 {unseen}")], "doc_id long, text string")
    short, long = (r["toxicity"] for r in score_toxicity(pair, model).orderBy("doc_id").collect())
    assert short == long


def test_word_scores_are_exact_and_classes_help(spark):
    rng = random.Random(2)
    sides = [[f"a{i}" for i in range(30)], [f"b{i}" for i in range(30)]]
    data = [(i, " ".join(rng.choice(sides[(i + k) % 2]) for k in range(rng.randint(0, 40)))) for i in range(300)]
    docs = spark.createDataFrame([*data, (900, None), (901, "unseen A1")], "doc_id long, text string")
    model = train_class_model(docs.filter("doc_id < 200"), classes=8)
    tokens = {i: [*(t or "").lower().split(), None] for i, t in [*data, (900, None), (901, "unseen A1")]}
    count = Counter(w for i, ws in tokens.items() if i < 200 for w in ws)
    size, kinds = sum(count.values()), len(count)
    got = score_documents(docs, model).collect()
    assert len(got) == 302
    for r in got:
        want = sum(math.log10((count[w] + 0.5) / (size + 0.5 * (kinds + 1))) for w in tokens[r["doc_id"]])
        assert math.isclose(r["word_score"], want, rel_tol=1e-9) and r["n_known"] == sum(count[w] > 0 for w in tokens[r["doc_id"]])
    held = [r for r in got if 200 <= r["doc_id"] < 900]
    assert sum(r["score"] for r in held) > sum(r["word_score"] for r in held)


def test_every_word_has_a_class_that_its_score_uses(spark, monkeypatch):
    """Few words are looked up or tell by themselves what follows, so most take the way of rare ones."""
    monkeypatch.setattr(class_lm, "SINGLE_WORDS", 6)
    monkeypatch.setattr(class_lm, "LOOKED_UP", 10)
    rng = random.Random(6)
    sides = [[f"a{i}x" for i in range(40)], [f"b{i}x" for i in range(40)]]
    cues = ["left", "right"]
    data = []
    for i in range(200):
        picks = [rng.randrange(2) for _ in range(20)]
        data.append((i, " ".join(f"{cues[side]} {rng.choice(sides[side])}" for side in picks)))
    docs = spark.createDataFrame([*data, (900, None), (901, "left new LEFT new b1x b2x"), (901, "")], "doc_id long, text string")
    model = train_class_model(docs.filter("doc_id < 900"), classes=5)
    words = {r["word"]: r for r in model.vocabulary.collect()}
    keys = {w: int(class_lm.word_keys([w.encode()])[:1].view(np.int64)[0]) for side in sides for w in side}
    assert len(words) == model.distinct == 83
    chosen = [{words[keys[w]]["class"] for w in side} for side in sides]
    assert not chosen[0] & chosen[1]  # equal endings, but each word follows its own cue

    def brute(text):
        codes = class_lm.word_keys([(text or "").encode()])
        before = model.before[model.units.of(codes)]
        total = 0.0
        for i, code in enumerate(codes):
            word = words.get(int(np.int64(code.astype(np.int64))))
            kind = word["class"] if word else model.unseen[int(code) % class_lm.ENDINGS]
            total += math.log10((word["count"] if word else 0) + 0.5) + model.shares[before[i - 1], kind]
        return total

    got = sorted((r["doc_id"], r["score"]) for r in score_documents(docs, model).collect())
    want = sorted((r["doc_id"], brute(r["text"])) for r in docs.collect())
    assert [i for i, _ in got] == [i for i, _ in want] and np.allclose([s for _, s in got], [s for _, s in want])


def test_class_model_of_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    model = train_class_model(docs.filter("doc_id = 2"), classes=4)
    assert model.tokens == 0 and score_documents(docs.filter("doc_id = 2"), model).count() == 0
    got = score_documents(docs, model).collect()
    assert sorted(r["n_tokens"] for r in got) == [1, 3] and all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in got)


def test_labeller_gradients():
    rng = np.random.default_rng(0)
    model = Labeller(hidden=3, path_size=3, word_size=2)
    pages = [([rng.integers(0, 9, 3)] * n, [rng.integers(0, 9, 2)] * n, rng.random((n, 3))) for n in (4, 2)]
    labels = [np.array([1, 0, 1, 0.0]), np.array([0, 1.0])]
    _, gradients = model.gradients(pages, labels)
    for name, gradient in gradients.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weights, value, loss = model.weights[name], model.weights[name][at], []
        for step in (1e-5, -1e-5):
            weights[at] = value + step
            loss.append(model.gradients(pages, labels)[0])
        weights[at] = value
        assert abs((loss[0] - loss[1]) / 2e-5 - gradient[at]) < 1e-6


def test_article_text_without_its_surroundings(spark):
    rng = random.Random(3)

    def words(n):
        return " ".join(rng.choice(["sun", "rain", "wind", "snow", "fog"]) for _ in range(n))

    pages, want = [], {}
    for i in range(80):
        body = [words(rng.randint(5, 30)).capitalize() + "." for _ in range(rng.randint(2, 6))]
        inner = "".join(f"<p>{b.replace(' ', '&nbsp; ', 1)}" for b in body)
        pages.append((i, "u", f"<title>t</title><nav><li><a href=x>{words(2)}</a></nav><article>{inner}</article><footer>{words(4)}</footer>"))
        want[i] = "\n\n".join(body)
    pages += [(100, "u", None), (101, "u", ""), (102, None, "<script>var a = '</p>';</script>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(table, train_labeller(table)).collect()}
    assert got == want | {100: "", 101: "", 102: ""}


@pytest.mark.parametrize("start, end", [
    ("<MAIN>", "</MAIN>"), ("<div role='main'>", "</div>"), ("<div itemprop=articleBody>", "</div>"), ("<ARTICLE>", "</ARTICLE>"),
])
def test_labels_from_any_markup_of_the_main_text(start, end):
    page = f"<body class=main><div>menu</div>{start}<p>one</p><p>two</p>{end}<div>imprint</div>"
    assert re.search(MARKED, page)
    blocks, labels = training_page(BlockReader().read(page), np.random.default_rng(1))
    assert [b.text for b, label in zip(blocks, labels) if label] == ["one", "two"]


def test_pages_without_labels_are_an_error(spark):
    table = spark.createDataFrame([(1, "u", "<div>menu</div><div>text</div>"), (2, "u", None)], "page_id long, url string, html string")
    with pytest.raises(ValueError):
        train_labeller(table)
    train_labeller(table.filter("html IS NULL"))


def test_head_ends_without_its_end_tag():
    for body in ("<body><p>text</p>", "<p>text</p>", "<span>text</span>", "text"):
        page = f"<html><head><meta charset=utf-8><title>t</title><style>p {{}}</style>\n{body}</html>"
        assert [b.text for b in BlockReader().read(page)] == ["text"]


def test_blocks_of_broken_markup():
    blocks = BlockReader().read("<div class='Side-Bar'>a<p>b <b>c<p>d &amp;lt;</div><ul><li>e<li>f</ul>g<!-- h")
    assert [b.text for b in blocks][:6] == ["a", "b c", "d &lt;", "e", "f", "g"]
    assert isinstance(blocks[0], Block) and blocks[0].path == ["div", "side", "bar"]


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 24))
    vectors[100:160] = vectors[100]  # copies
    data = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (None, data[0][1]), (5003, [None] * 24)]
    table = spark.createDataFrame([*data, *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    assert sorted(got) == list(range(0, 1500, 20))
    found = 0
    for query, hits in got.items():
        score = (vectors @ vectors[query]).round(9)
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -score))[:10]
        assert [rank for rank, _ in sorted(hits)] == list(range(1, 11))
        found += len(set(best) & {v for _, v in hits})
    assert found >= 0.9 * 10 * len(got)
