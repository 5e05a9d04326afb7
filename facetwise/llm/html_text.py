"""Main text of web pages by a recurrent labeller of their blocks.

A page becomes the sequence of its leaf blocks.  Each block is described by the tags and
class words on its path, its hashed words and a few ratios; a bidirectional LSTM reads the
whole sequence and decides for every block whether it belongs to the article.

The labeller is trained on pages whose markup says where the article is: an article or main
element, role=main or itemprop=articleBody.  So that it also
reads pages with other markup, training pages are rewritten with other names for the same
regions and get further regions (sidebars, notices, forms, comments) around the article.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.llm.tables import prepare
from facetwise.llm.text import word_hashes

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT_TAGS = frozenset("head script style noscript template textarea title svg object iframe select button".split())
HEAD_TAGS = frozenset("html head base link meta noscript script style template title".split())  # anything else ends the head
# Opening the first closes an open one of the second kind.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
IMPLIED_END["th"] = IMPLIED_END["td"]

# Markup that names the main text, most telling first, and the pages that may hold it.
MARKS = ("article", "articlebody", "main")
MARKED = r"""(?i)<(?:article|main)\b|\brole\s*=\s*["']?\s*main\b|\bitemprop\s*=[^>]*\barticlebody\b"""

PATH_SLOTS, WORD_SLOTS, RATIOS = 1024, 1024, 3


def _mark(tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
    """Which of MARKS an element carries."""
    if tag in MARKS:
        return tag
    for key, value in attrs:
        if key == "itemprop" and "articlebody" in (value or "").lower().split():
            return "articlebody"
        if key == "role" and "main" in (value or "").lower().split():
            return "main"
    return None


class Block:
    """Text of one block, the names on its path, its share of linked characters, and for each
    of MARKS around it where the path goes on inside."""

    __slots__ = ("text", "path", "linked", "marks")

    def __init__(self, text: str, path: list[str], linked: float, marks: dict[str, int] | None = None):
        self.text, self.path, self.linked, self.marks = text, path, linked, marks or {}


class BlockReader(HTMLParser):
    """Cuts a page into blocks at block-level tags; tolerates unclosed and stray tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, list[str], str | None]] = []
        self.parts: list[str] = []
        self.silent = self.links = self.linked = 0

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        if self.rawdata.startswith("<!--"):
            self.rawdata = ""  # a comment that never ends hides the rest of the page
        self.close()
        self._cut()
        return self.blocks

    def _cut(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path, marks = [], {}
            for _, names, mark in self.open:
                if mark:
                    marks.setdefault(mark, len(path) + 1)
                path += names
            self.blocks.append(Block(text, path, self.linked / len(text), marks))
        self.parts.clear()
        self.linked = 0

    def _pop(self, count: int) -> None:
        for tag, _, _ in self.open[count:]:
            self.silent -= tag in SILENT_TAGS
            self.links -= tag == "a"
        del self.open[count:]

    def _leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._pop(len(self.open) - 1)

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_TAGS:
            self._leave_head()
        if tag in BLOCK_TAGS:
            self._cut()
            ends = IMPLIED_END.get(tag, ())
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name == "p" or name in ends:
                    self._pop(i)
                    break
                if name in BLOCK_TAGS:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        names = [tag]
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names += value.lower().replace("-", " ").replace("_", " ").split()
        self.open.append((tag, names, _mark(tag, attrs)))
        self.silent += tag in SILENT_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._cut()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._pop(i)
                return
            if self.open[i][0] in BLOCK_TAGS and tag not in BLOCK_TAGS:
                return

    def handle_data(self, data):
        if self.silent and not data.isspace():
            self._leave_head()
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def describe(blocks: list[Block]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Path slots, word slots and ratios of each block."""
    paths = [np.array([zlib.crc32(n.encode()) % PATH_SLOTS for n in b.path], dtype=np.int64) for b in blocks]
    words = [(word_hashes(b.text.encode("utf-8", "replace")) % np.uint64(WORD_SLOTS)).astype(np.int64) for b in blocks]
    ratios = np.array([[np.log1p(len(w)) / 4, b.linked, b.text[-1] in ".!?…"] for w, b in zip(words, blocks)], dtype=float)
    return paths, words, ratios


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """Bidirectional LSTM over block descriptions with a logistic output per block."""

    def __init__(self, hidden: int = 12, path_size: int = 12, word_size: int = 6, seed: int = 7):
        rng = np.random.default_rng(seed)
        width = path_size + word_size + RATIOS
        self.hidden, self.path_size = hidden, path_size
        self.weights = {"path": rng.normal(0, 0.3, (PATH_SLOTS, path_size)), "word": rng.normal(0, 0.1, (WORD_SLOTS, word_size))}
        for side in ("ahead", "back"):
            self.weights[f"{side}_w"] = rng.normal(0, 1 / np.sqrt(width + hidden), (width + hidden, 4 * hidden))
            self.weights[f"{side}_b"] = np.concatenate([np.zeros(hidden), np.ones(hidden), np.zeros(2 * hidden)])
        self.weights["out_w"] = rng.normal(0, 0.3, 2 * hidden)
        self.weights["out_b"] = np.zeros(1)

    def inputs(self, pages: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """(steps x pages x width) inputs, zero-padded, and the mask of real steps."""
        steps = max(len(p[0]) for p in pages)
        x = np.zeros((steps, len(pages), self.weights["ahead_w"].shape[0] - self.hidden))
        mask = np.zeros((steps, len(pages), 1))
        for j, (paths, words, ratios) in enumerate(pages):
            for i, (p, w) in enumerate(zip(paths, words)):
                x[i, j, : self.path_size] = self.weights["path"][p].sum(axis=0)
                x[i, j, self.path_size : -RATIOS] = self.weights["word"][w].mean(axis=0) if len(w) else 0
            x[: len(paths), j, -RATIOS:] = ratios
            mask[: len(paths), j] = 1
        return x, mask

    def _run(self, x: np.ndarray, mask: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states per step, and what the backward pass needs."""
        w, b, n = self.weights[f"{side}_w"], self.weights[f"{side}_b"], self.hidden
        h = c = np.zeros((x.shape[1], n))
        out, tape = np.zeros((*x.shape[:2], n)), []
        for t in range(len(x)) if side == "ahead" else range(len(x) - 1, -1, -1):
            z = np.concatenate([x[t], h], axis=1)
            gates = z @ w + b
            i, f, o = (_sigmoid(gates[:, k * n : (k + 1) * n]) for k in range(3))
            g = np.tanh(gates[:, 3 * n :])
            new = f * c + i * g
            squashed = np.tanh(new)
            tape.append((t, z, i, f, o, g, c, squashed))
            c = mask[t] * new
            h = out[t] = mask[t] * o * squashed
        return out, tape

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(x, mask, side)[0] for side in ("ahead", "back")], axis=2)
        return _sigmoid(states @ self.weights["out_w"] + self.weights["out_b"])

    def gradients(self, pages: list[tuple], labels: list[np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over all blocks and its gradient by weight."""
        x, mask = self.inputs(pages)
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        runs = {side: self._run(x, mask, side) for side in ("ahead", "back")}
        states = np.concatenate([runs["ahead"][0], runs["back"][0]], axis=2)
        y = np.zeros(mask.shape[:2])
        for j, known in enumerate(labels):
            y[: len(known), j] = known
        p, real = _sigmoid(states @ self.weights["out_w"] + self.weights["out_b"]), mask[..., 0]
        loss = -(real * (y * np.log(p + 1e-12) + (1 - y) * np.log(1 - p + 1e-12))).sum() / real.sum()
        error = (p - y) * real / real.sum()
        grads["out_w"] = np.einsum("tb,tbh->h", error, states)
        grads["out_b"] = np.array([error.sum()])
        dx = np.zeros_like(x)
        for k, side in enumerate(("ahead", "back")):
            w, n = self.weights[f"{side}_w"], self.hidden
            above = error[..., None] * self.weights["out_w"][k * n : (k + 1) * n]
            dh = dc = np.zeros((x.shape[1], n))
            for t, z, i, f, o, g, c, squashed in reversed(runs[side][1]):
                dh = (dh + above[t]) * mask[t]
                dnew = dc * mask[t] + dh * o * (1 - squashed**2)
                dgates = np.concatenate(
                    [dnew * g * i * (1 - i), dnew * c * f * (1 - f), dh * squashed * o * (1 - o), dnew * i * (1 - g**2)], axis=1
                )
                grads[f"{side}_w"] += z.T @ dgates
                grads[f"{side}_b"] += dgates.sum(axis=0)
                dz = dgates @ w.T
                dx[t] += dz[:, :-n]
                dh, dc = dz[:, -n:], dnew * f
        for j, (paths, words, _) in enumerate(pages):
            for i, (p_, w_) in enumerate(zip(paths, words)):
                np.add.at(grads["path"], p_, dx[i, j, : self.path_size])
                if len(w_):
                    np.add.at(grads["word"], w_, dx[i, j, self.path_size : -RATIOS] / len(w_))
        return loss, grads

    def train(self, pages: list[tuple], labels: list[np.ndarray], epochs: int, batch: int = 32, rate: float = 0.01) -> float:
        """Adam over shuffled batches; returns the last epoch's mean loss."""
        rng = np.random.default_rng(11)
        m = {k: np.zeros_like(v) for k, v in self.weights.items()}
        v = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step, losses = 0, []
        for _ in range(epochs):
            order, losses = rng.permutation(len(pages)), []
            for at in range(0, len(order), batch):
                part = order[at : at + batch]
                loss, grads = self.gradients([pages[i] for i in part], [labels[i] for i in part])
                losses.append(loss)
                step += 1
                for k, g in grads.items():
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.999 * v[k] + 0.001 * g * g
                    self.weights[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
        return float(np.mean(losses))

    def keep(self, pages: list[list[Block]], cells: int = 4096) -> list[list[Block]]:
        """The blocks of each page that belong to the article.  Pages of similar length run
        together, in groups of at most ``cells`` padded blocks."""
        kept: list[list[Block]] = [[] for _ in pages]
        order = sorted((i for i, blocks in enumerate(pages) if blocks), key=lambda i: -len(pages[i]))
        while order:
            size = max(1, cells // len(pages[order[0]]))
            group, order = order[:size], order[size:]
            chances = self.probabilities(*self.inputs([describe(pages[i]) for i in group]))
            for j, i in enumerate(group):
                kept[i] = [b for b, p in zip(pages[i], chances[:, j]) if p >= 0.5]
        return kept


# Names that pages use for each kind of region, as (tag, class) pairs.
ARTICLE_NAMES = [
    ("article", ""), ("main", ""), ("div", "content"), ("div", "article"), ("div", "post"), ("div", "entry"),
    ("section", "story"), ("div", "main"), ("div", "body"), ("article", "post"), ("div", "text"),
]
OTHER_NAMES = {
    "nav": [("nav", ""), ("div", "menu"), ("div", "nav"), ("ul", "navbar"), ("div", "breadcrumb"), ("div", "navigation")],
    "header": [("header", ""), ("div", "header"), ("div", "banner"), ("div", "masthead"), ("div", "top")],
    "footer": [("footer", ""), ("div", "footer"), ("div", "copyright"), ("div", "bottom"), ("section", "footer")],
    "aside": [("aside", ""), ("div", "sidebar"), ("aside", "related"), ("div", "widget"), ("section", "recommended")],
    "notice": [("div", "cookie"), ("div", "notice"), ("div", "consent"), ("div", "popup"), ("dialog", "alert"), ("div", "gdpr")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("aside", "sponsored"), ("div", "promo"), ("ins", "banner")],
    "form": [("form", ""), ("form", "search"), ("form", "newsletter"), ("div", "subscribe"), ("form", "login")],
    "comments": [("div", "comments"), ("section", "comment"), ("ol", "comments"), ("div", "replies"), ("div", "discussion")],
    "share": [("div", "share"), ("div", "social"), ("ul", "tags"), ("div", "meta"), ("div", "byline")],
}
_BEFORE, _INSIDE = ["notice", "header", "nav", "form", "advert", "aside"], ["advert", "form", "share", "aside", "nav", "notice"]
_AFTER = ["comments", "aside", "share", "form", "advert", "notice", "footer"]


def training_page(blocks: list[Block], rng: np.random.Generator) -> tuple[list[Block], np.ndarray] | None:
    """A page with known article blocks, its regions renamed and others added."""
    inside = [b for b in blocks if b.marks and not {"nav", "aside", "footer", "form"} & set(b.path)]
    mark = next((m for m in MARKS if any(m in b.marks for b in inside)), None)
    article = [b for b in inside if mark in b.marks]
    spare = [b for b in blocks if b not in article] + article
    if not article:
        return None

    def name(choices: list[tuple[str, str]]) -> list[str]:
        return [n for n in choices[rng.integers(len(choices))] if n]

    def region(kind: str, around: list[str]) -> list[Block]:
        path, out = name(OTHER_NAMES[kind]), []
        inner = {"nav": ["ul", "li"], "comments": [["div"], ["p"], ["li", "p"]][rng.integers(3)]}.get(kind, [[], ["p"], ["div"], ["h3"]][rng.integers(4)])
        for _ in range(rng.integers(1, 6)):
            text = spare[rng.integers(len(spare))].text.split()
            size = len(text) if kind in ("comments", "aside") else int(rng.integers(1, 25))
            start = int(rng.integers(max(1, len(text) - size + 1)))
            linked = 1.0 if kind == "nav" else float(rng.integers(2) * rng.random())
            out.append(Block(" ".join(text[start : start + size]) or "-", [*around, *path, *inner, *(["a"] if linked == 1 else [])], linked))
        return out

    base, own = ["html", "body", *name([("", ""), ("div", "wrapper"), ("div", "container"), ("div", "page")])], name(ARTICLE_NAMES)
    page, labels = [], []

    def put(items: list[Block], label: int) -> None:
        page.extend(items)
        labels.extend([label] * len(items))

    for kind in _BEFORE:
        if rng.random() < 0.4:
            put(region(kind, base), 0)
    for b in article[: int(rng.integers(3, 40))]:
        tail = b.path[b.marks[mark] :]
        put([Block(b.text, [*base, *own, *tail], b.linked)], 1)
        if rng.random() < 0.05:
            put(region(_INSIDE[rng.integers(len(_INSIDE))], [*base, *own]), 0)
    for kind in _AFTER:
        if rng.random() < 0.4:
            put(region(kind, [*base, *own] if kind == "comments" and rng.random() < 0.3 else base), 0)
    return page, np.array(labels, dtype=float)


def train_labeller(pages: DataFrame, sample_pages: int = 300, variants: int = 3, epochs: int = 12) -> Labeller:
    """Train on at most ``sample_pages`` pages whose markup names the article, chosen by a
    hash of their content, each in several variants.

    Raises ValueError when there are pages but none of them tells where its article is."""
    rng, examples = np.random.default_rng(5), []
    named = pages.filter(F.col("html").rlike(MARKED)).select("html").distinct()
    for row in named.orderBy(F.xxhash64("html"), "html").limit(sample_pages).collect():
        blocks = BlockReader().read(row["html"])
        examples += [e for _ in range(variants) if (e := training_page(blocks, rng))]
    model = Labeller()
    if not examples and not pages.filter(F.col("html").rlike(r"\S")).isEmpty():
        raise ValueError("no page's markup names its main text, so there is nothing to learn from")
    if examples:
        model.train([describe(page) for page, _ in examples], [y for _, y in examples], epochs)
    return model


def _extract(model: Labeller):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = model.keep([BlockReader().read(html.as_py() or "") for html in batch.column(2)])
            texts = ["\n\n".join(b.text for b in blocks) for blocks in kept]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return run


def extract_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """Main text of every page: page_id, url and text, one row per input row.

    Blocks are joined in page order by an empty line, with single spaces inside.  A NULL or
    empty page, or one without an article, has an empty text.  Other columns are ignored.
    """
    prepare(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInArrow(_extract(model), "page_id long, url string, text string")
