"""Class-based bigram language model in which every word of a corpus chooses its class.

A word's probability is that of its class after the class of the word before, times its share
of its class.  Clustering has two steps:

1. Exchange on a bounded set of units (frequent words, and all others by ending) gives the
   classes by which a word tells what may follow it.
2. Every distinct word, however rare, then moves to the class under which the words before it
   are likeliest, until moving no longer helps.  Words, their contexts and their classes stay
   distributed; only tables of classes by classes, and of classes by endings, reach the driver.

A word's ending gives a prior for its class, which decides where the word was never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.llm.tables import Stage, prepare
from facetwise.llm.text import hash_words, mix, word_bounds

ENDINGS = 1024  # groups of words by their last three bytes
SINGLE_WORDS = 4096  # frequent words that tell by themselves what may follow; others do by ending
LOOKED_UP = 1 << 16  # frequent words whose counts travel to every task; others are joined
END = np.uint64(ENDINGS)  # key of the end of a text
_BUFFER = 4_000_000  # tokens counted together before they leave a task
_JOINED = 1 << 17  # bytes from which texts are no longer read together


def word_keys(texts: list[bytes]) -> np.ndarray:
    """One 64-bit key per word, and END after each text; the low bits tell the word's ending."""
    text = b"\n".join(texts).lower()  # A-Z only, as the text is bytes
    starts, ends = word_bounds(text)
    raw = np.frombuffer(text, dtype=np.uint8)
    ending = np.zeros(len(starts), dtype=np.uint64)
    for back in (1, 2, 3):
        ending = ending * np.uint64(256) + raw[np.maximum(ends - back, starts)]
    keys = hash_words(text, starts, ends) & ~np.uint64(ENDINGS - 1) | mix(ending) % np.uint64(ENDINGS)
    keys[keys == END] += np.uint64(ENDINGS)
    return np.insert(keys, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), END)


def _keys(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[np.ndarray]:
    """The keys of all texts in order, several short texts at a time.  As each ends in END, the key
    before a text's first word is END too, also when the array is rolled by one."""
    for batch in batches:
        texts, size = [], 0
        for text in batch.column(column):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= _JOINED:
                yield word_keys(texts)
                texts, size = [], 0
        if texts:
            yield word_keys(texts)


def _counted(of, name: str):
    """Count the 64-bit codes that ``of`` makes of the keys of texts, in bounded memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            codes, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], names=[name, "n"])

        size = 0
        for keys in _keys(batches):
            held.append(of(keys))
            size += len(keys)
            if size >= _BUFFER:
                yield flush()
                size = 0
        if held:
            yield flush()

    return run


def _counted_after(units: Units, classes: np.ndarray, k: int):
    """Count each word after each class of the word before it; a text's end precedes its start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            before = [np.roll(classes[units.of(keys)], 1) for keys in held]
            words, place = np.unique(np.concatenate(held), return_inverse=True)
            held.clear()
            codes, n = np.unique(place * k + np.concatenate(before), return_counts=True)
            columns = [pa.array(words.view(np.int64)[codes // k]), pa.array((codes % k).astype(np.int32)), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, names=["word", "before", "n"])

        size = 0
        for keys in _keys(batches):
            held.append(keys)
            size += len(keys)
            if size >= _BUFFER:
                yield flush()
                size = 0
        if held:
            yield flush()

    return run


def _table(slots: DataFrame, size: int) -> np.ndarray:
    """Sum (slot, n) rows into one array of ``size`` numbers."""
    summed = slots.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size)
    table[summed["slot"].to_numpy()] = summed["n"].to_numpy()
    return table


def _filled(table: np.ndarray) -> pa.RecordBatch:
    """The (slot, n) rows of an array's numbers other than 0."""
    slots = np.flatnonzero(table)
    return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(table[slots])], names=["slot", "n"])


@dataclass
class Units:
    """What changes class together: single frequent words first, then endings."""

    words: np.ndarray  # sorted keys of the single words

    @property
    def count(self) -> int:
        return len(self.words) + ENDINGS

    def of(self, keys: np.ndarray) -> np.ndarray:
        ending = len(self.words) + (keys % np.uint64(ENDINGS)).astype(np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at, ending)


@dataclass
class ClassModel:
    """The bounded tables that score a text; ``vocabulary`` holds (word, count, class) of every
    distinct training word."""

    units: Units
    before: np.ndarray  # class of each unit as the word before
    shares: np.ndarray  # log10 of P(class | class before) / smoothed tokens of the class
    unseen: np.ndarray  # class of words never seen, by ending
    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_classes: np.ndarray
    vocabulary: DataFrame
    tokens: int
    distinct: int


def _contexts(pairs: DataFrame, units: int, classes: np.ndarray, k: int) -> np.ndarray:
    """How often each unit precedes (first table) and follows (second) each class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2 * units * k)
        for batch in batches:
            pair, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            left, right = pair // units, pair % units
            table += np.bincount(np.append(left * k + classes[right], (units + right) * k + classes[left]), np.append(n, n), len(table))
        yield _filled(table)

    return _table(pairs.mapInArrow(run, "slot long, n double"), 2 * units * k).reshape(2, units, k)


def _smoothed(table: np.ndarray) -> np.ndarray:
    """P(next class | class) from counts of neighbouring classes."""
    k = len(table)
    overall = (table.sum(axis=0) + 1) / (table.sum() + k)
    return (table + k * overall) / (table.sum(axis=1, keepdims=True) + k)


def exchange(pairs: DataFrame, sizes: np.ndarray, k: int, gain: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all units and the counts of neighbouring classes, from pair counts of neighbours.

    Starts with the most frequent units in classes of their own.  In each pass half of the
    units move at once; it ends when a full turn improves the likelihood by less than
    ``gain`` of itself."""
    units = len(sizes)
    classes = np.full(units, k - 1)
    classes[np.argsort(-sizes, kind="stable")[: k - 1]] = np.arange(min(k - 1, units))
    best, turn, stale = None, 0, 0
    while stale < 2:
        after, before = _contexts(pairs, units, classes, k)
        table = np.zeros((k, k))
        np.add.at(table, classes, after)
        step = np.log(_smoothed(table))
        mass = np.bincount(classes, sizes, k) + 1
        fit = before @ step + after @ step.T - sizes[:, None] * np.log(mass)
        likelihood = float((after * step[classes]).sum() - (sizes * np.log(mass)[classes]).sum())
        if best is None or likelihood > best[0] + gain * abs(best[0]):
            stale = 0
        else:
            stale += 1
        if best is None or likelihood > best[0]:
            best = (likelihood, classes, table)
        moving = (mix(np.arange(units, dtype=np.uint64)) + np.uint64(turn)) % np.uint64(2) == 0
        classes = np.where(moving, fit.argmax(axis=1), classes)
        turn += 1
    return best[1], best[2]


def _choose(table: np.ndarray, kinds: np.ndarray):
    """For rows (word, before, n) with the counts of a word after each class: its count and the class
    that suits it best, given the counts of neighbouring classes and of words by ending and class."""
    k = len(table)
    fit = np.log(_smoothed(table)) - np.log(table.sum(axis=0) + 1)
    usual = (kinds.sum(axis=0) + 1) / (kinds.sum() + k)
    prior = np.log((kinds + usual) / (kinds.sum(axis=1, keepdims=True) + 1))

    def choose(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(endings, counts after each class, chosen classes) of the words."""
        before, n = batch.column(1), batch.column(2)
        row = np.repeat(np.arange(len(batch)), before.value_lengths().to_numpy())
        counts = np.bincount(row * k + before.flatten().to_numpy(), n.flatten().to_numpy(), len(batch) * k).reshape(-1, k)
        ending = (batch.column(0).to_numpy().view(np.uint64) % np.uint64(ENDINGS)).astype(np.int64)
        return ending, counts, (counts @ fit + prior[ending]).argmax(axis=1)

    return choose


def _tally(choose, k: int):
    """Counts of neighbouring classes, then of words by ending and class, under the chosen classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, kinds = np.zeros((k, k)), np.zeros(ENDINGS * k)
        for batch in batches:
            ending, counts, chosen = choose(batch)
            table += counts.T @ np.eye(k)[chosen]
            kinds += np.bincount(ending * k + chosen, minlength=len(kinds))
        yield _filled(np.append(table.ravel(), kinds))

    return run


def _classified(choose):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, counts, chosen = choose(batch)
            columns = [batch.column(0), pa.array(counts.sum(axis=1).astype(np.int64)), pa.array(chosen.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "count", "class"])

    return run


def classify_words(words: DataFrame, table: np.ndarray, kinds: np.ndarray, gain: float = 1e-3):
    """Move every word to the class that suits the words before it, until the likelihood grows by
    less than ``gain`` of itself.

    ``words`` has one row per word with its counts after each class (before, n).  Starts from
    counts of neighbouring classes and of words by ending and class; returns both as they are in the
    end, and (word, count, class) of every word."""
    k = len(table)
    last = -np.inf
    while True:
        choose = _choose(table, kinds)
        found = _table(words.mapInArrow(_tally(choose, k), "slot long, n double"), k * k + ENDINGS * k)
        table, kinds = found[: k * k].reshape(k, k), found[k * k :].reshape(ENDINGS, k)
        likelihood = float((table * (np.log(_smoothed(table)) - np.log(table.sum(axis=0) + 1))).sum())
        if likelihood <= last + gain * abs(last) or not table.any():
            return table, kinds, words.mapInArrow(_classified(choose), "word long, count long, class int")
        last = likelihood


def train_class_model(documents: DataFrame, classes: int = 64) -> ClassModel:
    """Learn from every text of ``documents``; NULL and empty texts count as just their end."""
    spark = prepare(documents.sparkSession)
    stage = Stage(spark, "class-model")
    texts = documents.select(F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_counted(lambda keys: keys, "word"), "word long, n long")
    counts = stage.write(counted.groupBy("word").agg(F.sum("n").alias("count")))
    top = counts.orderBy(F.desc("count"), "word").limit(SINGLE_WORDS).collect()
    single = np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64)
    units = Units(np.sort(single) if len(single) else np.zeros(1, dtype=np.uint64))

    # Tokens of each unit: all words by ending, less the single ones.
    sizes = np.zeros(units.count)
    ending = F.pmod("word", F.lit(ENDINGS)).alias("ending")
    for row in counts.groupBy(ending).agg(F.sum("count")).collect():
        sizes[len(units.words) + row[0]] = row[1]
    own = np.array([r["count"] for r in top], dtype=np.float64)
    np.subtract.at(sizes, len(units.words) + (single % np.uint64(ENDINGS)).astype(np.int64), own)
    np.add.at(sizes, units.of(single), own)

    def neighbours(keys: np.ndarray) -> np.ndarray:
        at = units.of(keys)
        return (np.roll(at, 1) * units.count + at).view(np.uint64)

    pairs = stage.write(
        texts.mapInArrow(_counted(neighbours, "pair"), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    )
    before, table = exchange(pairs, sizes, classes)

    # One row per word; its list has at most one entry per class.
    words = stage.write(
        texts.mapInArrow(_counted_after(units, before, classes), "word long, before int, n long")
        .repartition("word")
        .groupBy("word", "before")
        .agg(F.sum("n").alias("n"))
        .groupBy("word")
        .agg(F.collect_list(F.struct("before", "n")).alias("seen"))
        .select("word", "seen.before", "seen.n")
    )
    table, kinds, classified = classify_words(words, table, np.zeros((ENDINGS, classes)))
    vocabulary = stage.write(classified)
    frequent = vocabulary.orderBy(F.desc("count"), "word").limit(LOOKED_UP).toArrow()
    keys = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    mass = table.sum(axis=0) + 0.5 * (kinds.sum(axis=0) + 1)
    return ClassModel(
        units, before, np.log10(_smoothed(table)) - np.log10(mass), (kinds + kinds.sum(axis=0) / (kinds.sum() + 1)).argmax(axis=1),
        keys[order], frequent["count"].to_numpy()[order], frequent["class"].to_numpy()[order],
        vocabulary, int(table.sum()), int(kinds.sum()),
    )


def _score(model: dict[str, np.ndarray], units: Units):
    """Per text one row with what bounded tables tell, and one per rarer word in it.

    ``at`` is the place in the table of shares that a word has if it was never seen."""
    names = ["row", "doc_id", "n_tokens", "known", "seen", "shape", "word", "at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40  # numbers stay unique over all tasks
        frequent, counts, shares = model["frequent"], np.log10(model["counts"] + 0.5), model["shares"]
        for batch in batches:
            if not len(batch):
                continue
            texts, rare = [], []
            for keys in _keys([batch], 1):
                last = keys == END
                owner = np.cumsum(last) - last  # number of the text that each word is in
                before = np.roll(model["before"][units.of(keys)], 1)
                at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
                found = frequent[at] == keys
                at, of, total = at[found], owner[found], int(last.sum())
                shape = np.bincount(of, shares[before[found], model["classes"][at]], total)
                known = np.bincount(of, minlength=total)
                texts.append((np.arange(row, row + total), np.bincount(owner), known, np.bincount(of, counts[at], total), shape))
                keys, before = keys[~found], before[~found]
                unseen = model["unseen"][(keys % np.uint64(ENDINGS)).astype(np.int64)]
                rare.append((row + owner[~found], keys.view(np.int64), (before * len(shares) + unseen).astype(np.int32)))
                row += total
            own, size, known, seen, shape = (np.concatenate(c) for c in zip(*texts))
            seen, shape = seen.astype(float), shape.astype(float)  # bincount of nothing has whole numbers
            rows, words, places = (np.concatenate(c) for c in zip(*rare))
            gap = len(words)
            spread = mix(own.astype(np.uint64)).view(np.int64)  # keeps these rows off one join key
            columns = [
                pa.array(np.append(own, rows)),
                pa.concat_arrays([batch.column(0), pa.nulls(gap, pa.int64())]),
                *[pa.array(np.append(c, np.zeros(gap, dtype=c.dtype))) for c in (size, known, seen, shape)],
                pa.array(np.append(spread, words)),
                pa.concat_arrays([pa.nulls(len(own), pa.int32()), pa.array(places)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probability of every whole text, its end included.

    One row per input row: doc_id, n_tokens, n_known (tokens seen in training), word_score
    (under word frequencies alone) and score (under the class model).  A NULL or empty text
    is just its end; a model trained on nothing scores all words as unseen.
    """
    tables = {
        "before": model.before, "shares": model.shares, "unseen": model.unseen, "frequent": model.frequent,
        "counts": model.frequent_counts, "classes": model.frequent_classes,
    }
    if not len(model.frequent):
        nothing = np.zeros(1, dtype=np.int64)
        tables |= {"frequent": np.array([np.iinfo(np.uint64).max], dtype=np.uint64), "counts": nothing, "classes": nothing}
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    rows = texts.mapInArrow(
        _score(tables, model.units),
        "row long, doc_id long, n_tokens long, known long, seen double, shape double, word long, at int",
    )
    k = len(model.shares)
    shares = documents.sparkSession.createDataFrame(
        pa.table({"place": np.arange(k * k, dtype=np.int32), "share": model.shares.ravel()})
    )
    rare = F.col("at").isNotNull()
    place = F.when(F.col("class").isNull(), F.col("at")).otherwise(F.col("at") - F.col("at") % k + F.col("class"))
    summed = (
        rows.join(model.vocabulary, "word", "left")
        .withColumn("place", place)
        .join(F.broadcast(shares), "place", "left")  # classes by classes
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("known") + (rare & F.col("count").isNotNull()).cast("int")).alias("n_known"),
            F.sum(F.col("seen") + F.when(rare, F.log10(F.coalesce("count", F.lit(0)) + 0.5)).otherwise(0)).alias("seen"),
            F.sum(F.col("shape") + F.coalesce("share", F.lit(0.0))).alias("shape"),
        )
    )
    size = float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    return summed.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("seen") - F.col("n_tokens") * size).alias("word_score"),
        (F.col("seen") + F.col("shape")).alias("score"),
    )
