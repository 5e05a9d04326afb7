"""Removal of passages that repeat, exactly or nearly, within and across documents.

A paragraph is a long line, or a run of shorter ones up to a blank or long line, as in text
wrapped at a fixed width.  Paragraphs are cut further into units of about a dozen words, at
places that the words around them choose, so a passage falls into the same units wherever it
stands.  MinHash signatures of the units' word shingles are cut into bands, tuned so that a pair
at the similarity threshold shares a band almost surely; colliding units are compared by exact
Jaccard similarity, and of every connected group the first one stays.  Neighbouring repeats are
one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetwise.llm.ngram_join import SKETCH_WORDS, Similarity, describe_sets, group_similar, texts_of
from facetwise.llm.tables import Stage, prepare
from facetwise.llm.text import mix, shingle_hashes, word_bounds, word_hashes
from facetwise.operators.joins import broadcast_if_small

# Share of unit pairs at the threshold that must share a band.  A passage has several units, and one
# that is missed between others is bridged.
RECALL = 0.9
BAND_ROWS = 4
REACH = 6  # words on either side that decide whether a unit ends
EDITED = 3  # units in a row that an edit inside a repeated passage may change
_BLOCK = 1 << 15  # shingles hashed at once


def number_paragraphs(line_words: np.ndarray, min_words: int) -> np.ndarray:
    """The paragraph of every line, from its number of words.  Lines of ``min_words`` stand alone;
    shorter ones belong together until a blank or long one."""
    alone = (line_words >= min_words) | (line_words == 0)
    opens = alone.copy()
    opens[1:] |= alone[:-1]
    return np.cumsum(opens)


def cut_units(text: bytes, min_words: int, shortest: int) -> tuple[np.ndarray, ...]:
    """(unit numbers, first bytes, ends, words) of the units of all paragraphs of at least
    ``min_words`` words.  Numbers leave a gap between paragraphs.

    A unit ends where the hash of two words in a row is the least within REACH words of its
    paragraph, so that a change further away moves no cut.  It has ``shortest`` words or more."""
    starts, ends = word_bounds(text)
    total = len(starts)
    if total < min_words:
        return (np.empty(0, dtype=np.int64),) * 4
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
    line = np.searchsorted(breaks, starts)
    paragraph = number_paragraphs(np.bincount(line, minlength=len(breaks) + 1), min_words)[line]
    opens = np.append(True, paragraph[1:] != paragraph[:-1])
    paragraph = np.cumsum(opens) - 1
    first = np.flatnonzero(opens)
    last = np.append(first[1:], total)

    hashes = word_hashes(text)
    highest = np.uint64(np.iinfo(np.uint64).max)
    marks = np.full(total, highest)
    marks[:-1] = np.where(opens[1:], highest, mix(hashes[:-1] * np.uint64(3) + hashes[1:]))
    least = marks < highest
    for step in range(1, min(REACH, total - 1) + 1):
        together = paragraph[step:] == paragraph[:-step]
        least[step:] &= ~together | (marks[step:] < marks[:-step])
        least[:-step] &= ~together | (marks[:-step] <= marks[step:])
    cuts = np.flatnonzero(least) + 1
    own = paragraph[cuts - 1]
    cuts = cuts[(cuts - first[own] >= shortest) & (last[own] - cuts >= shortest)]

    low = np.sort(np.concatenate([first, cuts]))
    high = np.append(low[1:], total)
    own = paragraph[low]
    kept = (last - first)[own] >= min_words
    low, high, own = low[kept], high[kept], own[kept]
    return np.arange(len(low)) + own * (EDITED + 1), starts[low], ends[high - 1], high - low


def _cut(min_words: int, shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, texts = [], []
            for text in batch.column(2):
                data = text.as_py() or b""
                parts.append(cut_units(data, min_words, shortest))
                texts += [data[low:high] for low, high in zip(parts[-1][1].tolist(), parts[-1][2].tolist())]
            if texts:
                own = batch.select([0, 1]).take(pa.array(np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])))
                numbers = [pa.array(np.concatenate(column).astype(np.int32)) for column in zip(*parts)]
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *numbers, pa.array(texts, pa.binary())],
                    names=["doc_id", "text_key", "unit", "begin", "end", "n_words", "text"],
                )

    return run


def band_count(similarity: float, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Fewest bands of ``rows`` values with which a pair of this similarity meets."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def band_keys(texts: list[bytes], words: int, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash per band of the MinHash signature of each text, all texts hashed together.

    Every text must hold at least ``words`` words."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    joined = b"\n".join(texts)
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    owner = np.searchsorted(starts, word_bounds(joined)[0], side="right") - 1
    shingles = shingle_hashes(word_hashes(joined), words)
    whole = owner[: len(shingles)] == owner[words - 1 :]
    shingles, owner = (shingles[whole] >> np.uint64(32)).astype(np.uint32), owner[: len(shingles)][whole]
    least = np.full((len(texts), bands * rows), np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(shingles), _BLOCK):
        part = owner[at : at + _BLOCK]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        lows = np.minimum.reduceat(shingles[at : at + _BLOCK, None] * factors, first, axis=0)
        least[part[first]] = np.minimum(least[part[first]], lows)
    total = np.tile(np.arange(bands, dtype=np.uint64), (len(texts), 1))
    for column in range(rows):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + least[:, column::rows])
    return total


def _sign(rule: Similarity):
    bands = band_count(rule.num / rule.den)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies met in this task need no second signature
        for batch in batches:
            new = {k: t for k, t in zip(*(c.to_pylist() for c in batch.columns)) if k not in seen}
            if len(seen) >= 1_000_000:
                seen.clear()
            seen.update(new)
            if new:
                found = band_keys(list(new.values()), rule.words, bands).ravel()
                keys = np.repeat(np.array(list(new), dtype=np.int64), bands)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(keys)], names=["signature", "key"])

    return run


def repeated_passages(documents: DataFrame, min_words: int = 20, rule: Similarity = Similarity()) -> DataFrame:
    """Passages to remove: one row per passage of at least ``min_words`` words that repeats text
    kept elsewhere.

    Returns doc_id, text_key (xxhash64 of the document's text), begin and end (its bytes in the
    UTF-8 text), n_words and kept_doc_id.  Of every group of similar units the first by doc_id
    and place is kept.  Up to EDITED changed units inside a passage go with it when those on either
    side repeat units of one document that lie as far apart.  A repeated line or paragraph is found whole; of a passage inside
    longer text up to a unit at either end may stay.

    NULL and empty texts have no passages; repeated rows count as one document, and rows
    with equal doc_id but other texts as different ones.  ``min_words`` is at least the
    shingle length.
    """
    spark = prepare(documents.sparkSession)
    stage = Stage(spark, "passages")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    units = texts.mapInArrow(
        _cut(max(min_words, rule.words), rule.words),
        f"doc_id {kind}, text_key long, unit int, begin int, end int, n_words int, text binary",
    ).withColumn("key", F.xxhash64("text"))
    units = stage.write(units)  # three steps read the units, and cutting them is dear
    places = units.drop("text")
    rows = units.select("doc_id", "key", "text")
    classes = places.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    signed = rows.select("key", "text").mapInArrow(_sign(rule), "signature long, key long")

    def describe(keys: DataFrame) -> DataFrame:
        texts = texts_of(stage, keys, rows, classes).select(F.lit(None).cast("long").alias("doc_id"), "key", "text")
        sketch = [f"s{i}" for i in range(SKETCH_WORDS)]
        schema = "doc_id long, key long, n long, " + ", ".join(f"{s} long" for s in sketch) + ", wide binary"
        return texts.mapInArrow(describe_sets(rule), schema).drop("doc_id")

    groups = group_similar(stage, signed, rows, classes, rule, describe)

    # Most units stand alone; only those with a copy or a group are looked at further.
    copied = places.groupBy("key").agg(F.count("*").alias("rows")).filter("rows > 1").select("key")
    roots = stage.write(
        copied.join(groups, copied["key"] == groups["node"], "full").select(
            F.coalesce("key", "node").alias("key"), F.coalesce("root", "key").alias("root")
        )
    )
    members = stage.write(places.join(broadcast_if_small(roots), "key"))
    stage.drop(units)

    place = F.struct("doc_id", "text_key", "unit")
    kept = (
        members.groupBy("root")
        .agg(F.min(place).alias("kept"), F.max(place).alias("last"))
        .filter(~F.col("kept").eqNullSafe(F.col("last")))
        .select("root", "kept")
    )
    repeats = (
        members.join(kept, "root")
        .filter(~place.eqNullSafe(F.col("kept")))
        .select("doc_id", "text_key", "unit", "begin", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.unit").alias("kept_unit"))
        .distinct()
    )
    # The units of one text, which a single row has held anyway.
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("unit")
    step = F.col("unit") - F.lag("unit").over(in_text)
    kept_step = F.col("kept_unit") - F.lag("kept_unit").over(in_text)
    edited = F.col("kept_doc_id").eqNullSafe(F.lag("kept_doc_id").over(in_text)) & (F.abs(step - kept_step) <= 1)
    opens = F.coalesce((step > EDITED + 1) | ((step > 1) & ~edited), F.lit(True))
    return (
        repeats.withColumn("opens", opens.cast("int"))
        .withColumn("passage", F.sum("opens").over(in_text))
        .groupBy("doc_id", "text_key", "passage")
        .agg(
            F.min("begin").alias("begin"),
            F.max("end").alias("end"),
            F.sum("n_words").alias("n_words"),
            F.min("kept_doc_id").alias("kept_doc_id"),
        )
        .filter(F.col("n_words") >= min_words)
        .drop("passage")
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents, in all their columns, without ``passages`` and the white space after them;
    a document that loses all of its text keeps its row with an empty one."""
    gone = passages.groupBy(F.col("doc_id").alias("of"), "text_key").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("gone")
    )
    rows = documents.alias("d").join(
        gone.alias("g"), F.expr("d.doc_id <=> g.of AND xxhash64(d.text) = g.text_key"), "left"
    )
    rest = F.expr(
        """concat(
            cast(substring(cast(d.text AS binary), 1, g.gone[0].begin) AS string),
            array_join(transform(g.gone, (p, i) -> ltrim(' \\t\\r\\n', cast(
                substring(cast(d.text AS binary), p.end + 1,
                          coalesce(get(g.gone, i + 1).begin, octet_length(d.text)) - p.end) AS string))), ''))"""
    )
    text = F.when(F.col("g.gone").isNull(), F.col("d.text")).otherwise(rest)
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])
