"""Positional inverted index over documents, searched for phrases of test items.

The index is cut by document into segments, as distributed search engines do: each holds
the postings (term, positions) of a bounded batch of documents, so a very frequent term is
spread over all segments and a phrase is found without moving any posting.  A segment is
searched for many phrases at once: each starts from the positions of its rarest term, moved
back by the term's place in the phrase, and is intersected with the equally moved positions
of its other terms, from the rarest to the most frequent one.

Words are runs of ASCII letters (case folded), digits and all characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetwise.llm.tables import Stage, prepare
from facetwise.llm.text import word_hashes

# Every byte that belongs to no word counts as a space; the other bytes stay.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
DOCUMENT_GAP = 1000  # places between the documents of a segment; a phrase and its slack are shorter
BLOCK_BYTES = 32 << 20  # words of test items searched for in one pass over the index
CANDIDATES = 1 << 21  # phrase starts that a task compares at once


def text_terms(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of a text, in order."""
    return word_hashes((text or "").encode().translate(_WORD_BYTES))


# ---------------------------------------------------------------- index


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of each batch of rows (row, doc_id, text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        words = [text_terms(text.as_py()) for text in batch.column(2)]
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        begins = np.concatenate([[0], np.cumsum(lengths + DOCUMENT_GAP)[:-1]])
        terms = np.concatenate(words)
        places = np.arange(len(terms)) + np.repeat(np.arange(len(words)) * DOCUMENT_GAP, lengths)
        order = np.argsort(terms, kind="stable")
        distinct, first = np.unique(terms[order], return_index=True)
        one = pa.array([0, batch.num_rows], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                pa.ListArray.from_arrays(one, batch.column(0)),
                pa.ListArray.from_arrays(one, batch.column(1)),
                pa.ListArray.from_arrays(one, pa.array(lengths)),
                pa.array([begins.tobytes()], pa.binary()),
                pa.array([distinct.tobytes()], pa.binary()),
                pa.array([first.astype(np.int64).tobytes()], pa.binary()),
                pa.array([places[order].astype(np.int64 if places[-1:].max(initial=0) >> 31 else np.int32).tobytes()], pa.binary()),
            ],
            names=["rows", "doc_ids", "n_words", "begins", "terms", "first", "places"],
        )


def build_index(documents: DataFrame, stage: Stage) -> DataFrame:
    """Stored index of ``documents`` (doc_id, text): one row per segment.

    A NULL text has no words.  Rows with the same or no doc_id are documents of their own.
    """
    source = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.col("text").cast("string").alias("text")
    )
    schema = T.StructType(
        [
            T.StructField("rows", T.ArrayType(T.LongType())),
            T.StructField("doc_ids", T.ArrayType(source.schema["doc_id"].dataType)),
            T.StructField("n_words", T.ArrayType(T.LongType())),
            *[T.StructField(name, T.BinaryType()) for name in ("begins", "terms", "first", "places")],
        ]
    )
    return stage.write(source.mapInArrow(_segments, schema))


def indexed_documents(index: DataFrame) -> DataFrame:
    """(row, doc_id, n_words) of every indexed document."""
    zipped = F.arrays_zip("rows", "doc_ids", "n_words")
    return index.select(F.explode(zipped).alias("d")).select(
        F.col("d.rows").alias("row"), F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").alias("n_words")
    )


# ---------------------------------------------------------------- phrases


@dataclass
class Phrases:
    """Windows of test items: each row of ``terms`` indexes ``vocabulary`` and is filled up
    with -1 beyond the phrase's length."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list

    @classmethod
    def of(cls, items: list[tuple[object, np.ndarray]], size: int) -> Phrases:
        """All runs of ``size`` words of each item; a shorter item is one phrase."""
        vocabulary = np.unique(np.concatenate([words for _, words in items]))
        terms, lengths, owners = [], [], []
        for number, (_, words) in enumerate(items):
            ranks = np.searchsorted(vocabulary, words)
            length = min(size, len(ranks))
            windows = np.full((len(ranks) - length + 1, size), -1, dtype=np.int64)
            windows[:, :length] = np.lib.stride_tricks.sliding_window_view(ranks, length)
            terms.append(windows)
            lengths.append(np.full(len(windows), length))
            owners.append(np.full(len(windows), number))
        return cls(
            vocabulary, np.concatenate(terms), np.concatenate(lengths), np.concatenate(owners), [i for i, _ in items]
        )


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [text_terms(text.as_py()).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], names=["item_id", "words"])


def _blocks(items: DataFrame, size: int) -> Iterator[Phrases]:
    """The phrases of all items with words, in blocks of bounded size."""
    source = items.select("item_id", F.col("text").cast("string"))
    words = source.mapInArrow(
        _item_words, T.StructType([source.schema["item_id"], T.StructField("words", T.BinaryType())])
    )
    block, held = [], 0
    for row in words.filter(F.octet_length("words") > 0).toLocalIterator():
        block.append((row["item_id"], np.frombuffer(row["words"], np.uint64)))
        held += len(row["words"])
        if held >= BLOCK_BYTES:
            yield Phrases.of(block, size)
            block, held = [], 0
    if block:
        yield Phrases.of(block, size)


# ---------------------------------------------------------------- search


@dataclass
class Segment:
    """Postings of a batch of documents: ``places`` holds the positions of all terms, those
    of ``terms[i]`` from ``first[i]`` on."""

    begins: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    places: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Segment:
        terms = np.frombuffer(row["terms"], np.uint64)
        total = sum(row["n_words"])
        kind = np.int32 if len(row["places"]) == 4 * total else np.int64
        places = np.frombuffer(row["places"], kind).astype(np.int64)
        return cls(
            np.frombuffer(row["begins"], np.int64), terms, np.append(np.frombuffer(row["first"], np.int64), total), places
        )


def find_phrases(segment: Segment, phrases: Phrases, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(phrase numbers, places in the segment) at which phrases start."""
    nothing = np.empty(0, dtype=np.int64)
    if not len(segment.terms):
        return nothing, nothing
    rank = np.searchsorted(segment.terms, phrases.vocabulary)
    rank[rank == len(segment.terms)] = 0
    counts = np.diff(segment.first)[rank] * (segment.terms[rank] == phrases.vocabulary)
    filled = phrases.terms >= 0
    frequency = np.where(filled, counts[phrases.terms], np.iinfo(np.int64).max)
    present = np.flatnonzero(frequency.min(axis=1) > 0)
    if not len(present):
        return nothing, nothing
    # (term, place) as one sorted number: looking one up tells whether the term stands there.
    width = int(segment.places.max()) + 2 * DOCUMENT_GAP
    postings = np.repeat(np.arange(len(segment.terms)) * width, np.diff(segment.first)) + segment.places
    order = np.argsort(frequency[present], axis=1, kind="stable")
    rarest = frequency[present, order[:, 0]] * (2 * slack + 1)
    found_phrases, found_places = [], []
    at, ends = 0, np.cumsum(rarest)
    while at < len(present):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CANDIDATES, side="right")))
        numbers, by_rarity = present[at:to], order[at:to]
        lead = rank[phrases.terms[numbers, by_rarity[:, 0]]]
        many = segment.first[lead + 1] - segment.first[lead]
        which = np.repeat(np.arange(len(numbers)), many)
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        start = segment.places[segment.first[lead][which] + within] - by_rarity[which, 0]
        if slack:
            start = (start[:, None] + np.arange(-slack, slack + 1)).ravel()
            which = np.repeat(which, 2 * slack + 1)
        for step in range(0 if slack else 1, order.shape[1]):
            offset = by_rarity[which, step]
            term = phrases.terms[numbers[which], offset]
            room = np.where(offset > 0, slack, 0)
            low = rank[term] * width + start + offset - room
            next_one = np.searchsorted(postings, low)
            hit = postings[np.minimum(next_one, len(postings) - 1)]
            keep = (term < 0) | ((next_one < len(postings)) & (hit <= low + 2 * room))
            which, start = which[keep], start[keep]
        found_phrases.append(numbers[which])
        found_places.append(start)
        at = to
    return np.concatenate(found_phrases), np.concatenate(found_places)


def _spans(owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each owner with overlapping and touching ones joined."""
    order = np.lexsort((begin, owner))
    owner, begin, end = owner[order], begin[order], end[order]
    # Shifting each owner's spans behind those of the one before makes one running maximum do.
    shift = owner * (int(end.max(initial=0)) + 2)
    reach = np.maximum.accumulate(end + shift)
    opens = np.append(True, (begin + shift)[1:] > reach[:-1])[: len(owner)]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(owner)) - 1
    return owner[first], begin[first], (reach - shift)[last]


def _search(phrases: Phrases, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("n_words", "begins", "terms", "first", "places")}
                segment = Segment.read(row)
                number, place = find_phrases(segment, phrases, slack)
                if not len(number):
                    continue
                item, begin, end = _spans(phrases.items[number], place, place + phrases.lengths[number])
                document = np.searchsorted(segment.begins, begin, side="right") - 1
                begin, end = begin - segment.begins[document], end - segment.begins[document]
                end = np.minimum(end, np.array(row["n_words"])[document])
                chosen = pa.array(document)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("rows")[i].values.take(chosen),
                        batch.column("doc_ids")[i].values.take(chosen),
                        pa.array([phrases.item_ids[k] for k in item], ITEM_TYPES.get(type(phrases.item_ids[0]))),
                        pa.array(begin),
                        pa.array(end),
                    ],
                    names=["row", "doc_id", "item_id", "begin", "end"],
                )

    return run


ITEM_TYPES = {int: pa.int64(), str: pa.string()}


def find_items(index: DataFrame, items: DataFrame, stage: Stage, size: int = 10, slack: int = 0) -> DataFrame:
    """Where documents hold phrases of ``size`` successive words of ``items`` (item_id, text).

    Returns (row, doc_id, item_id, begin, end): the words from ``begin`` up to ``end`` of a
    document that phrases of one item cover without a break.  An item of fewer words is one
    phrase; one without words is found nowhere.  item_id is an integer or a text.

    With ``slack`` a match is by proximity: each word may lie up to so many places from where
    the phrase has it, counted from the first word.  A span then covers the phrase's own length.
    """
    if size + slack >= DOCUMENT_GAP:
        raise ValueError(f"a phrase and its slack must be under {DOCUMENT_GAP} words")
    integral = isinstance(items.schema["item_id"].dataType, T.IntegralType)
    items = items.select(F.col("item_id").cast("long" if integral else "string"), "text")
    schema = T.StructType(
        [
            T.StructField("row", T.LongType()),
            T.StructField("doc_id", index.schema["doc_ids"].dataType.elementType),
            items.schema["item_id"],
            T.StructField("begin", T.LongType()),
            T.StructField("end", T.LongType()),
        ]
    )
    found = None
    for phrases in _blocks(items, size):
        part = stage.write(index.mapInArrow(_search(phrases, slack), schema))
        found = part if found is None else found.union(part)
    return index.sparkSession.createDataFrame([], schema) if found is None else found


def contaminated_documents(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document of ``documents`` (doc_id, text) repeats ``items`` (item_id, text).

    Returns one row per document: doc_id, n_words, n_hit (its words inside any shared phrase of
    ``size`` words) and item_ids (those of the items found, as sorted texts).  Empty and NULL
    texts have no words and no hits.
    """
    stage = Stage(prepare(documents.sparkSession), "phrases")
    index = build_index(documents, stage)
    found = find_items(index, items, stage, size)
    words = found.select("row", F.explode(F.sequence("begin", F.col("end") - 1)).alias("word")).distinct()
    hits = words.groupBy("row").agg(F.count("word").alias("n_hit"))
    names = found.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (
        indexed_documents(index)
        .join(hits.join(names, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
