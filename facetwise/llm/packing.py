"""Packing of tokenized documents into sequences of several context sizes.

Documents are routed to tiers of window sizes (powers of two up to the longest).  Each window
is opened by the longest waiting piece of its tier, the gap behind it is filled with whole
pieces from shorter tiers, and one piece is cut where none fits, so windows carry no padding.
Each task packs the documents it reads: nothing is shuffled, and only a bounded pool of
pieces waits in memory.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.llm.tables import prepare

CACHED_WORDS = 1_000_000  # words whose token ids one Python worker remembers


class WordTokenizer:
    """Token ids of whole texts for a vocabulary that never joins over white space, so every
    distinct word needs to be tokenized once only."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if "<|" not in text:  # folding A-Z early lets more words share an entry
            text = text.encode().lower().decode()
        words = text.replace("\n", " ").split(" ")
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = list(set(words))
            for at in range(0, len(new), 10_000):
                part = new[at : at + 10_000]
                found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
                for word, ids in zip(part, [e.ids for e in found]):
                    self.known[word] = pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


class Packer:
    """Pool of waiting pieces of one task.  A piece is (tokens, number, doc_id, start, ids,
    doc_tokens); a packed window is a list of pieces filling it exactly."""

    def __init__(self, window: int, shortest: int, pool_windows: int = 64):
        self.window, self.shortest = window, shortest
        self.high = pool_windows * window
        self.pool: list[tuple] = []
        self.tokens = 0
        self.number = 0

    def add(self, doc_id, ids: bytes) -> Iterator[list[tuple]]:
        """Take a document; full windows of its own leave at once."""
        total, at = len(ids) // 4, 0
        while total - at >= self.window:
            yield [self._piece(doc_id, at, ids[4 * at : 4 * (at + self.window)], total)]
            at += self.window
        if at < total:
            self._wait(self._piece(doc_id, at, ids[4 * at :], total))
        while self.tokens > self.high:
            yield self._fill(self._tier(self.pool[-1][0]))

    def finish(self) -> Iterator[list[tuple]]:
        """Pack what waits; the last tokens go to ever smaller powers of two."""
        while self.tokens:
            size = self._tier(self.pool[-1][0])
            yield self._fill(size if size <= self.tokens else 1 << (self.tokens.bit_length() - 1))

    def _piece(self, doc_id, start: int, ids: bytes, total: int) -> tuple:
        self.number += 1
        return len(ids) // 4, self.number, doc_id, start, ids, total

    def _wait(self, piece: tuple) -> None:
        insort(self.pool, piece)
        self.tokens += piece[0]

    def _tier(self, tokens: int) -> int:
        return max(self.shortest, 1 << (tokens - 1).bit_length())

    def _fill(self, size: int) -> list[tuple]:
        """One window of exactly ``size`` tokens from a pool holding at least as many."""
        out, gap = [], size
        while gap:
            fits = bisect_right(self.pool, (gap, float("inf")))
            if fits:
                piece = self.pool.pop(fits - 1)
                self.tokens -= piece[0]
            else:
                _, _, doc_id, start, ids, total = self.pool.pop(bisect_left(self.pool, (gap,)))
                self.tokens -= len(ids) // 4
                piece = self._piece(doc_id, start, ids[: 4 * gap], total)
                self._wait(self._piece(doc_id, start + gap, ids[4 * gap :], total))
            out.append(piece)
            gap -= piece[0]
        return out


class StepGroups:
    """Deal windows to training steps that all hold the same number of tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.room: dict[int, int] = {}
        self.opened = 0

    def place(self, tokens: int) -> int:
        step = next((s for s, room in self.room.items() if room >= tokens), None)
        if step is None:
            step, self.opened = self.opened, self.opened + 1
            self.room[step] = self.capacity
        self.room[step] -= tokens
        if not self.room[step]:
            del self.room[step]
        return step


SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long, step_group long"
)
_ARROW = pa.schema(
    [(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (c.split() for c in SCHEMA.split(", "))]
)


def _pack(definition: str, end_id: int, window: int, shortest: int, step_tokens: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        packer, steps = Packer(window, shortest), StepGroups(step_tokens)
        first = TaskContext.get().partitionId() << 40  # numbers stay unique over all tasks
        rows: list[tuple] = []
        windows = 0

        def put(pieces: list[tuple]) -> None:
            nonlocal windows
            size = sum(p[0] for p in pieces)
            step, offset = first + steps.place(size), 0
            for tokens, _, doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, tokens, ids, total, first + windows, offset, size, step))
                offset += tokens
            windows += 1

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_ARROW)

        for part in batches:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                for pieces in packer.add(doc_id, tokenizer.encode(text.as_py() or "") + end):
                    put(pieces)
                if len(rows) >= 2000:
                    yield batch()
        for pieces in packer.finish():
            put(pieces)
        if rows:
            yield batch()

    return run


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    window: int = 4096,
    shortest: int = 512,
    windows_per_step: int = 64,
) -> DataFrame:
    """Tokenize all texts, add ``end_id`` to each and pack them into sequences.

    One row per piece of a document: doc_id, start (tokens of the document before the piece),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset in the
    sequence, sequence_tokens (a power of two, at most ``window``) and step_group (sequences
    trained together; all but the last groups of a task hold ``windows_per_step`` windows of
    tokens).  Every token lies in exactly one piece.  A NULL or empty text is just its end id;
    repeated rows are packed once per row; a NULL doc_id is kept.
    """
    spark = prepare(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_pack(definition, end_id, window, shortest, windows_per_step * window), SCHEMA)
