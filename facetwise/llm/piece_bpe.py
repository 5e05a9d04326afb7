"""Encoding and decoding with merge-type sentencepiece vocabularies.

A text starts as single characters.  An agenda holds the adjacent pairs that form a piece,
best score first and leftmost among equals; taking one merges the pair and adds the pairs
that it now forms.  No piece of such a vocabulary crosses from a word into a following space
mark, nor holds a line end, so both cut the text into words that are merged on their own and
remembered.  Each new word is checked against the library, in batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.llm.tables import prepare

CACHED_WORDS = 800_000  # words that one Python worker remembers
MARK = "▁"  # stands for a space inside pieces


class PieceModel:
    """A byte-fallback merge vocabulary read from a model file's content."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        lib = self.library
        self.ids: dict[str, int] = {}
        self.cost: dict[str, float] = {}
        self.fallback = [0] * 256
        self.surface = [b""] * lib.get_piece_size()
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                value = int(piece[3:5], 16)
                self.fallback[value], self.surface[i] = i, bytes([value])
            elif not (lib.is_control(i) or lib.is_unknown(i)):
                self.ids[piece], self.cost[piece] = i, -lib.get_score(i)
                self.surface[i] = piece.replace(MARK, " ").encode()
        if any("\n" in p or re.search(f"[^{MARK}]{MARK}", p) for p in self.ids):
            raise ValueError("the vocabulary has pieces that span words")
        self.words = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")
        self.begin, self.end = lib.bos_id(), lib.eos_id()
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def merge(self, word: str) -> list[int]:
        """Piece ids of one word."""
        cost, last = self.cost, len(word)
        symbols: list[str | None] = list(word)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        agenda = []
        for i in range(last - 1):
            pair = word[i : i + 2]
            if pair in cost:
                agenda.append((cost[pair], i, pair))
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            if symbols[left] is None or right == last or len(symbols[left]) + len(symbols[right]) != len(piece):
                continue  # one of the two was merged with another neighbour
            symbols[left], symbols[right] = piece, None
            follower = after[left] = after[right]
            if follower != last:
                before[follower] = left
                pair = piece + symbols[follower]
                if pair in cost:
                    heappush(agenda, (cost[pair], left, pair))
            if before[left] >= 0:
                pair = symbols[before[left]] + piece
                if pair in cost:
                    heappush(agenda, (cost[pair], before[left], pair))
        out = []
        for symbol in symbols:
            if symbol is not None:
                found = self.ids.get(symbol)
                out.extend([found] if found is not None else [self.fallback[b] for b in symbol.encode()])
        return out

    def learn(self, words: list[str]) -> None:
        """Merge new words and check them against the library, which has the last word."""
        expected = self.library.encode(["\n" + w for w in words], num_threads=1)
        for word, ids in zip(words, expected):
            own = self.merge(word)
            if own != ids[2:]:
                own = ids[2:]
            self.known[word] = pack(f"<{len(own)}I", *own), b"".join(map(self.surface.__getitem__, own))

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """(ids with begin and end id, decoded text in UTF-8)."""
        words = self.words.findall(MARK + text.replace(" ", MARK)) if text else []
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = list(set(words))
            self.learn(new)
        found = list(map(self.known.__getitem__, words))
        ids = b"".join([f[0] for f in found])
        decoded = b"".join([f[1] for f in found])
        return self.begin.to_bytes(4, "little") + ids + self.end.to_bytes(4, "little"), decoded[1:]


@lru_cache(maxsize=2)
def piece_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _encode(content: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(content)
        for batch in batches:
            found = [model.encode(text.as_py() or "") for text in batch.column(1)]
            ids, decoded = pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, decoded], names=["doc_id", "ids", "decoded"])

    return run


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode every text and decode the ids again.

    One row per input row: doc_id, ids (little-endian unsigned 32-bit, with begin and end
    ids) and decoded (the text that the ids stand for).  A NULL or empty text has just the
    begin and end ids and decodes to an empty text.  Other columns are ignored.
    """
    prepare(documents.sparkSession)
    with open(model_file, "rb") as f:
        content = f.read()
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_encode(content), "doc_id long, ids binary, decoded binary").withColumn(
        "decoded", F.col("decoded").cast("string")
    )
