"""Named jobs over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.llm import paragraph_dedup
from facetwise.llm.ball_codes import encode_vectors
from facetwise.llm.class_lm import score_documents, train_class_model
from facetwise.llm.html_text import extract_text, train_labeller
from facetwise.llm.ngram_join import Similarity, link_documents
from facetwise.llm.nn_descent import nearest_neighbours
from facetwise.llm.packing import pack_documents
from facetwise.llm.phrase_index import contaminated_documents
from facetwise.llm.piece_bpe import encode_documents
from facetwise.llm.quality_rules import judge_documents
from facetwise.llm.sharding import shard_documents
from facetwise.llm.tables import Stage, prepare
from facetwise.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents sharing at least 85% of their 4-word shingles."""
    return link_documents(_table(spark, folder, "documents"), Similarity(words=4, num=85, den=100))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    q = F.col("quality")
    judged = judge_documents(_table(spark, folder, "documents").select("doc_id", "text"))
    base_failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        "doc_id",
        *[q[name].alias(name) for name in counts],
        base_failed.alias("base_failed"),
        (~base_failed & q["kept"]).alias("kept"),
        q["failed"].alias("failed_rules"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of up to 4096 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_tokens",
        "step_group",
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    encoded = encode_documents(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_documents(_table(spark, folder, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _fold(remainder: int) -> Column:
    """Whether a document belongs to the fifth of them held out from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == remainder, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").filter(~_fold(0))
    scored = score_toxicity(documents, train_toxicity(documents.filter(~_fold(0)), labels))
    return scored.select(
        "doc_id",
        _fold(0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that repeats text kept in an earlier document or place."""
    return paragraph_dedup.repeated_passages(_table(spark, folder, "documents")).drop("text_key")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a class-based bigram model learned from
    four fifths of them, beside that under word frequencies alone."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = train_class_model(documents.filter(~_fold(1)))
    return score_documents(documents, model).select(
        "doc_id",
        _fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages")
    return extract_text(pages, train_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one by inner product."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product code of every vector, with its error and that of all vectors with its label."""
    vectors = _table(spark, folder, "embeddings")
    coded, books = encode_vectors(vectors)
    stage = Stage(prepare(spark), "vector-codes")
    labelled = stage.write(coded.join(vectors.select("vec_id", "label"), "vec_id"))
    # Stored, so that its real size decides whether it is broadcast.
    by_label = stage.write(labelled.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return labelled.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat a ten-word phrase of benchmark items, and which."""
    found = contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
