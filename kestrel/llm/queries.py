"""The corpus operators applied to whole tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (codebooks, fingerprints, licenses, lines, ngram_join, packing, pieces, ranking, repeats, token_counts, toxicity,
                         vectors)
from kestrel.llm.groups import join_groups
from kestrel.session import run_folder
from kestrel.sources.warehouse import stage

# Documents with this score or more count as toxic.
TOXIC_FROM = 0.3
# Documents with more tokens do not fit into one context.
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: word 4-gram Jaccard of 0.85 or more."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"), k=4, percent=85)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them share, as a digest of what is kept."""
    cleaned = lines.drop_common_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def _held_out() -> Column:
    """Whether a document belongs to the quarter that is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a classifier fitted on labelled documents outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~_held_out()))
    return toxicity.score(docs.select("doc_id", "text"), model).select("row.doc_id", "score").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings: cosine of 0.95 or more."""
    return vectors.near_duplicates(_table(spark, data_dir, "embeddings"), threshold=0.95)


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur more than once, as a digest of what is kept."""
    cleaned = repeats.drop_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    return cleaned.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document: where they stand and which licenses they name."""
    found = licenses.scan(_table(spark, data_dir, "documents").select("doc_id", "text"))
    named = F.coalesce("places.label", F.array().cast("array<string>"))
    noted = F.coalesce("notices.label", F.array().cast("array<string>"))
    return found.select(
        "row.doc_id", "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, noted)), ",").alias("labels"), "score")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again: counts, a hash of the ids, and whether the text came back."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return pieces.encode(_table(spark, data_dir, "documents"), model, ["doc_id"]).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "n_differing", "restored")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay when the second half of a text is replaced by its neighbour's beginning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = fingerprints.with_next(docs, ["text", "own"], own=lambda row: fingerprints.fingerprint(row["text"]))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.char_length("text") - half), F.left("following.text", half))
    both = fingerprints.with_fingerprint(
        marked.select("doc_id", F.char_length("text").cast("bigint").alias("n_chars"), edited.alias("edited"), "own", F.col("following.own").alias("next")),
        "edited", "changed")
    return both.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       fingerprints.written("own").alias("fingerprint"), fingerprints.written("changed").alias("edited_fingerprint"),
                       fingerprints.likeness("own", "changed").alias("near_edited"), fingerprints.likeness("own", "next").alias("near_next"))


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight bytes each, with what that loses for the vector and for all vectors of its label."""
    folder = run_folder(spark, "vector-codes")
    coded, books = codebooks.compress(_table(spark, data_dir, "embeddings"), ["vec_id", "label"])
    coded = stage(coded, f"{folder}/coded")
    labels = stage(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("copies")), f"{folder}/labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_groups(coded, labels, "label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """Number of tokens of every document, counting only texts that the table at ``cache`` (by default a new one) does not know."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
                                        cache or run_folder(spark, "token-cache"))
    return counted.select("*", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
