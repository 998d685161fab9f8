"""From raw documents to packed training sequences: filter, deduplicate and pack, one stage after another.

Each stage takes the documents that the stage before kept and returns documents with the same columns; the last returns the packed
pieces. Between stages the documents are written as Parquet to the session's shared scratch folder, so a lost
executor repeats part of one stage at most. They are removed when the next stage is written.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import lines, ngram_join, packing, repeats, toxicity
from kestrel.session import run_folder
from kestrel.sources.warehouse import broadcast_if_small, remove_own, stage

# Documents with this score or more are rejected.
TOXIC_FROM = 0.3


def _with_text(cleaned: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The original columns with a new text and its length; a missing text stays missing."""
    new = cleaned.withColumn("new", F.when(F.col("row.text").isNotNull(), text))
    changed = {"text": F.col("new"), "n_chars": F.char_length("new").cast("bigint")}
    return new.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, does not find toxic.

    Fails if the labels teach it no difference between texts and it would reject them all.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    features, _, bias = model
    if not len(features) and 1 / (1 + math.exp(-bias)) >= TOXIC_FROM and not docs.isEmpty():
        raise ValueError(f"the labels in {sf_dir} are too few or match no documents: every document would be rejected as toxic")
    return toxicity.score(docs, model).where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that three or more share; one of them keeps each line."""
    return _with_text(lines.drop_common_lines(docs), docs.columns, F.col("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id: word 5-gram Jaccard of 0.8 or more.

    Rows are numbered first, so those that repeat an id or have none are documents like others.
    """
    folder = run_folder(spark, "copies")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    numbered = stage(docs.select(F.monotonically_increasing_id().alias("number"), row), f"{folder}/numbered")
    groups = ngram_join.similar_groups(numbered.select("number", "row.text"), k=5, percent=80, id_column="number")
    members = stage(groups.where("component_id <> number")
                    .select(F.explode(F.array("number", "component_id")).alias("number"), "component_id").distinct(), f"{folder}/members")
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "number")
    kept = (numbered.select("number", "row.doc_id").join(broadcast_if_small(members), "number")
            .groupBy("component_id").agg(F.min(rank).alias("least")).select("least.number"))
    others = stage(members.select("number").join(kept, "number", "left_anti"), f"{folder}/others")
    return numbered.join(broadcast_if_small(others), "number", "left_anti").select("row.*")


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur more than once."""
    return _with_text(repeats.drop_repeats(docs, length=200, characters=True), docs.columns, F.col("kept").cast("string"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts as token pieces packed into sequences of 2048 tokens."""
    return packing.pack(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", max_tokens=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_shared_lines),
    ("near copies", keep_one_of_each_group),
    ("repeated text", drop_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, apply) in enumerate(STAGES):
        docs = stage(apply(spark, docs, sf_dir), f"{folder}/{number}")
        if number:
            remove_own(spark, f"{folder}/{number - 1}")
    return docs
