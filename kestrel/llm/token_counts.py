"""Token counts of documents from a cache that is keyed by content.

Counting tokens again for texts that have not changed is most of the work of a recurring corpus job. Here every text is known by the
digest of its content and every tokenizer by the digest of its version. Stored counts are joined by these digests, and only distinct texts
without one are encoded and added to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.groups import join_groups
from kestrel.llm.packing import RunEncoder
from kestrel.session import run_folder
from kestrel.sources.warehouse import append_rows, exists, stage

CACHE_SCHEMA = "digest binary, n_tokens bigint, version string"
# Texts that are encoded together.
TOGETHER = 256


def tokenizer_version(tokenizer: str) -> str:
    """Digest of all that decides a count: the tokenizer's file and the release of the library that runs it."""
    if tokenizer.endswith(".model"):
        from sentencepiece import __version__ as release
    else:
        from tokenizers import __version__ as release
    with open(tokenizer, "rb") as file:
        return hashlib.sha256(release.encode() + b"\0" + file.read()).hexdigest()


class WordCounter(RunEncoder):
    """Counts tokens word by word, encoding each word with the white space before it once."""

    def values(self, runs: list[str]) -> Iterator[int]:
        return map(len, self.ids(runs))

    merged = staticmethod(sum)


def token_counter(tokenizer: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each text, without tokens that the library would add around it."""
    if tokenizer.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=tokenizer)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    whole.no_truncation()
    whole.no_padding()
    rules = json.loads(whole.to_str())
    split = rules["pre_tokenizer"] or {}
    if rules["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
        words = WordCounter(whole)  # no token goes on from other text into white space
        return lambda texts: list(words.encode(texts))
    return lambda texts: [len(found) for found in whole.encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of bytes and tokens of every whole text, encoding only texts that ``cache`` does not know.

    ``tokenizer`` is the path of a tokenizers (``.json``) or SentencePiece (``.model``) file readable on every executor; ``cache`` is the path of
    a table that is created or added to. A run that is stopped adds nothing, and the same text added twice by runs at the same time counts once.

    Returns one row per input row: the id column, ``n_bytes`` (UTF-8) and ``n_tokens``. A null text counts as empty, the only normalisation
    that never changes a count. Rows may repeat ids or lack them.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token-counts")
    version = tokenizer_version(tokenizer)
    source = (docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
              .withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256))))
    keys = stage(source.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest"), f"{folder}/keys")
    groups = keys.groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))

    def stored() -> DataFrame:
        """Counts of this version, one for each text."""
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    if exists(spark, cache):
        missing = groups.join(stored(), "digest", "left_anti")
    else:
        missing = groups
    missing = stage(missing.select(F.col("id").alias("one"), F.col("digest").alias("miss")), f"{folder}/missing")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                # Rows that repeat an id and its text stand together and are encoded once.
                texts = dict(zip(*(column.to_pylist() for column in batch.slice(at, TOGETHER).columns)))
                yield pa.RecordBatch.from_arrays([pa.array(texts.keys(), pa.binary()), pa.array(count(list(texts.values())), pa.int64())],
                                                 ["digest", "n_tokens"])

    # One row of each text is sought by id and digest, so copies do not meet in one task.
    chosen = source.join(missing.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("one")) & (F.col("digest") == F.col("miss")))
    new = chosen.select("digest", "text").mapInArrow(counted, "digest binary, n_tokens bigint")
    append_rows(new.withColumn("version", F.lit(version)), cache, ["version"])
    known = stage(groups.select("digest", "copies").join(stored(), "digest"), f"{folder}/known")
    return join_groups(keys, known, "digest").select(F.col("id").alias(id_column), "n_bytes", "n_tokens")
