"""Erasure of people from the request table, wherever a request names them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLOSED = "ACCOUNT_CLOSED"
# Columns in which a request may name somebody, and the words they are made of.
NAMING_COLUMNS = ["owner_id", "acc_id", "key_id", "path", "query", "body"]
WORD = "[A-Za-z0-9-]+"


def identifiers(owners: DataFrame, keys: DataFrame, account_owners: DataFrame, status: str = CLOSED) -> DataFrame:
    """All names of the owners with the status, in lower case (``name``): their ids, their keys, and accounts that are theirs alone."""
    gone = owners.where(F.col("status") == status).select("owner_id").distinct()
    shares = account_owners.join(gone.withColumn("gone", F.lit(True)), "owner_id", "left")
    alone = shares.groupBy("account_id").agg(F.every(F.col("gone").isNotNull()).alias("alone")).where("alone")
    names = gone.select("owner_id").union(keys.join(gone, "owner_id").select("key_id")).union(alone.select(F.col("account_id").cast("string")))
    return names.select(F.lower("owner_id").alias("name")).where("name is not null").distinct()


def naming_nobody(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Requests in which none of the ``names`` stands as a whole word, whatever its case. Repeated rows stay repeated.

    Whether a request goes depends on its texts alone, so rows are told apart by a digest of these.
    """
    text = F.concat_ws(" ", *NAMING_COLUMNS)
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    naming = (requests.select(digest.alias("digest"), F.explode(words).alias("name"))
              .join(names, "name", "left_semi").select("digest").distinct())
    return requests.withColumn("digest", digest).join(naming, "digest", "left_anti").drop("digest")
