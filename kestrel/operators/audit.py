"""Data-quality audits: key ownership against the registry, revoked keys in use, orphaned accounts, and
identity clusters of owners sharing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.keys import is_filled
from kestrel.functions.timefn import REPORTING_ZONE, local_date


def key_registry_audit(mapping: DataFrame, access_keys: DataFrame) -> DataFrame:
    """Per mapped key: its real log owners (ascending), the registry owner, and a status.

    ``unregistered`` without a registry row; else ``no_owner`` when the logs name no owner; else ``match``
    when the registry owner is among the log owners; else ``mismatch``. Ids are compared exactly.
    """
    per_key = mapping.groupBy("key_id").agg(
        F.sort_array(F.collect_set(F.when(is_filled(F.col("owner_id")), F.col("owner_id")))).alias("log_owners"))
    registry = access_keys.select("key_id", F.col("owner_id").alias("registry_owner"), F.lit(True).alias("registered"))
    joined = per_key.join(registry, "key_id", "left")
    status = (F.when(F.col("registered").isNull(), F.lit("unregistered"))
              .when(F.size("log_owners") == 0, F.lit("no_owner"))
              .when(F.array_contains("log_owners", F.col("registry_owner")), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return joined.select("key_id", "log_owners", "registry_owner", status.alias("status"))


def revoked_key_requests(categorised: DataFrame, access_keys: DataFrame) -> DataFrame:
    """Categorised requests made with a registered key at or after its revocation time."""
    revoked = (access_keys.where(F.col("revoked_at").isNotNull())
               .select("key_id", "revoked_at", F.col("owner_id").alias("key_owner")))
    return (categorised.join(revoked, "key_id", "inner").where(F.col("ts") >= F.col("revoked_at"))
            .select("ts", "path", "owner_id", "key_id", "access_kind", "revoked_at", "key_owner"))


def orphan_account_owners(account_owners: DataFrame, owners: DataFrame, balances: DataFrame) -> DataFrame:
    """Ownership rows naming an owner missing from the owner snapshot; ``funded`` if the account ever had equity > 0."""
    orphans = account_owners.join(owners.select("owner_id"), "owner_id", "left_anti")
    funded = (balances.where(F.col("equity") > 0).select("account_id").distinct()
              .withColumn("funded", F.lit(True)))
    return (orphans.join(funded, "account_id", "left")
            .select("account_id", "owner_id", F.coalesce("funded", F.lit(False)).alias("funded")))


def identity_clusters(mapping: DataFrame, checkpoint_every: int = 3) -> DataFrame:
    """Connected components of the owner-key graph, one row per owner.

    Edges are the mapping pairs with a real owner. Every owner starts labelled with its own id; each round a
    key takes the smallest label of its owners, an owner the smallest label of its keys, and then the label
    of its label (a label is always an owner of the same component, so this jump halves the distance labels
    still have to travel), until no label changes. The label is then the smallest owner id (binary order) of
    the component. The edges are checkpointed once; labels are cached each round and checkpointed every few
    rounds to keep plans short.
    """
    edges = mapping.where(is_filled(F.col("owner_id"))).select("key_id", "owner_id").distinct().checkpoint()
    labels = edges.select("owner_id").distinct().withColumn("label", F.col("owner_id"))
    previous = None
    round_no = 0
    while True:
        round_no += 1
        key_labels = edges.join(labels, "owner_id").groupBy("key_id").agg(F.min("label").alias("key_label"))
        proposed = edges.join(key_labels, "key_id").groupBy("owner_id").agg(F.min("key_label").alias("proposed"))
        stepped = (labels.join(proposed, "owner_id", "left")
                   .select("owner_id", F.col("label").alias("old"),
                           F.least(F.col("label"), F.coalesce("proposed", F.col("label"))).alias("label")))
        of_label = labels.select(F.col("owner_id").alias("label"), F.col("label").alias("label_of_label"))
        updated = (stepped.join(of_label, "label", "left")
                   .select("owner_id", "old",
                           F.least(F.col("label"), F.coalesce("label_of_label", F.col("label"))).alias("label")))
        updated = updated.checkpoint() if round_no % checkpoint_every == 0 else updated.cache()
        changed = updated.where(F.col("label") != F.col("old")).count()
        if previous is not None:
            previous.unpersist()
        previous = updated
        labels = updated.select("owner_id", "label")
        if changed == 0:
            break
    key_counts = (edges.join(labels, "owner_id").select("key_id", "label").distinct()
                  .groupBy("label").agg(F.count(F.lit(1)).alias("keys")))
    owner_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("owners"))
    sizes = owner_counts.join(key_counts, "label", "left")
    return labels.join(sizes, "label").select(
        "owner_id", F.col("label").alias("cluster_owner"), "owners", F.coalesce("keys", F.lit(0)).alias("keys"))


def shared_key_days(categorised: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Per local day, API keys used by more than one real owner that day: the owners (ascending) and requests.

    Requests are counted per (day, key, owner) first, so a heavily used key reaches the second grouping as
    one row per owner.
    """
    per_owner = (categorised.where(is_filled(F.col("key_id")) & is_filled(F.col("owner_id")))
                 .groupBy(local_date(F.col("ts"), zone).alias("dt"), "key_id", "owner_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_owner.groupBy("dt", "key_id")
            .agg(F.sort_array(F.collect_list("owner_id")).alias("owners"),
                 F.sum("n").cast("bigint").alias("requests"))
            .where(F.size("owners") >= 2))
