"""Audit jobs over requests, the key registry and the account snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel import session as kestrel_session
from kestrel.operators import audit as au
from kestrel.plans.activity import categorised_requests, key_pairs
from kestrel.plans.common import inputs, warehouse
from kestrel.sources import warehouse as wh


def key_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key seen in the logs: its owners there, its registry owner, and whether they agree."""
    return au.key_registry_audit(key_pairs(spark, data_dir), inputs(spark, data_dir).access_keys)


def revoked_key_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorised requests made with a key at or after the registry's revocation time.

    Revoked keys are staged and, if few, broadcast, so that requests need no shuffle.
    """
    keys = inputs(spark, data_dir).access_keys.where("revoked_at is not null")
    revoked = wh.stage(keys, warehouse(spark, "revoked_key_requests").scratch("revoked"))
    return au.revoked_key_requests(categorised_requests(spark, data_dir), wh.broadcast_if_small(revoked))


def orphan_account_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership rows whose owner is missing from the owner snapshot, and whether the account was funded."""
    t = inputs(spark, data_dir)
    return au.orphan_account_owners(t.account_owners, t.owners, t.daily_balances)


def shared_key_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per New York day, API keys used by more than one real owner, with those owners and the requests."""
    return au.shared_key_days(categorised_requests(spark, data_dir))


def owner_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners grouped into clusters that share API keys, directly or through chains of keys."""
    kestrel_session.scratch_root(spark)
    return au.identity_clusters(key_pairs(spark, data_dir))
