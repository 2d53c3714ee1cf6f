"""Households: members linked, directly or through chains, by a shared phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chitwise.functions.components import connected_components
from chitwise.functions.expressions import phone_key


def household_clusters(members: DataFrame) -> DataFrame:
    """Connected components of members linked by a phone key in any of their versions.

    Each member is linked to the phone's smallest member id rather than to all that share
    it, so a phone with very many members costs one edge per member, not one per pair.
    The rounds grow with the logarithm of the longest chain, and a cluster is named by its
    smallest member id.  Members who share their phones with nobody are left out.
    """
    owned = (
        members.select(F.col("id").alias("member_id"), phone_key(F.col("mapped_phone")).alias("phone"))
        .filter(F.col("phone").isNotNull() & F.col("member_id").isNotNull())
        .distinct()
    )
    first = owned.groupBy("phone").agg(F.min("member_id").alias("first_id"))
    linked = connected_components(owned.join(first, "phone"), "member_id", "first_id")
    sizes = linked.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return linked.join(sizes, "component").select(
        F.col("node").alias("member_id"), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
