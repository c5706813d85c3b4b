"""Buyer entity resolution across changing ids, and spend concentration per country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from tenderfx.functions.text import normalize_name
from tenderfx.operators.components import connected_components
from tenderfx.operators.joins import lookup_join
from tenderfx.sources.storage import materialize


def resolve_buyer_identities(tenders: DataFrame) -> DataFrame:
    """Group the buyer ids within each source that are transitively linked by shared names.

    Each id is linked only to the minimum id with the same name, which yields the same connected
    components as linking all pairs. A group is identified by its minimum id.
    """
    with_buyer_id = tenders.where(col("buyer_id") != "")
    name_counts = with_buyer_id.groupBy("source", "buyer_id", "buyer_name").count()
    aliases = materialize(
        name_counts.withColumn("buyer_name", normalize_name("buyer_name"))
    )

    named_aliases = aliases.where(col("buyer_name") != "")
    min_ids = named_aliases.groupBy("source", "buyer_name").agg(
        F.min("buyer_id").alias("hub_id")
    )
    edges = lookup_join(
        named_aliases, min_ids, ["source", "buyer_name"], "inner"
    ).select(
        struct("source", "buyer_id").alias("buyer"),
        struct("source", col("hub_id").alias("buyer_id")).alias("hub"),
    )
    roots = connected_components(edges, "buyer", "hub").select(
        "node.source", "node.buyer_id", col("root.buyer_id").alias("root_id")
    )

    buyers = aliases.groupBy("source", "buyer_id").agg(
        F.sum("count").alias("n_tenders")
    )
    with_roots = lookup_join(buyers, roots, ["source", "buyer_id"])
    members = materialize(
        with_roots.withColumn("group_buyer_id", coalesce("root_id", "buyer_id"))
    )
    groups = members.groupBy("source", "group_buyer_id").agg(
        count("*").alias("n_ids"), F.sum("n_tenders").alias("n_group_tenders")
    )
    return lookup_join(members, groups, ["source", "group_buyer_id"]).select(
        "source", "buyer_id", "group_buyer_id", "n_ids", "n_group_tenders"
    )


def compute_buyer_concentration(tenders: DataFrame) -> DataFrame:
    """Compute each buyer's ``share`` of its source's value, and the source's Herfindahl index."""
    by_buyer = tenders.where(col("buyer_id") != "").groupBy("source", "buyer_id")
    buyers = materialize(
        by_buyer.agg(
            count("*").alias("n_tenders"), F.sum("value_usd").alias("total_usd")
        )
    )
    totals = buyers.groupBy("source").agg(F.sum("total_usd").alias("source_usd"))
    shares = lookup_join(buyers, totals, ["source"]).select(
        *buyers.columns, (col("total_usd") / col("source_usd")).alias("share")
    )
    hhi = shares.groupBy("source").agg(
        F.sum(col("share") ** 2).alias("source_concentration")
    )
    return lookup_join(shares, hhi, ["source"])
