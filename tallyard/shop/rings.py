"""Detect payer rings: connected components of accounts that pay for each other's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyard.functions.rows import all_not_null
from tallyard.operators.components import connected_components
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.storage import stash


def payer_rings(
    orders: DataFrame, payments: DataFrame, large_group_threshold: int = 32
) -> DataFrame:
    """Return each linked user's ring ID, ring size and number of direct partners.

    Two users share an edge if one ordered and the other paid under the same order ID. All participants
    in an order are then connected, so linking each to the order's minimum user ID yields the same
    components as linking every buyer to every payer. Participant groups with more than
    ``large_group_threshold`` users are handled separately, which affects only performance.
    """
    participants = stash(_get_order_participants(orders, payments))
    members = connected_components(
        participants.select(col("user_id").alias("a"), col("anchor").alias("b"))
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), count("*").alias("ring_size")
    )
    return (
        skew_aware_join(members, rings, ["component"], "inner")
        .select(col("node").alias("user_id"), "ring_id", "ring_size")
        .join(_count_partners(participants, large_group_threshold), "user_id")
    )


def _get_order_participants(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per (order, user) for orders that link users, with role flags and per-order counts."""
    roles = (
        orders.select("order_id", "user_id", lit(False).alias("is_payer"))
        .union(payments.select("order_id", "user_id", lit(True)))
        .where(all_not_null("order_id", "user_id"))
        .groupBy("order_id", "user_id")
        .agg(bool_or(~col("is_payer")).alias("buys"), bool_or("is_payer").alias("pays"))
    )
    linking_orders = (
        roles.groupBy("order_id")
        .agg(
            count_if("buys").alias("buyers"),
            count_if("pays").alias("payers"),
            count("*").alias("users"),
            F.min("user_id").alias("anchor"),
        )
        .where("buyers > 0 and payers > 0 and users > 1")
    )
    return skew_aware_join(roles, linking_orders, ["order_id"], "inner")


def _count_partners(participants: DataFrame, large_group_threshold: int) -> DataFrame:
    """Return each user's exact distinct partner count (node degree) as ``links``.

    In each order a user has one counterparty group (``circle``): its buyers, its payers, or all its
    users if the user has both roles. The partners are the union of those groups. Expanding them per
    user would be quadratic in the size of a large order, so the union is counted in three parts:

    * the user's largest group, whose size is known and which is never expanded;
    * additional partners from other large groups, expanded once for all users with the same groups;
    * any remaining partners from the user's small groups.
    """
    group_key = col("circle")
    is_large_group = col("size") > large_group_threshold
    group_members = (
        participants.withColumn("side", explode(lit(["buyers", "payers", "all"])))
        .where("side = 'all' or if(side = 'buyers', buys, pays)")
        .select(
            struct("order_id", "side").alias("circle"), col("user_id").alias("partner")
        )
    )
    counterparty_groups = participants.selectExpr(
        "user_id",
        "struct(order_id, if(buys and pays, 'all', if(buys, 'payers', 'buyers')) as side) as circle",
        "if(buys and pays, users, if(buys, payers, buyers)) as size",
    )
    # Fingerprint each user's set of large groups with two hash sums to avoid collecting the set.
    hash_sums = [
        F.sum(when(is_large_group, xxhash64(lit(seed), group_key).cast("decimal(20)")))
        for seed in (1, 2)
    ]
    largest_group = F.max(struct("size", "circle"))
    users = stash(
        counterparty_groups.groupBy("user_id").agg(
            largest_group["circle"].alias("largest"),
            largest_group["size"].alias("in_largest"),
            concat_ws(" ", *hash_sums).alias("crowds"),
        )
    )
    other_groups = skew_aware_join(
        counterparty_groups, users, ["user_id"], "inner"
    ).where(group_key != col("largest"))

    def expand_groups(groups: DataFrame, *key_columns: str) -> DataFrame:
        return skew_aware_join(
            groups.select(*key_columns, "circle").distinct(),
            group_members,
            ["circle"],
            "inner",
        ).drop("circle")

    def exclude_largest_group(partners: DataFrame) -> DataFrame:
        return skew_aware_join(
            partners.distinct(),
            group_members.toDF("largest", "partner"),
            ["largest", "partner"],
            "left_anti",
        )

    fingerprint_keys = ["largest", "crowds"]
    shared_partners = exclude_largest_group(
        expand_groups(other_groups.where(is_large_group), *fingerprint_keys)
    )
    # Include each user as their own partner so they are counted exactly once and can be subtracted below.
    user_partners = expand_groups(
        other_groups.where(~is_large_group), "user_id", *fingerprint_keys
    ).union(users.select("user_id", *fingerprint_keys, "user_id"))
    user_partners = skew_aware_join(
        exclude_largest_group(user_partners),
        shared_partners,
        [*fingerprint_keys, "partner"],
        "left_anti",
    )
    return (
        skew_aware_join(
            users,
            shared_partners.groupBy(*fingerprint_keys).agg(
                count("*").alias("in_crowds")
            ),
            fingerprint_keys,
        )
        .join(user_partners.groupBy("user_id").count(), "user_id", "left")
        .select(
            "user_id",
            (
                col("in_largest") + zeroifnull("in_crowds") + zeroifnull("count") - 1
            ).alias("links"),
        )
    )
