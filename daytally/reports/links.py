"""Customers whose totals depend on each other because they share a transaction id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.components import connected_components
from daytally.operators.dedup import flag_unique_ids
from daytally.operators.ordering import number_rows
from daytally.operators.skew import HotKeys, get_shuffle_partitions
from daytally.sources.scratch import materialize

# Ids with up to this many customers are expanded into pairs; above it, links are only counted.
MAX_LISTED_CUSTOMERS = 8

# Each bitmap takes 4 KiB.
MAX_BROADCAST_BITMAPS = 8192


def find_linked_customers(raw_df: DataFrame) -> DataFrame:
    """Return every customer that shares a transaction id with another, along with its group.

    A group is a connected component, identified by its smallest customer id.
    ``direct_links`` counts the other customers that a customer shares a transaction id with.
    """
    members_df = materialize(_find_shared_transactions(raw_df))
    components_df = connected_components(
        members_df.select("customer_id", "least_customer")
    )
    groups_df = components_df.toDF("customer_id", "group_id")
    sizes_df = groups_df.groupBy("group_id").agg(F.count("*").alias("group_size"))
    joined_df = HotKeys.find(groups_df, "group_id").join(
        groups_df, sizes_df, spread_by="customer_id"
    )
    return joined_df.join(_count_direct_links(members_df), "customer_id")


def _find_shared_transactions(raw_df: DataFrame) -> DataFrame:
    """Return one row per shared id and customer, with the customer count and min customer id."""
    flagged_df = flag_unique_ids(
        raw_df.select("transaction_id", "customer_id").dropna()
    )
    pairs_df = materialize(
        flagged_df.where("NOT is_single").drop("is_single").distinct()
    )
    shared_df = (
        pairs_df.groupBy("transaction_id")
        .agg(
            F.count("*").alias("customers"),
            F.min("customer_id").alias("least_customer"),
        )
        .where(F.col("customers") > 1)
    )
    return HotKeys.find(pairs_df, "transaction_id").join(
        pairs_df, shared_df, spread_by="customer_id"
    )


def _count_direct_links(members_df: DataFrame) -> DataFrame:
    """Compute the exact ``direct_links`` count for each customer.

    Ids with few customers are self-joined into customer pairs. Hot ids, which have many customers,
    are counted with bitmaps and never expanded into pairs.
    """
    is_hot_id = F.col("customers") > MAX_LISTED_CUSTOMERS
    non_hot_df = members_df.where(~is_hot_id).select("transaction_id", "customer_id")
    pairs_df = (
        non_hot_df.join(non_hot_df.toDF("transaction_id", "partner"), "transaction_id")
        .where(F.col("customer_id") != F.col("partner"))
        .select("customer_id", "partner")
        .distinct()
    )
    links_df = pairs_df.select("customer_id", F.lit(1).alias("links"))
    hot_df = members_df.where(is_hot_id)
    if not hot_df.isEmpty():
        hot_id_bitmaps = _HotIdBitmaps(hot_df, HotKeys.find(members_df, "customer_id"))
        double_counted_df = hot_id_bitmaps.also_meeting(pairs_df).select(
            "customer_id", F.lit(-1)
        )
        links_df = links_df.union(hot_id_bitmaps.links()).union(double_counted_df)
    return links_df.groupBy("customer_id").agg(F.sum("links").alias("direct_links"))


class _HotIdBitmaps:
    """Bitmap-based link counts for hot transaction ids, which many customers share.

    Customers are numbered, and each hot id (``crowd``) gets a bitmap of its customers, split into
    blocks of 32,768. Customers with the same set of hot ids (``circle``) have the same link count:
    the other customers of their ``largest`` hot id, plus those that the bitmaps of their smaller
    hot ids add to its blocks.
    """

    def __init__(self, members_df: DataFrame, hot_customers: HotKeys):
        self._hot_customers = hot_customers
        self._members = members_df.select(
            F.col("transaction_id").alias("crowd"), "customer_id"
        )
        # Numbering by largest hot id clusters each id's customers into few bitmap blocks.
        sort_keys = [F.col("largest"), F.col("customer_id")]
        id_sets_df = materialize(self._circle_of_each(members_df))
        self._circles = materialize(number_rows(id_sets_df, sort_keys, "number"))

    def links(self) -> DataFrame:
        """Count the distinct other customers that each customer shares a hot id with."""
        link_count = F.col("largest_size") - 1 + F.zeroifnull("elsewhere")
        return (
            HotKeys.find(self._circles, "circle")
            .join(
                self._circles,
                self._met_elsewhere(),
                spread_by="customer_id",
                how="left",
            )
            .select("customer_id", link_count.alias("links"))
        )

    def also_meeting(self, pairs_df: DataFrame) -> DataFrame:
        """Return the ``customer_id`` of each pair in ``pairs_df`` that also shares a hot id.

        ``pairs_df`` must list every pair in both directions. Each pair is checked once, using the
        hot ids of the customer that has fewer.
        """
        ranks_df = self._circles.select(
            "customer_id", F.struct("crowds", "number").alias("rank")
        )
        swapped_df = self._hot_customers.join(
            pairs_df, ranks_df, spread_by="partner"
        ).select(
            F.col("partner").alias("customer_id"),
            F.col("customer_id").alias("partner"),
            F.col("rank").alias("partner_rank"),
        )
        ranked_df = self._hot_customers.join(swapped_df, ranks_df, spread_by="partner")
        matched_df = (
            self._hot_customers.join(
                ranked_df.where("rank < partner_rank"), self._members, "partner"
            )
            .join(
                self._members.toDF("crowd", "partner"),
                ["crowd", "partner"],
                "left_semi",
            )
            .select("customer_id", "partner")
            .distinct()
        )
        return matched_df.select(
            F.explode(F.array("customer_id", "partner")).alias("customer_id")
        )

    def _met_elsewhere(self) -> DataFrame:
        """For each set of hot ids, count the customers of its smaller ids not in its largest."""
        indexed_df = materialize(
            self._hot_customers.join(self._members, self._circles, "crowd")
        )
        bitmaps_df = materialize(
            indexed_df.groupBy(
                "crowd", F.bitmap_bucket_number("number").alias("block")
            ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
        )
        smaller_df = (
            indexed_df.where("crowd != largest")
            .select("circle", "largest", "crowd")
            .distinct()
        )
        hot_keys = HotKeys.find(indexed_df, "crowd")
        blocks_df = hot_keys.join(
            smaller_df, bitmaps_df.select("crowd", "block"), spread_by="circle"
        )
        keys_df = (
            blocks_df.withColumn("crowd", F.explode(F.array("crowd", "largest")))
            .repartition(get_shuffle_partitions(blocks_df), "circle", "block")
            .distinct()
        )
        if bitmaps_df.count() <= MAX_BROADCAST_BITMAPS:
            # Sort before the join so each set's bitmaps are merged in order, without a shuffle.
            sorted_df = keys_df.sortWithinPartitions("circle", "block")
            joined_df = sorted_df.join(F.broadcast(bitmaps_df), ["crowd", "block"])
        else:
            joined_df = hot_keys.join(
                keys_df, bitmaps_df, spread_by="circle", also_on=["block"]
            )
        largest_count = F.when(
            F.col("crowd") == F.col("largest"), F.bitmap_count("bits")
        )
        added_count = F.bitmap_count(F.bitmap_or_agg("bits")) - F.zeroifnull(
            F.max(largest_count)
        )
        return (
            joined_df.groupBy("circle", "block")
            .agg(added_count.alias("added"))
            .groupBy("circle")
            .agg(F.sum("added").alias("elsewhere"))
        )

    @staticmethod
    def _circle_of_each(members_df: DataFrame) -> DataFrame:
        """Identify each customer's set of hot ids by a 128-bit hash, to avoid collecting it."""
        hash_parts = [
            F.bit_xor(F.xxhash64(F.lit(seed), "transaction_id")) for seed in (1, 2)
        ]
        return members_df.groupBy("customer_id").agg(
            F.concat_ws(":", *hash_parts).alias("circle"),
            F.max_by("transaction_id", F.struct("customers", "transaction_id")).alias(
                "largest"
            ),
            F.max("customers").alias("largest_size"),
            F.count("*").alias("crowds"),
        )
