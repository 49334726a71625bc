import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daytally.operators.components import connected_components
from daytally.reports import links
from daytally.reports.links import find_linked_customers
from tests.tables import to_multiset, make_df, collect_rows


def brute_force_customer_links(edges):
    customers_by_transaction = defaultdict(set)
    neighbours = defaultdict(set)
    for transaction, customer in edges:
        customers_by_transaction[transaction].add(customer)
    for linked_customers in customers_by_transaction.values():
        for customer in linked_customers:
            neighbours[customer] |= linked_customers - {customer}
    for customer, direct_links in neighbours.items():
        component, frontier = {customer}, set(direct_links)
        while frontier:
            component |= frontier
            frontier = set().union(*[neighbours[node] for node in frontier]) - component
        if direct_links:
            yield customer, min(component), len(component), len(direct_links)


@pytest.mark.parametrize(
    "sizes",
    [
        [2, 3] * 20,
        [90, 60, 30, 12, 12, 9, 9] + [1, 2, 3, 8] * 15,
        [30] * 20 + [2, 8] * 9,
    ],
)
@pytest.mark.parametrize("broadcast_bitmaps", [0, 100])
def test_groups_and_links_match_brute_force_search(
    spark, monkeypatch, sizes, broadcast_bitmaps
):
    monkeypatch.setattr(links, "MAX_BROADCAST_BITMAPS", broadcast_bitmaps)
    rng = random.Random(0)
    edges = [
        (f"t{n}", f"C{c}")
        for n, k in enumerate(sizes)
        for c in rng.sample(range(200), k)
    ]
    nulls_and_duplicates = [(None, "C1"), (None, "C2"), ("t0", None), *edges[:20]]
    assert collect_rows(
        find_linked_customers(make_df(spark, edges + nulls_and_duplicates))
    ) == to_multiset(*brute_force_customer_links(edges))


def test_hot_transaction_id_is_not_expanded_into_customer_pairs(spark):
    raw_df = spark.range(100_000).select(
        F.explode(F.lit(["everyone", "everyone again"])).alias("transaction_id"),
        F.col("id").cast("string").alias("customer_id"),
    )
    result_df = (
        find_linked_customers(raw_df)
        .groupBy("group_id", "group_size", "direct_links")
        .count()
    )
    assert collect_rows(result_df) == to_multiset(("0", 100_000, 99_999, 100_000))


def test_direct_link_counts_are_exact_for_large_overlapping_groups(spark):
    is_member = np.random.default_rng(0).random((40_000, 20)) < 0.25
    customer_ids, txn_ids = (indices.astype(str) for indices in np.nonzero(is_member))
    raw_df = spark.createDataFrame(
        pa.table({"transaction_id": txn_ids, "customer_id": customer_ids})
    )
    actual = dict(
        find_linked_customers(raw_df).select("customer_id", "direct_links").collect()
    )
    for customer in np.flatnonzero(is_member.any(axis=1))[::200]:
        assert (
            actual[str(customer)]
            == is_member[:, is_member[customer]].any(axis=1).sum() - 1
        )


def test_long_chain_is_one_connected_component(spark):
    edges_df = spark.range(100).selectExpr("id", "id + 1 AS next")
    assert collect_rows(connected_components(edges_df)) == to_multiset(
        *[(node, 0) for node in range(101)]
    )
