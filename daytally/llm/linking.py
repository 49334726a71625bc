"""Cluster texts by verifying the candidate pairs in each bucket and finding connected components.

Exact duplicates are merged first. Each text in a bucket is then compared with the bucket's pivot,
which clusters near-duplicates with one comparison per text. The remaining pairs are compared only
in buckets that still span multiple clusters. These comparisons run inside tasks, in tiles (blocks
of the pairwise comparison grid), and a task emits only edges that merge two clusters. Oversized
buckets are first split into sub-buckets. The resulting clusters include every match that an
all-pairs comparison within each bucket would find.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Protocol, Self, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.tasks import Columns, map_arrow_batches
from daytally.llm.words import lengths_to_offsets
from daytally.llm.workspace import Workspace, join_lookup_table
from daytally.operators.components import connected_components
from daytally.operators.skew import HotKeys, get_shuffle_partitions

# Target size of one side of a tile: about this many texts or characters, whichever is hit first.
TILE_TEXTS = 128
TILE_CHARS = 2**20

# Each text is replicated to every row of its bucket's grid, so buckets with more rows are split.
MAX_GRID_ROWS = 16

# Each enumerated pair shuffles both of its texts, so buckets larger than this are tiled instead.
MAX_LISTED_TEXTS = 8

# Each task contracts about this many edges into star graphs before the global merge.
LINKS_PER_TASK = 2**18

# Bulk verification only pays off with many pairs. Each task therefore gets a minimum number of
# tile sides, and batches its tiles until their texts and pairs reach this many bytes.
MIN_SIDES_PER_TASK = 48
BUNDLE_BYTES = 2**23

_MIN_PARITY_BINS = 256

_TILE_KEY = ("bucket", "tile_row", "tile_column")


class Matcher[Item](Protocol):
    """Interface for exact verification of candidate pairs."""

    def prepare(self, text: str) -> Item: ...

    def matches(self, left: Item, right: Item) -> bool: ...

    def plausible(self, left: Sequence[Item], right: Sequence[Item]) -> np.ndarray:
        """Return a cheap boolean prefilter matrix over all pairs, with no false negatives."""

    def split(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        """Return sub-buckets that keep matching pairs together; see :mod:`daytally.llm.crowds`."""


@runtime_checkable
class BulkMatcher(Protocol):
    """A :class:`Matcher` that verifies pairs much faster in batches than individually."""

    def matches_each(self, pairs: Sequence[tuple[str, str]]) -> np.ndarray: ...

    def matches_among(
        self, texts: Sequence[str], ones: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        """Like :meth:`matches_each`, for pairs given as indices into ``texts``."""


def with_cluster_representative(
    rows: DataFrame, texts: DataFrame, matcher: Matcher, workspace: Workspace
) -> DataFrame:
    """Add a ``first`` column with the minimum ``place`` in each row's cluster.

    ``rows`` is a materialized table with a sortable key ``place``, the ``digest`` of its text (null
    if the row must match nothing), the buckets where the text is ``indexed``, and additional
    buckets that it ``probes``. Null buckets are ignored. Two texts are a candidate pair if one is
    indexed in a bucket that the other is indexed in or probes.

    ``texts`` has the ``place``, ``digest`` and ``text`` of the same rows. It is scanned once, and
    only candidate texts are retained.
    """
    nodes = workspace.store(
        rows.dropna(subset="digest")
        .groupBy("digest", "indexed", "probes")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = workspace.store(_bucket_members(nodes))
    endpoints = members.select(F.explode(F.array("node", "pivot")).alias("node"))
    candidate_ids = workspace.store(endpoints.distinct())
    candidates = workspace.store(
        join_lookup_table(
            nodes.select("node", "digest", "first"),
            candidate_ids,
            "node",
            "digest",
            "inner",
        )
    )
    node_texts = workspace.store(
        join_lookup_table(
            texts, candidates.select("digest", "node"), "digest", "place", "inner"
        )
        .select("node", "text", F.length("text").alias("chars"))
        .distinct()
    )

    clusters = find_connected_components(
        workspace.store(_link_to_pivots(members, node_texts, matcher)), workspace
    )
    tiling = _Tiling.plan(members, clusters, node_texts, workspace)
    oversized = tiling.where(F.col("rows") > MAX_GRID_ROWS)
    if isinstance(matcher, BulkMatcher) and not oversized.grids.isEmpty():
        # An outlier pivot can make near-duplicates look oversized. One tile row tries many pivots.
        first_row_edges = workspace.store(
            oversized.links(node_texts, matcher, first_row_only=True)
        )
        clusters = _joined(clusters, first_row_edges, workspace)
        tiling = _Tiling.plan(members, clusters, node_texts, workspace)
    new_edges = workspace.store(
        _link_across_clusters(tiling, clusters, node_texts, matcher, workspace)
    )
    clusters = _joined(clusters, new_edges, workspace)

    clustered = join_lookup_table(candidates, clusters, "node", "digest", "inner")
    cluster_minimums = workspace.store(
        clustered.groupBy("root").agg(F.min("first").alias("first"))
    )
    representatives = workspace.store(
        join_lookup_table(
            clustered.select("digest", "root"), cluster_minimums, "root", "digest"
        )
        .select("digest", "first")
        .union(nodes.where(F.col("copies") > 1).select("digest", "first"))
        .groupBy("digest")
        .agg(F.min("first").alias("first"))
    )
    result = join_lookup_table(
        rows.drop("indexed", "probes"), representatives, "digest", spread_by="place"
    )
    return result.withColumn("first", F.coalesce("first", "place")).drop("digest")


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` of a materialized edge table to ``root``, its component's minimum node.

    Paths within a single partition are resolved locally, without a shuffle.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if chunks := [
            [column.to_numpy() for column in batch.columns] for batch in batches
        ]:
            yield _find_local_components(np.concatenate(chunks, axis=1))

    partitioned = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    return workspace.store(
        connected_components(
            map_arrow_batches(partitioned, contract_partition, "node long, root long")
        )
    )


def parity_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for every pair of hash multisets.

    Each element flips the sign of one bin, so differing bins never outnumber differing elements.
    """
    multisets = [*left, *right]
    num_bins = max(_MIN_PARITY_BINS, sum(map(len, multisets)) // len(multisets))
    counts = np.array(
        [
            np.bincount(hashes.view(np.int64) % num_bins, minlength=num_bins)
            for hashes in multisets
        ]
    )
    signs = (1 - 2 * (counts & 1)).astype(np.float64)
    return (num_bins - signs[: len(left)] @ signs[len(left) :].T) / 2


def _find_local_components(edges: np.ndarray) -> Columns:
    """Map each ``node`` of a 2 x N edge array to the minimum node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return {"node": nodes, "root": nodes[roots]}


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``bucket`` with its ``pivot`` (minimum indexed node) and each other ``node``."""
    pivots = (
        nodes.select("node", F.explode("indexed").alias("bucket"))
        .groupBy("bucket")
        .agg(F.min("node").alias("pivot"))
    )
    entries = nodes.select(
        "node", F.explode(F.concat("indexed", "probes")).alias("bucket")
    )
    return (
        HotKeys.find(entries, "bucket")
        .join(entries, pivots, spread_by="node")
        .where(F.col("node") != F.col("pivot"))
    )


def _link_to_pivots(
    members: DataFrame, node_texts: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the matching (``node``, ``pivot``) pairs, verifying each distinct pair once."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        prepare = lru_cache(maxsize=4)(matcher.prepare)
        for batch in batches:
            pairs = zip(batch["text"], batch["pivot_text"], strict=True)
            texts = ((left.as_py(), right.as_py()) for left, right in pairs)
            if isinstance(matcher, BulkMatcher):
                is_match = matcher.matches_each(list(texts))
            else:
                is_match = [
                    matcher.matches(prepare(left), prepare(right))
                    for left, right in texts
                ]
            mask = pa.array(is_match, pa.bool_())
            yield {name: batch[name].filter(mask) for name in ("node", "pivot")}

    pairs = (
        members.select("node", "pivot")
        .distinct()
        .join(node_texts.drop("chars"), "node")
    )
    pivot_texts = node_texts.select(
        F.col("node").alias("pivot"), F.col("text").alias("pivot_text")
    )
    text_pairs = HotKeys.find(members, "pivot").join(
        pairs, pivot_texts, spread_by="node"
    )
    if isinstance(matcher, BulkMatcher):
        # The longest pair determines a batch's step count, so group pairs of similar length.
        # Unlike a repartition, a rebalance spreads a skewed length across multiple tasks.
        length_bucket = F.floor(F.log2(F.octet_length("text") + 1))
        text_pairs = text_pairs.withColumn("size", length_bucket).hint(
            "rebalance", "size"
        )
    return map_arrow_batches(text_pairs, verify_pairs, "node long, pivot long")


def _link_across_clusters(
    tiling: "_Tiling",
    clusters: DataFrame,
    node_texts: DataFrame,
    matcher: Matcher,
    workspace: Workspace,
) -> DataFrame:
    """Return edges that connect all clusters with matching texts in a shared bucket."""
    if not isinstance(matcher, BulkMatcher):
        return _link_by_tiles(tiling, clusters, node_texts, matcher, workspace)
    # Two texts can share many small buckets. Enumerate distinct pairs to verify each only once.
    is_small = F.col("load") <= MAX_LISTED_TEXTS / TILE_TEXTS
    small_bucket_edges = _link_to_pivots(
        workspace.store(tiling.where(is_small).pairs()), node_texts, matcher
    )
    large_buckets = replace(
        tiling, grids=workspace.store(tiling.grids.where(~is_small))
    )
    if large_buckets.grids.isEmpty():
        return small_bucket_edges
    return small_bucket_edges.union(
        _link_by_tiles(large_buckets, clusters, node_texts, matcher, workspace)
    )


def _link_by_tiles(
    tiling: "_Tiling",
    clusters: DataFrame,
    node_texts: DataFrame,
    matcher: Matcher,
    workspace: Workspace,
) -> DataFrame:
    is_oversized = F.col("rows") > MAX_GRID_ROWS
    oversized = tiling.where(is_oversized)
    if oversized.grids.isEmpty():
        return tiling.links(node_texts, matcher)

    nodes_to_split = oversized.members().select("node", "root").distinct()
    sub_buckets = workspace.store(
        matcher.split(
            workspace.store(nodes_to_split.join(node_texts, "node")), workspace
        )
    )
    if sub_buckets.isEmpty():
        return tiling.where(~is_oversized).links(node_texts, matcher)
    pivot_edges = workspace.store(_link_to_pivots(sub_buckets, node_texts, matcher))
    split_tiling = _Tiling.plan(
        sub_buckets, _joined(clusters, pivot_edges, workspace), node_texts, workspace
    )
    # Splitting can add work: texts that all narrowly fail to match share many sub-buckets.
    cheaper_tiling = min(split_tiling, oversized, key=_Tiling.tile_count)
    return (
        tiling.where(~is_oversized)
        .links(node_texts, matcher)
        .union(cheaper_tiling.links(node_texts, matcher))
        .union(pivot_edges)
    )


def _joined(clusters: DataFrame, edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the clusters after merging in a materialized table of additional edges."""
    return (
        clusters
        if edges.isEmpty()
        else find_connected_components(clusters.union(edges), workspace)
    )


@dataclass(frozen=True)
class _Tiling:
    """A plan of the remaining comparisons: one grid of tiles per bucket with multiple clusters.

    Texts outside a bucket's main (largest) cluster form the grid's rows and all of its texts form
    the columns, so the main cluster is never compared with itself.
    """

    labelled: DataFrame
    grids: DataFrame

    @classmethod
    def plan(
        cls,
        members: DataFrame,
        clusters: DataFrame,
        node_texts: DataFrame,
        workspace: Workspace,
    ) -> Self:
        load = F.greatest(F.lit(1 / TILE_TEXTS), F.col("chars") / TILE_CHARS)
        node_clusters = workspace.store(
            join_lookup_table(node_texts, clusters, "node", "chars").select(
                "node", F.coalesce("root", "node").alias("root"), load.alias("load")
            )
        )
        labelled = join_lookup_table(
            members.drop("pivot"), node_clusters, "node", "bucket"
        )
        return cls(labelled, workspace.store(_grids(labelled)))

    def where(self, condition: Column) -> Self:
        return replace(self, grids=self.grids.where(condition))

    def tile_count(self) -> int:
        return self.grids.agg(
            F.zeroifnull(F.sum(F.col("rows") * F.col("columns")))
        ).first()[0]

    def members(self) -> DataFrame:
        return join_lookup_table(self.labelled, self.grids, "bucket", "node", "inner")

    def pairs(self) -> DataFrame:
        """Return the distinct cross-cluster (``node``, ``pivot``) pairs that share a bucket."""
        left = self.members().select("bucket", "node", "root")
        right = left.toDF("bucket", "pivot", "pivot_root").hint("merge")
        return (
            left.join(right, "bucket")
            .where(F.col("root") < F.col("pivot_root"))
            .select("node", "pivot")
            .distinct()
        )

    def links(
        self, node_texts: DataFrame, matcher: Matcher, first_row_only: bool = False
    ) -> DataFrame:
        """Return edges between the roots of clusters that have matching texts in the same tile."""

        def link_tile(tile: pa.Table) -> pa.Table:
            return _link_tile(tile, matcher)

        def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            tiles = (_Tile(table, matcher) for table in _iter_tiles(batches))
            return (_link_bundle(bundle, matcher) for bundle in _bundle_tiles(tiles))

        def make_tile_key(row: Column, column: Column) -> Column:
            return F.struct(row.alias("tile_row"), column.alias("tile_column"))

        def make_indices(count: Column) -> Column:
            return F.sequence(F.lit(0), count - 1)

        row_count = F.lit(1) if first_row_only else F.col("rows")
        row = F.col("row")
        column = F.col("column")
        is_outside_main = F.col("root") != F.col("main")
        other_columns = F.array_remove(make_indices(F.col("columns")), column)
        column_tiles = F.transform(
            make_indices(row_count), lambda i: make_tile_key(i, column)
        )
        row_tiles = F.transform(other_columns, lambda j: make_tile_key(row, j))
        has_row = is_outside_main & (row < row_count)
        tiles = F.when(has_row, F.concat(column_tiles, row_tiles)).otherwise(
            column_tiles
        )
        tile_members = (
            self.members()
            .join(node_texts.drop("chars"), "node")
            .withColumn("row", F.pmod(F.xxhash64("node"), "rows"))
            .withColumn("column", F.pmod(F.xxhash64("node"), "columns"))
            .select("*", F.inline(tiles))
            .select(
                *_TILE_KEY,
                "root",
                "text",
                (~is_outside_main).alias("is_main"),
                (is_outside_main & (row == F.col("tile_row"))).alias("is_row"),
                (column == F.col("tile_column")).alias("is_column"),
            )
        )
        # Tiles are small but CPU-heavy. An explicit partition count prevents AQE coalescing.
        num_partitions = get_shuffle_partitions(node_texts)
        schema = "node long, root long"
        if not isinstance(matcher, BulkMatcher):
            grouped = tile_members.repartition(num_partitions, *_TILE_KEY).groupBy(
                *_TILE_KEY
            )
            return grouped.applyInArrow(link_tile, schema)
        num_sides = self.grids.agg(
            F.zeroifnull(F.sum(F.col("load") * row_count))
        ).first()[0]
        partitioned = tile_members.repartition(
            min(num_partitions, int(num_sides) // MIN_SIDES_PER_TASK + 1), *_TILE_KEY
        )
        return map_arrow_batches(
            partitioned.sortWithinPartitions(*_TILE_KEY), link_tiles, schema
        )


def _grids(labelled: DataFrame) -> DataFrame:
    """Return the ``main`` cluster and grid ``rows`` and ``columns`` of each multi-cluster bucket.

    A ``load`` of 1 fills one side of a tile. Buckets with identical members are deduplicated.
    """
    node_hash = F.xxhash64("node").cast("decimal(20)")
    return (
        labelled.groupBy("bucket", "root")
        .agg(F.sum("load").alias("load"), F.sum(node_hash).alias("mark"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("classes"),
            F.sum("mark").alias("mark"),
            F.max_by("root", "load").alias("main"),
            F.ceil(F.sum("load") - F.max("load")).alias("rows"),
            F.ceil(F.sum("load")).alias("columns"),
            F.sum("load").alias("load"),
        )
        .where(F.col("classes") > 1)
        .dropDuplicates(["mark"])
        .select("bucket", "main", "rows", "columns", "load")
    )


class _Tile:
    """A tile's ``texts``, its candidate ``pairs``, and a union-find over their clusters."""

    def __init__(self, table: pa.Table, matcher: Matcher):
        roots = table["root"].to_numpy()
        is_main = table["is_main"].to_numpy()
        rows, columns = (
            np.flatnonzero(table[name].to_numpy()) for name in ("is_row", "is_column")
        )
        # Pairs of texts outside the main cluster appear in both orders; keep only one.
        mask = is_main[columns] | (roots[rows, None] < roots[columns])
        self.texts = table["text"].to_pylist() if mask.any() else []
        self.items = [matcher.prepare(text) for text in self.texts]
        if items := self.items:
            mask &= matcher.plausible(
                [items[i] for i in rows], [items[j] for j in columns]
            )
        row_indices, column_indices = np.nonzero(mask)
        self.pairs = np.array([rows[row_indices], columns[column_indices]])
        self.nbytes = table.nbytes + self.pairs.nbytes
        self._roots: list[int] = roots.tolist()
        self._parents: dict[int, int] = {}

    def take_one_pair_per_text(self) -> np.ndarray:
        indices = np.union1d(
            *(np.unique(side, return_index=True)[1] for side in self.pairs)
        )
        pairs, self.pairs = self.pairs[:, indices], np.delete(
            self.pairs, indices, axis=1
        )
        return pairs

    def pairs_across_classes(self) -> np.ndarray:
        current_roots = np.array([self._find(root) for root in self._roots])
        return self.pairs[
            :, current_roots[self.pairs[0]] != current_roots[self.pairs[1]]
        ]

    def join(self, pairs: np.ndarray, verifier: Matcher | None = None) -> None:
        """Merge the clusters of each pair, skipping any that the optional ``verifier`` rejects."""
        for i, j in pairs.T.tolist():
            root_i = self._find(self._roots[i])
            root_j = self._find(self._roots[j])
            if root_i != root_j and (
                not verifier or verifier.matches(self.items[i], self.items[j])
            ):
                self._parents[max(root_i, root_j)] = min(root_i, root_j)

    def links(self) -> list[tuple[int, int]]:
        """Return an (old root, new root) edge for each merged cluster."""
        return [(root, self._find(root)) for root in self._parents]

    def _find(self, root: int) -> int:
        parents = self._parents
        while root in parents:
            parents[root] = parents.get(parents[root], parents[root])
            root = parents[root]
        return root


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per tile from rows sorted by tile key. A tile can span multiple batches."""

    def iter_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield keys[start].tolist(), batch[start:stop]

    for _, group in groupby(iter_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def _bundle_tiles(tiles: Iterable[_Tile]) -> Iterator[list[_Tile]]:
    """Batch tiles into lists, flushing each list once it reaches ``BUNDLE_BYTES``."""
    bundle, total_bytes = [], 0
    for tile in tiles:
        bundle.append(tile)
        if (total_bytes := total_bytes + tile.nbytes) >= BUNDLE_BYTES:
            yield bundle
            bundle, total_bytes = [], 0
    if bundle:
        yield bundle


def _link_tile(tile: pa.Table, matcher: Matcher) -> pa.Table:
    return pa.table(_link_bundle([_Tile(tile, matcher)], matcher))


def _link_bundle(tiles: Sequence[_Tile], matcher: Matcher) -> Columns:
    """Merge clusters with matching pairs in each tile and return each merged cluster's new root."""
    if isinstance(matcher, BulkMatcher):
        _merge_clusters_in_bulk(tiles, matcher)
    else:
        for tile in tiles:
            tile.join(tile.pairs, matcher)
    edges = np.array(
        [edge for tile in tiles for edge in tile.links()], np.int64
    ).reshape(-1, 2)
    return {"node": edges[:, 0], "root": edges[:, 1]}


def _merge_clusters_in_bulk(tiles: Sequence[_Tile], matcher: BulkMatcher) -> None:
    texts = [text for tile in tiles for text in tile.texts]
    offsets = lengths_to_offsets([len(tile.texts) for tile in tiles])[:-1]

    def to_global_indices(pairs: list[np.ndarray]) -> np.ndarray:
        return np.hstack(
            [
                tile_pairs + offset
                for tile_pairs, offset in zip(pairs, offsets, strict=True)
            ]
        )

    def merge_matches(pairs: list[np.ndarray], is_match: np.ndarray) -> None:
        masks = np.split(
            is_match,
            lengths_to_offsets([tile_pairs.shape[1] for tile_pairs in pairs])[1:-1],
        )
        for tile, tile_pairs, mask in zip(tiles, pairs, masks, strict=True):
            tile.join(tile_pairs[:, mask])

    # Verifying one pair per text merges most near-duplicates, so their other pairs can be skipped.
    initial_pairs = [tile.take_one_pair_per_text() for tile in tiles]
    merge_matches(
        initial_pairs,
        matcher.matches_each(
            [
                (texts[i], texts[j])
                for i, j in to_global_indices(initial_pairs).T.tolist()
            ]
        ),
    )
    remaining_pairs = [tile.pairs_across_classes() for tile in tiles]
    merge_matches(
        remaining_pairs,
        matcher.matches_among(texts, *to_global_indices(remaining_pairs)),
    )
