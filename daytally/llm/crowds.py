"""Split hot buckets, in which many dissimilar texts collide, into smaller buckets.

Hot buckets come from templated lines or from pages that share a long passage. Comparing all pairs
would be quadratic, so the texts are rebucketed by their distinguishing content.

The input has one row per bucket member, with its ``node``, the ``root`` of its current cluster and
its ``text``. The output has one row per ``bucket``, ``pivot`` and non-pivot ``node``, such that any
two matching texts from different clusters share a bucket.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.edit_distance import list_intact_segments
from daytally.llm.segments import EditLimit
from daytally.llm.similarity_sketch import distinct_shingles
from daytally.llm.tasks import Columns, compute_text_columns
from daytally.llm.words import WordSpans, lengths_to_offsets
from daytally.llm.workspace import Workspace, join_lookup_table
from daytally.operators.skew import HotKeys

# A bucket is split again while it has more than this many lines outside its largest cluster.
MAX_UNLIKE_LINES = 128

# For lines with very few distinct characters, splitting causes more fan-out than separation. Once
# the average line is in more than this many hot buckets, those buckets are returned unsplit.
MAX_HOT_BUCKETS_PER_LINE = 24

_PIECES_PER_SEGMENT = 3
_BANDS_PER_DOUBLING = 4


def split_by_rare_shingles(
    members: DataFrame, shingle_words: int, percent: int, workspace: Workspace
) -> DataFrame:
    """Create a bucket for each shingle that could be the rarest one shared by two similar texts.

    Applies the prefix and positional filters of Xiao, Wang, Lin and Yu (2008). The overlap of two
    texts is bounded by the shingles either has remaining (``left``), counting from their rarest
    shared one. Boilerplate common to all members sorts last, so it only groups texts that contain
    little else.
    """

    def compute_shingles(texts: pa.Array) -> Columns:
        text_indices, shingles = distinct_shingles(
            WordSpans.split(texts), shingle_words
        )
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return {"shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64))}

    size, remaining = F.col("size"), F.col("left")

    def can_meet_threshold(other_size: Column) -> Column:
        return (100 + percent) * remaining >= percent * (size + other_size)

    shingles = workspace.store(
        compute_text_columns(
            members, ["node"], compute_shingles, "shingles array<long>"
        )
        .withColumn("size", F.size("shingles").cast("long"))
        .select("node", "size", F.explode("shingles").alias("bucket"))
    )
    shared_shingles = shingles.groupBy("bucket").count().where(F.col("count") > 1)
    most_frequent_first = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    prefixes = workspace.store(
        HotKeys.find(shingles, "bucket")
        .join(shingles, shared_shingles, spread_by="node")
        .withColumn("left", F.row_number().over(most_frequent_first).cast("long"))
        .where(can_meet_threshold(remaining))
        .drop("count")
    )
    # The smaller text of a matching pair must pass the filter against a text of its own size.
    smallest = F.min(
        F.struct("size", (size - remaining).alias("passed"), "node")
    ).alias("smallest")
    pivots = prefixes.where(can_meet_threshold(size)).groupBy("bucket").agg(smallest)
    return (
        HotKeys.find(prefixes, "bucket")
        .join(prefixes, pivots, spread_by="node")
        .where(can_meet_threshold(F.col("smallest.size")))
        .select("bucket", F.col("smallest.node").alias("pivot"), "node")
        .where(F.col("node") != F.col("pivot"))
    )


def split_by_rare_pieces(
    members: DataFrame, limit: EditLimit, workspace: Workspace
) -> DataFrame:
    """Create buckets for pairs whose longer line allows more than the minimum number of edits.

    The longer line is split into short, disjoint pieces. Of any ``edits + 1`` pieces, a matching
    line must contain at least one. The pieces rarest among the members are chosen, to avoid
    template text where possible. A piece's bucket only includes lines whose length is compatible
    with its length band.
    """
    width = max(limit.width_from(limit.edits + 1) // _PIECES_PER_SEGMENT, 1)

    def length_band(length: Column) -> Column:
        return F.floor(_BANDS_PER_DOUBLING * F.log2(limit.of_column(length) + 1))

    characters = F.col("characters")
    length = F.length("text")
    max_match_length = F.ceil(length * 100.0 / (100 - limit.percent))
    is_piece = (F.col("start") % width == 0) & (F.col("bands_up") == 0)
    starts = F.sequence(F.lit(1), F.size(characters) - width + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(characters, start, width))
    )
    substrings = workspace.store(
        members.where(length >= width)
        .withColumn("edits", limit.of_column(length))
        .withColumn(
            "bands", F.sequence(length_band(length), length_band(max_match_length))
        )
        # The explode stops Spark from re-evaluating the split for every substring.
        .withColumn("characters", F.explode(F.array(F.split("text", ""))))
        .select("node", "edits", "bands", F.posexplode(hashes).alias("start", "hash"))
        .select("*", F.posexplode("bands").alias("bands_up", "band"))
        .withColumns({"bucket": F.xxhash64("band", "hash"), "is_piece": is_piece})
        .select("node", "edits", "bucket", "is_piece")
    )
    hot_keys = HotKeys.find(substrings, "bucket")
    pieces = substrings.where(F.col("is_piece") & (F.col("edits") > limit.edits))
    rarest_first = Window.partitionBy("node").orderBy("count", "bucket")
    pivots = (
        hot_keys.join(pieces, substrings.groupBy("bucket").count(), spread_by="node")
        .withColumn("rank", F.row_number().over(rarest_first))
        .where(F.col("rank") <= F.col("edits") + 1)
        .groupBy("bucket")
        .agg(F.min("node").alias("pivot"))
    )
    return (
        hot_keys.join(substrings, workspace.store(pivots), spread_by="node")
        .select("bucket", "pivot", "node")
        .where(F.col("node") != F.col("pivot"))
        .distinct()
    )


def split_by_segments(
    members: DataFrame, max_edits: int, workspace: Workspace
) -> DataFrame:
    """Create buckets with a segment-partition join, applied recursively to its own hot buckets.

    Two matching lines stay within the edit limit after removing their shared segment and the prefix
    and suffix common to their bucket. The remainder is then segmented again. It shrinks by a fixed
    fraction per iteration, so even long lines need few iterations.
    """
    entries = (
        members.withColumnRenamed("text", "rest")
        .withColumn("excess", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("bucket", _indexed_length())
        .where(F.col("bucket") > max_edits)
    )
    is_hot = F.col("unlike") > MAX_UNLIKE_LINES
    is_splittable = _indexed_length() > max_edits
    results, max_hot_rows = [], MAX_HOT_BUCKETS_PER_LINE * members.count()
    while True:
        deletions = _explode_segment_deletions(entries, max_edits)
        bucketed = workspace.store(
            join_lookup_table(
                deletions,
                workspace.store(_find_mixed_buckets(deletions)),
                "bucket",
                "node",
                "inner",
            )
            .withColumn("rest", F.when(is_hot, F.col("rest")))
            .distinct()
        )
        if not 0 < bucketed.where(is_hot).count() <= max_hot_rows:
            results.append(bucketed)
            break
        trimmed = _strip_common_affixes(bucketed.where(is_hot), workspace)
        results += [bucketed.where(~is_hot), trimmed.where(~is_splittable)]
        entries = trimmed.where(is_splittable)
    return (
        reduce(
            DataFrame.union, (df.select("bucket", "pivot", "node") for df in results)
        )
        .where(F.col("node") != F.col("pivot"))
        .distinct()
    )


def _indexed_length() -> Column:
    """Return the length of the indexed lines that ``rest`` probes: its own minus ``excess``."""
    return F.length("rest") - F.col("excess")


def _explode_segment_deletions(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit one row per substring that could be an intact segment, with that substring removed."""
    excess = F.col("excess")
    segment = F.col("choice")[1]
    shift = F.col("choice")[2]
    choices = F.array(
        [F.lit(list(choice)) for choice in list_intact_segments(max_edits)]
    )
    start, end = (
        F.floor(_indexed_length().cast("long") * index / (max_edits + 1)) + shift
        for index in (segment, segment + 1)
    )
    valid_choices = F.filter(choices, lambda choice: choice[0] == excess)
    return entries.withColumn("choice", F.explode(valid_choices)).select(
        F.xxhash64("bucket", segment, F.substr("rest", start + 1, end - start)).alias(
            "bucket"
        ),
        F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
        "node",
        "root",
        "excess",
    )


def _find_mixed_buckets(deletions: DataFrame) -> DataFrame:
    """Return the buckets that span multiple clusters, each with its ``pivot``.

    ``unlike`` is the number of lines outside the bucket's largest cluster.
    """
    indexed_node = F.when(F.col("excess") == 0, F.col("node"))
    return (
        deletions.groupBy("bucket", "root")
        .agg(F.count("*").alias("lines"), F.min(indexed_node).alias("pivot"))
        .groupBy("bucket")
        .agg(
            (F.sum("lines") - F.max("lines")).alias("unlike"),
            F.min("pivot").alias("pivot"),
        )
        .where((F.col("unlike") > 0) & F.col("pivot").isNotNull())
    )


def _strip_common_affixes(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``."""
    rest = F.col("rest")
    prefix_len = F.col("head")
    suffix_len = F.col("tail")
    affixes = entries.groupBy("bucket").agg(
        _common_prefix_length(rest).alias("head"),
        _common_prefix_length(F.reverse(rest)).alias("tail"),
    )
    middle = F.substr(
        rest,
        prefix_len + 1,
        F.greatest(F.length(rest) - prefix_len - suffix_len, F.lit(0)),
    )
    return join_lookup_table(
        entries, workspace.store(affixes), "bucket", "node"
    ).withColumn("rest", middle)


def _common_prefix_length(text: Column) -> Column:
    """Return a group's common prefix length, which equals that of its min and max strings."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), F.equal_null
    )
    return F.array_position(F.array_append(char_matches, False), False) - 1
