"""Exact and fuzzy line deduplication using a partition-based edit distance join.

Implements Pass-Join (Li, Deng, Wang and Feng, 2011). With k edits allowed, a line is split into
k + 1 segments, so any near-duplicate contains at least one of them unchanged. Segments are indexed
by length class and position. Each line probes the index for its own and the next longer lengths,
using the substrings that could be the unchanged segment. Bloom filters drop unshared keys before
the join without affecting the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.crowds import split_by_rare_pieces, split_by_segments
from daytally.llm.documents import digest, document_key, select_keyed_texts
from daytally.llm.edit_distance import (
    each_within_edits,
    is_within_edit_distance,
    is_within_edit_distance_batch,
)
from daytally.llm.line_sketches import (
    have_similar_character_counts,
    candidate_pair_mask,
)
from daytally.llm.linking import with_cluster_representative
from daytally.llm.segment_index import shared_buckets
from daytally.llm.segments import EditLimit
from daytally.llm.workspace import Workspace, store, tuned
from daytally.operators.skew import (
    HotKeys,
    sample_for_splits,
    get_split_count,
    get_shuffle_partitions,
)

# Two lines may differ by this percentage of the longer one or by MAX_EDITS, whichever is greater.
EDIT_PERCENT = 5
MAX_EDITS = 2

# Two edits can change the meaning of a shorter line, so those are only matched exactly.
MIN_FUZZY_CHARS = 30

# From this length on, rejecting dissimilar pairs by character counts saves more time than it costs.
_MIN_COUNTED_CHARS = 512

_COMPACT_PARQUET_CONF = {
    # All lines stay on disk until the end; this codec makes them a third smaller than the default.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # High-cardinality texts and hashes would fill the dictionary and fall back to plain encoding.
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class EditMatcher:
    """Compares two lines by their edit distance in code points."""

    max_edits: int
    edit_percent: int = 0

    @property
    def limit(self) -> EditLimit:
        return EditLimit(self.max_edits, self.edit_percent)

    def prepare(self, text: str) -> str:
        return text

    def matches(self, left: str, right: str) -> bool:
        return is_within_edit_distance(
            left, right, self.limit.of(max(len(left), len(right)))
        )

    def matches_each(self, pairs: Sequence[tuple[str, str]]) -> np.ndarray:
        lengths = np.array([max(map(len, pair)) for pair in pairs], np.int64)
        edit_limits = self.limit.of_each(lengths)
        is_match = np.ones(len(pairs), bool)
        long_indices = np.flatnonzero(lengths >= _MIN_COUNTED_CHARS)
        is_match[long_indices] = have_similar_character_counts(
            [pairs[i] for i in long_indices.tolist()], edit_limits[long_indices]
        )
        candidates = np.flatnonzero(is_match)
        is_match[candidates] = each_within_edits(
            [pairs[i] for i in candidates.tolist()], edit_limits[candidates]
        )
        return is_match

    def matches_among(
        self, texts: Sequence[str], ones: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        edit_limits = self.limit.of_each(np.array([len(text) for text in texts]))
        return is_within_edit_distance_batch(
            texts, ones, others, np.maximum(edit_limits[ones], edit_limits[others])
        )

    def plausible(self, left: Sequence[str], right: Sequence[str]) -> np.ndarray:
        return candidate_pair_mask(left, right, self.limit)

    def split(self, oversized_buckets: DataFrame, workspace: Workspace) -> DataFrame:
        is_short = self.limit.of_column(F.length("text")) == self.max_edits
        sub_buckets = split_by_segments(
            oversized_buckets.where(is_short), self.max_edits, workspace
        )
        if self.edit_percent:
            return sub_buckets.union(
                split_by_rare_pieces(oversized_buckets, self.limit, workspace)
            )
        return sub_buckets


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Keep the first line, by document ID and line number, of each duplicate cluster in the corpus.

    Lines share a cluster if they are identical or transitively linked by near-duplicates: lines of
    at least ``min_fuzzy_chars`` whose edit distance is at most ``edit_percent`` of the longer
    line's length, or at most ``max_edits``. Each output row has ``doc_id``, the remaining ``text``,
    the original ``n_lines``, ``n_removed`` and the ``removed`` lines. Each of those has its
    zero-based ``line`` number and its cluster representative's ``first_doc_id`` and ``first_line``.

    Blank lines are always kept. A null text stays null and has no lines; an empty text is one blank
    line. Null IDs sort last. Rows with the same ID and text count as one and get the same result.
    """
    return _rewrite_documents(
        docs, EditMatcher(max_edits, edit_percent), min_fuzzy_chars
    ).select(
        "doc.doc_id", "text", "n_lines", F.size("removed").alias("n_removed"), "removed"
    )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_fuzzy_chars: int = MIN_FUZZY_CHARS,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Return ``docs`` with ``text`` rewritten as in :func:`deduplicate_lines`, keeping all columns.

    A document is dropped if it had lines removed and no non-blank lines remain.
    """
    return (
        _rewrite_documents(docs, EditMatcher(max_edits, edit_percent), min_fuzzy_chars)
        .where((F.size("removed") == 0) | _has_content("text"))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def _rewrite_documents(
    docs: DataFrame, matcher: EditMatcher, min_fuzzy_chars: int
) -> DataFrame:
    """Return each input ``row`` with its ``doc`` key, new ``text``, ``n_lines`` and ``removed``."""
    if not 0 <= matcher.edit_percent <= 50:
        raise ValueError(
            "edit_percent must be from 0 to 50 to leave a character for each segment"
        )
    if min_fuzzy_chars <= matcher.max_edits:
        raise ValueError("min_fuzzy_chars must leave a character for each segment")
    lines, removed = F.col("lines"), F.col("removed")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed["line"]
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: lines[i]), "\n"
    )
    return (
        docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
        .join(_find_lines_to_remove(docs, matcher, min_fuzzy_chars), "doc", "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .select(
            "doc",
            "row",
            F.when(removed.isNull(), F.col("row.text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.zeroifnull(F.array_size(lines)).alias("n_lines"),
            F.coalesce(removed, F.array()).alias("removed"),
        )
    )


def _find_lines_to_remove(
    docs: DataFrame, matcher: EditMatcher, min_fuzzy_chars: int
) -> DataFrame:
    """Return the ``removed`` array for each ``doc`` that has duplicate lines to remove."""
    removed_line = F.struct(
        "place.line",
        F.col("first.doc.doc_id").alias("first_doc_id"),
        F.col("first.line").alias("first_line"),
    )
    empty_keys = F.array().cast("array<long>")
    with tuned(docs.sparkSession, _COMPACT_PARQUET_CONF), Workspace(
        docs.sparkSession
    ) as workspace:
        lines = workspace.store(_partition_lines_by_length(docs, workspace))
        texts = lines.where("has_text")
        with Workspace(docs.sparkSession) as index_workspace:
            fuzzy_lines = texts.where(F.col("chars") >= min_fuzzy_chars)
            fuzzy_candidates = workspace.store(
                shared_buckets(fuzzy_lines, matcher.limit, index_workspace)
            )
        exact_duplicates = lines.where("is_repeated").select(
            "place", "digest", empty_keys
        )
        signatures = fuzzy_candidates.union(exact_duplicates).toDF(
            "place", "digest", "indexed"
        )
        return store(
            with_cluster_representative(
                signatures.withColumn("probes", empty_keys), texts, matcher, workspace
            )
            .where(F.col("place") != F.col("first"))
            .groupBy("place.doc")
            .agg(F.sort_array(F.collect_set(removed_line)).alias("removed"))
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line with its ``place``, ``digest``, ``chars`` and ``text``."""
    return (
        select_keyed_texts(docs)
        .select("doc", F.posexplode(F.split("text", "\n")).alias("line", "text"))
        .where(_has_content("text"))
        .select(
            F.struct("doc", "line").alias("place"),
            digest("text").alias("digest"),
            F.length("text").alias("chars"),
            "text",
        )
    )


def _partition_lines_by_length(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Partition lines by length, keeping ``text`` only on the first occurrence of each line.

    Hot lengths and lines are detected by sampling and salted across tasks; a hot line keeps its
    text once per salt. ``is_repeated`` is true for every line with an exact duplicate.
    ``has_text`` lets downstream steps filter lines without reading the ``text`` column.
    """
    sample = workspace.store(
        _explode_lines(
            sample_for_splits(docs, docs.count(), get_split_count(docs))
        ).drop("text")
    )
    hot_lengths, hot_lines = (HotKeys.find(sample, key) for key in ("chars", "digest"))
    salted_lines = hot_lengths.salted(_explode_lines(docs), "digest").withColumnRenamed(
        "salt", "part"
    )
    dedup_window = Window.partitionBy("chars", "digest", "part", "salt").orderBy(
        "place"
    )
    is_first = F.row_number().over(dedup_window) == 1
    is_last = F.lead("chars").over(dedup_window).isNull()
    return (
        hot_lines.salted(salted_lines, "place")
        .repartition(get_shuffle_partitions(docs), "chars", "part", "salt")
        .select(
            "place",
            "digest",
            "chars",
            (~(is_first & is_last) | F.col("salt").isNotNull()).alias("is_repeated"),
            is_first.alias("has_text"),
            F.when(is_first, F.col("text")).alias("text"),
        )
    )


def _has_content(text: str) -> Column:
    """Test for non-blank text. The first-character check usually avoids decoding for the regex."""
    return (F.ascii(text) > ord(" ")) | F.col(text).rlike(r"\S")
