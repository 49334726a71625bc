"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.crowds import split_by_rare_shingles
from daytally.llm.documents import (
    digest,
    document_key,
    select_keyed_texts,
    exclude_documents,
)
from daytally.llm.linking import parity_distances, with_cluster_representative
from daytally.llm.similarity_sketch import Banding, distinct_shingles, sketch
from daytally.llm.tasks import Columns, compute_text_columns
from daytally.llm.words import WordSpans, lengths_to_offsets
from daytally.llm.workspace import Workspace, broadcast_if_few_rows, store

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# Probability that a pair exactly at the threshold shares no band; far lower for more similar pairs.
MISS_PROBABILITY = 1e-5

Shingles = frozenset[tuple[bytes, ...]]


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts by exact Jaccard similarity of their shingles, comparing words, not hashes."""

    shingle_words: int
    percent: int

    def prepare(self, text: str) -> Shingles:
        words = text.encode().lower().split()
        width = min(self.shingle_words, len(words))
        return frozenset(
            zip(*(words[offset:] for offset in range(width)), strict=False)
        )

    def matches(self, left: Shingles, right: Shingles) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def plausible(
        self, left: Sequence[Shingles], right: Sequence[Shingles]
    ) -> np.ndarray:
        hashes = [
            [np.fromiter(map(hash, item), np.int64) for item in side]
            for side in (left, right)
        ]
        sizes = np.add.outer(*([len(item) for item in side] for side in (left, right)))
        return (100 + self.percent) * parity_distances(*hashes) <= (
            100 - self.percent
        ) * sizes

    def split(self, texts: DataFrame, workspace: Workspace) -> DataFrame:
        return split_by_rare_shingles(
            texts, self.shingle_words, self.percent, workspace
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Cluster documents whose word shingles have a Jaccard similarity >= ``threshold_pct`` percent.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms one shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the connected component) and ``kept`` (true if ``component_id`` is the row's own id).

    Null, empty and blank texts have no shingles and match nothing. ``component_id`` is null only if
    the component has no non-null id. Rows with duplicate ids are matched on their own text, and
    each produces an output row.
    """
    return _group_near_duplicates(docs, shingle_words, threshold_pct).select(
        "place.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("place.doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold_pct: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` cluster.

    The row with the minimum id is kept. Ties on both id and text are broken arbitrarily.
    """
    clusters = _group_near_duplicates(
        docs, shingle_words, threshold_pct
    ).withColumnRenamed("place", "doc")
    is_representative = F.col("doc") == F.col("first")
    duplicate_keys = store(
        clusters.where(is_representative)
        .groupBy("doc")
        .count()
        .where(F.col("count") > 1)
        .select("doc")
    )
    unique_docs = exclude_documents(
        docs, clusters.where(~is_representative).select("doc").union(duplicate_keys)
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
        .join(broadcast_if_few_rows(duplicate_keys), "doc", "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return each document's key (``place``), ``n_shingles`` and representative key (``first``)."""
    banding = Banding.for_threshold(threshold_pct / 100, MISS_PROBABILITY)

    def compute_band_keys(texts: pa.Array) -> Columns:
        text_indices, shingles = distinct_shingles(
            WordSpans.split(texts), shingle_words
        )
        sizes = np.bincount(text_indices, minlength=len(texts))
        sketches = sketch(
            text_indices, shingles, len(texts), banding.bands * banding.width
        )
        keys = banding.keys(sketches[sizes > 0])
        key_counts = banding.bands * (sizes > 0)
        buckets = pa.ListArray.from_arrays(lengths_to_offsets(key_counts), keys.ravel())
        return {"n_shingles": sizes, "indexed": buckets}

    texts = select_keyed_texts(docs)
    hashed = texts.select(
        F.col("doc").alias("place"), digest("text").alias("digest"), "text"
    )
    sketched = compute_text_columns(
        hashed,
        ["place", "digest"],
        compute_band_keys,
        "n_shingles long, indexed array<long>",
    ).withColumns(
        {
            "digest": F.when(F.col("n_shingles") > 0, F.col("digest")),
            "probes": F.array().cast("array<long>"),
        }
    )
    with Workspace(docs.sparkSession) as workspace:
        matcher = JaccardMatcher(shingle_words, threshold_pct)
        return store(
            with_cluster_representative(
                workspace.store(sketched), hashed, matcher, workspace
            )
        )
