"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) as Spark tables.

The model is estimated by joining its count tables, one order at a time. It is stored so that a
text's log probability is a plain sum: the weight of each training n-gram combines its gain over
backing off with the back-off weight it applies to the next token. Scoring then joins the texts'
n-grams with the sharded model. The most frequent n-grams, which would be hot keys in that join,
are looked up map-side instead, and a Bloom filter drops most unseen n-grams before the shuffle.
Neither optimisation affects the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.bloom import BloomFilter
from daytally.llm.shape_tokens import ShapeTokenizer, is_placeholder
from daytally.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    compute_text_columns,
    map_arrow_batches,
    iter_text_blocks,
)
from daytally.llm.words import lengths_to_offsets, expand_ranges
from daytally.llm.workspace import Workspace, join_lookup_table, store
from daytally.operators.skew import HotKeys

ORDER = 3

# Number of most frequent n-grams to broadcast, at 16 bytes each.
FREQUENT_GRAMS = 2**18

# Weights are integer multiples of this unit (in nats), so their sum is order-independent.
_WEIGHT_UNIT = 1e-6

# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``weights`` holds each seen ``gram``, its ``weight`` and training ``frequency``."""

    tokenizer: ShapeTokenizer
    order: int
    weights: DataFrame
    unseen_log_probability: float

    @classmethod
    def train(
        cls, texts: DataFrame, order: int = ORDER, vocabulary_words: int | None = None
    ) -> KneserNeyModel:
        """Train on the entire ``text`` column. Empty input gives a uniform distribution."""
        if order < 1:
            raise ValueError("the order must be at least 1")
        tokenizer = ShapeTokenizer.fit(texts, vocabulary_words)
        uniform_prob = 1 / tokenizer.token_count
        with Workspace(texts.sparkSession) as workspace:
            counts = [
                workspace.store(_count_highest_order_ngrams(texts, tokenizer, order))
            ]
            for lower_order in range(order - 1, 0, -1):
                counts.insert(
                    0, workspace.store(_count_continuations(counts[0], lower_order))
                )
            levels: list[DataFrame] = []
            for level_order, level_counts in enumerate(counts, start=1):
                with_lower_prob = _with_lower_order_probability(
                    level_counts, level_order, levels, uniform_prob
                )
                levels.append(
                    workspace.store(
                        _interpolate_probabilities(
                            level_counts, with_lower_prob, workspace
                        )
                    )
                )
            root = levels[0].select("backoff").first()
            weights = store(_compute_weights(reduce(DataFrame.union, levels)))
        return cls(
            tokenizer,
            order,
            weights,
            math.log(uniform_prob * (root.backoff if root else 1)),
        )

    def perplexities(
        self, rows: DataFrame, keep: Sequence[str], of_words: bool = False
    ) -> DataFrame:
        """Return the ``keep`` columns plus the ``n_tokens`` and ``perplexity`` of ``text``.

        ``n_tokens`` includes the end token. A placeholder token represents many words, so it is
        more likely than most known words. With ``of_words``, its probability is divided among the
        out-of-vocabulary words seen in training.
        """
        placeholder_nats = math.log1p(self.tokenizer.other_words) if of_words else 0
        with Workspace(rows.sparkSession) as workspace:
            scanned = self._scan(rows, keep, round(placeholder_nats / _WEIGHT_UNIT))
            scanned = workspace.store(
                scanned.withColumn("row", F.monotonically_increasing_id())
            )
            rare_grams = scanned.select("row", F.explode("rare_grams").alias("gram"))
            rare_weights = (
                HotKeys.find(rare_grams, "gram")
                .join(
                    rare_grams, self.weights.select("gram", "weight"), spread_by="row"
                )
                .groupBy("row")
                .agg(F.sum("weight").alias("rare_weight"))
            )
            weight = F.col("frequent_weight") + F.zeroifnull("rare_weight")
            mean_log_prob = self.unseen_log_probability + weight * _WEIGHT_UNIT / F.col(
                "n_tokens"
            )
            return store(
                scanned.drop("rare_grams")
                .join(rare_weights, "row", "left")
                .select(*keep, "n_tokens", F.exp(-mean_log_prob).alias("perplexity"))
            )

    def _scan(
        self, rows: DataFrame, keep: Sequence[str], placeholder_penalty: int
    ) -> DataFrame:
        """Sum each text's frequent n-gram weights and list the rare n-grams passing the Bloom filter."""
        top_grams = (
            self.weights.orderBy(F.desc("frequency"), "gram")
            .limit(FREQUENT_GRAMS)
            .toArrow()
        )
        broadcast_lookups = rows.sparkSession.sparkContext.broadcast(
            (
                pd.Index(top_grams["gram"].to_numpy()),
                np.append(top_grams["weight"].to_numpy(), 0),
                BloomFilter.of(self.weights, "gram"),
                self.tokenizer,
            )
        )
        order = self.order

        def scan_batch(texts: pa.Array) -> Columns:
            frequent_grams, frequent_weights, bloom_filter, tokenizer = (
                broadcast_lookups.value
            )
            grams, lengths = tokenizer.grams(texts, order)
            placeholder_counts = np.diff(
                lengths_to_offsets(is_placeholder(grams[:, 0]))[
                    lengths_to_offsets(lengths)
                ]
            )
            text_indexes = np.repeat(np.arange(len(texts)), lengths * order)
            grams = grams.ravel()
            maybe_seen = bloom_filter.may_hold(grams)
            text_indexes = text_indexes[maybe_seen]
            grams = grams[maybe_seen]
            positions = frequent_grams.get_indexer(grams)
            weights = np.bincount(text_indexes, frequent_weights[positions], len(texts))
            rare_counts = np.bincount(text_indexes[positions < 0], minlength=len(texts))
            return {
                "n_tokens": lengths - 1,
                "frequent_weight": weights.astype(np.int64)
                - placeholder_penalty * placeholder_counts,
                "rare_grams": pa.ListArray.from_arrays(
                    lengths_to_offsets(rare_counts), grams[positions < 0]
                ),
            }

        schema = "n_tokens long, frequent_weight long, rare_grams array<long>"
        return compute_text_columns(rows, keep, scan_batch, schema)


def estimate_discounts(counts_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    n = dict(enumerate(counts_of_counts, start=1))
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = [
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _suffix(order: int) -> Column:
    """Return the column holding the hash of the last ``order`` tokens of ``gram``."""
    return F.col(f"suffix_{order}")


def _key_columns(order: int) -> list[str]:
    """List an n-gram's suffix and context columns, which cannot be derived from its hash."""
    return [
        f"{kind}_{n}" for kind in ("suffix", "context") for n in range(1, order + 1)
    ]


def _rename_key_columns(counts: DataFrame, order: int) -> DataFrame:
    return counts.withColumnsRenamed(
        {f"suffix_{order}": "gram", f"context_{order}": "context"}
    )


def _count_highest_order_ngrams(
    texts: DataFrame, tokenizer: ShapeTokenizer, order: int
) -> DataFrame:
    """Count the highest-order n-grams. ``depth`` is their token count excluding start padding."""
    keys = [*_key_columns(order), "depth"]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            grams, lengths = tokenizer.grams(block["text"], order)
            depths = np.minimum(expand_ranges(lengths)[1], order)
            positions = np.flatnonzero(depths)
            _, first_indexes, counts = np.unique(
                grams[positions, -1], return_index=True, return_counts=True
            )
            first_pos = positions[first_indexes]
            values = [
                *grams[first_pos].T,
                np.zeros_like(first_pos),
                *grams[first_pos - 1, :-1].T,
                depths[first_pos],
            ]
            yield dict(zip(keys, values, strict=True)) | {"count": counts}

    schema = ", ".join(f"{name} long" for name in (*keys, "count"))
    return (
        map_arrow_batches(texts.select("text"), count_ngrams, schema)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), F.sum("count").alias("frequency"))
        .transform(_rename_key_columns, order)
    )


def _count_continuations(higher_order_counts: DataFrame, order: int) -> DataFrame:
    """Count the distinct tokens preceding each n-gram, using raw frequency at the start of a text."""
    is_text_start = F.col("depth") < order
    return (
        higher_order_counts.groupBy(
            *_key_columns(order), F.least("depth", F.lit(order)).alias("depth")
        )
        .agg(F.count("*").alias("count"), F.sum("frequency").alias("frequency"))
        .withColumn(
            "count", F.when(is_text_start, F.col("frequency")).otherwise(F.col("count"))
        )
        .transform(_rename_key_columns, order)
    )


def _with_lower_order_probability(
    counts: DataFrame, order: int, levels: Sequence[DataFrame], uniform_prob: float
) -> DataFrame:
    if not levels:
        return counts.withColumn("lower", F.lit(uniform_prob))
    keyed_counts = counts.withColumn("suffix", _suffix(order - 1))
    lower_probs = levels[-1].select(
        F.col("gram").alias("suffix"), F.col("probability").alias("lower")
    )
    return join_lookup_table(keyed_counts, lower_probs, "suffix", spread_by="gram")


def _interpolate_probabilities(
    counts: DataFrame, with_lower_prob: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute each n-gram's interpolated ``probability`` and the ``backoff`` weight of its ``context``."""
    count = F.col("count")
    d1, d2, d3_plus = estimate_discounts(
        counts.agg(*[F.count_if(count == value) for value in (1, 2, 3, 4)]).first()
    )
    discount = F.when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)
    n1 = F.count_if(count == 1)
    n2 = F.count_if(count == 2)
    n3_plus = F.count_if(count > 2)
    total_discount = d1 * n1 + d2 * n2 + d3_plus * n3_plus
    contexts = counts.groupBy("context").agg(
        F.sum(count).alias("total"), (total_discount / F.sum(count)).alias("backoff")
    )
    probability = (count - discount) / F.col("total") + F.col("backoff") * F.col(
        "lower"
    )
    return (
        join_lookup_table(
            with_lower_prob, workspace.store(contexts), "context", spread_by="gram"
        )
        .withColumn("probability", probability)
        .select("gram", "frequency", "context", "backoff", "lower", "probability")
    )


def _compute_weights(grams: DataFrame) -> DataFrame:
    gain = F.log(F.col("probability") / (F.col("backoff") * F.col("lower")))
    as_predicted = F.struct(
        "gram", gain.alias("gain"), F.lit(None).cast("double").alias("cost")
    )
    as_context = F.struct(
        F.col("context").alias("gram"),
        F.lit(None).cast("double").alias("gain"),
        F.log("backoff").alias("cost"),
    )
    weight = F.zeroifnull(F.max("gain")) + F.zeroifnull(F.max("cost"))
    return (
        grams.select("frequency", F.inline(F.array(as_predicted, as_context)))
        .groupBy("gram")
        .agg(
            F.rint(weight / _WEIGHT_UNIT).cast("long").alias("weight"),
            F.max("frequency").alias("frequency"),
        )
    )
