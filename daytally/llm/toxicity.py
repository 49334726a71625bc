"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The training examples are split into two halves and a GBT model is trained on each. Each model then
scores the other half, so the calibration is fitted on out-of-fold predictions for every example.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.documents import sample_ids, text_or_empty
from daytally.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    compute_text_columns,
    map_arrow_batches,
    iter_text_blocks,
)
from daytally.llm.toxicity_features import extract_dense_features
from daytally.llm.toxicity_lexicons import NUM_FOLDS, LearnedLexicon
from daytally.llm.workspace import Workspace

MAX_EXAMPLES = 20_000

_GBT_PARAMS = {
    "maxIter": 20,
    "maxDepth": 3,
    "maxBins": 128,
    "stepSize": 0.2,
    "featureSubsetStrategy": "0.5",
    "seed": 0,
}


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier.

    If the training data lacks either class, ``trees`` is empty and every text scores the ``prior``.
    """

    prior: float
    lexicon: LearnedLexicon | None = None
    trees: Sequence[GBTClassificationModel] = ()
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Train on at most ``max_examples`` documents that have a ``toxic`` label in ``labels``.

        Labels other than 0 and 1, null ids and ids without a document are ignored. Identical texts
        are deduplicated into one example, which is toxic if any of its labels is 1.
        """
        with Workspace(docs.sparkSession) as workspace:
            examples = workspace.store(
                _sample_training_examples(docs, labels, max_examples)
            )
            num_examples, num_toxic = examples.agg(
                F.count("*"), F.count_if(F.col("label") == 1)
            ).first()
            prior = (num_toxic + 0.5) / (num_examples + 2)
            if num_toxic in (0, num_examples):
                return cls(prior)
            lexicon = LearnedLexicon.fit(examples, num_toxic / num_examples)
            halves = _split_stratified_halves(examples, lexicon)
        with ThreadPoolExecutor() as pool:
            models = list(
                pool.map(lambda half: GBTClassifier(**_GBT_PARAMS).fit(half), halves)
            )
        out_of_fold = _with_ensemble_probability(halves[0], models[1:]).union(
            _with_ensemble_probability(halves[1], models[:1])
        )
        calibration = IsotonicRegression(featuresCol="vote", predictionCol="score").fit(
            out_of_fold
        )
        return cls(prior, lexicon, models, calibration)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is toxic.

        Each text is scored only as a whole; a null text is treated as empty.
        """
        if not self.trees:
            return docs.select("doc_id", F.lit(self.prior).alias("score"))
        lexicon = self.lexicon

        def extract_features(texts: pa.Array) -> Columns:
            return {
                "features": _build_feature_vectors(
                    texts, lexicon, np.full(len(texts), NUM_FOLDS)
                )
            }

        texts = docs.select("doc_id", text_or_empty().alias("text"))
        features = compute_text_columns(
            texts, ["doc_id"], extract_features, "features array<double>"
        )
        vectors = features.withColumn("features", array_to_vector("features"))
        return self.calibration.transform(
            _with_ensemble_probability(vectors, self.trees)
        ).select("doc_id", "score")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(sample_ids(valid_labels, limit), "doc_id")
        # Keep one text per id so that duplicate ids cannot push the sample over the limit.
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("key", F.xxhash64("text"))
        .withColumn("fold", F.pmod("key", F.lit(NUM_FOLDS)).cast("int"))
    )


def _split_stratified_halves(
    examples: DataFrame, lexicon: LearnedLexicon
) -> list[DataFrame]:
    """Return the examples' ``features`` and ``label`` in two halves, stratified by label."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            features = _build_feature_vectors(
                block["text"], lexicon, block["fold"].to_numpy()
            )
            yield {"key": block["key"], "label": block["label"], "features": features}

    table = (
        map_arrow_batches(
            examples, extract_features, "key long, label int, features array<double>"
        )
        .toArrow()
        .sort_by([("label", "ascending"), ("key", "ascending")])
    )
    return [
        examples.sparkSession.createDataFrame(
            table.take(np.arange(half, len(table), 2))
        )
        .coalesce(1)
        .select("label", array_to_vector("features").alias("features"))
        for half in range(2)
    ]


def _build_feature_vectors(
    texts: pa.Array, lexicon: LearnedLexicon, folds: np.ndarray
) -> pa.Array:
    matrix = np.column_stack(
        list(extract_dense_features(texts, lexicon, folds).values())
    )
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def _with_ensemble_probability(
    df: DataFrame, models: Sequence[GBTClassificationModel]
) -> DataFrame:
    """Add ``vote``, the mean uncalibrated probability across the GBT models."""
    scored = df.withColumn("vote", F.lit(0.0))
    for model in models:
        mean_probability = F.col("vote") + vector_to_array("probability")[1] / len(
            models
        )
        scored = model.transform(scored).select(
            *df.columns, mean_probability.alias("vote")
        )
    return scored
