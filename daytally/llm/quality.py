"""A quality filter that rejects documents with high perplexity under a model of trusted text.

The model is trained on a bounded sample of the trusted documents. The rest are held out to
calibrate a perplexity threshold for each language.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.documents import (
    document_key,
    sample_ids,
    text_or_empty,
    exclude_documents,
)
from daytally.llm.kneser_ney import ORDER, KneserNeyModel
from daytally.llm.workspace import Workspace, join_lookup_table, store

# Round log perplexities to this many decimals to bound the group count when computing quantiles.
_LOG_DECIMALS = 3


@dataclass(frozen=True)
class QualitySettings:
    """Training and threshold settings for the quality filter.

    The model is trained on half of the trusted documents, up to ``max_training_documents``.

    A language's threshold is ``tolerance`` times the perplexity ``quantile`` of its held-out
    trusted documents. Without the tolerance, a fixed share of good text would always be rejected.

    Perplexity is noisy for short texts, so a text's total negative log-likelihood may exceed the
    limit implied by the threshold by ``allowance_nats``, roughly the cost of one unseen token.
    """

    max_training_documents: int = 2_000
    quantile: float = 0.95
    tolerance: float = 3.0
    allowance_nats: float = 15.0
    order: int = ORDER
    vocabulary_words: int | None = None


DEFAULT_SETTINGS = QualitySettings()


def classify_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify ``docs`` (``doc_id``, ``text``, ``lang``) using the ``trusted`` ids as a reference.

    Returns ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, the language's ``threshold`` and
    ``kept``, which is false if the text has no tokens or exceeds the threshold plus the allowance.

    Null, empty and blank texts are therefore rejected. A null language, or one without trusted
    documents, falls back to the threshold pooled over all languages. With no trusted documents at
    all, the threshold is null and every text with tokens is kept. Duplicate rows are preserved.
    """
    return _score_and_classify(docs, trusted, settings).select(
        "doc.doc_id", "lang", "n_tokens", "perplexity", "threshold", "kept"
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`classify_quality`, with all their columns."""
    return exclude_documents(
        docs, _score_and_classify(docs, trusted, settings).where(~F.col("kept"))
    )


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the document ids whose minimum ``quality`` label is 1."""
    return (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("least"))
        .where(F.col("least") == 1)
    )


def _score_and_classify(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings
) -> DataFrame:
    key = document_key().alias("doc")
    text = text_or_empty().alias("text")
    texts = docs.select("doc_id", key, "lang", text)
    with Workspace(docs.sparkSession) as workspace:
        trusted_ids = workspace.store(trusted.select("doc_id").distinct())
        sample_size = min(settings.max_training_documents, trusted_ids.count() // 2)
        training_ids = sample_ids(trusted_ids, sample_size)
        sampled = texts.join(training_ids, "doc_id", "left_semi")
        training_texts = workspace.store(sampled.select("text").distinct())
        model = KneserNeyModel.train(
            training_texts, settings.order, settings.vocabulary_words
        )
        scored = model.perplexities(
            texts, keep=["doc_id", "doc", "lang"], of_words=True
        )
        held_out = (
            scored.where(F.col("n_tokens") > 1)
            .join(trusted_ids, "doc_id", "left_semi")
            .join(training_ids, "doc_id", "left_anti")
        )
        thresholds = store(_compute_thresholds(held_out, settings))
    pooled = thresholds.where("is_pooled").first()
    language_thresholds = thresholds.where(~F.col("is_pooled")).drop("is_pooled")
    excess_nats = F.col("n_tokens") * F.log(F.col("perplexity") / F.col("threshold"))
    exceeds_allowance = F.coalesce(excess_nats > settings.allowance_nats, F.lit(False))
    return (
        join_lookup_table(
            scored.drop("doc_id"), language_thresholds, "lang", spread_by="doc"
        )
        .withColumn(
            "threshold", F.coalesce("threshold", F.lit(pooled and pooled.threshold))
        )
        .withColumn("kept", (F.col("n_tokens") > 1) & ~exceeds_allowance)
    )


def _compute_thresholds(held_out: DataFrame, settings: QualitySettings) -> DataFrame:
    """Compute a ``threshold`` per ``lang``, plus one over all languages flagged ``is_pooled``."""
    quantile = F.exp(F.percentile("level", settings.quantile, F.col("count")))
    return (
        held_out.groupBy(
            "lang", F.round(F.log("perplexity"), _LOG_DECIMALS).alias("level")
        )
        .count()
        .rollup("lang")
        .agg(
            (F.grouping("lang") == 1).alias("is_pooled"),
            (settings.tolerance * quantile).alias("threshold"),
        )
    )
