"""License detection using n-gram matching and diagonal voting.

Each word trigram in a document is hashed and joined to its occurrences in the templates. Matches
from an exact copy of a template share one diagonal (document position minus template offset), and
each inserted or deleted word shifts later matches to an adjacent one. Matches vote for their
diagonal, adjacent diagonals are merged into spans, and spans with enough votes are verified by
word-level edit distance to the template. A spurious match nearby can distort a span, so spans are
also split at their widest gaps and the most similar candidate is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm.documents import (
    select_keyed_texts,
    normalized_word_count,
    normalized_words,
    shingle_hash_at,
    explode_word_positions,
)
from daytally.llm.license_templates import TEMPLATES, Template
from daytally.llm.workspace import (
    Workspace,
    broadcast_if_few_rows,
    create_local_table,
    store,
)

GRAM_WORDS = 3

# Templates are broadcast. All commonly used licenses combined are well below this limit.
MAX_TEMPLATE_CHARS = 8 * 2**20

# Verification encodes each distinct template word as one of these code points.
_WORD_CODE_POINTS = range(0x100, 0xD800)
_UNKNOWN_WORD_CHAR = "?"

_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and the ``spans`` that match a template.

    Texts are tokenized with :func:`~daytally.llm.documents.normalized_words`. Each span has
    ``start`` and ``end`` (zero-based word offsets, end exclusive), the ``template`` name, its
    ``label`` and a ``similarity`` of at most 1. Spans are sorted. Every occurrence of an exact
    phrase produces a span, including overlapping occurrences.

    Null or empty texts have no words and no spans. Duplicate input rows each produce an output row.
    """
    texts = select_keyed_texts(docs)
    templates_df = _build_template_table(docs.sparkSession, templates)
    with Workspace(docs.sparkSession) as workspace:
        candidates = workspace.store(
            _merge_adjacent_diagonals(_count_diagonal_votes(texts, templates_df))
        )
        matches = store(_verify(candidates, texts, templates_df))
    return (
        texts.select("doc", normalized_word_count("text").alias("n_words"))
        .join(matches, "doc", "left")
        .select("doc.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans"))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Validate the templates and return them with their ``words`` and maximum allowed ``edits``."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    if len({template.name for template in templates}) < len(templates):
        raise ValueError("two templates have the same name")
    similarity = F.col("min_similarity")
    # Insertions allow the most edits: they increase the span length that normalizes the distance.
    max_edits = F.floor(
        F.size("words") * (1 - similarity) / similarity + _ROUNDING_TOLERANCE
    )
    schema = "template string, label string, text string, min_similarity double"
    templates_df = (
        create_local_table(spark, templates, schema)
        .withColumn("words", normalized_words("text"))
        .withColumn("edits", max_edits)
        .drop("text")
    )
    is_invalid = (F.size("words") < GRAM_WORDS) | (
        F.size(F.array_distinct("words")) > len(_WORD_CODE_POINTS)
    )
    if invalid_row := templates_df.where(is_invalid).first():
        raise ValueError(
            f"the template {invalid_row.template} has too few or too many words"
        )
    return templates_df


def _count_diagonal_votes(texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Count ``votes`` per document, template and diagonal, with the word range they cover."""
    template_ngrams = explode_word_positions(templates_df, "offset").select(
        shingle_hash_at("offset", GRAM_WORDS).alias("gram"),
        "template",
        "offset",
        # Each edit can shift the diagonal by one; a full template length reaches the next copy.
        F.least("edits", F.size("words") - 1).alias("drift"),
        # Each edit changes at most GRAM_WORDS of the template's n-grams.
        (F.size("words") + 1 - GRAM_WORDS * (F.col("edits") + 1)).alias("min_votes"),
    )
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    return (
        explode_word_positions(
            texts.select("doc", normalized_words("text").alias("words")), "position"
        )
        .select(
            "doc", "position", shingle_hash_at("position", GRAM_WORDS).alias("gram")
        )
        .join(F.broadcast(template_ngrams), "gram")
        .groupBy("doc", "template", "drift", "min_votes", diagonal)
        .agg(
            F.count("*").alias("votes"),
            F.min("position").alias("start"),
            (F.max("position") + GRAM_WORDS).alias("end"),
        )
    )


def _merge_adjacent_diagonals(diagonals: DataFrame) -> DataFrame:
    """Return the spans with enough votes from each ``chain`` of nearby diagonals and its subchains.

    Subchains are split at gaps wider than ``reach``, for each threshold up to the widest gap.
    """
    diagonal_window = Window.partitionBy("doc", "template").orderBy("diagonal")
    chain_window = Window.partitionBy("doc", "template", "chain")
    reach_window = Window.partitionBy("doc", "template", "chain", "reach").orderBy(
        "diagonal"
    )
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    gap_thresholds = F.array_union(
        F.collect_set("gap").over(chain_window), F.array(F.lit(0))
    )
    return (
        diagonals.withColumn("gap", F.when(gap <= F.col("drift"), gap))
        .withColumn("chain", F.count_if(F.col("gap").isNull()).over(diagonal_window))
        .withColumn("reaches", gap_thresholds)
        .withColumn("reach", F.explode("reaches"))
        .withColumn(
            "part", F.count_if(F.col("gap") > F.col("reach")).over(reach_window)
        )
        .groupBy("doc", "template", "min_votes", "chain", "reach", "part")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .where(F.col("votes") >= F.col("min_votes"))
        .select("doc", "template", "chain", "start", "end")
        .distinct()
    )


def _verify(
    candidates: DataFrame, texts: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Return ``spans`` per ``doc``: each chain's best candidate that meets ``min_similarity``."""
    doc_words = (
        texts.join(
            broadcast_if_few_rows(candidates.select("doc")), "doc", "left_semi"
        ).distinct()
        # Without the explode, Spark would tokenize the text again for every joined span.
        .select("doc", F.explode(F.array(normalized_words("text"))).alias("words"))
    )
    span_words = F.slice("words", F.col("start") + 1, F.col("end") - F.col("start"))
    span = F.struct("start", "end", "template", "label", "similarity")
    return (
        candidates.join(doc_words, "doc")
        .select("doc", "template", "chain", "start", "end", span_words.alias("quoted"))
        .join(
            F.broadcast(
                templates_df.withColumn("letters", _build_word_to_char_map("words"))
            ),
            "template",
        )
        .withColumn("similarity", _edit_similarity("quoted", "words"))
        .where(F.col("similarity") >= F.col("min_similarity") - _ROUNDING_TOLERANCE)
        .groupBy("doc", "template", "chain")
        .agg(
            F.max_by(span, F.struct("similarity", -F.col("start"), "end")).alias("span")
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _build_word_to_char_map(words_col: str) -> Column:
    """Build a map from each distinct word to a unique character."""
    distinct_words = F.array_distinct(words_col)
    chars = F.transform(
        distinct_words,
        lambda _, index: F.decode(
            F.unhex(F.lpad(F.hex(index + _WORD_CODE_POINTS[0]), 4, "0")), "UTF-16BE"
        ),
    )
    return F.map_from_arrays(distinct_words, chars)


def _edit_similarity(left_col: str, right_col: str) -> Column:
    """Return 1 minus the edit distance of two word arrays, normalized by the longer length."""

    def encode_word(word: Column) -> Column:
        return F.coalesce(F.try_element_at("letters", word), F.lit(_UNKNOWN_WORD_CHAR))

    encoded = [
        F.array_join(F.transform(words, encode_word), "")
        for words in (left_col, right_col)
    ]
    return 1 - F.levenshtein(*encoded) / F.greatest(F.size(left_col), F.size(right_col))
