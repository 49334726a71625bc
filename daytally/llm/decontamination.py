"""Benchmark decontamination with a prefix-filtered set join, using only DataFrame functions.

Each benchmark item is split into windows, and each window is a set of word shingles ordered by
ascending corpus frequency. A document that contains a window contains all its shingles, so the
prefix filter needs only the rarest shingle as the join key. Each match determines the window's
start position. Candidates that fall outside the document's bounds are dropped, and the rest are
verified against the window's words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.documents import (
    select_keyed_texts,
    normalized_word_count,
    normalized_words,
    shingle_hash_at,
    text_or_empty,
    explode_word_positions,
    exclude_documents,
)
from daytally.llm.workspace import Workspace, store
from daytally.operators.skew import HotKeys

WINDOW_WORDS = 13
SHINGLE_WORDS = 2
MIN_HIT_PERCENT = 5

# Broadcast threshold for the windows, including per-row hash table overhead.
MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Find the passages that each document shares with benchmark items.

    ``benchmark`` has ``item_id`` and ``text``. Texts are compared by their
    :func:`~daytally.llm.documents.normalized_words`. A window is ``window_words`` consecutive words
    of an item, or the whole item if it is shorter. The result has ``doc_id``, ``n_words``,
    ``spans`` (end-exclusive word ranges covered by matched windows), ``n_hit`` (the number of words
    in those spans), the sorted ``item_ids``, and ``contaminated`` (true if at least
    ``min_hit_percent`` of the words match).

    Null and empty texts have no words, so such items match nothing and such documents are clean.
    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``. Duplicate items
    count once, duplicate documents each get a row, and an empty benchmark flags no documents.
    """
    report = _build_contamination_report(docs, benchmark, window_words, min_hit_percent)
    return report.select(
        "doc.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination`, preserving all columns."""
    report = _build_contamination_report(docs, benchmark, window_words, min_hit_percent)
    return exclude_documents(docs, report.where("contaminated"))


def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_words: int, percent: int
) -> DataFrame:
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        windows = workspace.store(_build_benchmark_windows(benchmark, window_words))
        occurrences = workspace.store(_find_occurrences(texts, windows, workspace))
        hits = store(
            _merge_spans(occurrences).join(
                _collect_item_ids(occurrences, windows), "doc"
            )
        )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        texts.select("doc", normalized_word_count("text").alias("n_words"))
        .join(hits, "doc", "left")
        .select(
            "doc",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id``, ``length`` and ``passage`` (space-joined words) for each window."""
    items = benchmark.select(
        "item_id", normalized_words(text_or_empty()).alias("words")
    )
    return (
        explode_word_positions(items, "start")
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .where(F.col("start") + F.col("length") <= F.size("words"))
        .select("item_id", "length", _passage())
        .distinct()
    )


def _passage() -> Column:
    # Guard against negative starts: Spark may evaluate this before the filter that drops them.
    words = F.when(F.col("start") >= 0, F.slice("words", F.col("start") + 1, "length"))
    return F.array_join(words, " ").alias("passage")


def _explode_shingles(rows: DataFrame, position: str, widths: list[int]) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, for each of the given widths."""
    shingles = [shingle_hash_at(position, width) for width in widths]
    shingle = shingles[0] if len(widths) == 1 else F.explode(F.array(shingles))
    return explode_word_positions(rows, position).withColumn("shingle", shingle)


def _find_occurrences(
    texts: DataFrame, windows: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``doc``, ``start``, ``length`` and ``passage`` for every occurrence of a window."""
    width = F.least("length", F.lit(SHINGLE_WORDS))
    widths, window_bytes = windows.agg(
        F.collect_set(width),
        F.zeroifnull(F.sum(F.octet_length("passage") + _ROW_OVERHEAD_BYTES)),
    ).first()
    widths = widths or [SHINGLE_WORDS]
    can_broadcast = window_bytes <= MAX_BROADCAST_BYTES
    maybe_broadcast = F.broadcast if can_broadcast else lambda rows: rows

    passages = windows.select("passage", "length").distinct()
    shingle_hash = F.coalesce(
        *[F.when(width == n, shingle_hash_at("offset", n)) for n in widths]
    )
    window_shingles = (
        explode_word_positions(
            passages.withColumn("words", F.split("passage", " ")), "offset"
        )
        .select("passage", "length", "offset", shingle_hash.alias("shingle"))
        .dropna()
    )
    doc_words = texts.select("doc", normalized_words("text").alias("words"))
    doc_shingles = _explode_shingles(doc_words, "position", widths)

    corpus_shingles = doc_shingles.select("shingle")
    if can_broadcast:
        window_keys = window_shingles.select("shingle").distinct()
        corpus_shingles = corpus_shingles.join(
            F.broadcast(window_keys), "shingle", "left_semi"
        )
    prefixes = workspace.store(
        _select_rarest_shingles(
            window_shingles, corpus_shingles.groupBy("shingle").count()
        )
    )

    if can_broadcast:
        # A broadcast join keeps the words in the scan task, so no text is shuffled.
        matches = doc_shingles.join(F.broadcast(prefixes), "shingle")
    else:
        probes = doc_shingles.drop("words").dropna(subset="shingle")
        matches = HotKeys.find(probes, "shingle").join(
            probes, prefixes, spread_by="doc"
        )
        matches = matches.distinct().join(doc_words.distinct(), "doc")
    return (
        matches.withColumn("start", F.col("position") - F.col("offset"))
        .where(
            (F.col("start") >= 0)
            & (F.col("start") + F.col("length") <= F.size("words"))
        )
        .select("doc", "start", "length", _passage())
        .join(maybe_broadcast(passages.select("passage")), "passage", "left_semi")
        .distinct()
    )


def _select_rarest_shingles(
    window_shingles: DataFrame, corpus_counts: DataFrame
) -> DataFrame:
    """Return the rarest ``shingle`` of each window, its ``offset`` and the window's ``length``.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    rarest = F.min(F.struct(F.zeroifnull("count").alias("count"), "shingle", "offset"))
    return (
        HotKeys.find(window_shingles, "shingle")
        .join(window_shingles, corpus_counts, spread_by="passage", how="left")
        .groupBy("passage", "length")
        .agg(rarest.alias("rarest"))
        .where(F.col("rarest.count") > 0)
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge occurrences into disjoint ``spans`` per ``doc`` and count their words as ``n_hit``."""
    end = F.col("start") + F.col("length")
    by_start = Window.partitionBy("doc").orderBy("start", "length")
    prev_max_end = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (
        occurrences.withColumn(
            "opens_span", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens_span").over(by_start))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max(end).alias("end"))
        .groupBy("doc")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def _collect_item_ids(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the ``item_ids`` of the windows that occur in each ``doc``."""
    doc_passages = occurrences.select("doc", "passage").distinct()
    return (
        HotKeys.find(occurrences, "passage")
        .join(doc_passages, windows.select("passage", "item_id"), spread_by="doc")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
