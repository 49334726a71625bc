"""Compare decontamination with a brute-force search for every benchmark n-gram at every position."""

from daytally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    reference_tokenize,
    generate_text,
)

LONG = generate_text(1, 30)
OTHER = generate_text(2, 13)
ITEMS = [
    (10, LONG),
    (10, LONG),
    (9, f"{LONG} and more"),
    (3, OTHER),
    (4, "Short, item!"),
    (5, "zebra"),
    (6, "na na na"),
    (7, None),
    (8, "?!"),
    (None, "nameless question"),
]
ROWS = [
    (1, f"{generate_text(3, 50)} {LONG.upper()} {generate_text(4, 50)}"),
    (2, LONG.replace(" ", ",\n")),
    (3, " ".join(LONG.split()[5:17])),
    (4, f"{OTHER} {generate_text(5, 247)}"),
    (5, f"{generate_text(5, 248)} {OTHER}"),
    (6, "short ITEM zebra; item short zebras"),
    (7, "na " * 50 + "x na na"),
    (8, "a nameless question"),
    (8, "a nameless question"),
    (None, f"{LONG} {LONG}"),
    *[(100 + n, f"{generate_text(100 + n, 20)} {OTHER}") for n in range(60)],
    *make_edge_case_rows(),
]


def reference_report(doc_id, text):
    words = reference_tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = reference_tokenize(item_text)
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if n
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                item_ids.add(item_id)
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    ends = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    spans = list(zip(starts, ends, strict=True))
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        words
    )
    return (
        doc_id,
        len(words),
        len(matched_positions),
        spans,
        sorted(item_ids - {None}),
        is_contaminated,
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS words"
    )


def test_finds_all_benchmark_ngram_occurrences(spark, any_scale):
    report_df = find_contamination(documents(spark, ROWS), benchmark(spark, ITEMS))
    assert to_multiset(report_df.collect()) == to_multiset(
        reference_report(*row) for row in ROWS
    )


def test_drops_at_five_percent_overlap_and_preserves_clean_rows(spark):
    docs_df = documents(spark, ROWS[3:5] + make_edge_case_rows())
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(3, OTHER)]))
    assert to_multiset(clean_df.collect()) == to_multiset(
        row for row in docs_df.collect() if row.doc_id != 4
    )


def test_empty_benchmark_reports_no_contamination(spark):
    report_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert report_df.collect() == [(1, 2, 0, [], [], False)]
