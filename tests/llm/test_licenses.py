"""Test licence span detection on synthetic documents."""

import pytest

from daytally.llm.license_templates import NOTICES, Template
from daytally.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    edit_distance,
    reference_tokenize,
    generate_text,
)

MIT_WORDS = [word.decode() for word in reference_tokenize(NOTICES[0].text)]


def collect_license_spans(spark, texts, *templates):
    spans_df = scan_licenses(
        documents(spark, list(enumerate(texts))), *templates
    ).orderBy("doc_id")
    return [
        [(s.template, s.start, s.end, s.similarity) for s in row.spans]
        for row in spans_df.collect()
    ]


def test_phrases_match_exactly_and_notices_tolerate_edits(spark, any_scale):
    edited = [
        *MIT_WORDS[:10],
        "very",
        "truly",
        *MIT_WORDS[10:30],
        *MIT_WORDS[33:50],
        "other",
        *MIT_WORDS[51:],
    ]
    rotated = MIT_WORDS[36:] + MIT_WORDS[:36]
    texts = [
        "CC BY-NC cc by nc; Under the\nMIT license.",
        "cc by x nc under the old mit license",
        f"{generate_text(1, 7)} {' '.join(edited)} {generate_text(2, 9)}",
        " ".join(MIT_WORDS + MIT_WORDS),
        " ".join(MIT_WORDS[:30]),
        " ".join(rotated),
    ]
    similarity = 1 - edit_distance(edited, MIT_WORDS) / len(MIT_WORDS)
    assert collect_license_spans(spark, texts) == [
        [
            ("cc-by-nc phrase", 0, 3, 1),
            ("cc-by-nc phrase", 3, 6, 1),
            ("mit phrase", 6, 10, 1),
        ],
        [],
        [("mit notice", 7, 7 + len(edited), pytest.approx(similarity))],
        [
            ("mit notice", 0, len(MIT_WORDS), 1),
            ("mit notice", len(MIT_WORDS), 2 * len(MIT_WORDS), 1),
        ],
        [],
        [],
    ]


def test_notice_matches_across_long_gap_and_ignores_trailing_fragment(spark):
    inserted = [
        [*MIT_WORDS[:30], *["filler"] * count, *MIT_WORDS[30:]] for count in (9, 15)
    ]
    deleted = [MIT_WORDS[:25] + MIT_WORDS[25 + count :] for count in (9, 12)]
    over_limit = [
        [*MIT_WORDS[:30], *["filler"] * 16, *MIT_WORDS[30:]],
        MIT_WORDS[:25] + MIT_WORDS[38:],
    ]
    with_fragment = [*inserted[0], *["filler"] * 9, *MIT_WORDS[-3:]]
    texts = [
        " ".join(words) for words in (*inserted, *deleted, *over_limit, with_fragment)
    ]
    expected = [
        [
            (
                "mit notice",
                0,
                size,
                pytest.approx(min(size, len(MIT_WORDS)) / max(size, len(MIT_WORDS))),
            )
        ]
        for size in map(len, inserted + deleted)
    ]
    assert collect_license_spans(spark, texts) == [*expected, [], [], expected[0]]


def test_each_notice_matches_only_its_own_template(spark):
    spans = collect_license_spans(spark, [notice.text for notice in NOTICES], NOTICES)
    assert spans == [[(n.name, 0, len(reference_tokenize(n.text)), 1)] for n in NOTICES]


def test_reports_all_overlapping_phrase_matches(spark):
    spans = collect_license_spans(
        spark, ["ha " * 6], [Template("laugh", "none", "ha ha ha ha")]
    )
    assert spans == [[("laugh", start, start + 4, 1) for start in range(3)]]


def test_edge_cases_produce_one_row_per_input_row(spark):
    rows = make_edge_case_rows() + [(None, "cc by nc")] * 2
    actual_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(spans)"
    )
    expected = [
        (doc_id, len(reference_tokenize(text)), int(text == "cc by nc"))
        for doc_id, text in rows
    ]
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_text_with_many_matches_is_tokenized_only_once(spark):
    spans_df = scan_licenses(documents(spark, [(1, "cc by nc " * 50_000)]))
    assert spans_df.selectExpr("size(spans)").collect() == [(50_000,)]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="too few"):
        scan_licenses(documents(spark, []), [Template("short", "x", "two words")])
