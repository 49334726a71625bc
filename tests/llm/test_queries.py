"""Test the corpus queries on sample tables against reference SQL and held-out labels, with fault injection."""

import base64
import hashlib

import pandas as pd
import pytest

from daytally.llm import queries
from tests.comparing import assert_same_table
from tests.llm.corpora import run_corpus_sql, write_corpus
from tests.test_lost_work import losing_work

SQL_BY_QUERY = {
    queries.language_model_scores: queries.UNIGRAM_SCORES_SQL,
    queries.benchmark_contamination: queries.CONTAMINATION_SQL,
    queries.archived_pages: queries.PAGE_RECORDS_SQL,
    queries.token_round_trip: queries.TEXT_DIGESTS_SQL,
    queries.license_mentions: queries.BASE_PHRASE_POSITIONS_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.quality_verdicts,
]


def labelled(result_df, data_dir):
    return result_df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_under_fault_injection(spark, sample_dir, query):
    expected = run_corpus_sql(SQL_BY_QUERY[query], sample_dir)
    with losing_work(spark):
        actual = query(spark, sample_dir).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_payload_digests_match_html_sha1(spark, sample_dir):
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet")
    actual_df = queries.archived_pages(spark, sample_dir).select(
        "page_id", "payload_digest"
    )
    digests = [
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        for html in pages.html
    ]
    assert dict(actual_df.collect()) == dict(zip(pages.page_id, digests, strict=True))


def test_context_improves_held_out_likelihood(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).where("held_out").toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.85
    assert (held_out.score < 0).all()


def test_toxicity_is_accurate_and_calibrated_on_held_out_labels(spark, large_dir):
    rows = labelled(
        queries.toxicity_scores(spark, large_dir).where("held_out"), large_dir
    )
    assert rows.predicted[rows.toxic == 1].mean() > 0.9
    assert rows.predicted[rows.toxic == 0].mean() < 0.01
    assert abs(rows.score.mean() - rows.toxic.mean()) < 0.02


def test_quality_verdicts_match_labels(spark, large_dir):
    rows = labelled(queries.quality_verdicts(spark, large_dir), large_dir)
    assert rows.kept[rows.quality == 1].mean() > 0.99
    assert rows.kept[rows.quality == 0].mean() < 0.05
