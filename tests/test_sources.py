"""The CSV export, the invented records and the scratch folder."""

import csv
from datetime import timedelta
from math import inf, nan
from pathlib import Path
from types import SimpleNamespace
from uuid import UUID

import pytest
from pyspark.errors import AnalysisException

from daytally.errors import DaytallyError
from daytally.operators.dedup import parse_times
from daytally.schemas import INCOMING_RECORDS, TRANSACTIONS, require_columns
from daytally.sources.export import read_export, write_export
from daytally.sources.scratch import materialize, get_shared_folder
from daytally.sources.synthetic import (
    MERCHANTS,
    RecordShape,
    generate_synthetic_records,
)
from tests.comparing import assert_same_table
from tests.tables import NEW_YEAR, january, collect_rows, make_serving_df


def test_export_round_trips_edge_case_ids_and_totals(spark, path):
    customer_ids = ["", " ", " a ", "a,b", '"', '""', 'a"b', "\\", 'a\\"', "#a", "null"]
    customer_ids += ["a\nb", "a\r\nb", "\r", "﻿a", "a\0b", "\t", "é" * 50_000]
    totals = [None, nan, inf, -inf, 1e-45, 3.4028235e38, 0.1]
    serving_df = make_serving_df(
        spark, [(c, january(n), t) for c in customer_ids for n, t in enumerate(totals)]
    )
    write_export(serving_df, path("export"))
    expected_df = serving_df.selectExpr(
        "customer_id", "string(transaction_date)", "daily_total"
    )
    result_df = read_export(spark, path("export")).drop("position")
    assert_same_table(result_df.toArrow(), expected_df.toArrow())


def test_export_is_sorted_across_part_files_and_rejects_existing_directory(spark, path):
    keys = [(f"C{n * 37 % 1000}", january(day)) for day in (2, 1) for n in range(1000)]
    write_export(make_serving_df(spark, keys), path("export"))
    files = sorted(Path(path("export")).glob("part-*"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [tuple(row.values())[:3] for row in rows] == [
        (str(n), customer_id, str(day))
        for n, (customer_id, day) in enumerate(sorted(keys), start=1)
    ]
    with pytest.raises(AnalysisException):
        write_export(make_serving_df(spark, []), path("export"))


def test_synthetic_records_have_expected_schema_and_distribution(spark):
    config = RecordShape(NEW_YEAR, main_records=45_000, extra_records=5_000)
    records_df = generate_synthetic_records(spark, config)
    require_columns(records_df.schema, INCOMING_RECORDS, "invented records")
    records_pdf = parse_times(records_df).toArrow().to_pandas()
    is_duplicate = records_pdf.duplicated(TRANSACTIONS.names)
    assert records_pdf.notna().all(axis=None) and records_pdf.is_extra.sum() == 5_000
    assert is_duplicate.mean() == pytest.approx(0.05, abs=0.005)
    assert is_duplicate.equals(records_pdf.duplicated(["transaction_id", "is_extra"]))
    assert (records_pdf.amount <= 0).mean() == pytest.approx(0.03, abs=0.005)
    assert (
        records_pdf.amount.between(0.5, 2000) | records_pdf.amount.between(-200, 0)
    ).all()
    assert records_pdf.timestamp.between(NEW_YEAR - timedelta(days=60), NEW_YEAR).all()
    assert set(records_pdf.customer_id) == {f"C{n:05}" for n in range(1, 201)}
    assert set(records_pdf.merchant) == set(MERCHANTS)
    assert {
        UUID(transaction_id).version for transaction_id in records_pdf.transaction_id
    } == {4}


def test_synthetic_records_depend_on_seed_not_partitioning(spark, settings):
    config = RecordShape(NEW_YEAR)
    baseline_rows = collect_rows(generate_synthetic_records(spark, config))
    settings({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert collect_rows(generate_synthetic_records(spark, config)) == baseline_rows
    assert (
        not collect_rows(generate_synthetic_records(spark, config, seed=1))
        & baseline_rows
    )


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(DaytallyError):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
