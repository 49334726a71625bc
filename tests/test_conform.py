"""Tests for decoding raw JSON lines. All payloads, including the corrupt ones, are synthetic."""

from daytally.operators.conform import decode_lines
from daytally.operators.history import OVERWRITE
from daytally.plans.ingest import JsonLineIngestor
from daytally.schemas import LANDED_LINES, TRANSACTIONS
from tests.tables import NEW_YEAR, to_multiset, make_df, collect_rows


def line(amount="1.5", customer='"C"', more=""):
    return (
        f'{{"transaction_id": "t", "customer_id": {customer}, "amount": {amount}, '
        f'"timestamp": "soon"{more}}}'
    )


LINES_BY_STATUS = {
    "ok": [
        line(),
        f" \t{line()}\r\n",
        line(amount="-0"),
        line(amount="1E2"),
        line(amount="1" * 50),
        line(customer='""'),
        line(more=', "merchant": null'),
        line(more=', "Amount": "x", "till": {"lane": [1, {"amount": "2"}]}'),
        line(more=', "till": {"lane": 1, "lane" : [{"a\\":": ":", "a\\":": "\\\\"}]}'),
        line(more=f', "deep": {"[" * 998}{"]" * 998}, "long": {"1" * 1000}'),
    ],
    "malformed": [
        None,
        "",
        "  ",
        "null",
        "t,C,1.5,soon,",
        line()[:-1],
        f"[{line()}]",
        f"{line()} x",
        f"{line()}}}",
        f"{line()}]",
        f"{line()},1]",
        f"{line()},{line()}",
        line() * 2,
        f"﻿{line()}",
        f"{line()}\f",
        line().replace('"', "'"),
        line(amount="NaN"),
        line(amount="01"),
        line(amount="+1"),
        line(customer='"a\tb"'),
        line(more=","),
        line(more=', "amount": 2'),
        line(more=', "\\u0061mount": 2'),
        line(more=', "note": 1, "note": 1'),
        line(more=', "till": {"a": 1, "a": 2}, "till": 3'),
        line(more=', "till": {"a": 1, "a": 02}'),
        line(more=', "till": {"a": 1, "a": 2}') + " x",
        line(more=f', "deep": {"[" * 999}{"]" * 999}'),
        line(more=f', "long": {"1" * 1001}'),
    ],
    "missing_field": [
        "{}",
        line(amount="null"),
        line(customer="null", amount='"wrong too"'),
        line().replace("customer_id", "Customer_ID"),
    ],
    "wrong_type": [
        line(amount='"1.5"'),
        line(amount="true"),
        line(amount="[1]"),
        line(customer="7"),
        line(customer="{}"),
        line(customer='{"a": 1, "a": 2}'),
        line(more=', "merchant": false'),
    ],
}


def landed(spark, payloads):
    return make_df(
        spark,
        [(n, NEW_YEAR, payload) for n, payload in enumerate(payloads)],
        LANDED_LINES,
    )


def test_assigns_first_matching_status_to_each_line(spark):
    expected = [
        (payload, status)
        for status, payloads in LINES_BY_STATUS.items()
        for payload in payloads
    ]
    decoded_df = decode_lines(landed(spark, [payload for payload, _ in expected]))
    assert collect_rows(decoded_df, "payload", "status") == to_multiset(*expected)
    assert set(
        collect_rows(decoded_df.where("status != 'ok'"), *TRANSACTIONS.names)
    ) == {(None,) * 5}


def test_decodes_values_without_trimming_or_validation(spark):
    payload = line(
        amount="-2",
        customer='" c\\"1 "',
        more=', "merchant": "CAF\\u00c9 \\ud83d\\ude00"',
    )
    actual = collect_rows(decode_lines(landed(spark, [payload])), *TRANSACTIONS.names)
    assert actual == to_multiset(("t", ' c"1 ', -2.0, "soon", "CAFÉ \U0001f600"))


def test_parses_amount_as_float32_without_double_rounding(spark):
    just_above_midpoint = line(amount="1.00000005960464477539062500000000000000000001")
    decoded_df = decode_lines(landed(spark, [just_above_midpoint]))
    assert collect_rows(decoded_df, "amount") == to_multiset((1 + 2**-23,))


def test_quarantines_rejected_lines_unchanged_and_is_idempotent(spark, path):
    ingestor = JsonLineIngestor(spark, path("records"), path("quarantine"))
    for _ in range(2):
        ingestor.take(landed(spark, [line(), " {cut", "{}", None]), OVERWRITE)
    assert collect_rows(ingestor.records.read(), "line_no", "amount") == to_multiset(
        (0, 1.5)
    )
    assert collect_rows(ingestor.quarantine.read(), "payload", "status") == to_multiset(
        (" {cut", "malformed"), ("{}", "missing_field"), (None, "malformed")
    )
