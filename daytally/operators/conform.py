"""Apply the transaction schema to ingested JSON lines."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daytally.functions import payloads
from daytally.schemas import NEW_TRANSACTIONS, TRANSACTIONS

STATUS_OK = "ok"


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` to each line and, if it is 'ok', the five fields parsed from ``payload``.

    Invalid lines get the first matching status: 'malformed' (not exactly one JSON object with
    unique keys), 'missing_field' (a required field is absent or null) or 'wrong_type'. Keys are
    case-sensitive. Unknown fields are ignored, including any duplicate keys nested in them. Values
    are only type-checked. See :mod:`daytally.functions.payloads` for parser limitations.
    """
    payload = F.col("payload")
    parsed_payload = F.col("sealed")
    field_types = [
        payloads.get_field_type(parsed_payload, name).alias(name)
        for name in NEW_TRANSACTIONS.names
    ]
    missing_checks, wrong_type_checks = [], []
    for field in NEW_TRANSACTIONS:
        actual_type = F.col(f"types.{field.name}")
        is_expected_type = (
            payloads.is_text if field.dataType == StringType() else payloads.is_number
        )
        wrong_type_checks.append(~is_expected_type(actual_type))
        if not field.nullable:
            missing_checks.append(actual_type.isNull())
    status = (
        F.when(~payloads.is_single_json_object(payload, parsed_payload), "malformed")
        .when(reduce(or_, missing_checks), "missing_field")
        .when(reduce(or_, wrong_type_checks), "wrong_type")
        .otherwise(STATUS_OK)
    )
    record = F.when(F.col("status") == STATUS_OK, F.from_json(payload, TRANSACTIONS))
    # The explode blocks predicate pushdown, which would repeat the parsing in every status filter.
    return (
        lines.withColumn("sealed", payloads.parse_with_sentinel(payload))
        .withColumn("types", F.struct(*field_types))
        .withColumn("status", F.explode(F.array(status)))
        .withColumn("record", record)
        .select(*lines.columns, "status", "record.*")
    )
