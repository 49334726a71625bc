"""Schemas of all tables that the jobs read or write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from daytally.errors import SchemaError


def columns(*base_schemas: StructType, **more: DataType) -> StructType:
    """Build a schema from ``base_schemas`` followed by the nullable columns in ``more``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in more.items()]
    )


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` unless ``actual`` has every expected column with the expected type."""
    types = {field.name: field.dataType for field in actual}
    missing = [
        field.simpleString()
        for field in expected
        if types.get(field.name) != field.dataType
    ]
    if missing:
        raise SchemaError(
            f"{source} lacks {', '.join(missing)}; it holds {actual.simpleString()}"
        )


TOTAL_KEY = ("customer_id", "transaction_date")

# Raw transactions as stored: the timestamp is an unparsed string and every field is nullable.
TRANSACTIONS = columns(
    transaction_id=StringType(),
    customer_id=StringType(),
    amount=FloatType(),
    timestamp=StringType(),
    merchant=StringType(),
)

# Schema required on write: only the merchant is nullable.
NEW_TRANSACTIONS = StructType(
    [
        StructField(field.name, field.dataType, field.name == "merchant")
        for field in TRANSACTIONS
    ]
)

PARSED_TRANSACTIONS = columns(
    transaction_id=StringType(),
    customer_id=StringType(),
    amount=FloatType(),
    timestamp=TimestampType(),
    merchant=StringType(),
)

CLEAN_TRANSACTIONS = columns(PARSED_TRANSACTIONS, transaction_date=DateType())

INCOMING_RECORDS = columns(
    record_no=LongType(),
    received_at=TimestampType(),
    is_extra=BooleanType(),
    transaction_id=StringType(),
    customer_id=StringType(),
    amount=DoubleType(),
    timestamp=StringType(),
    merchant=StringType(),
)

LINE_HEADER = columns(line_no=LongType(), received_at=TimestampType())

LANDED_LINES = columns(LINE_HEADER, payload=StringType())

TABLE_COMMITS = columns(
    commit_version=LongType(),
    committed_at=TimestampType(),
    operation=StringType(),
    write_mode=StringType(),
    partition_by=StringType(),
)

COMMIT_ROWS = columns(columns(commit_version=LongType()), TRANSACTIONS)

TOTAL_KEY_COLUMNS = columns(customer_id=StringType(), transaction_date=DateType())

# Computed totals, each with its transaction count.
COMPUTED_TOTALS = columns(
    TOTAL_KEY_COLUMNS, daily_total=DoubleType(), transactions=LongType()
)

# Serving totals: the key is non-nullable and the total is narrowed to a 32-bit float.
SERVING_TOTALS = columns(
    StructType(
        [StructField(field.name, field.dataType, False) for field in TOTAL_KEY_COLUMNS]
    ),
    daily_total=FloatType(),
    updated_at=TimestampType(),
)

LOAD_BATCHES = columns(
    columns(batch_no=LongType()), TOTAL_KEY_COLUMNS, daily_total=DoubleType()
)

LOOKUP_REQUESTS = columns(
    request_id=LongType(), customer_id=StringType(), from_date=DateType()
)
