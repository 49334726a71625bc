"""ID and name normalization for grouping in reports. Keys themselves are never normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_id(customer_id: Column) -> Column:
    """Return the customer ID trimmed and uppercased."""
    return F.upper(F.trim(customer_id))


def merchant_key(merchant: Column) -> Column:
    """Return the merchant name trimmed and lowercased, or null if it is blank."""
    return F.nullif(F.lower(F.trim(merchant)), F.lit(""))
