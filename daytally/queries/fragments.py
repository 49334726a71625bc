"""DuckDB SQL fragments shared by the reference queries. Tables are parenthesized subqueries."""

PARSED_TIMESTAMP = r"""CASE
    WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\dZ')
        AND NOT starts_with("timestamp", '0000')
    THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') END"""

LATEST_FIRST = """"timestamp" DESC NULLS LAST, amount DESC NULLS LAST,
    customer_id NULLS LAST, merchant NULLS LAST"""

FIELDS = 'transaction_id, customer_id, amount, "timestamp", merchant'

VIOLATED_RULE = """CASE
    WHEN customer_id IS NULL THEN 'null_customer_id'
    WHEN transaction_date IS NULL THEN 'null_transaction_date'
    WHEN daily_total <= 0 THEN 'non_positive_total' END"""

VIOLATES_ANY_RULE = f"({VIOLATED_RULE} IS NOT NULL)"

SPENDING_DAYS = (
    "(SELECT * FROM serving_totals WHERE daily_total > 0 AND isfinite(daily_total))"
)

LATEST_VERSION = "(SELECT max(commit_version) FROM table_commits)"
PREVIOUS_VERSION = f"(SELECT max(commit_version) FROM table_commits WHERE commit_version < {LATEST_VERSION})"

# Maps each version to every commit in its snapshot.
SNAPSHOT_COMMITS = """(
    SELECT v.commit_version AS version, c.commit_version
    FROM table_commits v JOIN table_commits c ON c.commit_version <= v.commit_version
    WHERE NOT EXISTS (
        SELECT 1 FROM table_commits o
        WHERE o.write_mode = 'Overwrite'
            AND o.commit_version > c.commit_version AND o.commit_version <= v.commit_version))"""

SNAPSHOTS = (
    f"(SELECT * FROM {SNAPSHOT_COMMITS} JOIN commit_rows USING (commit_version))"
)


def cast_to_float32(expr: str) -> str:
    """Cast a double to a 32-bit float, overflowing to infinity where DuckDB would raise."""
    return f"coalesce(try_cast({expr} AS FLOAT), ({expr} * 'infinity'::DOUBLE)::FLOAT)"


def snapshot(version: str) -> str:
    """Select the raw rows as of the given version."""
    return f"(SELECT * FROM {SNAPSHOTS} WHERE version = {version})"


def parse_rows(raw_table: str) -> str:
    """Select raw rows with the timestamp parsed and the amount cast to a 32-bit float."""
    return f"""(
        SELECT * REPLACE ({PARSED_TIMESTAMP} AS "timestamp", {cast_to_float32("amount")} AS amount)
        FROM {raw_table})"""


def latest(raw_table: str, *group_cols: str) -> str:
    """Select the latest row per transaction id within each ``group_cols`` group."""
    return f"""(
        SELECT * FROM {parse_rows(raw_table)}
        QUALIFY row_number() OVER (
            PARTITION BY {", ".join([*group_cols, "transaction_id"])} ORDER BY {LATEST_FIRST}) = 1)"""


def valid(raw_table: str, *group_cols: str) -> str:
    """Select the latest rows whose amount is positive or NaN, adding ``transaction_date``."""
    return f"""(
        SELECT *, "timestamp"::DATE AS transaction_date
        FROM {latest(raw_table, *group_cols)} WHERE amount > 0)"""


def filter_spending(raw_table: str) -> str:
    """Select the valid rows whose amount is finite."""
    return f"(SELECT * FROM {valid(raw_table)} WHERE isfinite(amount))"


def totals(raw_table: str, *group_cols: str) -> str:
    """Aggregate the valid rows into daily totals per customer."""
    return f"""(
        SELECT {", ".join([*group_cols, "customer_id", "transaction_date"])},
            round(sum(amount::DOUBLE), 2) AS daily_total, count(*) AS transactions
        FROM {valid(raw_table, *group_cols)} GROUP BY ALL)"""


def diff_totals(old_raw_table: str, new_raw_table: str) -> str:
    """Select the daily totals that differ between two raw tables."""
    return f"""(
        SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
            coalesce(o.transaction_date, n.transaction_date) AS transaction_date,
            CASE WHEN o.daily_total IS NULL THEN 'added' WHEN n.daily_total IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
            o.daily_total AS old_total, n.daily_total AS new_total
        FROM {totals(old_raw_table)} o FULL JOIN {totals(new_raw_table)} n
            ON o.customer_id IS NOT DISTINCT FROM n.customer_id
            AND o.transaction_date IS NOT DISTINCT FROM n.transaction_date
        WHERE o.daily_total IS DISTINCT FROM n.daily_total)"""


def apply_quality_gate(totals_table: str) -> str:
    """Select all totals, or no rows if any total violates a load rule."""
    return f"(SELECT * FROM {totals_table} QUALIFY NOT bool_or({VIOLATES_ANY_RULE}) OVER ())"


def upsert_totals(updates: str, *extra_cols: str) -> str:
    """Select the serving table after upserting ``updates``, including their ``extra_cols``."""
    return f"""(
        SELECT customer_id, transaction_date,
            coalesce({cast_to_float32("sent.daily_total")}, held.daily_total) AS daily_total,
            {", ".join(["updated_at", *extra_cols])}
        FROM serving_totals held FULL JOIN {updates} sent USING (customer_id, transaction_date))"""


def newest_per_key(batches: str) -> str:
    """Select the row with the highest batch number for each key."""
    return f"""(
        SELECT *, batch_no AS last_batch_no FROM {batches}
        QUALIFY row_number() OVER (
            PARTITION BY customer_id, transaction_date ORDER BY batch_no DESC) = 1)"""
