"""Queries that set up, load, verify and read the serving table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import gates, loads, lookups
from daytally.plans.batches import apply_batches
from daytally.plans.mirror import to_store_schema, sync_store
from daytally.plans.recovery import roll_back
from daytally.queries import fragments as sql
from daytally.queries.copies import copy_serving_table
from daytally.schemas import TOTAL_KEY
from daytally.sources.connectors import Connector
from daytally.sources.export import read_export, write_export
from daytally.sources.inputs import read_customer_totals, read_table, resolve_table_path
from daytally.sources.keyed import DELETED
from daytally.sources.scratch import materialize, create_scratch_path

TOTALS_LATEST_FIRST_SQL = """
SELECT *,
    row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC)::INT AS position
FROM serving_totals"""


def serving_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the serving table, then rank each customer's rows latest first."""
    return lookups.newest_first(copy_serving_table(spark, data_dir).totals())


RULE_VIOLATIONS_SQL = """
WITH counts AS (
    SELECT batch_no,
        count(*) FILTER (customer_id IS NULL) AS null_customer_id,
        count(*) FILTER (transaction_date IS NULL) AS null_transaction_date,
        count(*) FILTER (daily_total <= 0) AS non_positive_total
    FROM (SELECT DISTINCT * FROM load_batches) GROUP BY batch_no
)
SELECT *, violations = 0 AS passed,
    max(violations) OVER (PARTITION BY batch_no) = 0 AS batch_passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (batch_no)) INTO NAME rule VALUE violations)"""


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality rule in every pending batch."""
    return gates.build_quality_report(read_table(spark, data_dir, "load_batches"))


_ACCEPTED_ROWS = f"""(
    SELECT DISTINCT * FROM load_batches
    QUALIFY NOT bool_or({sql.VIOLATES_ANY_RULE}) OVER (PARTITION BY batch_no))"""

TOTALS_AFTER_BATCHES_SQL = f"SELECT * FROM {sql.upsert_totals(sql.newest_per_key(_ACCEPTED_ROWS), 'last_batch_no')}"


def upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending batches that pass the quality gate and return the serving table."""
    table = copy_serving_table(spark, data_dir)
    apply_batches(read_table(spark, data_dir, "load_batches"), table.path)
    return table.totals("last_batch_no")


CHANGES_BY_BATCHES_SQL = f"""
SELECT customer_id, transaction_date, if(old.customer_id IS NULL, 'inserted', 'updated') AS change,
    old.daily_total AS old_total, new.daily_total AS new_total
FROM ({TOTALS_AFTER_BATCHES_SQL}) new
    LEFT JOIN serving_totals old USING (customer_id, transaction_date)
WHERE old.customer_id IS NULL OR old.daily_total IS DISTINCT FROM new.daily_total"""


def serving_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending batches and return the change feed needed to update a replica."""
    table = copy_serving_table(spark, data_dir)
    base_version = table.versions.newest_commit().commit_version
    apply_batches(read_table(spark, data_dir, "load_batches"), table.path)
    return table.changes(base_version)


_EARLIER_ROWS = (
    f"(SELECT * FROM {_ACCEPTED_ROWS} QUALIFY batch_no < max(batch_no) OVER ())"
)

TOTALS_AFTER_ROLLBACK_SQL = f"SELECT * FROM {sql.upsert_totals(sql.newest_per_key(_EARLIER_ROWS), 'last_batch_no')}"


def serving_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery by rolling back the last loaded batch, and return the serving table.

    The rollback restores the totals that the batch overwrote and removes the keys it inserted.
    """
    batches_df = read_table(spark, data_dir, "load_batches")
    accepted_df = loads.get_accepted_rows(
        batches_df, gates.validate_batches(batches_df)
    )
    is_last_batch = F.col("batch_no") == F.lit(
        accepted_df.agg(F.max("batch_no")).first()[0]
    )
    table = copy_serving_table(spark, data_dir)
    last_good_commit = table.load_batches(accepted_df.where(~is_last_batch))
    table.load_batches(accepted_df.where(is_last_batch))
    roll_back(table.versions, last_good_commit.commit_version)
    return table.totals("last_batch_no")


BATCH_EFFECTS_SQL = f"""
WITH writes AS (
    SELECT NULL AS batch_no, customer_id, transaction_date, daily_total FROM serving_totals
    UNION ALL
    SELECT batch_no, customer_id, transaction_date, {sql.cast_to_float32("daily_total")}
    FROM {_ACCEPTED_ROWS}
), effects AS (
    SELECT batch_no, CASE
        WHEN row_number() OVER of_key = 1 THEN 'inserted'
        WHEN lag(daily_total) OVER of_key = daily_total THEN 'unchanged'
        ELSE 'changed' END AS effect
    FROM writes
    WINDOW of_key AS (PARTITION BY customer_id, transaction_date ORDER BY batch_no NULLS FIRST)
), counts AS (
    SELECT batch_no, count(effect) > 0 AS applied,
        count(*) FILTER (effect = 'inserted') AS inserted_keys,
        count(*) FILTER (effect = 'changed') AS changed_keys,
        count(*) FILTER (effect = 'unchanged') AS unchanged_keys
    FROM (SELECT DISTINCT batch_no FROM load_batches) LEFT JOIN effects USING (batch_no)
    GROUP BY batch_no
)
SELECT *,
    (SELECT count(*) FROM serving_totals) + sum(inserted_keys) OVER (ORDER BY batch_no)::BIGINT
    AS target_rows
FROM counts"""


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, changed and unchanged keys for each pending batch."""
    serving_df = read_table(spark, data_dir, "serving_totals")
    return loads.count_batch_changes(
        serving_df, read_table(spark, data_dir, "load_batches")
    )


_NON_NULL_KEY_ROWS = (
    "(FROM load_batches WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)"
)

VERIFICATION_SQL = f"""
WITH wanted AS {sql.newest_per_key(_NON_NULL_KEY_ROWS)},
targets AS (
    SELECT 'before' AS state, * FROM serving_totals
    UNION ALL SELECT 'after', * FROM {sql.upsert_totals("wanted")}
), found AS (
    SELECT state,
        targets.daily_total IS DISTINCT FROM {sql.cast_to_float32("wanted.daily_total")} AS differs
    FROM targets JOIN wanted USING (customer_id, transaction_date)
), counts AS (
    SELECT state,
        (SELECT count(*) FROM targets WHERE state = states.state) AS target_rows,
        (SELECT count(*) FROM wanted) AS source_rows,
        (SELECT count(*) FROM wanted) - (SELECT count(*) FROM found WHERE state = states.state)
            AS missing_rows,
        (SELECT count(*) FROM found WHERE state = states.state AND differs) AS different_rows
    FROM (VALUES ('before'), ('after')) states(state)
)
SELECT *, target_rows > 0 AND missing_rows + different_rows = 0 AS passed FROM counts"""


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the serving table against the pending totals before and after upserting them."""
    batches_df = read_table(spark, data_dir, "load_batches")
    source_df = materialize(
        loads.get_latest_per_key(batches_df.dropna(subset=TOTAL_KEY))
    )
    table = copy_serving_table(spark, data_dir)

    def verify_table(state: str) -> DataFrame:
        return table.verification(source_df).select(F.lit(state).alias("state"), "*")

    before_df = verify_table("before")
    table.load(source_df)
    return before_df.unionByName(verify_table("after"))


STORE_DIFFERENCES_SQL = f"""
SELECT transaction_date,
    count(*) FILTER (held.customer_id IS NULL) AS missing_rows,
    count(*) FILTER (
        held.customer_id = served.customer_id
        AND held.daily_total IS DISTINCT FROM served.daily_total
    ) AS different_rows,
    count(*) FILTER (served.customer_id IS NULL) AS surplus_rows,
    count(served.customer_id) AS store_rows, true AS verified
FROM serving_totals held FULL JOIN (FROM ({TOTALS_AFTER_BATCHES_SQL}) WHERE daily_total > 0) served
    USING (customer_id, transaction_date)
GROUP BY transaction_date"""


def serving_store_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches, delete invalid totals, sync an external store and return the sync report.

    Parquet files simulate the store, which is seeded with the current serving totals.
    """
    store = Connector("parquet", {"path": create_scratch_path(spark, "store")})
    table = copy_serving_table(spark, data_dir)
    store.append(to_store_schema(table.totals()))
    apply_batches(read_table(spark, data_dir, "load_batches"), table.path)
    invalid_df = table.totals().where(
        F.isnull("daily_total") | (F.col("daily_total") <= 0)
    )
    table.upsert(invalid_df.select(*TOTAL_KEY, F.lit(True).alias(DELETED)))
    return sync_store(table.totals(), store)


EXPORTED_TOTALS_SQL = """
SELECT row_number() OVER (ORDER BY customer_id, transaction_date) AS position,
    customer_id, transaction_date::VARCHAR AS transaction_date, daily_total
FROM serving_totals"""


def daily_totals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving table as ordered CSV files and read them back."""
    path = create_scratch_path(spark, "export")
    write_export(read_table(spark, data_dir, "serving_totals"), path)
    return read_export(spark, path)


CUSTOMER_TOTALS_SQL = f"{TOTALS_LATEST_FIRST_SQL} WHERE customer_id = 'C00001'"


def customer_lookup(
    spark: SparkSession, data_dir: str, customer_id: str = "C00001"
) -> DataFrame:
    """Return all daily totals for a customer, latest first."""
    return read_customer_totals(
        spark, resolve_table_path(spark, data_dir, "serving_totals"), customer_id
    )


CUSTOMER_TOTALS_SINCE_SQL = (
    f"{CUSTOMER_TOTALS_SQL} AND transaction_date >= DATE '2025-01-01'"
)


def customer_date_range(
    spark: SparkSession,
    data_dir: str,
    customer_id: str = "C00001",
    since: date = date(2025, 1, 1),
) -> DataFrame:
    """Return a customer's daily totals on or after the given date, latest first."""
    return read_customer_totals(
        spark, resolve_table_path(spark, data_dir, "serving_totals"), customer_id, since
    )


REQUESTED_TOTALS_SQL = """
SELECT request_id,
    count(transaction_date) OVER (PARTITION BY request_id ORDER BY transaction_date DESC)::INT
        AS position,
    asked.customer_id, transaction_date, daily_total
FROM lookup_requests asked LEFT JOIN serving_totals held
    ON asked.customer_id = held.customer_id
    AND transaction_date >= coalesce(from_date, DATE '-infinity')"""


def batch_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for a batch of point and date-range lookup requests."""
    serving_df = read_table(spark, data_dir, "serving_totals")
    return lookups.get_requested_totals(
        serving_df, read_table(spark, data_dir, "lookup_requests")
    )


UNMATCHED_REQUESTS_SQL = f"""
WITH missed AS (
    SELECT asked.*,
        (SELECT max(transaction_date) FROM serving_totals WHERE customer_id = asked.customer_id)
            AS latest_date,
        (SELECT last(customer_id ORDER BY transaction_date, customer_id) FROM serving_totals
            WHERE upper(trim(customer_id, ' ')) = upper(trim(asked.customer_id, ' '))) AS alike
    FROM lookup_requests asked
    WHERE request_id IN (SELECT request_id FROM ({REQUESTED_TOTALS_SQL}) WHERE position = 0)
)
SELECT request_id, customer_id, from_date,
    CASE WHEN customer_id IS NULL THEN 'no_customer_id'
        WHEN latest_date IS NOT NULL THEN 'no_later_totals'
        WHEN alike IS NOT NULL THEN 'other_spelling' ELSE 'unknown_customer' END AS reason,
    latest_date, if(latest_date IS NULL, alike, NULL) AS stored_as
FROM missed"""


def lookup_miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup requests with no match in the serving table and the reason for each."""
    serving_df = read_table(spark, data_dir, "serving_totals")
    return lookups.find_unmatched_requests(
        serving_df, read_table(spark, data_dir, "lookup_requests")
    )


LATEST_TOTALS_SQL = """
SELECT customer_id, max(transaction_date) AS latest_date,
    last(daily_total ORDER BY transaction_date) AS latest_total,
    min(transaction_date) AS first_date, count(*) AS stored_days, max(updated_at) AS last_updated_at
FROM serving_totals GROUP BY customer_id"""


def latest_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest daily total and stored date range."""
    return lookups.get_latest_totals(read_table(spark, data_dir, "serving_totals"))
