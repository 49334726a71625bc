"""Recovery of stored tables from a bad commit."""

import logging

from pyspark.sql import functions as F

from daytally.operators.gates import MIN_INPUT_ROWS
from daytally.operators.history import TableHistory, VersionRange
from daytally.operators.spans import validate_versions
from daytally.sources.keyed import DELETED, KeyedTable, is_keyed_table
from daytally.sources.versioned import Commit, VersionedTable, count_rows_written

log = logging.getLogger(__name__)


def find_last_good_version(
    history: TableHistory, minimum: int = MIN_INPUT_ROWS
) -> int | None:
    """Return the latest version whose snapshot passes the input and quality gates, if any.

    The search validates the commits since the last overwrite first, then doubles the number of
    overwrites it looks back on each iteration, so it reads little history older than the result.
    """
    base_commits = (
        history.timeline()
        .where(F.col("step") == F.col("base_step"))
        .select("commit_version")
    )
    base_versions = sorted(
        (version for (version,) in base_commits.collect()), reverse=True
    )
    end_version = history.highest_version()
    lookback = 1
    while base_versions:
        start_version = base_versions[:lookback][-1]
        base_versions = base_versions[lookback:]
        validation_df = validate_versions(
            history.part(VersionRange(start_version, end_version)), minimum=minimum
        )
        good_version = (
            validation_df.where("passed").agg(F.max("commit_version")).first()[0]
        )
        if good_version is not None:
            return good_version
        end_version = start_version - 1
        lookback = 2 * lookback
    return None


def roll_back(table: VersionedTable, version: int) -> Commit:
    """Restore the table to an earlier version.

    The rollback is a new commit, so intermediate versions stay readable and it can be reverted.
    """
    if is_keyed_table(table):
        commit = _undo_upserts(KeyedTable(table), version)
    else:
        commit = table.overwrite(table.read(version))
    log.info("version %d restored as version %d", version, commit.commit_version)
    return commit


def _undo_upserts(table: KeyedTable, version: int) -> Commit:
    """Revert each key written since ``version``, deleting keys that did not exist in that version.

    Falls back to a full overwrite only if the table has been rewritten since then.
    """
    later_commits = table.versions.appends_since(version)
    if later_commits is None:
        return table.replace(table.read(version))
    changes = table.versions.read_commits(later_commits)
    previous_df = table.read_touched(
        table.keys_of(changes, count_rows_written(later_commits)), version
    )
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(*table.key).alias("written_key")
    reverted_df = (
        changes.select(join_key)
        .distinct()
        .join(
            previous_df.select(join_key, F.struct(*table.values).alias("old")),
            "written_key",
            "left",
        )
        .select("written_key.*", "old.*", F.isnull("old").alias(DELETED))
    )
    return table.upsert(reverted_df)


def restore_last_good(
    table: VersionedTable, minimum: int = MIN_INPUT_ROWS
) -> int | None:
    """Roll the transaction table back to its last good version and return that version.

    Nothing is committed if the latest version passes the gates, or if no readable version does.
    """
    good_version = (
        find_last_good_version(table.history(), minimum)
        if table.newest_commit()
        else None
    )
    if good_version is None or table.has_expired(good_version):
        log.warning("no readable version of %s passes the gates", table.path)
        return None
    if good_version != table.newest_commit().commit_version:
        roll_back(table, good_version)
    return good_version
