"""Tests for incrementally merging feed fetches into the address history."""

from flowloom.plans.address_history import merge_new_fetches, read_ledger
from flowloom.queries.feeds_sql import ADDRESS_HISTORY
from flowloom.sources.tables import read_feeds
from flowloom.sources.versions import SnapshotTable
from tests.support import assert_matches_sql, get_file_mtimes


def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, awkward_dir, tmp_path
):
    feeds = read_feeds(spark, awkward_dir)

    def merge_fetches(condition, batches=1):
        history = SnapshotTable(spark, str(tmp_path))
        return merge_new_fetches(
            feeds.fetches.filter(condition), feeds.lines, history, batches
        )

    merge_fetches("hour(fetched_at) >= 4")
    merge_fetches("hour(fetched_at) < 2", batches=2)
    history_df = merge_fetches("hour(fetched_at) BETWEEN 1 AND 4")
    assert_matches_sql(history_df.drop("last_fetch_id"), ADDRESS_HISTORY, awkward_dir)

    mtimes_before = get_file_mtimes(tmp_path)
    assert_matches_sql(
        merge_fetches("true").drop("last_fetch_id"), ADDRESS_HISTORY, awkward_dir
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    ledger = read_ledger(spark, SnapshotTable(spark, str(tmp_path))).collect()
    assert len(ledger) == feeds.fetches.count() and {row.merged for row in ledger} == {
        True,
        False,
    }
