"""Tests for the table store and its atomic multi-table commits."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from orderloom.algorithms.skew import BROADCAST_ROWS_SETTING, SLICE_ROWS_SETTING
from orderloom.sources import store as store_module
from orderloom.sources.store import Store, Table, add, replace
from tests.support.compare import assert_same_rows

SCHEMA = "amount bigint, name string"
LOG = Table("log", SCHEMA)
LATEST = Table("latest", SCHEMA, key=("name",))
TOTALS = Table("totals", SCHEMA, key=("name",), additive=True)


@pytest.fixture
def store(spark, output):
    return Store(spark, output)


@pytest.fixture
def rows(spark):
    def make_df(**amounts):
        values_sql = ", ".join(
            f"({amount}, '{name}')" for name, amount in amounts.items()
        )
        return spark.sql(f"VALUES {values_sql} AS rows(amount, name)").coalesce(1)

    return make_df


def add_to_all_tables(store, df):
    store.commit(*(add(table, df) for table in (LOG, LATEST, TOTALS)))


def test_rows_are_appended_upserted_or_summed(spark, store, rows):
    add_to_all_tables(store, rows(a=1, b=2))
    add_to_all_tables(store, rows(b=5, c=7))
    reopened = Store(spark, store.root)
    assert_same_rows(reopened.read(LOG), [(1, "a"), (2, "b"), (5, "b"), (7, "c")])
    assert_same_rows(reopened.read(LATEST), rows(a=1, b=5, c=7))
    assert_same_rows(reopened.read(TOTALS), rows(a=1, b=7, c=7))


@pytest.mark.parametrize("broadcast_rows", [0, 1, 1000])
def test_lookup_returns_current_rows_for_requested_keys(
    configured, store, rows, broadcast_rows
):
    keys_df = rows(b=0, x=0).union(rows(b=0)).select("name")
    assert store.lookup(LATEST, keys_df).isEmpty()
    add_to_all_tables(store, rows(a=1, b=2))
    add_to_all_tables(store, rows(b=5, c=7))
    with configured({BROADCAST_ROWS_SETTING: broadcast_rows, SLICE_ROWS_SETTING: 2}):
        assert_same_rows(store.lookup(LOG, keys_df), [(2, "b"), (5, "b")])
        assert_same_rows(store.lookup(LATEST, keys_df), rows(b=5))
        assert_same_rows(store.lookup(TOTALS, keys_df), rows(b=7))


def test_failed_commit_leaves_all_tables_unchanged(spark, store, rows):
    add_to_all_tables(store, rows(a=1))
    failing_df = rows(a=2).withColumn("amount", raise_error("the disk is full"))
    with pytest.raises((PySparkException, Py4JJavaError), match="the disk is full"):
        store.commit(add(LOG, rows(a=2)), add(LATEST, failing_df))
    reopened = Store(spark, store.root)
    assert_same_rows(reopened.read(LOG), rows(a=1))
    assert_same_rows(reopened.read(LATEST), rows(a=1))


def test_rejects_commit_from_concurrent_writer(spark, store, rows):
    concurrent_writer = Store(spark, store.root)
    store.commit(add(LOG, rows(a=1)))
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(add(LOG, rows(b=2)))
    assert_same_rows(Store(spark, store.root).read(LOG), rows(a=1))


def test_overwrite_preserves_reader_snapshot_and_lists_unused_folders(store, rows):
    store.commit(add(LOG, rows(a=1)))
    snapshot_df, [old_folder] = store.read(LOG), store.folders(LOG)
    store.commit(replace(LOG, rows(b=2)))
    assert_same_rows(snapshot_df, rows(a=1))
    assert_same_rows(store.read(LOG), rows(b=2))
    assert store.unused_folders() == [f"{store.root}/{old_folder}"]


def test_first_commit_copies_initial_data_into_store(spark, output, rows):
    store = Store(spark, output, {LATEST: rows(a=1, b=2)})
    store.commit(add(LATEST, rows(b=3)))
    stored_df = Store(spark, output).read(LATEST, with_commit=True)
    assert_same_rows(stored_df, [(1, "a", 0), (3, "b", 1)])


def test_compaction_limits_folder_count_and_preserves_data(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    for version in range(1, 13):
        add_to_all_tables(store, rows(**{"every": version, f"only_{version}": 1}))
    assert len(store.folders(LOG)) <= 4
    unique_key_amounts = {f"only_{version}": 1 for version in range(1, 13)}
    assert_same_rows(store.read(LATEST), rows(every=12, **unique_key_amounts))
    assert_same_rows(store.read(TOTALS), rows(every=78, **unique_key_amounts))
    assert store.read(LOG).count() == 24
    assert store.read_since(LOG, 5).count() == 14
    assert store.read_since(LOG, 12) is None
