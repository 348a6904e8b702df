"""Tests for data sources. No connections are opened; all addresses are placeholders."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from orderloom.plans.registry import PLANS
from orderloom.session import CHECKPOINT_SETTING, generate_output_path, get_shared_dir
from orderloom.sources import postgres
from orderloom.sources.tables import read_table
from orderloom.streaming.runner import StreamOptions
from tests.support.compare import assert_same_rows
from tests.support.rows import PLACED, make_event, uid
from tests.support.tables import write_tables


@pytest.mark.parametrize(
    ("name", "start"),
    [("payment_service_stream", "latest"), ("analytics_views", "earliest")],
)
def test_starting_offsets_are_latest_for_payments_and_earliest_for_analytics(
    spark, empty, name, start
):
    with patch.object(
        DataStreamReader, "load", side_effect=ConnectionError
    ) as mock_load:
        with pytest.raises(ConnectionError):
            PLANS[name](
                spark,
                empty.folder,
                stream=StreamOptions(kafka_servers="broker.invalid"),
            )
    assert mock_load.call_args.kwargs["startingOffsets"] == start


def test_id_ranges_cover_uuid_space_without_overlap():
    min_uuid, max_uuid = (f"{d * 8}-{d * 4}-{d * 4}-{d * 4}-{d * 12}" for d in "0f")
    ranges = [predicate.split("'")[1::2] for predicate in postgres.id_ranges(7)]
    for value in [min_uuid, max_uuid, *sum(ranges, []), *map(uid, range(200))]:
        assert sum(low <= value <= high for low, high in ranges) == 1


@pytest.mark.parametrize("name", postgres.DATABASE_TABLES)
def test_jdbc_read_conforms_to_input_table_schema(spark, awkward, name):
    expected_df = read_table(spark, awkward.folder, name)
    column_mapping = {"items_json": "items", "type_name": "type"}
    database_df = expected_df.select(sorted(expected_df.columns)).withColumnsRenamed(
        column_mapping
    )
    with patch.object(DataFrameReader, "jdbc", return_value=database_df) as mock_jdbc:
        actual_df = postgres.read_database(
            spark, "jdbc:postgresql://shop.invalid/orders", name, {}, 4
        )
    assert_same_rows(actual_df, expected_df)
    assert mock_jdbc.call_args.kwargs["predicates"] == postgres.id_ranges(4)


def test_glob_characters_in_path_are_treated_literally(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "odd [1] {a,b}*", topic_records=[make_event(PLACED, 0)]
    )
    assert read_table(spark, input_dir, "topic_records").count() == 1


def test_default_output_path_is_under_shared_dir(spark):
    assert generate_output_path(spark).startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
