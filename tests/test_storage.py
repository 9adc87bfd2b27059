"""Tests for atomic table writes, idempotent batch appends and read-only inputs."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.support.compare import get_modification_times, collect_sorted_rows
from tests.support.tables import create_df, geography
from vitalstar.plans.warehouse import Warehouse
from vitalstar.sources import files
from vitalstar.sources.catalog import save_external_table
from vitalstar.sources.jdbc import append_to_database
from vitalstar.sources.scratch import materialize, new_folder
from vitalstar.sources.store import BatchTable, Table, unused_folders
from vitalstar.sources.tables import read_table, spread

SCHEMA = {"month": "int", "deaths": "bigint"}


def months(spark, *rows):
    return create_df(spark, "month int, deaths bigint", *rows)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a table"), SCHEMA, ("month",), key_columns=("deaths",)
    )


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert (dict(table.read().dtypes), table.read().count()) == (SCHEMA, 0)


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, table):
    table.replace(months(spark, (1, 10), (2, 20)))
    snapshot_df = table.read()
    assert (
        table.replace(snapshot_df.filter("month = 1").withColumn("deaths", lit(11)))
        == 1
    )
    assert collect_sorted_rows(snapshot_df) == [(1, 10), (2, 20)]
    assert collect_sorted_rows(table.read()) == [(1, 11)]
    assert table.greatest("deaths") == 20


def test_failed_or_invalid_write_is_not_committed(spark, table):
    def fail_validation(written_df):
        raise ValueError(f"refused {written_df.count()} rows")

    table.replace(months(spark, (1, 10)))
    with pytest.raises(ValueError, match="refused 2 rows"):
        table.replace(months(spark, (1, 0), (2, 0)), fail_validation)
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            table.read().withColumn("deaths", raise_error(lit("disk on fire")))
        )
    assert collect_sorted_rows(table.read()) == [(1, 10)]


def test_merge_does_not_rewrite_unaffected_partitions(spark, table):
    table.replace(months(spark, (1, 10), (2, 20)))
    january_files = [path for path in table.read().inputFiles() if "month=1" in path]
    new_rows_df = months(spark, (2, 21), (3, 30))
    table.merge_into(col("month") >= 2, new_rows_df.unionByName)
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20), (2, 21), (3, 30)]
    assert [
        path for path in table.read().inputFiles() if "month=1" in path
    ] == january_files


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    df = session.range(300_000, numPartitions=12)
    skewed_df = df.selectExpr(
        "if(id % 10 = 0, id % 120, 3) AS month", "xxhash64(id) AS deaths"
    )
    assert (
        Table(session, str(tmp_path), SCHEMA, ("month",)).replace(skewed_df) == 300_000
    )
    assert len(list(tmp_path.glob("*/month=3/*.parquet"))) >= 6


def test_folder_is_unused_once_all_partitions_are_superseded(spark, table):
    table.replace(months(spark, (1, 10), (2, 20)))
    first_write_dirs = files.glob(spark, f"{table.path}/write_id=*")
    table.merge_into(col("month") == 1, lambda existing_df: existing_df)
    assert unused_folders(spark, table.path) == []
    table.merge_into(col("month") == 2, lambda existing_df: existing_df)
    assert unused_folders(spark, table.path) == first_write_dirs


def test_first_merge_copies_all_seed_rows(spark, tmp_path):
    seeded_table = Table(
        spark, str(tmp_path), SCHEMA, ("month",), seed=lambda: months(spark, (1, 10))
    )
    seeded_table.merge_into(col("month") == 2, months(spark, (2, 20)).unionByName)
    assert collect_sorted_rows(Table(spark, str(tmp_path), SCHEMA).read()) == [
        (1, 10),
        (2, 20),
    ]


def test_batch_append_is_idempotent_across_versions(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, seed=lambda: months(spark, (0, 0)))
    for month in range(1, 6):
        assert table.append(months(spark, (month, 1)), f"batch/{month}") == 1
    assert table.append(months(spark, (1, 7), (1, 8)), "batch/1") == 1
    table.replace_batch(months(spark, (5, 9)), "batch/5")
    assert collect_sorted_rows(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 9),
    ]


def test_concurrent_write_conflict_rejects_later_commit(spark, table):
    with pytest.raises(FileExistsError):
        table.replace(
            months(spark, (1, 1)), lambda _: table.replace(months(spark, (1, 2)))
        )
    assert collect_sorted_rows(table.read()) == [(1, 2)]


def test_warehouse_falls_back_to_origin_without_modifying_it(spark, data_dir):
    origin = data_dir(geo_dimension=[geography(1)])
    mtimes_before = get_modification_times(origin)
    warehouse = Warehouse(spark, origin=origin)
    assert collect_sorted_rows(
        read_table(spark, warehouse.folder, "geo_dimension"), "geo_key"
    ) == [(1,)]
    warehouse.geography.replace(
        warehouse.geography.read().withColumn("geo_key", lit(2))
    )
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.folder).geography.read(), "geo_key"
    ) == [(2,)]
    assert get_modification_times(origin) == mtimes_before
    with pytest.raises(ValueError, match="started from"):
        Warehouse(spark, warehouse.folder, origin=data_dir())


def test_error_message_names_missing_table_or_origin(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_reports"):
        read_table(spark, str(tmp_path), "raw_reports")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        Warehouse(spark, origin=str(tmp_path / "nowhere"))


def test_only_underpartitioned_inputs_are_repartitioned(spark):
    partitioned_df = spark.range(100, numPartitions=64)
    assert spread(partitioned_df, "id") is partitioned_df
    assert spread(partitioned_df.coalesce(1), "id").rdd.getNumPartitions() == 4


def test_materialize_writes_to_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert Path(path.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_external_table_points_to_new_location_and_keeps_old_files(spark, tmp_path):
    original_df = save_external_table(
        months(spark, (1, 10)), "named", "months", str(tmp_path)
    )
    assert collect_sorted_rows(spark.sql("SELECT * FROM named.months")) == [(1, 10)]
    save_external_table(months(spark, (2, 20)), "named", "months", str(tmp_path))
    assert collect_sorted_rows(spark.sql("SELECT * FROM named.months")) == [(2, 20)]
    assert collect_sorted_rows(original_df) == [(1, 10)]


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "deep" / "note.json")
    files.create_json(spark, path, {"région": [1]})
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, {})
    assert files.read_json(spark, path) == {"région": [1]}


def test_jdbc_append_sets_batch_size_and_connection_limit():
    mock_df = MagicMock()
    append_to_database(
        mock_df, "jdbc:postgresql:health", "silver.reports", options={"ssl": "true"}
    )
    mock_df.write.save.assert_called_once_with(
        format="jdbc",
        mode="append",
        url="jdbc:postgresql:health",
        dbtable="silver.reports",
        batchsize=1000,
        numPartitions=16,
        ssl="true",
    )
