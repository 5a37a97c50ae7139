"""Tests for keyed writes to Parquet tables, catalog registration and the shared checkpoint directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from curbflow.operators.frames import create_local_df
from curbflow.operators.merge import KeyViolation
from curbflow.scratch import (
    create_scratch_folder,
    get_checkpoint_folder,
    temporary_copy,
)
from curbflow.sources.catalog import register_tables
from curbflow.sources.files import StoragePath, aggregate_pushdown_session
from curbflow.sources.warehouse import TableSpec
from tests.rows import values
from tests.tasks import count_scanned_rows

SCORES_SPEC = TableSpec(
    "gold",
    "scores",
    {"id": "int", "score": "int"},
    ("tens",),
    ("id",),
    {"tens": "int(id DIV 10)"},
)


def create_scores_df(spark, *rows):
    return create_local_df(spark, rows, "id int, score int")


@pytest.fixture
def table(spark, warehouse):
    warehouse[SCORES_SPEC].upsert(create_scores_df(spark, (1, 1), (2, 2), (11, 11)))
    return warehouse[SCORES_SPEC]


def test_empty_upsert_creates_table_with_schema(spark, warehouse):
    warehouse[SCORES_SPEC].upsert(create_scores_df(spark))
    assert warehouse[SCORES_SPEC].read().dtypes == list(SCORES_SPEC.columns.items())
    assert warehouse[SCORES_SPEC].report().row_count == 0


def test_upsert_updates_and_inserts_without_rewriting_other_partitions(spark, table):
    unaffected_files = {file for file in table.read().inputFiles() if "tens=1" in file}
    for _ in range(2):
        table.upsert(create_scores_df(spark, (2, None), (3, 30), (21, 21)))
        assert values(table.read(), "id", "score") == [
            (1, 1),
            (2, None),
            (3, 30),
            (11, 11),
            (21, 21),
        ]
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


@pytest.mark.parametrize("rows", [[(3, 1), (3, 1)], [(None, 1)]])
def test_upsert_rejects_duplicate_or_null_keys_for_empty_and_populated_tables(
    spark, warehouse, rows
):
    table = warehouse[SCORES_SPEC]
    for existing_rows in ([], [(1, 1)]):
        table.upsert(create_scores_df(spark, *existing_rows))
        with pytest.raises(KeyViolation):
            table.upsert(create_scores_df(spark, (1, 5), *rows))
        assert values(table.read(), "id", "score") == existing_rows


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 16, numPartitions=4).selectExpr(
        "id", "IF(id < 15, 0, raise_error('made up')) AS score"
    )
    for write in (table.upsert, table.replace_partitions, table.overwrite):
        with pytest.raises(Exception, match="made up"):
            write(failing_df)
        assert values(table.read(), "score") == [1, 2, 11]


def test_highly_compressible_data_is_split_into_row_groups(spark, warehouse):
    table = warehouse[SCORES_SPEC]
    table.overwrite(spark.range(600_000).selectExpr("1 AS id", "1 AS score"))
    (file,) = table.read().inputFiles()
    assert pq.read_metadata(file).num_row_groups == 2


def test_report_reads_one_count_per_file_regardless_of_split_size(
    spark, table, recorded_tasks
):
    table.overwrite(spark.range(600_000).selectExpr("1 AS id", "NULL AS score"))
    table.append(create_scores_df(spark, (1, 1), (None, 2)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        conf_before = spark.conf.getAll
        assert (
            aggregate_pushdown_session(spark).conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
            == "500"
        )
        assert spark.conf.getAll == conf_before
        with recorded_tasks() as tasks:
            assert table.report().row_count == 600_002
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert count_scanned_rows(tasks) == len(table.read().inputFiles())


def test_only_new_keys_are_appended(spark, table):
    with table.unseen(create_scores_df(spark, (2, 20), (3, 30))) as new_df:
        table.append(new_df)
    assert values(table.read(), "score") == [1, 2, 11, 30]


def test_overwrite_drops_partitions_missing_from_input(spark, table):
    table.overwrite(table.read().filter("id > 10"))
    assert values(table.read(), "id") == [11] and table.partitions() == [(1,)]


def test_registered_tables_are_queryable_and_refresh_on_reregistration(
    spark, warehouse, table
):
    assert register_tables(warehouse, [SCORES_SPEC], prefix="trial_") == [
        "trial_gold.scores"
    ]
    assert values(spark.table("trial_gold.scores"), "score") == [1, 2, 11]
    table.upsert(create_scores_df(spark, (1, 5), (21, 21)))
    register_tables(warehouse, [SCORES_SPEC], prefix="trial_")
    assert values(spark.table("trial_gold.scores"), "score") == [2, 5, 11, 21]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second and first.startswith(
        get_checkpoint_folder(spark).rstrip("/")
    )


def test_temporary_copy_is_cleaned_up_on_failure(spark):
    with pytest.raises(OSError, match="made up"), temporary_copy(
        create_scores_df(spark, (1, 2))
    ) as copy_df:
        files = [StoragePath(spark, file) for file in copy_df.inputFiles()]
        assert values(copy_df, "*") == [(1, 2)] and all(file.exists() for file in files)
        raise OSError("made up")
    assert not any(file.exists() for file in files)


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    fake_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
    get_checkpoint_folder(
        SimpleNamespace(
            sparkContext=fake_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
        )
    )
    assert checkpoint_dirs == ["hdfs:///shared"]
