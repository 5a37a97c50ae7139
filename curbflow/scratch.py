"""Scratch storage that is shared by all executors and survives executor loss.

This is the only module that deletes directories, and it only deletes the randomly named ones it creates.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbflow.sources.files import PARQUET_OPTIONS, StoragePath


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, may go without the setting. It gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="curbflow-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory; it is deleted when the application exits."""
    scratch_dir = _create_folder(spark)
    scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    return str(scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, for DataFrames that scale with trip volume and are read several times.

    Storing them as Parquet enables column pruning and gives the planner size statistics.
    """
    return _materialize(create_scratch_folder(rows.sparkSession), rows)


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`checkpoint_to_parquet`, but deleted on context exit so long-running streams don't leak files."""
    scratch_dir = _create_folder(rows.sparkSession)
    try:
        yield _materialize(str(scratch_dir), rows)
    finally:
        scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)


def _create_folder(spark: SparkSession) -> StoragePath:
    scratch_dir = (
        StoragePath(spark, get_checkpoint_folder(spark))
        / f"curbflow-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    return scratch_dir


def _materialize(path: str, rows: DataFrame) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
