"""Shared fixtures for the Spark session and test data directories."""

import json
import os
import shutil
import tempfile
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from curbflow.definitions import load_sql_definitions
from curbflow.sources.warehouse import Warehouse
from tests.comparison import run_sql
from tests.rows import EDGE_CASE_ROWS
from tests.tasks import OPEN_FILES_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a Spark session and JVM in a time zone with DST, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Duser.timezone=America/New_York",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def recorded_tasks(spark, tmp_path):
    """Collect a ``with`` block's task metrics from an event log. The block starts with Spark's default file writer."""

    @contextmanager
    def record_task_metrics():
        jvm = spark._jvm
        spark_context = spark._jsc.sc()
        task_metrics = []
        log_dir = Path(tempfile.mkdtemp(dir=tmp_path))
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        conf = spark_context.getConf()
        for name in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{name}", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            spark_context.hadoopConfiguration(),
        )
        spark.conf.unset(OPEN_FILES_SETTING)
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            yield task_metrics
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
            spark.conf.unset(OPEN_FILES_SETTING)
        events = map(json.loads, (log_dir / "tasks").read_text().splitlines())
        task_metrics.extend(
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )

    return record_task_metrics


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory):
    """Return a directory of the sf0.01 tables with the edge-case rows from ``tests.rows`` appended."""
    source_dir = data_root / "sf0.01"
    output_dir = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    for name in ("zone_lookup", "trip_files"):
        shutil.copyfile(source_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def clean_table(data_dir):
    """Return the clean trips in ``data_dir`` as an Arrow table, computed from their SQL definition."""
    return run_sql(load_sql_definitions()["clean_trips"], data_dir)


@pytest.fixture(scope="session")
def clean(data_dir):
    """Return the clean trips in pandas, with calendar columns and float64 amounts, for brute-force checks."""
    trips = run_sql(load_sql_definitions()["dated_trips"], data_dir).to_pandas()
    return trips.astype({"fare_amount": "float64", "trip_distance": "float64"})
