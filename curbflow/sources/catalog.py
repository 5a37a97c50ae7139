"""Registration of warehouse tables in the Spark SQL catalog, under names such as ``silver.clean_trips``."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from curbflow.sources.files import StoragePath
from curbflow.sources.warehouse import TableSpec, Warehouse


def register_tables(
    warehouse: Warehouse, specs: Iterable[TableSpec], prefix: str = ""
) -> list[str]:
    """Create missing namespaces and external tables, add new columns and sync partitions.

    ``prefix`` is prepended to each namespace so that several warehouses can share a catalog. Returns the table names.
    """
    spark = warehouse.spark
    table_names = []
    for spec in specs:
        table = warehouse[spec]
        table_name = f"{prefix}{spec.full_name}"
        table.create_if_absent()
        schema = table.scan().schema
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {prefix}{spec.layer} {_location_clause(warehouse.root / spec.layer)}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet"
            f" PARTITIONED BY ({', '.join(spec.partition_by)}) {_location_clause(table.path)}"
        )
        existing_columns = spark.table(table_name).columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            spark.sql(
                f"ALTER TABLE {table_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")
        table_names.append(table_name)
    return table_names


def _location_clause(path: StoragePath) -> str:
    escaped = path.qualified().replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
