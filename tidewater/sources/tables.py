"""Reading and replacing Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sources.committed import read_attempt, read_committed, write_version


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``.

    Parquet scans push filters and column selections down, so later projections
    read only the columns a report uses.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current content of the table at ``path`` and return it.

    Nothing is deleted: the rows are written as a new committed version and
    ``read_current`` returns only the newest one, so a rerun replaces the
    table instead of appending to it. Reading the stored version back cuts the
    lineage, so later reports start from the files rather than the inputs.
    """
    attempt = write_version(df, path)
    return read_attempt(df.sparkSession, path, df.schema, attempt)


def read_current(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    return read_committed(spark, path, schema)


def register_tables(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Expose the Parquet tables ``names`` under ``base_dir`` as temporary views for SQL."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL with named parameters bound safely (``WHERE price > :min_price``)."""
    return spark.sql(sql, args=params)


def create_table(spark: SparkSession, name: str, schema_ddl: str, location: str) -> DataFrame:
    """Declare an empty Parquet table at ``location`` unless one exists; return it.

    Keys are not enforced: Parquet tables hold whatever rows are written.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet "
              f"LOCATION '{location}'")
    return spark.table(name)
