"""Tables and views in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.sources.workspace import new_location, workspace


def create_table(spark: SparkSession, name: str, schema: StructType | str, path: str | None = None) -> DataFrame:
    """Create an empty Parquet table with declared column types and return it."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    location = path or new_location(spark, name)
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    return spark.table(name)


def insert_select(target: str, source: DataFrame) -> None:
    """Append a query's rows to a stored table by position (``INSERT ... SELECT``)."""
    spark = source.sparkSession
    types = spark.table(target).schema
    if len(types) != len(source.columns):
        raise ValueError(f"{target} has {len(types)} columns, the rows have {len(source.columns)}")
    typed = source.select(*[source[c].cast(f.dataType).alias(f.name) for c, f in zip(source.columns, types)])
    typed.write.insertInto(target)


def temp_table(df: DataFrame, name: str) -> DataFrame:
    """A session-scoped copy of ``df`` under ``name``.

    The copy is a reliable checkpoint in the shared folder, so later changes
    to the source do not show in it and losing an executor loses nothing.
    """
    workspace(df.sparkSession)
    copy = df.checkpoint(eager=True)
    copy.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop a temporary view or a table; True when something was dropped."""
    if spark.catalog.dropTempView(name):
        return True
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        return True
    return False


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and read it back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
