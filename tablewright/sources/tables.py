"""Reading the raw tables, as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.schemas import DECLARED


# A backlog of more files than this is worked off in several micro-batches.
FILES_PER_BATCH = 32


def table_path(tables_dir: str, name: str) -> str:
    """Where a table named ``name`` lives under ``tables_dir`` (one Parquet file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def strip_column_names(df: DataFrame) -> DataFrame:
    """Rename columns whose names carry surrounding blanks (``'unique_id '`` to ``'unique_id'``)."""
    if all(c == c.strip() for c in df.columns):
        return df
    return df.select(*[F.col(f"`{c}`").alias(c.strip()) for c in df.columns])


def read_table(spark: SparkSession, tables_dir: str, name: str, declared: bool = False) -> DataFrame:
    """Read a table; with ``declared`` the known schema is imposed instead of inferred."""
    reader = spark.read
    if declared:
        reader = reader.schema(DECLARED[name])
    return strip_column_names(reader.parquet(table_path(tables_dir, name)))


def _as_glob(path: str) -> str:
    # The file stream source lists a directory or a glob; a single file is
    # matched by turning its last character into a one-letter class.
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet feed as a stream with its declared schema.

    ``path`` is a folder that new files land in, or one file. Files are taken
    in order of modification time, so the feed is replayed in stored order.
    """
    files = max_files_per_trigger or FILES_PER_BATCH
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files)
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        path = _as_glob(path)
    return reader.parquet(path)
