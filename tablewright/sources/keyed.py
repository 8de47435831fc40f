"""A current table with one row per key, merged batch by batch without rewriting all of it.

The table is Parquet partitioned by a ``bucket`` column computed from the key
alone (for example the month of a date key, or a range of ids), so every
version of a key lands in the same bucket. A merge reads only the buckets the
batch touches (partition pruning), keeps the winning row per key, stages the
merged buckets in the shared folder, and then replaces just those buckets
with Spark's dynamic partition overwrite. Choosing a bucket that follows
arrival time (recent months, recent ids) keeps a batch's rewrite small.

The staged copy makes a retried merge safe: once a batch's stage is complete
it is only republished, never recomputed from a half-replaced table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.operators.keyed import latest_per_key
from tablewright.sources.commits import commit, is_committed

BUCKET = "bucket"


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` grouped by ``cols`` for a partitioned write.

    The rebalance hint lets adaptive execution merge small partitions and
    split oversized ones, so each bucket is written as a few files of a
    sensible size instead of one file per task and bucket, and a large bucket
    is still spread over several tasks.
    """
    return df.hint("rebalance", *cols)


class KeyedTable:
    """One row per ``keys``.

    By default the row greatest by ``order`` (then by the other columns) wins;
    a ``combine`` rule can merge rows instead, for example by adding sums.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        keys: Sequence[str],
        order: Sequence[str],
        bucket: Callable[[], Column],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        gathered: bool = False,
        repeatable: bool = False,
    ):
        """``combine`` reduces stored and new rows to one row per key (default: the latest by ``order``).

        ``gathered`` says that it gets and keeps the bucket column and leaves the rows of a bucket in few tasks, to be written as they lie.
        ``repeatable`` says that merging a batch again changes nothing, as with the default.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys, self.order, self.bucket = list(keys), list(order), bucket
        self.combine = combine or (lambda rows: latest_per_key(rows, self.keys, self.order))
        # Latest-wins merges can be redone on their own output; additive ones cannot.
        self.replaces = combine is None or repeatable
        self.gathered = gathered
        self.current_path = f"{self.root}/current"
        self._with_bucket_schema: StructType | None = None
        # Stage tags this object wrote in this run; older ones are removed
        # once a later batch is published.
        self._staged_here: list[int] = []

    def _write(self, rows: DataFrame, path: str) -> None:
        """Replace all that is under ``path``, then mark it complete."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(BUCKET).parquet(path)
        commit(self.spark, path)

    def _stage_path(self, tag: int) -> str:
        return f"{self.root}/stage/batch={tag}"

    def _stored(self) -> DataFrame | None:
        if not is_committed(self.spark, self.current_path):
            return None
        return self.spark.read.schema(self._stored_schema()).parquet(self.current_path)

    def _stored_schema(self) -> StructType:
        """The table's columns plus the bucket column, as stored."""
        if self._with_bucket_schema is None:
            probe = self.spark.createDataFrame([], self.schema).select(self.bucket().alias(BUCKET))
            bucket_type = probe.schema[BUCKET].dataType
            self._with_bucket_schema = StructType([*self.schema.fields, StructField(BUCKET, bucket_type)])
        return self._with_bucket_schema

    def has_rows(self) -> bool:
        """True once anything has been merged."""
        return self._stored() is not None

    def read_buckets(self, cond: Column) -> DataFrame:
        """Current rows of the buckets where ``cond`` (over the ``bucket`` column) holds."""
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        return stored.filter(cond).drop(BUCKET)

    def read(self) -> DataFrame:
        """The current rows (empty when nothing has been merged)."""
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        return stored.drop(BUCKET)

    def with_bucket(self, batch: DataFrame) -> DataFrame:
        """The batch in the table's column order with its ``bucket`` column."""
        return batch.select(*[F.col(f.name) for f in self.schema.fields]).withColumn(BUCKET, self.bucket())

    def _combined(self, rows: DataFrame) -> DataFrame:
        """One row per key, ready to be written."""
        names = [f.name for f in self.schema.fields]
        if self.gathered:
            return self.combine(rows).select(*names, BUCKET)
        return rebalanced(self.combine(rows.drop(BUCKET)).select(*names).withColumn(BUCKET, self.bucket()), BUCKET)

    def stored_for(self, rows: DataFrame) -> DataFrame | None:
        """Stored rows of the buckets that ``rows`` (with a bucket column) touch; None if empty."""
        stored = self._stored()
        if stored is None:
            return None
        # One value per touched bucket: bounded by the number of buckets, not by rows.
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        values = [t for t in touched if t is not None]
        cond = F.col(BUCKET).isin(values) if values else F.lit(False)
        if len(values) < len(touched):
            # A NULL bucket is stored as its own partition; IN never matches it.
            cond = cond | F.col(BUCKET).isNull()
        return stored.filter(cond)

    def stage(self, batch: DataFrame, tag: int) -> str:
        """Merge ``batch`` with the buckets it touches and write the result under a stage path."""
        rows = self.with_bucket(batch)
        before = self.stored_for(rows)
        if before is not None:
            rows = before.unionByName(rows)
        merged = self._combined(rows)
        path = self._stage_path(tag)
        self._write(merged, path)
        self._staged_here.append(tag)
        return path

    def publish(self, tag: int) -> None:
        """Replace the touched buckets of the current table with the staged ones."""
        staged = self.spark.read.schema(self._stored_schema()).parquet(self._stage_path(tag))
        staged = staged.select(*[f.name for f in self.schema.fields], BUCKET)
        if self._stored() is None:
            self._write(staged, self.current_path)
        else:
            # Only the buckets present in the stage are replaced; the table's mark stays in place.
            writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(BUCKET).parquet(self.current_path)
        self._drop_older_stages(tag)

    def _drop_older_stages(self, tag: int) -> None:
        """Remove stages written in this run for batches before ``tag``.

        A batch is retried only until the next one starts, so once ``tag`` is
        published the earlier stages are no longer needed.
        """
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for old in [t for t in self._staged_here if t < tag]:
            path = jvm.org.apache.hadoop.fs.Path(self._stage_path(old))
            path.getFileSystem(conf).delete(path, True)
            self._staged_here.remove(old)

    def is_staged(self, tag: int) -> bool:
        return is_committed(self.spark, self._stage_path(tag))

    def merge(self, batch: DataFrame, tag: int) -> DataFrame:
        """Merge one batch (idempotent for a given ``tag``) and return the current table.

        Into a table that has never been written, the batch's winners are
        written directly: a failed first write is not marked complete and is simply redone.
        """
        if self.replaces and self._stored() is None and not self.is_staged(tag):
            merged = self._combined(self.with_bucket(batch))
            self._write(merged, self.current_path)
            return self.read()
        if not self.is_staged(tag):
            self.stage(batch, tag)
        self.publish(tag)
        return self.read()
