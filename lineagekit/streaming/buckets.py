"""Keyed tables that incremental jobs keep up to date, a few buckets at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class BucketedTable:
    """Rows of a key share a bucket, and a batch rewrites only the buckets that hold its keys.

    Batch N writes the folders `batch=N/bucket=K`, and a bucket's current rows are in its newest
    folder. Batch N reads only what was written before it, so replaying it after a failure gives the
    same table. The folder that a bucket had before N stays for such a replay; older ones are deleted
    if the same run wrote them. Those of earlier runs stay, as tables returned then may still read them.

    `buckets` is fixed when the table is first written, later values have no effect. Choose it so that
    a bucket holds about 100 MB.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, buckets: int = 32):
        self.spark, self.schema, self.key = spark, schema, key
        path = spark._jvm.org.apache.hadoop.fs.Path(root)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.buckets = next(iter(self._numbers(root, "buckets=")), buckets)
        self.root = f"{root}/buckets={self.buckets}"
        self._batches = {n: set(self._numbers(self._folder(n), "bucket="))
                         for n in self._numbers(self.root, "batch=")}
        self._own: set[int] = set()

    def held(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Rows of all buckets that hold keys of `batch`, as they were before batch `batch_id`."""
        touched = {r[0] for r in batch.select(self._bucket()).distinct().collect()}
        return self._read({b: n for b, n in self._newest(batch_id).items() if b in touched})

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write the new rows of the buckets that `held` gave for this batch."""
        (rows.withColumn("bucket", self._bucket()).repartition("bucket")
         .write.partitionBy("bucket").mode("overwrite").parquet(self._folder(batch_id)))
        self._batches[batch_id] = set(self._numbers(self._folder(batch_id), "bucket="))
        self._own.add(batch_id)
        needed = self._newest(batch_id)
        for n in [n for n in self._own if n < batch_id]:
            for bucket in [b for b in self._batches[n] if needed[b] != n]:
                self._fs.delete(self._path(self._folder(n, bucket)), True)
                self._batches[n].remove(bucket)

    def current(self) -> DataFrame:
        """All rows as of the last batch."""
        return self._read(self._newest())

    def last_batch(self) -> int:
        """The newest batch that wrote to the table, -1 if none did."""
        return max(self._batches, default=-1)

    def _newest(self, before: int | None = None) -> dict[int, int]:
        """The newest batch of each bucket."""
        return {b: n for n in sorted(self._batches) if before is None or n < before for b in self._batches[n]}

    def _read(self, newest: dict[int, int]) -> DataFrame:
        if not newest:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._folder(n, b) for b, n in newest.items()])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _folder(self, batch_id: int, bucket: int | None = None) -> str:
        folder = f"{self.root}/batch={batch_id:012d}"
        return folder if bucket is None else f"{folder}/bucket={bucket}"

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(name)

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        """Numbers that end the names of subfolders with a prefix."""
        path = self._path(folder)
        names = [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []
        return [int(name[len(prefix):]) for name in names if name.startswith(prefix)]
