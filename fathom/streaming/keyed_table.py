"""A stored table that holds each key once while a stream keeps changing it.

Rows lie in buckets, such as the hours of a window's start. A batch of changed rows rewrites only the buckets that it
touches: their other rows and the new ones go to new folders, and then one small file, the version, names the current
folder of every bucket. That file appears at once or not at all, so a reader sees a batch whole or not yet, and reading
costs the same however many batches there were.

A table may also combine what it holds with a batch instead of replacing it. It is then the whole state of its stream,
which needs no other; a key may have several rows.

A version carries the number of its batch. A batch that is replayed after a failure finds its number and changes
nothing; a batch that failed before its version was written starts again in other folders.

Folders that a newer version has replaced are removed one batch later, so that readers can finish, but only if the same
run made them. What an interrupted run leaves behind is never read again and can be removed by hand.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
#: Tasks, and files, of one bucket at least, and a batch's rows that call for one more.
_PARTS = 4
_PART_ROWS = 500_000


class _Files:
    """Small files and whole folders on the storage that Spark uses for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root, self.jvm = root, spark._jvm
        self.fs = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [s.getPath().getName() for s in self.fs.listStatus(path)] if self.fs.exists(path) else []

    def read(self, name: str) -> str:
        stream = self.fs.open(self._path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write ``name`` so that it appears with its whole content."""
        hidden = self._path(f"_unpublished-{uuid.uuid4().hex}")
        stream = self.fs.create(hidden)
        stream.write(bytearray(text.encode()))
        stream.close()
        self.fs.mkdirs(self._path(name).getParent())
        if not self.fs.rename(hidden, self._path(name)):
            raise OSError(f"{self.root}/{name} can't be written")

    def remove(self, name: str) -> None:
        self.fs.delete(self._path(name), True)


class KeyedTable:
    """The table at ``root`` with one row for each value of ``keys``; ``bucket`` is a whole number made from them.

    ``combine`` makes the new rows of the buckets that a batch touches from the old ones together with the batch's.
    ``late`` gets the highest bucket so far and tells which rows of a batch come too late to count.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], bucket: Column,
                 combine: Callable[[DataFrame], DataFrame] | None = None, late: Callable[[int], Column] | None = None):
        self.spark, self.root, self.keys = spark, root, keys
        self.bucket = F.coalesce(bucket.cast("long"), F.lit(-1))
        self.combine, self.late = combine, late
        self.files = _Files(spark, root)
        self.own: set[str] = set()
        self.replaced: list[str] = []

    def merge(self, changed: DataFrame, batch: int) -> None:
        """Replace, add or combine the rows ``changed`` as batch number ``batch``; to replace, their keys must differ."""
        number, folders = current_version(self.files)
        if number >= batch:
            return
        if self.late and folders:
            changed = changed.where(~self.late(max(map(int, folders))))
        changed = changed.withColumn(BUCKET, self.bucket).persist()
        try:
            sizes = {str(r[0]): r[1] for r in changed.groupBy(BUCKET).count().collect()}
            touched = list(sizes)
            before = [folders[b] for b in touched if b in folders]
            rows = changed
            if before:
                old = self.spark.read.schema(changed.drop(BUCKET).schema).parquet(*(f"{self.root}/{f}" for f in before)).withColumn(BUCKET, self.bucket)
                rows = (old if self.combine else self._without(old, changed)).unionByName(changed)
            if self.combine:
                rows = self.combine(rows.drop(BUCKET)).withColumn(BUCKET, self.bucket)
            folder = f"rows/{batch}-{uuid.uuid4().hex[:8]}"
            part = F.pmod(F.xxhash64(*self.keys), F.lit(max(_PARTS, max(sizes.values(), default=0) // _PART_ROWS)))
            rows.repartition(BUCKET, part).write.partitionBy(BUCKET).parquet(f"{self.root}/{folder}")
        finally:
            changed.unpersist()
        made = {b: f"{folder}/{BUCKET}={b}" for b in touched}
        self.files.publish(f"versions/{batch}", json.dumps(folders | made))
        for name in self.replaced:
            self.files.remove(name)
        self.replaced = [n for n in (*before, f"versions/{number}") if n in self.own]
        self.own = (self.own | {*made.values(), f"versions/{batch}"}) - {*self.replaced}

    def _without(self, old: DataFrame, changed: DataFrame) -> DataFrame:
        """Rows of ``old`` whose keys don't occur in ``changed``."""
        new = changed.select(*(F.col(k).alias(f"_new_{k}") for k in self.keys))
        same = F.lit(True)
        for k in self.keys:
            same &= F.col(k).eqNullSafe(F.col(f"_new_{k}"))
        return old.join(new, same, "left_anti")


def current_version(files: _Files) -> tuple[int, dict[str, str]]:
    """The number of the last batch, -1 if there is none, and the folder of each bucket."""
    number = max(map(int, files.names("versions")), default=-1)
    return number, json.loads(files.read(f"versions/{number}")) if number >= 0 else {}


def read_keyed_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current rows of the table at ``root``; none before its first batch."""
    _, folders = current_version(_Files(spark, root))
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{root}/{f}" for f in folders.values()))
