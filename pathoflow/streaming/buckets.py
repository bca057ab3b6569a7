"""Tables that streams keep current bucket by bucket.

A table is split into buckets by a number made of its key.  An update writes
new files for the buckets that it touches and leaves all others as they are.
A small list then records where each bucket's current files are; it appears
under the update's number by a rename, so readers see an update as a whole or
not at all, and an update that is run again after a stop does nothing twice.
Files that a later update replaced stay until the folder's owner deletes them.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathoflow.sources.curated import _path_exists, _take_name

UPDATES = "_updates"
#: Where a bucket's files are (null: it has no rows), and what they were made from.
LISTED = "bucket LONG, place STRING, source STRING"


def hash_bucket(*keys: str, buckets: int = 64) -> Column:
    """Bucket of a row by the hash of its key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


class BucketedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def _list_path(self, update: int) -> str:
        return f"{self.folder}/{UPDATES}/update={update:012d}"

    def has(self, update: int) -> bool:
        return _path_exists(self.spark, self._list_path(update))

    def newest_update(self, before: int | None = None) -> int | None:
        """The last complete update, or the last one before a given number."""
        if not _path_exists(self.spark, f"{self.folder}/{UPDATES}"):
            return None
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{UPDATES}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)
        numbers = [int(f.getPath().getName().split("=")[1]) for f in found]
        return max((n for n in numbers if before is None or n < before), default=None)

    def places(self, before: int | None = None) -> dict[int, tuple[str | None, str | None]]:
        """(place, source) of every bucket."""
        newest = self.newest_update(before)
        if newest is None:
            return {}
        return {r.bucket: (r.place, r.source) for r in
                self.spark.read.schema(LISTED).json(self._list_path(newest)).collect()}

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """Current rows of the given buckets, or of all."""
        places = self.places(before)
        wanted = places if buckets is None else [b for b in buckets if b in places]
        paths = [f"{self.folder}/{places[b][0]}/bucket={b}" for b in wanted if places[b][0]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, update: int, rows: DataFrame, bucket: Column, touched: dict[int, str | None]) -> None:
        """Make ``rows`` all that the ``touched`` buckets hold; maps each to its source."""
        if self.has(update):
            return
        place = f"files-{update:012d}-{uuid4().hex}"
        path = f"{self.folder}/{place}"
        (rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(path))
        filled = {r.bucket for r in self.spark.read.schema(f"{self.schema}, bucket LONG").parquet(path)
                  .select("bucket").distinct().collect()}
        if not filled <= touched.keys():
            raise ValueError(f"rows of untouched buckets: {sorted(filled - touched.keys())[:5]}")
        places = self.places(update) | {b: (place if b in filled else None, s) for b, s in touched.items()}
        listed = f"{path}-list"
        (self.spark.createDataFrame([(b, *where) for b, where in places.items()], LISTED)
         .coalesce(1).write.json(listed))
        _take_name(self.spark, listed, self._list_path(update))

    def merge(self, update: int, changes: DataFrame, bucket: Column,
              combine: Callable[[DataFrame], DataFrame]) -> None:
        """Add ``changes`` to the buckets they belong to; ``combine`` settles old and new rows."""
        if self.has(update):
            return
        changes = changes.persist()
        try:
            touched = [r[0] for r in changes.select(bucket.alias("bucket")).distinct().collect()]
            if touched:
                rows = combine(self.read(touched, before=update).unionByName(changes))
                self.replace(update, rows, bucket, dict.fromkeys(touched))
        finally:
            changes.unpersist()
