"""A stored table of rows by trip, of which an update replaces only the buckets it touches.

Rows lie in a fixed number of buckets by a hash of the trip. An update writes
the buckets of the changed trips to a new folder. Then one manifest row, which
names the folder of every bucket, makes the new version count. Readers of the
version before are not disturbed, and an update that was cut short leaves no
trace in the table. A job keeps its own progress in the manifest as well, so
table and progress never disagree. Folders of old versions stay until somebody
clears them away.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.schema import TRIP
from roadlens.sources.stored import read_stored

BUCKET = "bucket"
BUCKETS = 64
_MANIFEST = "version int, progress string, folders map<int, string>"


def bucket_of(trip: str = TRIP, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(trip), F.lit(buckets)).cast("int")


class TripTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.buckets = spark, path, schema, buckets
        last = read_stored(spark, f"{path}/manifest", _MANIFEST).orderBy(F.desc("version")).first()
        self.version: int = last["version"] if last else 0
        self.progress: dict = json.loads(last["progress"]) if last else {}
        self.folders: dict[int, str] = dict(last["folders"]) if last else {}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        wanted = self.folders.keys() if buckets is None else self.folders.keys() & set(buckets)
        paths = [f"{self.path}/{self.folders[k]}/{BUCKET}={k}" for k in sorted(wanted)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def touched(self, trips: DataFrame) -> list[int]:
        """The buckets of some trips."""
        return [r[0] for r in trips.select(bucket_of(TRIP, self.buckets)).distinct().collect()]

    def replace(self, trips: DataFrame, rows: DataFrame, progress: dict) -> None:
        """Put ``rows`` in place of all rows of ``trips``, and note the job's progress; a trip without new rows goes."""
        touched, folder = self.touched(trips), uuid.uuid4().hex
        left = self.read(touched).join(trips, TRIP, "left_anti")
        new = left.unionByName(rows.select(left.columns)).withColumn(BUCKET, bucket_of(TRIP, self.buckets))
        new.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        files = self.spark.read.schema(new.schema).parquet(f"{self.path}/{folder}").inputFiles()
        filled = {int(re.search(rf"/{BUCKET}=(\d+)/", f)[1]) for f in files}
        self.folders = {k: f for k, f in self.folders.items() if k not in touched} | dict.fromkeys(filled, folder)
        self.progress, self.version = progress, self.version + 1
        row = self.spark.createDataFrame([(self.version, json.dumps(progress), self.folders)], _MANIFEST)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
