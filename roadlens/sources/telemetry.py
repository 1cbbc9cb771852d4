"""Raw sensor readings: schema-checked scans and unions of splits.

The eleven reading columns are fixed. A source is accepted only when its
first eleven column names equal the fixed names in the fixed order; anything
else is refused instead of being read by position, which would silently put
values into the wrong columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.schema import READING_COLUMNS, READING_SCHEMA, TIME_COLUMNS


class SchemaMismatch(ValueError):
    """A reading source whose header differs from the fixed layout."""


def check_header(names: Sequence[str], expected: Sequence[str] = READING_COLUMNS) -> None:
    """Raise ``SchemaMismatch`` unless ``names`` starts with ``expected``."""
    head = list(names[: len(expected)])
    if head != list(expected):
        raise SchemaMismatch(
            f"reading columns {head} differ from the fixed layout {list(expected)}")


def read_readings(spark: SparkSession, path: str | Sequence[str], fmt: str = "parquet",
                  keep_times: bool = False) -> DataFrame:
    """Read reading files and return typed rows.

    ``fmt`` is ``parquet`` (the stored tables) or ``csv`` (raw part files with a
    header line). Values are kept exactly as stored; blanks become NULL. The
    arrival timestamps ``event_ts`` and ``recv_ts`` are kept when
    ``keep_times`` is set and the source has them.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if fmt == "csv":
        header = (spark.read.option("header", True).option("inferSchema", False)
                  .csv(paths).columns)
        check_header(header)
        schema = T.StructType(list(READING_SCHEMA.fields))
        extra = [c for c in TIME_COLUMNS if c in header[len(READING_COLUMNS):]]
        for c in header[len(READING_COLUMNS):]:
            schema = schema.add(c, "timestamp" if c in TIME_COLUMNS else "string")
        # enforceSchema=False makes Spark compare every file's header with the schema.
        df = (spark.read.schema(schema).option("header", True)
              .option("enforceSchema", False).option("mode", "PERMISSIVE").csv(paths))
    elif fmt == "parquet":
        df = spark.read.parquet(*paths)
        check_header(df.columns)
        extra = [c for c in TIME_COLUMNS if c in df.columns]
    else:
        raise ValueError(f"unsupported reading format {fmt!r}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in READING_SCHEMA.fields]
    if keep_times:
        cols += [F.col(c).cast("timestamp").alias(c) for c in extra]
    return df.select(*cols)


def union_splits(parts: Iterable[tuple[str, DataFrame]], tag: str = "split") -> DataFrame:
    """Union reading sets by column name, tagging each row with its origin."""
    out = None
    for name, df in parts:
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no reading sets to union")
    return out
