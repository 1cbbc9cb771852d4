"""Ask questions about word sequences across all documents without sending the sequences to one place.

Documents are dealt into groups of about equal size. Each group sums up what it
holds as sorted keys, 64-bit hashes of word sequences, and sends every key to
the bucket that is in charge of it. The bucket sees all groups that hold the
key and answers those that need to know. A key therefore travels once per
group, however many documents share it, and no task sees more than its share.

Both ways a message is one row: ``bucket`` and ``grp`` say where it goes and
where it comes from, and the binary columns are arrays of one length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlens.llm.tokens import slices, split_words

MESSAGE = "bucket int, grp int, kind int, keys binary, first binary, second binary"
#: Stands for a document without an id; it comes after every other.
NO_ID = np.iinfo(np.int64).max


def deal(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """Add the group of each document as ``_grp``; there is one group for each shuffle partition."""
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.withColumn("_grp", F.pmod(F.xxhash64(key, text), F.lit(count)).cast("int")), count


def ids(table: pa.Table, key: str) -> np.ndarray:
    return table.column(key).cast(pa.int64()).fill_null(NO_ID).to_numpy()


def group_words(table: pa.Table, text: str, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of a group of texts, and the text it belongs to."""
    hashes, rows, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], 0
    for batch in slices(table.to_batches(), text):
        words = split_words(batch.column(text), lower=lower)
        hashes.append(words.hashes())
        rows.append((words.row + done).astype(np.int32))
        done += len(batch)
    return np.concatenate(hashes), np.concatenate(rows)


def messages(to: np.ndarray, sender: np.ndarray | int, kind: int, keys: np.ndarray, *values: np.ndarray, reply: bool = False) -> pa.Table:
    """One row for each receiver (and sender), in the order that the arrays have."""
    sender = np.broadcast_to(np.asarray(sender, np.int32), to.shape)
    order = np.lexsort((sender, to))
    to, sender = to[order], sender[order]
    cut = np.flatnonzero(np.r_[True, (to[1:] != to[:-1]) | (sender[1:] != sender[:-1])]) if len(to) else np.zeros(0, int)
    ends = np.r_[cut[1:], len(to)]
    columns = [[x[order][a:b].tobytes() for a, b in zip(cut, ends, strict=False)] for x in (keys, *values)]
    columns += [[b""] * len(cut)] * (3 - len(columns))
    bucket, grp = (sender, to) if reply else (to, sender)
    head = [pa.array(bucket[cut], pa.int32()), pa.array(grp[cut], pa.int32()), pa.array(np.full(len(cut), kind), pa.int32())]
    return pa.table([*head, *(pa.array(c, pa.binary()) for c in columns)], names=["bucket", "grp", "kind", "keys", "first", "second"])


def nothing(schema: StructType) -> pa.Table:
    """An empty table with the columns of a Spark schema."""
    return to_arrow_schema(schema).empty_table()


def unpack(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def senders(table: pa.Table, dtype: type) -> np.ndarray:
    """The group that each key of the messages comes from."""
    sizes = [len(x.as_py()) // np.dtype(dtype).itemsize for x in table.column("keys")]
    return np.repeat(table.column("grp").to_numpy(), sizes)


def ask(sent: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Let each bucket answer the messages that it got."""
    return sent.groupBy("bucket").applyInArrow(answer, MESSAGE)


def runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]) if len(sorted_keys) else np.zeros(0, np.int64)


def look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted array ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys
