"""Session and storage helpers.

Jobs that write tables (features, labels, models, stream checkpoints) put them
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that
every executor and a restarted driver see the same files. A session without
that setting gets a private folder only when it runs in local mode.
"""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("roadlens")


def build_session(app_name: str = "roadlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting guards joins on hot trip ids. The session
    time zone is UTC because the arrival timestamps are UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a private temporary
    folder is made and registered as the checkpoint folder; on a cluster an
    unset setting is an error, since a machine-local folder is not shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        base = tempfile.mkdtemp(prefix="roadlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def source_key(source: str) -> str:
    """A short folder name standing for one data source path."""
    return hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:16]


def work_dir(spark: SparkSession, *parts: str, source: str | None = None) -> str:
    """A folder for one job's tables and progress.

    Jobs that keep state between batches (batch logs, stream checkpoints) name
    their ``source``: a run that is started again, in this application or a
    later one, goes on where the last one stopped. Without a source the folder
    is private to this application.
    """
    key = source_key(source) if source else spark.sparkContext.applicationId
    return "/".join([shared_dir(spark), "roadlens", key, *parts])


def stored(df: DataFrame) -> DataFrame:
    """The rows as written once to a new folder of this application; they take less room there than a checkpoint."""
    path = work_dir(df.sparkSession, "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def artifact_dir(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder for artifacts derived from one data source (models, selections).

    Unlike ``work_dir`` it is shared by later runs on the same source, so a
    saved model can be loaded by a scoring run that did not train it.
    """
    return "/".join([shared_dir(spark), "roadlens", "artifacts", source_key(source), *parts])


def table_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A short name for the present state of some tables: their files, sizes and times of change."""
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append((name, file.getPath().getName(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:16]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def table_path(data_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
