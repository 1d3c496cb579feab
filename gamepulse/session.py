"""Session settings and shared-folder helpers.

Jobs run with the session time zone in UTC (every instant in the data is UTC) and adaptive query
execution on, so that shuffle partition counts, broadcast decisions and skewed joins are settled at
run time from measured sizes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "gamepulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def shared_folder_or_none(spark: SparkSession) -> str | None:
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/") if folder else None


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or cut lineage put them here, never in a machine-local
    temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register ``spark.checkpoint.dir`` with the context so that ``DataFrame.checkpoint`` works."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def output_root(spark: SparkSession) -> str:
    """Where jobs write tables when the caller names no folder: the shared checkpoint folder, else the
    session's SQL warehouse location (both are cluster-wide on a real deployment)."""
    folder = shared_folder_or_none(spark)
    if folder:
        return folder
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/gamepulse"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's output."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def completed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` that hold a finished Spark write (a ``_SUCCESS`` marker), sorted."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    done = []
    for status in fs.listStatus(hpath):
        sub = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(sub, "_SUCCESS")):
            done.append(sub.toString())
    return sorted(done)


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and hold a finished Spark write, sorted."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(marker) or [])


def folder_state(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and newest change of everything directly in a folder; differs once new files land."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return ()
    return tuple(sorted((entry.getPath().getName(), fs.getContentSummary(entry.getPath()).getLength(),
                         entry.getModificationTime()) for entry in fs.listStatus(folder)))
