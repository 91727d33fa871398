"""Session settings and the shared folder that jobs write their tables to.

Jobs store intermediate and final tables under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), so lineage
can be cut and executors lost mid-job do not force a recompute from the raw
files.  Only when that setting is absent, as in a local test session, does the
library pick a fresh local folder itself.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
import zlib

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar maths, adaptive re-planning
# (runtime broadcast of small sides, skew splitting, partition coalescing),
# and microsecond Parquet timestamps so time filters push down to the scan.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs assume; returns the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new local folder is chosen and registered as
    the checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return str(sc.getCheckpointDir() or root).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="gemstar-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return str(sc.getCheckpointDir() or root).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/gemstar-runs/{job}-{uuid.uuid4().hex[:12]}"


def unique_name() -> str:
    """A name that no other file or folder has."""
    return uuid.uuid4().hex


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)


def file_states(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number of files at or below ``path``, their bytes, and a digest of all names, lengths and times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(conf)
    files, size, digest = 0, 0, 0
    if fs.exists(jpath):
        found = fs.listFiles(jpath, True)
        while found.hasNext():
            state = found.next()
            files, size = files + 1, size + state.getLen()
            digest ^= zlib.crc32(f"{state.getPath()} {state.getLen()} {state.getModificationTime()}".encode())
    return files, size, digest


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(conf)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    out = jpath.getFileSystem(conf).create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file whole, in one step; False when it exists already."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.draft")
    target = jvm.org.apache.hadoop.fs.Path(path)
    write_marker(spark, draft.toString(), text)
    option = jvm.org.apache.hadoop.fs.Options.Rename
    never_replace = spark.sparkContext._gateway.new_array(option, 1)
    never_replace[0] = option.NONE
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(draft, target, never_replace)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        draft.getFileSystem(conf).delete(draft, False)
        return False
    return True


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a file, read through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = jpath.getFileSystem(conf).open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def utc(*args: int) -> _dt.datetime:
    """A timezone-aware UTC datetime, for run times and as-of parameters."""
    return _dt.datetime(*args, tzinfo=_dt.timezone.utc)


def default_as_of() -> _dt.datetime:
    return _dt.datetime.now(tz=_dt.timezone.utc).replace(microsecond=0)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    A reliable checkpoint keeps partitioning and row order within partitions,
    and survives executor loss; it needs :func:`checkpoint_root` to be set.
    The input is persisted while the checkpoint is written, so it is
    computed once rather than once for the count and again for the write.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()

