"""Where jobs write, and atomic, versioned table writes on a Hadoop file system.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local session without such a folder gets a
fresh local folder registered as its checkpoint folder; a cluster session
without one is an error, since a machine-local folder is not shared.
File-system calls go through Hadoop's ``FileSystem`` so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up locally if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="cohortlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, which later applications find again.

    Spark gives each application a subfolder of its own for checkpoints.
    """
    own = checkpoint_root(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root.

    Without ``run_id`` every call gets a new folder, so no run ever overwrites
    another's files.
    """
    return f"{checkpoint_root(spark)}/cohortlens/{job}/{run_id or uuid.uuid4().hex}"


class HadoopFS:
    """Small wrapper over Hadoop's FileSystem for existence, listing and renames."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._Path(path)))

    def is_file(self, path: str) -> bool:
        fs = self._fs(path)
        p = self._Path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())

    def mtime(self, path: str) -> int:
        """Modification time (ms) of a file or a table folder, 0 if it is absent.

        For a folder the later of its own time and that of its ``_SUCCESS``
        marker, which every committed write renews; the files are not listed.
        """
        fs = self._fs(path)
        found = [p for p in (self._Path(path), self._Path(f"{path}/_SUCCESS")) if fs.exists(p)]
        return max((int(fs.getFileStatus(p).getModificationTime()) for p in found), default=0)

    def list_names(self, path: str) -> list[str]:
        fs = self._fs(path)
        p = self._Path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def rename(self, src: str, dst: str) -> bool:
        fs = self._fs(src)
        parent = self._Path(dst).getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        return bool(fs.rename(self._Path(src), self._Path(dst)))

    def touch(self, path: str) -> bool:
        """Create an empty file; False if it already existed."""
        fs = self._fs(path)
        p = self._Path(path)
        parent = p.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        return bool(fs.createNewFile(p))


def write_atomically(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` so that ``path`` is either absent or complete.

    The data goes to a sibling folder first and is renamed into place after
    the job commits; an interrupted write leaves only the sibling behind.  An
    existing ``path`` is left untouched, and the data stays in the sibling.
    Returns the folder that holds this call's data.
    """
    spark = df.sparkSession
    fs = HadoopFS(spark)
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    df.write.format(fmt).options(**options).mode("errorifexists").save(staging)
    return path if not fs.exists(path) and fs.rename(staging, path) else staging


def write_version(df: DataFrame, folder: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the newest version of the table in ``folder`` and return its path.

    Earlier versions stay.  A version counts once its write has committed, so a stop
    never leaves a partial table in place of a complete one.  The rows are counted as
    they are written, and an empty file beside the versions names the count.
    """
    version, seen = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}", Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format(fmt).options(**options).save(f"{folder}/{version}")
    HadoopFS(df.sparkSession).touch(f"{folder}/_rows/{version}.{seen.get['rows']}")
    return f"{folder}/{version}"


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The path of the newest committed version in ``folder``."""
    fs = HadoopFS(spark)
    versions = sorted((n for n in fs.list_names(folder) if n.startswith("v-")), reverse=True)
    return next((f"{folder}/{v}" for v in versions if fs.exists(f"{folder}/{v}/_SUCCESS")), None)


def rows_written(spark: SparkSession, version: str) -> int | None:
    """How many rows were counted while ``version`` was written; None if the writer stopped before it said so."""
    folder, _, name = version.rpartition("/")
    found = [n for n in HadoopFS(spark).list_names(f"{folder}/_rows") if n.startswith(f"{name}.")]
    return int(found[0].rpartition(".")[2]) if found else None


def lasting_folder(spark: SparkSession, job: str, *inputs: object) -> str:
    """A folder for ``job`` over ``inputs`` that a later session finds again, so that a stopped job resumes."""
    key = hashlib.sha256("|".join(map(str, inputs)).encode()).hexdigest()[:16]
    return f"{lasting_root(spark)}/cohortlens/{job}/{key}"
