"""Session-level helpers: shared work folders, checked broadcasts, file moves.

Jobs that publish files need a folder every executor can reach. tidemark
takes it from the session's checkpoint directory (`spark.checkpoint.dir`, or
the one set with `SparkContext.setCheckpointDir`), which on a cluster names
shared storage. Nothing is ever written to a machine-local temporary folder.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on the rows of a dimension that may be broadcast to every task.
# A plan catalog has tens of rows; anything beyond this joins by shuffle.
BROADCAST_ROW_LIMIT = 100_000


class WorkFolderMissing(RuntimeError):
    """Raised when the session names no shared folder for job output."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as configured by the cluster."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkFolderMissing(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder on shared storage; tidemark writes job output below it"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared root for one run."""
    return f"{shared_root(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


# Dimensions whose estimated plan size is at most this are broadcast without
# counting them first.
BROADCAST_BYTE_LIMIT = 8 * 1024 * 1024


# Bytes that a dimension may have when it is measured instead of estimated.
MEASURED_BYTE_LIMIT = 128 * 1024 * 1024

# Plan nodes that can return more than they read, which the optimizer's estimates leave out.
_GROWING = re.compile(r"\b(Generate|Expand|MapInPandas|MapInArrow|FlatMap\w+)\b")


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of `df` (file sizes for scans; no job runs); None if its plan may add rows."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return None if _GROWING.search(plan.toString()) else int(str(plan.stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast only after checking that it is small.

    The optimizer's size estimate decides first (for a scan it is the size
    of the files); when it is unknown or above the byte limit, the rows and
    their bytes are counted, each task its own. A large table is returned
    unmarked and the join falls back to a shuffle (where adaptive execution can
    still split skewed keys).
    """
    estimate = estimated_bytes(df)
    if estimate is not None and estimate <= BROADCAST_BYTE_LIMIT:
        return F.broadcast(df)
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, measured = df.agg(F.count("*"), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and measured <= MEASURED_BYTE_LIMIT else df


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (e.g. a mark)."""
    row = df.first()
    return None if row is None else row[0]


class Files:
    """Small wrapper over the Hadoop FileSystem of a path.

    Used for the few steps Spark's writers do not cover: checking that a
    folder exists, listing folder names and renaming a finished folder into
    place (atomic on HDFS and local disks).
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
            if status.isDirectory()
        )

    def has_files(self, path: str) -> bool:
        """Whether a folder holds visible files itself."""
        return self.exists(path) and any(
            status.isFile() and not status.getPath().getName().startswith(("_", "."))
            for status in self._fs.listStatus(self._path(path))
        )

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def write(self, path: str, data: bytes) -> None:
        """Create the file `path`, which must not exist, with `data`."""
        out = self._fs.create(self._path(path), False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def rename(self, src: str, dst: str) -> None:
        """Move `src` to `dst`; `dst` must not exist (no nesting, no merge)."""
        if self.exists(dst):
            raise FileExistsError(dst)
        parent = self._path(dst).getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")


def ship_package(spark: SparkSession) -> None:
    """Make `tidemark` importable by Python workers, once per session.

    Jobs with Python functions run tidemark code on executors. Deployments
    normally ship it with `--py-files`; here the package is zipped into the
    shared folder, on whatever file system that is, and added from there.
    """
    if spark.conf.get("spark.tidemark.pyfiles", None):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    path = f"{new_run_folder(spark, 'pyfiles')}/tidemark.zip"
    Files(spark, path).write(path, packed.getvalue())
    spark.sparkContext.addPyFile(path)
    spark.conf.set("spark.tidemark.pyfiles", path)
