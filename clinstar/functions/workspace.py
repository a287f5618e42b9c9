"""Where jobs put the tables they write between steps.

Intermediate tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so any executor can read them back after a loss.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}

# Folders that this run has made, by the table build that they were made for.
_MADE: dict[str, set[str]] = {}
_BUILDING: ContextVar[str | None] = ContextVar("building", default=None)
_IN_PROGRESS: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster; "
            "intermediate tables cannot live on one machine's disk"
        )
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="clinstar-")
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def new_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the shared root."""
    path = f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if build := _BUILDING.get():
        _MADE[build].add(path)
    return path


@contextmanager
def folders_for(build: str) -> Iterator[None]:
    """Note the folder ``build`` and all that ``new_path`` gives meanwhile as made for that build."""
    _MADE.setdefault(build, {build})
    _IN_PROGRESS.add(build)
    token = _BUILDING.set(build)
    try:
        yield
    finally:
        _BUILDING.reset(token)
        _IN_PROGRESS.discard(build)


def finished_builds(root: str) -> list[str]:
    """Builds under ``root`` that this run made and has stopped writing, published or not."""
    return sorted(b for b in _MADE if b.startswith(f"{root}/") and b not in _IN_PROGRESS)


def remove_build(spark: SparkSession, build: str) -> None:
    """Delete what this run made for ``build``. Folders of other runs are never touched."""
    for path in sorted(_MADE.pop(build, ())):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_log(spark: SparkSession, path: str, columns: str) -> list[Row]:
    """The rows of a small log; none if nothing has been logged."""
    try:
        return spark.read.schema(columns).json(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def append_log(spark: SparkSession, path: str, columns: str, *values: object) -> None:
    """Add one row to a small log: readers see it whole or not at all."""
    spark.createDataFrame([values], columns).coalesce(1).write.mode("append").json(path)
