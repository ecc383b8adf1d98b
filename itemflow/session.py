"""Session helpers: checkpoint folder and shipping the package to Python workers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped: set[int] = set()
#: Tables written since the innermost open block of scratch_tables began.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, taking it from ``spark.checkpoint.dir`` if needed.

    Lineage cuts must land on storage every executor can read. Only a local session, whose tasks run in
    this process, gets a temporary folder if it names none; on a cluster that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured and re.fullmatch(r"local(\[.*\])?", sc.master):
        configured = tempfile.mkdtemp(prefix="itemflow-checkpoints-")
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to shared storage before running "
            "iterative jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    One job computes and writes the rows (an RDD checkpoint would compute them twice), the result
    survives the loss of any executor, and later reads get column pruning and filter pushdown. What the
    job shuffled is removed as soon as the table stands.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "itemflow-tables", uuid.uuid4().hex)
    written = _scratch.get()
    if written is not None:
        written.append(path)
    before = spark.conf.get(_RELEASE_SHUFFLES, "false")
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, before)
    # The schema is known, so reading back needs no footer scan.
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove the tables that ``cut_lineage`` writes within this block when the block ends.

    The block gets a function that writes a result as a table which outlives it; DataFrames that were not
    passed through it can't be read afterwards. Blocks can be nested: what an inner one keeps goes with
    the outer one.
    """
    outer, written = _scratch.get(), []

    def keep(df: DataFrame) -> DataFrame:
        inner = _scratch.set(outer)
        try:
            return cut_lineage(df)
        finally:
            _scratch.reset(inner)

    opened = _scratch.set(written)
    try:
        yield keep
    finally:
        _scratch.reset(opened)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def spread(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deal rows evenly over ``tasks`` tasks (one for each core by default), as for slow remote calls."""
    return df.repartition(tasks or df.sparkSession.sparkContext.defaultParallelism)


def ship_package(spark: SparkSession) -> None:
    """Make ``itemflow`` importable in Python workers, whatever their working directory."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    fd, archive = tempfile.mkstemp(prefix="itemflow-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _shipped.add(key)
