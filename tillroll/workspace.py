"""Where jobs put their outputs and intermediate tables.

Jobs never invent a folder. They use the shared one that the cluster names in
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory) and stop
if there is none. Every run writes its outputs to a new folder,
``<folder>/tillroll-output/<job>/<id>``, so earlier results stay readable.
Intermediate tables go to ``<folder>/tillroll-stage/<id>``. Those of a job marked
``self_contained`` go when it returns; ``release`` removes one earlier, and any others
go when Python exits.
"""

from __future__ import annotations

import atexit
import functools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders of the tables staged by this process, with their session.
_staged: dict[str, SparkSession] = {}
#: Folders staged since the innermost ``temporary_tables`` began in this thread.
_opened: ContextVar[list[str] | None] = ContextVar("opened", default=None)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, intermediate tables and job outputs."""
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for intermediate tables and outputs")
    return found.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of a job."""
    return f"{work_dir(spark)}/tillroll-output/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and read it back.

    Later stages read the stored table instead of replaying ``df``'s plan;
    the table survives the loss of the executors that computed it, is
    compressed and columnar, and gives the planner its real size.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/tillroll-stage/{uuid.uuid4().hex}"
    _staged[path] = spark
    if (opened := _opened.get()) is not None:
        opened.append(path)
    df.write.mode("errorifexists").parquet(path)
    table = spark.read.parquet(path)
    table._staged_path = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove staged tables, given as ``cut_lineage`` returned them. Nothing may read them afterwards."""
    for table in tables:
        _remove(table._staged_path)


@contextmanager
def temporary_tables() -> Iterator[list[str]]:
    """Remove the tables staged inside the block when it ends. Gives their folders."""
    opened: list[str] = []
    token = _opened.set(opened)
    try:
        yield opened
    finally:
        _opened.reset(token)
        for path in opened:
            _remove(path)


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A job of ``(spark, ...)`` that leaves no intermediate table behind.

    A result that may still read such tables is stored as an output of the job first. Called by
    another job of this kind, it leaves that to the caller.
    """
    @functools.wraps(job)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if _opened.get() is not None:
            return job(spark, *args, **kwargs)
        with temporary_tables() as opened:
            result = job(spark, *args, **kwargs)
            if _staged.keys() & opened:
                path = f"{output_dir(spark, job.__name__)}/result"
                result.write.parquet(path)
                result = spark.read.parquet(path)
            return result

    return run


def _remove(path: str) -> None:
    spark = _staged.pop(path, None)
    if spark is not None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@atexit.register
def _remove_all() -> None:
    for path in list(_staged):
        try:
            _remove(path)
        except Exception:
            return  # the JVM has gone already
