"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from storeflow.toolkit import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_job_scratch_folders: ContextVar[list[Scratch]] = ContextVar("made_by_job")


def shared_folder(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storeflow-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return folders.join(shared_folder(spark), f"storeflow-{label}-{uuid.uuid4().hex}")


class Scratch:
    """Private temporary directory for a job's intermediate tables.

    As a context manager, it is deleted on exit. Otherwise it is deleted when the enclosing `cleans_up_scratch`
    job ends or, if there is none, when the application exits. It only deletes the directory it created.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "scratch")
        self._made = None
        _job_scratch_folders.get([]).append(self)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and return a DataFrame backed by the written files.

        Unlike a cache or checkpoint, Parquet gives Spark accurate size statistics for broadcast
        decisions and allows column pruning on later reads.
        """
        if self._made is None:
            fs, path = self._made = folders.hadoop_path(self._spark, self._folder)
            fs.mkdirs(path)
            fs.deleteOnExit(path)
        location = folders.join(self._folder, uuid.uuid4().hex)
        rows.write.parquet(location)
        return self._spark.read.schema(rows.schema).parquet(location)

    def measured(self, rows: DataFrame) -> DataFrame:
        """Materialize the small side of a join, unless its size estimate is already within the broadcast threshold.

        Spark estimates the size of a filter or aggregate from its input, so it would otherwise shuffle
        the large side before discovering that the small side could have been broadcast.
        """
        return rows if fits_broadcast(rows) else self.keep(rows)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        if self._made is not None:
            (fs, path), self._made = self._made, None
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


def cleans_up_scratch(job: Callable) -> Callable:
    """Decorate a job to delete its scratch tables when it ends. The job's result must not depend on them."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        token = _job_scratch_folders.set(scratch_dirs := [])
        try:
            return job(*args, **kwargs)
        finally:
            _job_scratch_folders.reset(token)
            for scratch in scratch_dirs:
                scratch.close()

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a new scratch directory, so the caller can read the result later."""
    return Scratch(rows.sparkSession).keep(rows)


def measured(rows: DataFrame) -> DataFrame:
    """Apply `Scratch.measured` in a new scratch directory, so the caller can read the result later."""
    return Scratch(rows.sparkSession).measured(rows)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a file scan, this is the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within spark.sql.autoBroadcastJoinThreshold."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
