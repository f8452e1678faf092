"""Output folders and temporary stages on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gradewise.session import checkpoint_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its scheme names."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def refuse_existing(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise before any work if one of ``paths`` already exists.

    Output folders are never replaced: a rerun into the same folders fails
    and leaves them unchanged.
    """
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise FileExistsError(f"output already exists: {', '.join(taken)}")


def join_path(base: str, *parts: str) -> str:
    """``base/part/...`` without doubled slashes."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


@contextmanager
def job_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a DataFrame down once and reads it back, for the length of one job.

    The Parquet files lie in a new folder under the shared checkpoint folder,
    which is removed when the job ends or fails.
    """
    folder, numbers = join_path(checkpoint_dir(spark), f"job-{uuid.uuid4().hex}"), count()

    def stage(df: DataFrame) -> DataFrame:
        path = join_path(folder, str(next(numbers)))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        fs, made_here = _fs_path(spark, folder)
        fs.delete(made_here, True)
