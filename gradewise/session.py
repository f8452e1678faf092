"""Session settings the jobs rely on, and the shared checkpoint folder.

On a cluster the session comes from the platform; :func:`recommended_conf`
lists the settings worth having there. Adaptive execution matters most: it
coalesces small shuffle partitions, splits skewed ones (one course or file
may hold a large share of all lines), and turns a sort-merge join into a
broadcast join only after measuring the small side at run time. Forcing the
skew split lets a skewed join be split even when a later aggregate would
otherwise reuse its partitioning, at the price of one more shuffle.

Partition sizes: scans split at about 256 MB (a Parquet row group is never
split, so files should be written with row groups of that order), and
shuffle partitions are coalesced towards 256 MB. Set
``spark.sql.shuffle.partitions`` to the largest shuffle's size divided by
256 MB (about 40,000 for 10 TB of shuffle data): the de-duplication of
current lines shuffles close to the size of the scanned columns, and adaptive
execution merges the partitions of the far smaller report aggregates.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def recommended_conf() -> dict[str, str]:
    """Spark settings for the score jobs."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def create_session(app_name: str = "gradewise", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :func:`recommended_conf`, overridden by ``conf``.

    Keys in ``conf`` use underscores for dots (``spark_sql_shuffle_partitions``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = recommended_conf()
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write there. Without the
    setting, a local session (one machine, one process) gets a new folder of
    its own; on a cluster a missing setting is an error, because executors on
    other machines could not read a local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^,\]]*(,[^,\]]*)?\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="gradewise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to a new folder under the checkpoint folder, and read back.

    Cuts the lineage with files that every executor can read, so a lost
    executor costs a re-read, not a recomputation.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stage-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
