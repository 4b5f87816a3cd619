"""Where jobs write their tables: under the cluster's shared checkpoint folder.

Jobs that write tables (exports, quarantine tables, merged tables) and jobs
that cut lineage with ``checkpoint()`` use the folder named by the session's
``spark.checkpoint.dir``, which must be shared storage on a cluster. A session
without one uses a folder of its warehouse, which is shared as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one inside its warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the work root."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from a fresh folder, so that plans which use it several times work it out once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the blocks survive the loss of the executors
    that computed them.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
