"""Session helpers: where durable intermediate data goes.

Dense keys and restartable loads need data that survives a lost executor, so intermediate results
are stored with reliable checkpoints (or as written tables) under the folder the cluster names in
``spark.checkpoint.dir``. That setting is read from the session; only a local session without it
gets a fresh temporary folder, because a machine-local folder is invisible to other machines.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, making sure Spark checkpoints go there."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if current is None:
        if configured is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"{CHECKPOINT_CONF} is not set; a cluster needs a shared folder for checkpoints"
                )
            configured = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder, for written intermediate tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/salesmart-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only its running tasks.
    """
    spark = table.sparkSession
    path = scratch_folder(spark, purpose)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
