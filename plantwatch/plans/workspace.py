"""Where jobs that write put their tables when the caller gives no location.

Outputs go under the session's shared checkpoint folder (``spark.checkpoint.dir``
or the folder given to ``setCheckpointDir``), which on a cluster is shared
storage every executor can reach. Only when neither is set does the job fall
back to the SQL warehouse folder, and it then registers that folder as the
checkpoint directory so lineage can be cut there too.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SUBDIR = "plantwatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configuring one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_output_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{_SUBDIR}/{job}/{uuid.uuid4().hex}"


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path doesn't exist.

    Every other failure is raised, so that an unreadable table is never taken for a new one.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used to cut lineage between rounds of iterative jobs. Unlike an RDD
    checkpoint, the read-back plan carries the real file size as its statistics,
    so repeated self-joins do not compound the optimizer's size estimates.
    """
    spark = df.sparkSession
    path = new_output_root(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
