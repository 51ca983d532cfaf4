"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="moodmix-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/moodmix-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate its lineage, for results read more than once."""
    get_checkpoint_dir(rows.sparkSession)
    # toDF assigns new attribute IDs, so joining the result to its source is not ambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def save_and_reload(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, for use in iterative self-joins.

    A checkpoint from ``materialize`` inherits its plan's size estimate, and joins multiply
    estimates. After a dozen iterations the estimate has millions of digits and query planning
    stalls. Reading from Parquet gives the optimizer the actual size.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
