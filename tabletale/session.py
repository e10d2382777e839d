"""Session helpers: where reliable checkpoints and written stages go."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


class CheckpointFolderMissing(RuntimeError):
    """No checkpoint folder is configured on a cluster session."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``.

    A cluster must name a shared folder; only a local-mode session without
    one gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabletale-checkpoint-"))
        return sc.getCheckpointDir()
    raise CheckpointFolderMissing("set spark.checkpoint.dir to a folder shared by the cluster")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_columns(df: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
    """Like :func:`reliable_checkpoint`, but stored by column: later steps read only the columns that they use.

    The files go when the Python process ends, or as soon as a later stage is
    written ``instead_of`` this one, which must not be used any more.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/columns-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    atexit.register(_remove, spark, folder)
    staged = spark.read.schema(df.schema).parquet(folder)
    _folders[staged] = folder
    if instead_of is not None:
        _remove(spark, _folders.pop(instead_of))
    return staged


#: Where the stages that are still in use were written by :func:`stage_columns`.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`stage_columns` wrote, unless the session has already ended."""
    if spark.sparkContext._jsc is not None:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
