"""Scratch storage for intermediate results, shared by all executors."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugeline.session import is_local
from gaugeline.sources.folders import Folder, OwnedFolder


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _get_scratch_root(spark: SparkSession, root: str) -> Folder:
    folder = OwnedFolder(Folder(spark, root), prefix="gaugeline")
    folder.remove_at_exit()
    return folder


def get_scratch_path(spark: SparkSession, name: str) -> str:
    """Return the path of ``name`` in this application's scratch directory (deleted on exit)."""
    return f"{_get_scratch_root(spark, get_shared_root(spark)).path}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so a join broadcasts the result only if it is actually small.
    """
    spark = df.sparkSession
    path = get_scratch_path(spark, f"rows-{uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
