"""Intermediate tables kept in shared cluster storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cabclock.sources.filesystem import hadoop_path

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabclock-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when its ``scratch_scope`` ends or, if unscoped, on exit."""
    folder = f"{get_checkpoint_folder(spark)}/cabclock-{uuid.uuid4().hex}"
    fs, fs_path = hadoop_path(spark, folder)
    fs.mkdirs(fs_path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        fs.deleteOnExit(fs_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created inside the ``with`` block."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            fs, fs_path = hadoop_path(spark, folder)
            fs.delete(fs_path, True)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to scratch storage as Parquet.

    Unlike an RDD checkpoint, the result supports column pruning and has size statistics. The
    ``partition_by`` columns move to the end of the schema and support partition pruning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
