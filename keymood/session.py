"""Spark session utilities for parallelism, shared storage, materialization and caching."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keymood.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
JSON_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

_scratch_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def prepare_for_json(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. The decoders require this session-level setting."""
    spark.conf.set(JSON_DUPLICATE_KEYS_SETTING, "true")


def is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder, which is removed when it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = f"file://{tempfile.mkdtemp(prefix='keymood-')}"
    Folder(spark, temp_dir).delete_on_exit()
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/keymood/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to the shared directory and read it back.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate size
    statistics. The files are deleted by `release` or when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_folders[materialized_df] = Folder(spark, path)
    _scratch_folders[materialized_df].delete_on_exit()
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result, which must not be read again. No-op for other DataFrames."""
    if folder := _scratch_folders.pop(df, None):
        folder.delete()


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, and release the previous one."""
    next_df = materialize(next_df)
    release(previous_df)
    return next_df


def create_small_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan for expensive per-row work, but only if it would leave at least half the cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Balance a scan across all cores regardless of file layout, for work that costs far more than the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        parallelism * max(1, math.ceil(df.rdd.getNumPartitions() / parallelism))
    )
