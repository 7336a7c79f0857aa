"""Durable scratch space for jobs: run folders under ``spark.checkpoint.dir``.

Iterative operators save each round's state, and jobs write their outputs,
below the checkpoint directory the cluster names in ``spark.checkpoint.dir``
(a shared file system such as HDFS or an object store).  Nothing is written
to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running "
            "iterative operators or jobs"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/graphloom/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: computed once, and safe from lost executors."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``written`` to a fresh run folder."""
    return written(df, new_run_dir(df.sparkSession, name))


def bucketed(df: DataFrame, path: str, n_buckets: int, keys: list[str]) -> DataFrame:
    """``written`` in buckets by the hash of ``keys``, for rows that are partitioned like that.

    With as many buckets as shuffle partitions, joins and aggregates on the keys read it without
    a shuffle.  Only tables can be bucketed, so it is one until it has been looked up; dropping
    it leaves the files.
    """
    spark, name = df.sparkSession, f"graphloom_{uuid.uuid4().hex}"
    df.write.mode("overwrite").format("parquet").option("path", path).bucketBy(
        n_buckets, keys).saveAsTable(name)
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    if not found.inputFiles():  # without rows there is no bucket, and no file that tells the columns
        return written(spark.createDataFrame([], found.schema), path)
    return found


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the current run."""
    fs, jpath = _fs_and_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (used to record completed batches)."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)
