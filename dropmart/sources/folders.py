"""Utilities for the cluster's shared file system and for materializing intermediate results."""

import re
import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.session import session_settings

# Shuffle files are not needed once a result is materialized, but by default Spark keeps them until
# the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    if not matches:
        return []
    # Concatenate the paths in the JVM to avoid one Py4J round trip per path.
    return spark._jvm.scala.Predef.genericWrapArray(matches).mkString("\0").split("\0")


def list_file_versions(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of a file or a folder's data files."""
    files = spark.read.format("binaryFile").load(location)
    return files.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )


def hash_file_versions(spark: SparkSession, location: str) -> str:
    """Return a short hash of the file metadata from :func:`list_file_versions`."""
    digest = F.hex(F.zeroifnull(F.bit_xor(F.xxhash64("path", "length", "modified"))))
    return list_file_versions(spark, location).agg(digest).first()[0]


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a file."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as file:
        return file.readAllBytes().decode()


def rename_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Replace ``old_suffix`` with ``new_suffix`` on Spark output files, skipping empty files."""
    file_system, pattern = _get_fs_and_path(spark, f"{folder}/*{old_suffix}")
    for status in file_system.globStatus(pattern):
        if status.getLen():
            new_path = status.getPath().toString().removesuffix(old_suffix) + new_suffix
            if not file_system.rename(
                status.getPath(), _get_fs_and_path(spark, new_path)[1]
            ):
                raise OSError(f"Could not name a written file {new_path}")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is accessible to all executors and deleted on application exit."""
    folder = f"{_get_shared_root(spark)}/dropmart-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch folder."""
    return out_dir or create_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage and is resilient to executor loss. Unlike a checkpoint, the table
    supports column pruning and gives the optimizer accurate size statistics, so it is broadcast
    if and only if it is small.
    """
    return _write_and_read_back(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows"
    )


class Scratch:
    """Context manager for large intermediate tables that are deleted on exit.

    Use :meth:`result` for any data that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark)
        self._parts: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` until the block exits, and delete the shuffle files immediately."""
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return _write_and_read_back(rows, f"{self._folder}/{uuid.uuid4().hex}")

    def store_parts(
        self, rows: DataFrame, partition_id: Column, num_partitions: int
    ) -> list[DataFrame]:
        """Like :meth:`store`, with one table per ``partition_id`` in ``range(num_partitions)``."""
        folder = f"{self._folder}/{uuid.uuid4().hex}"
        table_paths = {}
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            rows.withColumn("_part", partition_id).write.partitionBy("_part").parquet(
                folder
            )
        for location in (f"{folder}/_part={index}" for index in range(num_partitions)):
            file_system, path = _get_fs_and_path(self._spark, location)
            file_system.mkdirs(path)
            table_paths[self._spark.read.schema(rows.schema).parquet(location)] = (
                location
            )
        self._parts.update(table_paths)
        return list(table_paths)

    def drop_part(self, partition_df: DataFrame) -> None:
        """Delete a partition from this instance's :meth:`store_parts` before the block exits."""
        file_system, path = _get_fs_and_path(self._spark, self._parts.pop(partition_df))
        file_system.delete(path, True)

    def result(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`store`, but retain the table until the application exits."""
        with session_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            return materialize(rows)

    def close(self) -> None:
        """Delete this instance's scratch folder and all tables in it."""
        file_system, path = _get_fs_and_path(self._spark, self._folder)
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dropmart-"))
    return sc.getCheckpointDir()


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
