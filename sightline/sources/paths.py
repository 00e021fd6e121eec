"""File-system checks through Spark's Hadoop configuration, so they work on any storage Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = file_system(spark, path)
    return bool(fs.exists(jvm_path))


def subfolders(spark: SparkSession, path: str, files: bool = False) -> list[str]:
    """Names of the folders (or files) right under ``path``, sorted; none if it doesn't exist."""
    fs, jvm_path = file_system(spark, path)
    if not fs.exists(jvm_path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jvm_path) if s.isDirectory() != files)
