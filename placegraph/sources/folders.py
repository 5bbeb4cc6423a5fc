"""Folder utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Spark writes this marker to the output folder once every task of a write has committed.
_SUCCESS_MARKER = "_SUCCESS"


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the `_SUCCESS` marker even if the cluster has disabled it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under `folder` that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{escape_glob(folder)}/{pattern}")
    statuses = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    )


def list_committed_subfolders(
    spark: SparkSession, folder: str, pattern: str
) -> list[str]:
    """Return the sorted names of committed subfolders that match a glob pattern."""
    return [
        marker_path.split("/")[0]
        for marker_path in glob_paths(spark, folder, f"{pattern}/{_SUCCESS_MARKER}")
    ]


def list_committed_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each version, in ascending order, to its latest committed `version=<n>` subfolder."""
    attempts = sorted(
        (int(name.removeprefix("version=")), len(name), name)
        for name in list_committed_subfolders(spark, folder, "version=*")
    )
    return {version: f"{folder}/{name}" for version, _, name in attempts}


def new_version_path(spark: SparkSession, folder: str, version: int) -> str:
    """Return an unused path for a version. Each retry adds a leading zero to the number.

    Partial output from an interrupted write is therefore never deleted, and its straggler tasks
    cannot add files to the next attempt.
    """
    padded_version = str(version)
    while glob_paths(spark, folder, f"version={padded_version}"):
        padded_version = f"0{padded_version}"
    return f"{folder}/version={padded_version}"
