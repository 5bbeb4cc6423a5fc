"""Utilities for staging intermediate tables in shared storage and running writes concurrently."""

import atexit
import contextvars
import functools
import shutil
import tempfile
import uuid
import weakref
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from placegraph.errors import PlacegraphError
from placegraph.sources import folders

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

# Rows can be megabytes in size, so the writer must check the page size after every row.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}

_staged_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_job_stages: contextvars.ContextVar[list[DataFrame]] = contextvars.ContextVar(
    "job_stages"
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, in the shared folder named by `spark.checkpoint.dir`.

    Only a local session may go without that setting. It gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise PlacegraphError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _get_local_scratch_dir()
    return f"{root.rstrip('/')}/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


@functools.cache
def _get_local_scratch_dir() -> str:
    scratch_dir = tempfile.mkdtemp(prefix="placegraph-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    return scratch_dir


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` to a staging table and return a DataFrame that reads it.

    The table survives executor loss, truncates the lineage, and gives the optimizer accurate size
    statistics, so downstream joins broadcast it only if it is actually small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_paths[staged_df] = path
    _job_stages.get([]).append(staged_df)
    return staged_df


def stage_with_metrics(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage `rows` and, in the same pass, compute named aggregates over them."""
    observation = Observation()
    staged_df = stage(
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return staged_df, observation.get


def stage_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage `rows` and, in the same pass, count those matching `condition` (all by default)."""
    count_expr = F.count("*") if condition is None else count_if(condition)
    staged_df, metrics = stage_with_metrics(rows, count=count_expr)
    return staged_df, metrics["count"]


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `stage`. Other DataFrames are ignored."""
    for df in dfs:
        if path := _staged_paths.pop(df, None):
            spark = df.sparkSession
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def releases_stages(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to delete its staging tables on exit, except those its result depends on.

    The result must be either a DataFrame or a value that contains no DataFrames.
    """

    @functools.wraps(job)
    def wrapper(*args, **kwargs):
        staged_dfs, result = [], None
        token = _job_stages.set(staged_dfs)
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _job_stages.reset(token)
            input_files = (
                result.inputFiles()
                if staged_dfs and isinstance(result, DataFrame)
                else []
            )
            input_path_parts = {
                part for file in input_files for part in file.split("/") if part
            }
            for staged_df in staged_dfs:
                if (
                    _staged_paths.get(staged_df, "").rpartition("/")[2]
                    in input_path_parts
                ):
                    _job_stages.get([]).append(staged_df)
                else:
                    release_staged(staged_df)

    return wrapper


class RollingStage:
    """Stage the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._latest: list[DataFrame] = []

    def advance(
        self, rows: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Stage the next state and count the rows matching `condition` (all by default).

        The previous state is deleted and can no longer be read.
        """
        state_df, count = stage_with_count(rows, condition)
        release_staged(*self._latest)
        self._latest = [state_df]
        return state_df, count


def stage_by_date(rows: DataFrame, date_col: str) -> tuple[DataFrame, list[date]]:
    """Stage `rows` partitioned by `date_col`; return the table and its dates in ascending order.

    Partition pruning then lets per-date processing read each row once rather than once per date.
    """
    staged_df = stage(rows, date_col)
    partition_names = folders.glob_paths(
        rows.sparkSession, _staged_paths[staged_df], f"{date_col}=*"
    )
    return staged_df, [
        date.fromisoformat(name.removeprefix(f"{date_col}="))
        for name in partition_names
    ]


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], task: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run `task` on each item concurrently, so small jobs use the slots large ones leave idle.

    Waits for all tasks to finish, then raises the first error if any failed.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(task),
                item,
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
