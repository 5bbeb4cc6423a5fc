"""Local Spark session for tests, and helpers for inspecting physical query plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from placegraph.session import get_session, overridden


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler and checksums; neither benefits thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(checkpoint_dir),
            # Fail on implicit cross joins, e.g. when the optimizer removes a join condition.
            "spark.sql.crossJoin.enabled": "false",
            # Results are defined in UTC. An unusual offset exposes session time zone dependencies.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def planned_queries(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the initial plan of each query in the block."""

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)
        )

    plans = []
    existing_ids = {query.executionId() for query in list_executions()}
    settings = {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.ui.explainMode": "simple",
    }
    with overridden(spark, settings):
        yield plans
    for query in list_executions():
        if query.executionId() not in existing_ids:
            plans.append(
                query.physicalPlanDescription().rpartition("== Initial Plan ==")[2]
            )


def count_scans(plans: list[str], path: str) -> int:
    """Count the FileScan nodes in `plans` whose location contains `path`."""
    return sum(
        "FileScan" in line and path in line
        for plan in plans
        for line in plan.splitlines()
    )
