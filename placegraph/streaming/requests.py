"""Live service metrics from the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, window

from placegraph import schemas
from placegraph.operators import merge, requests
from placegraph.streaming.runner import StreamingJob, deduplicate_batch

WINDOW_LENGTH = "15 minutes"
WINDOW_SLIDE = "5 minutes"

_REQUESTS_SCHEMA = schemas.INPUTS["api_requests"]
_WINDOWS_SCHEMA = {
    "window_start": "timestamp",
    "requests": "bigint",
    "server_errors": "bigint",
    "timed_requests": "bigint",
    "total_ms": "double",
    "max_ms": "double",
}


class RequestMetrics(StreamingJob):
    """Aggregate volume, server errors and latency over sliding windows, including late requests."""

    source = "api_requests"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.windows = self._table("windows", _WINDOWS_SCHEMA, ["window_start"])
        self._seen = self._delivery_log()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        user_requests_df = requests.get_user_requests(batch_df)
        deduplicated_df = deduplicate_batch(
            user_requests_df, batch_id, self._seen, [*_REQUESTS_SCHEMA], "logged_at"
        )
        duration = requests.finite_duration()
        window_start = window("logged_at", WINDOW_LENGTH, WINDOW_SLIDE)["start"]
        batch_agg_df = deduplicated_df.groupBy(window_start.alias("window_start")).agg(
            count("*").alias("requests"),
            count_if(col("status_code").between(500, 599)).alias("server_errors"),
            count(duration).alias("timed_requests"),
            F.sum(duration).alias("total_ms"),
            F.max(duration).alias("max_ms"),
        )
        merge_funcs = {
            **dict.fromkeys(batch_agg_df.drop("window_start").columns, F.sum),
            "max_ms": F.max,
        }
        existing_df = self.windows.read(before=batch_id)
        self.windows.upsert(
            merge.merge_aggregates(
                existing_df, batch_agg_df, self.windows.keys, merge_funcs
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        mean_ms = try_divide("total_ms", "timed_requests").alias("mean_ms")
        windows_df = self.windows.read()
        return windows_df.select(
            "window_start", "requests", "server_errors", mean_ms, "max_ms"
        )
