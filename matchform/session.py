"""Spark session setup and parallelism helpers. Any session works; the one built here is tuned."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a hot team key, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MIN_CONCURRENT_JOBS, MAX_CONCURRENT_JOBS = 4, 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("matchform")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the number of task slots, allowing for scale-up under dynamic allocation."""
    cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return cores


def repartition_across_cluster(df: DataFrame, *key: str, waves: int = 1) -> DataFrame:
    """Repartition across all cores, by ``key`` if given, ahead of compute-intensive work.

    Spark would otherwise coalesce the small partitions and leave most cores idle. Multiple
    ``waves`` of tasks balance the load when work is skewed across keys.
    """
    return df.repartition(waves * get_max_parallelism(df.sparkSession), *key)


def max_concurrent_jobs(spark: SparkSession) -> int:
    """Return the maximum number of jobs that :func:`run_concurrently` runs at once."""
    return min(
        max(get_max_parallelism(spark) // 4, MIN_CONCURRENT_JOBS), MAX_CONCURRENT_JOBS
    )


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that even small jobs saturate the cluster."""
    with ThreadPoolExecutor(max_concurrent_jobs(spark)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
