"""Spark session setup and concurrent execution of independent actions."""

import os
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings tune Spark for the workload and do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every column expression triples the time to build the wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default codegen cache holds; every batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# In local mode, file listing is cheap, small inputs should still use every core, and a garbage
# collector that favours throughput over short pauses suits batch workloads.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.driver.defaultJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("vitalstar").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether a master URL selects local or local-cluster mode."""
    return re.fullmatch(r"local(-cluster)?(\[.*\])?", master) is not None


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
