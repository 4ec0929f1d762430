"""A SparkSession configured the way the shop's jobs expect.

Dates and timestamps are handled in UTC, adaptive execution re-plans joins and
partition counts at run time (broadcasting a side only when its measured size is
under the threshold, splitting skewed partitions of hot keys), checkpoint files
are removed once nothing refers to them, and the UI is off for batch runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "shoplens", **conf: str) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def large_run_conf(input_bytes: int, executor_cores: int = 4, executors: int = 1000) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of shop tables on a large cluster.

    There is a shuffle partition for every 2 GB of input, since shuffles carry a few
    columns of it, and never fewer than two waves of tasks over all cores; scans split at
    256 MB, adaptive execution coalesces small partitions back to the advisory
    size and splits skewed ones, and streaming state lives in RocksDB so the
    keyed state of the streams can exceed memory.
    """
    target = 256 * 1024 * 1024
    cores = executor_cores * executors
    partitions = max(2 * cores, -(-input_bytes // (8 * target)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
