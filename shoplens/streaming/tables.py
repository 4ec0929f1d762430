"""Streaming sources of the shop tables and a versioned result table for micro-batch sinks.

Structured Streaming gives exactly-once progress through its checkpoint; a sink
written from ``foreachBatch`` must be idempotent per batch to keep that promise
after a restart. :class:`VersionedTable` does so without a table format: batch
``n`` reads the newest committed version before ``n``, writes version ``n`` whole
(replacing a partial attempt) and marks it committed. Replaying batch ``n`` after
a crash therefore rewrites the same version from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import LINE_ARRIVALS, SHOP_SCHEMAS
from shoplens.sources.tables import table_path

_COMMITTED = "_COMMITTED"
#: Runs of one level of a :class:`TotalsLog` that make one of the next.
MERGED_RUNS = 8
_STREAMED = SHOP_SCHEMAS | {"line_arrivals": LINE_ARRIVALS}


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_marked(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to ``path`` in place of any partial attempt, and mark them complete."""
    rows.write.mode("overwrite").parquet(path)
    fs, p = file_system(rows.sparkSession, f"{path}/{_COMMITTED}")
    fs.create(p, True).close()


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one shop table with its declared schema.

    A table stored as a folder of Parquet files is read as that folder; a table
    stored as one file ``<name>.parquet`` inside ``folder`` is picked out with a
    file-name filter. New files arriving later are picked up by later batches.
    """
    reader = spark.readStream.schema(_STREAMED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    fs, p = file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


class VersionedTable:
    """A result table kept as numbered, whole versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._committed: list[int] = []

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:012d}"

    def versions(self) -> list[int]:
        fs, p = file_system(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix(f"/{_COMMITTED}")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``before`` when given), or None."""
        candidates = [v for v in self.versions() if before is None or v < before]
        if not candidates:
            return None
        return self.spark.read.parquet(self._version_path(candidates[-1]))

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as version ``version`` (replacing any partial attempt) and mark it done.

        Versions this object committed earlier than the one before ``version``
        are removed: a replay of ``version`` reads only the newest version before
        it. Versions written by other runs are never touched.
        """
        write_marked(df, self._version_path(version))
        older = [v for v in self._committed if v < version]
        keep = max(older) if older else None
        for v in older:
            if v != keep:
                old_fs, old_path = file_system(self.spark, self._version_path(v))
                old_fs.delete(old_path, True)
        self._committed = [v for v in self._committed if v == keep or v >= version] + [version]

    def read(self, schema: str) -> DataFrame:
        """The newest committed version, or an empty table of ``schema``."""
        df = self.latest()
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df


class TotalsLog:
    """The newest row per key of an aggregated stream, kept as a log of the rows that each batch changed.

    Batch ``n`` is a run of level 0. Every :data:`MERGED_RUNS` runs of a level are merged into
    one of the next level, which keeps the newest row per key. So a small batch writes only
    the keys it touched, a row is rewritten once a level, and a reader meets fewer than
    :data:`MERGED_RUNS` runs a level however long the stream has run.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _run_path(self, level: int, batch: int) -> str:
        return f"{self.path}/level={level}/batch={batch}"

    def runs(self, before: int | None = None) -> list[tuple[int, int]]:
        """The level and last batch of each complete run that no higher level has taken in."""
        fs, pattern = file_system(self.spark, f"{self.path}/level=*/batch=*/{_COMMITTED}")
        found = []
        for status in fs.globStatus(pattern) or []:
            run = status.getPath().getParent()
            found.append((int(run.getParent().getName()[len("level=") :]), int(run.getName()[len("batch=") :])))
        current, merged_up_to = [], -1
        for level in sorted({level for level, _ in found}, reverse=True):
            ends = sorted(end for at, end in found if at == level and end > merged_up_to and (before is None or end < before))
            current += [(level, end) for end in ends]
            merged_up_to = max(ends, default=merged_up_to)
        return current

    def _newest(self, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, level int, batch bigint").option("basePath", self.path)
        log = reader.parquet(*(self._run_path(*run) for run in runs))
        rest = [c for c in log.columns if c not in (*self.keys, "level", "batch")]
        return log.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "batch").alias("row")).select(*self.keys, "row.*")

    def read(self) -> DataFrame:
        """The newest row per key."""
        return self._newest(self.runs())

    def _write(self, rows: DataFrame, level: int, batch: int) -> None:
        path = self._run_path(level, batch)
        write_marked(rows, path)
        self._made.add(path)

    def _merge(self, before: int) -> None:
        """Merge the runs that are due at batch ``before``, whose predecessors can't be replayed any more.

        What a merge replaces stays until the next one, for readers that have just begun. Only
        runs that this object wrote are removed; readers pass over the others.
        """
        level, every = 0, MERGED_RUNS
        while before and before % every == 0:
            due = [run for run in self.runs(before) if run[0] == level]
            if due:
                self._write(self._newest(due), level + 1, before - 1)
                for path in self._replaced:
                    files, old = file_system(self.spark, path)
                    files.delete(old, True)
                    self._made.discard(path)
                self._replaced = [path for run in due if (path := self._run_path(*run)) in self._made]
            level, every = level + 1, every * MERGED_RUNS

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Log the changed rows of one batch, in place of an earlier attempt at it."""
        self._merge(batch_id)
        self._write(batch, 0, batch_id)

    def writer(self, totals: DataFrame):
        """A stream writer that logs each batch's changed rows of ``totals``."""
        return totals.writeStream.outputMode("update").foreachBatch(self.add)


class SumsLog(TotalsLog):
    """Totals per key of a stream, kept as a log of what each batch adds to them.

    Nothing is held in memory between batches: rows are logged as they come, and summed up by ``totals``
    (aggregates named like the columns they are made from) when runs are merged or read.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, totals: list[Column]):
        super().__init__(spark, path, keys, schema)
        self.totals = totals

    def summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.totals)

    def parts(self) -> DataFrame:
        """All logged rows, of which a key can have several."""
        return self._logged(self.runs())

    def _logged(self, runs: list[tuple[int, int]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(self._run_path(*run) for run in runs))

    def _newest(self, runs: list[tuple[int, int]]) -> DataFrame:
        return self.summed(self._logged(runs))

    def writer(self, rows: DataFrame):
        """A stream writer that logs each batch of ``rows``."""
        return rows.writeStream.foreachBatch(self.add)
