"""Shared pieces of the streaming jobs: sources, batch folders and run helpers."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reefline.schemas import TABLE_SCHEMAS
from reefline.session import checkpoint_root


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream of a domain table's Parquet files: ``<folder>/<name>.parquet`` and any
    ``<name>*.parquet`` later dropped into the folder, each a file or a folder of part files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}*.parquet")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def batch_output(df: DataFrame, folder: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write a micro-batch's rows to ``folder/batch_id=<id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{folder}/batch_id={batch_id}")


def earlier_batches(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Rows written by micro-batches before ``batch_id``; None before the first write."""
    try:
        df = spark.read.parquet(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df.where(F.col("batch_id") < batch_id).drop("batch_id")


def drain(query: StreamingQuery) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


class StateTable:
    """What a stream must remember, as a table of which each micro-batch replaces the parts it changes.

    A part is a value of the column ``part``, such as a day. Every micro-batch writes the new
    content of its parts beside the old one, in ``part=<value>/version=<batch id>``, so a
    micro-batch that runs again reads what its first attempt read. A version is removed by the
    run that wrote it, once two newer ones exist.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder = spark, folder
        self.schema = T.StructType.fromDDL(schema)
        self._written: dict[str, list[str]] = {}

    def _files(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _newest(self, before: int | None) -> dict[str, str]:
        """The folder of each part's newest version, of those below ``before`` if given."""
        pattern, files = self._files(f"{self.folder}/part=*/version=*")
        newest: dict[str, tuple[int, str]] = {}
        for status in files.globStatus(pattern) or []:
            path = status.getPath()
            version, part = int(path.getName().split("=")[1]), path.getParent().getName().split("=")[1]
            if before is None or version < before:
                newest[part] = max(newest.get(part, (-1, "")), (version, path.toString()))
        return {part: path for part, (_, path) in newest.items()}

    def read(self, before: int | None = None, parts: list[str] | None = None) -> DataFrame:
        """The state as it was before micro-batch ``before``, or as it is now; only ``parts``, if given."""
        paths = [path for part, path in self._newest(before).items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, batch_id: int, part: str = "'all'") -> None:
        """Make ``rows`` the content of the parts that occur in them; ``part`` is the SQL expression of a row's part."""
        (rows.select(*self.schema.names, F.expr(part).cast("string").alias("part"), F.lit(batch_id).alias("version"))
         .write.partitionBy("part", "version").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.folder))
        for name, path in self._newest(None).items():
            mine = self._written.setdefault(name, [])
            if path.endswith(f"version={batch_id}") and path not in mine:
                mine.append(path)
            while len(mine) > 2:
                old, files = self._files(mine.pop(0))
                files.delete(old, True)
