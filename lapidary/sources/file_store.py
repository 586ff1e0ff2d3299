"""A table on plain files in which some files can be replaced while others read and add to it.

New rows are added by writing more files under the table's folder, in any way. ``replace`` puts other rows
in the place of some files: it writes them beside the table, then notes in one step which files they
stand for. Readers therefore see either the old files or the new ones, and a run that stops before that
step has changed nothing. One replacement may run at a time.

No file is ever deleted here. ``retired`` lists those that no longer count, for their owner to delete once
no reader that began earlier needs them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapidary.sources.tables import read_written

RETIRED = "run string, file string"
FILE = "_file"


class FileStore:
    """The table of ``schema`` under ``path``; ``parts`` are the columns that its folders are named by."""

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, fmt: str = "parquet",
                 parts: tuple[str, ...] = ()):
        self.spark, self.path, self.fmt, self.parts = spark, path.rstrip("/"), fmt, parts
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def retired(self) -> DataFrame:
        """The files that don't count any more, each with the run that replaced it."""
        return read_written(self.spark, f"{self.path}/_retired", RETIRED)

    def _load(self, base: str, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).format(self.fmt).option("basePath", base)
        try:
            return reader.load(list(folders or [base])).select(*self.schema.names, F.col("_metadata.file_path").alias(FILE))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema).withColumn(FILE, F.lit(None).cast("string"))

    def read(self) -> DataFrame:
        """The table's rows, each with the file that holds it in ``_file``."""
        gone = self.retired().collect()  # as many as replaced files
        rows = self._load(self.path)
        runs = sorted({row.run for row in gone})
        if runs:
            rewrites = f"{self.path}/_rewrites"
            rows = rows.union(self._load(rewrites, *(f"{rewrites}/run={run}" for run in runs)))
            # Spark tests this on the names of the files, before it opens any.
            rows = rows.where(~F.col(FILE).isin([row.file for row in gone]))
        return rows

    def add(self, rows: DataFrame) -> None:
        """Write ``rows`` as more files of the table."""
        self._write(rows, self.path, "append")

    def _write(self, rows: DataFrame, path: str, mode: str, merge: bool = False) -> None:
        rows = rows.select(self.schema.names)
        if merge:
            rows = rows.repartition(*self.parts)
        elif self.parts:
            rows = rows.hint("rebalance", *map(F.col, self.parts))
        rows.write.mode(mode).partitionBy(*self.parts).format(self.fmt).save(path)

    def replace(self, files: list[str], rows: DataFrame, merge: bool = False) -> None:
        """Let ``rows`` stand for all that ``files`` hold; with ``merge``, as one file in each folder."""
        if not files:
            return
        run = uuid4().hex
        self._write(rows, f"{self.path}/_rewrites/run={run}", "error", merge)
        noted = self.spark.createDataFrame([(run, file) for file in files], RETIRED)
        noted.coalesce(1).write.mode("append").parquet(f"{self.path}/_retired")
