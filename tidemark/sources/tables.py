"""Reading input tables and writing result tables as Parquet."""

from __future__ import annotations

from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import new_run_dir

LIBRARY_ROOT = str(Path(__file__).parents[2])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``base``.

    The Python of the session's tasks is told where this library lies, unless it was told before.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY_ROOT)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was ever written there.

    Only a missing path counts as nothing written; any other failure to read is raised.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table as read back.

    Reading back cuts the lineage: later steps scan the written files instead of recomputing
    the plan, and a lost executor only costs a re-read.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


class WorkFolder:
    """A new shared folder for one run's intermediate tables, which deletes only what it wrote itself."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, new_run_dir(spark, job)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store a table under a name not used before, and return it as read back."""
        if name in self._written:
            raise ValueError(f"{name} is written already")
        self._written.add(name)
        return write_table(df, f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that nothing reads any more."""
        for name in names:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def write_rows(spark: SparkSession, rows: list[dict], schema: str, path: str, mode: str = "append") -> DataFrame:
    """Write a few control rows (a run log entry, a manifest) and return them as read back."""
    df = spark.createDataFrame(rows, schema)
    df.coalesce(1).write.mode(mode).parquet(path)
    return spark.read.parquet(path)
