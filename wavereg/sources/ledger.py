"""Which finished folders make up a stored table.

A writer puts new data into a folder of its own and then enters the folder here.
Readers look up the folders first, so they see data only once it is whole, and all
parts entered together appear together.  A write that stops halfway leaves folders
that no entry names; what was there before stays readable.

The entries are a small Parquet table, one file for each step, with a row for
every part that the step changed (such as a run).  They are written and read by
Spark, so any store that Spark can write to will do.  One writer at a time.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

ENTRY_SCHEMA = "part string, step long, folder string"


class Ledger:
    """The entries of the table stored in ``home``."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home.rstrip("/")
        self.path = f"{self.home}/ledger"
        self._entries: list | None = None

    def entries(self) -> list[tuple]:
        """(part, step, folder) of all steps, read once and then kept up to date."""
        if self._entries is None:
            try:
                self._entries = [tuple(e) for e in self.spark.read.schema(ENTRY_SCHEMA).parquet(self.path).collect()]
            except AnalysisException:  # nothing has been entered yet
                self._entries = []
        return self._entries

    def folders(self) -> dict[str, str]:
        """The folder that counts for each part: that of the last step which
        changed it.  Parts that were withdrawn are left out."""
        last = {}
        for part, _, folder in sorted(self.entries(), key=lambda e: e[1]):
            last[part] = folder
        return {part: folder for part, folder in last.items() if folder is not None}

    def next_step(self) -> int:
        return max((step for _, step, _ in self.entries()), default=-1) + 1

    def enter(self, folders: dict, step: int | None = None) -> None:
        """Let ``folders`` count for their parts from now on; None withdraws a part.

        Entering a step again changes nothing, so a batch that is repeated after
        a stop may do so under its own number.
        """
        if folders:
            step = self.next_step() if step is None else step
            rows = [(str(part), step, folder) for part, folder in folders.items()]
            # One file appears in one step.
            known = self.entries()
            part, number, name = zip(*rows)
            entries = pa.table({"part": part, "step": pa.array(number, pa.int64()), "folder": pa.array(name, pa.string())})
            self.spark.createDataFrame(entries).coalesce(1).write.mode("append").parquet(self.path)
            self._entries = known + rows


def step_folder(home: str, step: int) -> str:
    return f"{home.rstrip('/')}/step-{step}"


def counting_rows(rows: DataFrame, folders: dict[str, str]) -> DataFrame:
    """Of rows read from several step folders, those that lie in the folder which
    counts for their run.  ``run_id`` comes from the file's path if the rows have
    none."""
    if "run_id" not in rows.columns:
        rows = rows.select("*", F.regexp_extract("_metadata.file_path", r"/run_id=(\d+)/", 1).cast("long").alias("run_id"), "_metadata")
    pairs = rows.sparkSession.createDataFrame([(int(run), folder.rsplit("/", 1)[1]) for run, folder in folders.items()],
                                              "run_id long, step string")
    return rows.withColumn("step", F.regexp_extract("_metadata.file_path", r"/(step-\d+)/", 1)) \
        .join(F.broadcast(pairs), ["run_id", "step"], "left_semi").drop("step", "_metadata")


def read_folders(spark: SparkSession, folders, schema) -> DataFrame:
    """The rows of several Parquet folders as one table; no rows without any."""
    folders = sorted(set(folders))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
