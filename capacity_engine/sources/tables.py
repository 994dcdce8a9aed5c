"""Tables that jobs write anew or add to with every run.

They are plain files, in one folder per run: ``<root>/<table>/run=<id>``. A run's last write
is its entry in the table ``runs``, which says which tables it replaced, whole or for one planning
period. Readers go by these entries, so a run that stops part-way changes nothing, and no run touches
the files of another. Older runs can be removed once nobody needs them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUNS = "run string, table_name string, period_label string"


class RunTables:
    """The tables under one folder; ``run`` is the id of the run that writes through this object."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # Ids sort by time.
        self.run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def path(self, table: str) -> str:
        """The folder of this run's rows of a table."""
        return f"{self.root}/{table}/run={self.run}"

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write this run's rows of a table; returns them as written."""
        rows.write.parquet(self.path(table))
        return self.spark.read.schema(rows.schema).parquet(self.path(table))

    def finish(self, *tables: str, periods: dict[str, list[str]] | None = None) -> None:
        """Make this run the current one of whole ``tables``, and of the given ``periods`` of others."""
        entries = [(self.run, t, None) for t in tables]
        entries += [(self.run, t, p) for t, labels in (periods or {}).items() for p in labels]
        self.spark.createDataFrame(entries, RUNS).coalesce(1).write.parquet(self.path("runs"))

    def finished(self, table: str) -> DataFrame:
        """Every finished run that wrote a table, with the period it replaced."""
        # Without a first entry there would be no table to read.
        self.spark.createDataFrame([], RUNS).drop("run").write.mode("ignore").parquet(f"{self.root}/runs/run=0")
        return self.spark.read.schema(RUNS).parquet(f"{self.root}/runs").where(F.col("table_name") == table)

    def current(self, table: str, schema: StructType, period: str | None = None) -> DataFrame:
        """The rows of the last run that replaced the table, or its ``period``."""
        last = self.finished(table).where(F.col("period_label").eqNullSafe(F.lit(period))).agg(F.max("run")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/run={last}")

    def all_runs(self, table: str, schema: StructType) -> DataFrame:
        """The rows of all finished runs together."""
        finished = self.finished(table).select("run").distinct()
        if finished.isEmpty():
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(StructType([*schema.fields]).add("run", "string")).parquet(f"{self.root}/{table}")
        return rows.join(finished, "run", "left_semi").drop("run")
