"""Running request counts and latency per endpoint and status during a landing run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from capacity_engine.sources.tables import RunTables
from capacity_engine.streaming.sources import StreamFolders, read_stream, run

AUDIT_SCHEMA = StructType([
    StructField("endpoint", StringType()), StructField("status_code", IntegerType()),
    StructField("n_requests", LongType()), StructField("total_elapsed_ms", LongType()),
    StructField("max_elapsed_ms", LongType()),
])


def fetch_audit_counts(fetch_log: DataFrame) -> DataFrame:
    """Per (endpoint, status_code): requests, total and largest latency; timeouts form a group."""
    return fetch_log.groupBy("endpoint", "status_code").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("elapsed_ms").cast("long").alias("total_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )


def fetch_audit_stream(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the fetch log into a running audit table; returns the table after all landed files.

    The aggregation state lives in the stream's checkpoint; each micro-batch
    publishes the groups' complete figures anew.
    """
    folders = StreamFolders.under(spark, out_dir, "fetch_audit_stream")
    counts = fetch_audit_counts(read_stream(spark, landing_dir, "fetch_log", max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables = RunTables(spark, folders.output)
        tables.add("fetch_audit", batch.coalesce(1))
        tables.finish("fetch_audit")

    run(counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", folders.checkpoint))
    return RunTables(spark, folders.output).current("fetch_audit", AUDIT_SCHEMA)
