"""Reading landed tables and selecting their current landings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capacity_engine.sources.schemas import LANDED_SCHEMAS, LANDING_KEYS


def landed_schema(table: str, more: str = "") -> StructType:
    """The declared schema of a landed table, with ``more`` fields (as DDL) that a caller wants to keep."""
    return StructType([*LANDED_SCHEMAS[table].fields, *(StructType.fromDDL(more).fields if more else [])])


def read_landed(spark: SparkSession, landing_dir: str, table: str, more: str = "") -> DataFrame:
    """Read one landed table (``<landing_dir>/<table>.parquet``) with its declared schema.

    Fields that a landing lacks are null, those of ``more`` included.
    """
    return spark.read.schema(landed_schema(table, more)).parquet(f"{landing_dir.rstrip('/')}/{table}.parquet")


def current_rows(landed: DataFrame, key: str) -> DataFrame:
    """Rows of the latest landing of every ``key``; repeated rows are kept.

    Only keys that were landed more than once have rows to leave out. They are
    few and go to every task, so that landed rows, nested records included, are
    filtered where they are read, and a key with a large share of them is no burden.
    """
    replaced = landed.groupBy(F.col(key).alias("_key")).agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_latest")) \
        .where("_first < _latest").drop("_first")
    older = (F.col(key) == F.col("_key")) & (F.col("fetched_at") < F.col("_latest"))
    return landed.na.drop(subset=[key, "fetched_at"]).join(F.broadcast(replaced), older, "left_anti")


def previous_rows(landed: DataFrame, key: str) -> DataFrame:
    """Rows of the landing before the latest of every ``key``; of its only one, if there is no other."""
    newest = Window.partitionBy(key).orderBy(F.desc("fetched_at"))
    last_two = landed.select(key, "fetched_at").distinct().withColumn("place", F.row_number().over(newest)).where("place <= 2")
    return landed.join(last_two.groupBy(key).agg(F.min("fetched_at").alias("fetched_at")), [key, "fetched_at"], "left_semi")


def landed_as_of(landed: DataFrame, key: str, before) -> DataFrame:
    """Current rows as they stood before ``before``: landings fetched earlier only."""
    return current_rows(landed.where(F.col("fetched_at") < before), key)


def current_landed(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Current rows of a landed table that is replaced per landing key."""
    return current_rows(read_landed(spark, landing_dir, table), LANDING_KEYS[table])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union landed batches by column name; a column missing from a batch is null there.

    Duplicates are kept. Columns keep the order in which they first appear.
    """
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
