"""Replay a landed table as a folder of files in arrival order, for stream tests."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F


def replay_folder(spark, source_dir: str, table: str, order: str, n_files: int, target: str,
                  first: int | None = None) -> str:
    """Write ``table`` as ``n_files`` files ordered by ``order`` under ``<target>/<table>.parquet``.

    With ``first``, only the first ``first`` files are placed (a run that has
    seen part of the landing); calling again with a larger value adds the rest.
    """
    df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    df = df.withColumn("_r", F.row_number().over(Window.orderBy(order, F.monotonically_increasing_id())))
    n = df.count()
    step = max(1, math.ceil(n / n_files))
    dest = f"{target}/{table}.parquet"
    os.makedirs(dest, exist_ok=True)
    for i in range(n_files if first is None else first):
        name = f"{dest}/part-{i:03d}.parquet"
        if os.path.exists(name):
            continue
        tmp = f"{target}/_tmp_{table}_{i}"
        df.where((F.col("_r") > i * step) & (F.col("_r") <= (i + 1) * step)).drop("_r") \
            .coalesce(1).write.parquet(tmp)
        os.rename(glob.glob(f"{tmp}/part-*.parquet")[0], name)
    return target
