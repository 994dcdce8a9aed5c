"""Calling the API once per planned request key, at a bounded rate.

Requests are a DataFrame with ``endpoint`` and ``request_key`` (plus any
columns a transport needs). They are spread over ``parallelism`` tasks, each
of which waits so long between its calls that all tasks together start at most
one call every ``delay_seconds``. A transport failure becomes a row (null status,
the error as reason) instead of failing the job. Responses are landed after every
``calls_per_write`` calls, or after more of them where that takes less than a
minute; a run that stopped goes on from there if it is started again with the same
folder, and calls only what is still missing.
"""

from __future__ import annotations

import datetime as dt
import sys
import sysconfig
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from capacity_engine.session import checkpoint_root, fresh_folder
from capacity_engine.sources.tables import RunTables

RESPONSE_FIELDS = [
    StructField("attempt", IntegerType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("status_code", IntegerType()),
    StructField("reason", StringType()),
    StructField("elapsed_ms", LongType()),
    StructField("body", StringType()),
]

# A transport gets one request row as a dict and returns (status_code, reason, body).
Transport = Callable[[Mapping], tuple]


@dataclass(frozen=True)
class HttpTransport:
    """GET ``url_templates[endpoint].format(request_key)`` with the caller's headers."""

    url_templates: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 30.0

    def __call__(self, request: Mapping) -> tuple:
        url = self.url_templates[request["endpoint"]].format(request["request_key"])
        req = urllib.request.Request(url, headers=dict(self.headers))
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_seconds) as resp:
                return resp.status, resp.reason, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.reason, err.read().decode("utf-8", "replace")


# Time between the starts of two calls, so that a run stays below the API's quota by default.
DELAY_SECONDS = 2.8
KEY = ["endpoint", "request_key"]
# Quicker writes are followed by larger ones, so that a fast run doesn't spend its time on writing.
SECONDS_PER_WRITE = 60
MOST_GROWTH = 10


def growth(seconds: float) -> float:
    """How many times larger the next write may be, if this one took so long; it then takes a minute at most."""
    return min(MOST_GROWTH, max(1.0, SECONDS_PER_WRITE / max(seconds, 1e-3)))


def ship_by_value(obj) -> None:
    """Send the code of ``obj``'s module to the Python workers with the task.

    Workers may not have the caller's modules on their path; installed
    packages are left to be imported there as usual.
    """
    name = getattr(obj, "__module__", None) or type(obj).__module__
    module = sys.modules.get(name)
    origin = getattr(module, "__file__", None) or ""
    installed = origin.startswith(sysconfig.get_paths()["purelib"]) or origin.startswith(sysconfig.get_paths()["stdlib"])
    if module is not None and origin and not installed:
        cloudpickle.register_pickle_by_value(module)


def response_schema(requests: DataFrame) -> StructType:
    """The request columns plus the response fields."""
    response = {f.name for f in RESPONSE_FIELDS}
    return StructType([f for f in requests.schema.fields if f.name not in response] + RESPONSE_FIELDS)


def call_api(requests: DataFrame, transport: Transport, parallelism: int, delay_seconds: float) -> DataFrame:
    """One call per request row whenever the result is computed, so it should be written at once."""
    out_schema = response_schema(requests)
    names = out_schema.names[:-len(RESPONSE_FIELDS)]
    ship_by_value(transport)

    def call_all(batches):
        # Tasks take turns: each starts one call in the time that all together may start `parallelism`.
        due = time.monotonic() + TaskContext.get().partitionId() % parallelism * delay_seconds
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                rec["attempt"] = 0 if pd.isna(rec.get("attempt")) else int(rec["attempt"])
                time.sleep(max(0.0, due - time.monotonic()))
                started = time.monotonic()
                due = started + parallelism * delay_seconds
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, reason, body = transport(rec)
                except Exception as err:  # a failed call is data, not a job failure
                    status, reason, body = None, f"{type(err).__name__}: {err}", None
                elapsed = int((time.monotonic() - started) * 1000)
                out.append({**{n: rec[n] for n in names}, "attempt": rec["attempt"],
                            "fetched_at": fetched, "status_code": status, "reason": reason,
                            "elapsed_ms": elapsed, "body": body})
            frame = pd.DataFrame(out, columns=out_schema.fieldNames())
            frame["status_code"] = frame["status_code"].astype("Int32")
            yield frame

    return requests.repartition(parallelism).mapInPandas(call_all, out_schema)


def fetch_with_retries(spark: SparkSession, requests: DataFrame, transport: Transport,
                       out_dir: str | None = None, max_rounds: int = 3, parallelism: int = 8,
                       delay_seconds: float = DELAY_SECONDS, calls_per_write: int = 1_000) -> DataFrame:
    """Call every request until it succeeds, ``max_rounds`` times at most; returns all landed responses.

    First attempts go before repeated ones. Responses that are in ``out_dir`` already count, so
    a second run over the same requests calls only those that still lack a successful one.
    Requests without an endpoint or key are left out.
    """
    checkpoint_root(spark)
    root, schema = out_dir or fresh_folder(spark, "fetch"), response_schema(requests)
    callable_requests = requests.drop(*[f.name for f in RESPONSE_FIELDS]).na.drop(subset=KEY).checkpoint()
    while True:
        started = time.monotonic()
        tables = RunTables(spark, root)
        landed = tables.all_runs("responses", schema)
        tried = landed.groupBy(*KEY).agg(F.count("*").cast("int").alias("attempt"),
                                         F.max(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("done"))
        pending = callable_requests.join(tried, KEY, "left").na.fill({"attempt": 0, "done": False}) \
            .where(~F.col("done") & (F.col("attempt") < max_rounds)).drop("done")
        place = F.xxhash64(*KEY)
        least = pending.groupBy("attempt").agg(F.count("*").alias("calls"), F.min(place).alias("place")).orderBy("attempt").first()
        if least is None:
            return landed
        # An even share of the requests with the fewest attempts, without sorting them.
        shares = -(-least["calls"] // calls_per_write)
        next_calls = pending.where((F.col("attempt") == least["attempt"]) & (F.pmod(place, F.lit(shares)) == least["place"] % shares))
        tables.add("responses", call_api(next_calls, transport, parallelism, delay_seconds))
        tables.finish("responses")
        calls_per_write = int(calls_per_write * growth(time.monotonic() - started))


def fetch_by_key(requests: DataFrame, transport: Transport, parallelism: int = 8,
                 delay_seconds: float = DELAY_SECONDS, out_dir: str | None = None) -> DataFrame:
    """Call every request once; returns the request columns plus the response fields, as landed."""
    return fetch_with_retries(requests.sparkSession, requests, transport, out_dir, 1, parallelism, delay_seconds)
