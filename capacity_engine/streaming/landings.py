"""Streams that merge arriving landings: timesheet entries, estimates and the plan.

Each micro-batch is appended to a :class:`LandingStore` under the batch's id
(a retried batch is recognised and skipped). Rows of one landing may arrive
over several batches and all count; a later landing of a key replaces the
earlier ones. Derived tables (estimates, the plan) are then recomputed from
the store's current rows and published as a new version, so readers always
see a complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from capacity_engine.functions import normalize_project_number
from capacity_engine.operators import estimates as est
from capacity_engine.operators import planning
from capacity_engine.params import PlanParams
from capacity_engine.plans.ingest import HIDDEN, task_tables, timesheet_tables
from capacity_engine.plans.landing import Landing
from capacity_engine.sources import scans
from capacity_engine.sources.schemas import LANDED_SCHEMAS, LANDING_KEYS
from capacity_engine.sources.store import LandingStore
from capacity_engine.streaming.sources import StreamFolders, read_stream, run

DEFAULT = PlanParams()


def tag_landing(df: DataFrame, table: str) -> DataFrame:
    """Add the hidden landing identity (landing key and fetched_at) of a landed table."""
    return df.withColumn("_landing_key", F.col(LANDING_KEYS[table])) \
        .withColumn("_fetched_at", F.col("fetched_at"))


def _batch_id(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def timesheet_stream_tables(tagged: DataFrame) -> dict[str, DataFrame]:
    """The timesheet store of the streams: entries, sheets, quarantine and raw-date entries."""
    tables = timesheet_tables(tagged)
    tables["entries_raw"] = scans.time_entries_raw(tagged, ("user_name", *HIDDEN))
    return tables


COMPACT_EVERY = 100


def _maybe_compact(store: LandingStore, tables: dict[str, DataFrame], batch_id: int,
                   every: int | None = None) -> None:
    """Every ``every`` batches (default ``COMPACT_EVERY``), fold the store's batch folders into one base."""
    every = COMPACT_EVERY if every is None else every
    if every and batch_id > 0 and batch_id % every == 0:
        store.compact({name: df.schema for name, df in tables.items()})


def _upsert_timesheets(spark: SparkSession, root: str):
    store = LandingStore(spark, f"{root}/timesheets")

    def merge(batch: DataFrame, batch_id: int) -> LandingStore:
        tagged = tag_landing(batch, "timesheets")
        tables = timesheet_stream_tables(tagged)
        store.ingest(tables, tagged, write_id=_batch_id(batch_id), skip_known=False)
        _maybe_compact(store, tables, batch_id)
        return store

    return store, merge


def timesheets_upsert_stream(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving timesheet landings into the entry table; returns the entry table."""
    folders = StreamFolders.under(spark, out_dir, "timesheets_upsert_stream")
    store, merge = _upsert_timesheets(spark, folders.output)
    source = read_stream(spark, landing_dir, "timesheets", max_files_per_trigger)
    run(source.writeStream.foreachBatch(lambda b, i: merge(b, i))
        .option("checkpointLocation", folders.checkpoint))
    empty = tag_landing(spark.createDataFrame([], LANDED_SCHEMAS["timesheets"]), "timesheets")
    return store.current("entries", _with_hidden(scans.scan_time_entries(empty)))


def _with_hidden(df: DataFrame) -> StructType:
    """Schema of a stored derived table: its columns plus the hidden landing identity."""
    return StructType(df.schema.fields + [StructField("_landing_key", StringType()),
                                          StructField("_fetched_at", TimestampNTZType())])


def current_sheets_and_entries(spark: SparkSession, store: LandingStore) -> tuple[DataFrame, DataFrame]:
    """Current sheet headers (for owners) and raw-date entries from a timesheet store."""
    empty = spark.createDataFrame([], LANDED_SCHEMAS["timesheets"])
    tagged = tag_landing(empty, "timesheets")
    sheets = store.current("sheets", _with_hidden(scans.scan_timesheets(tagged)))
    entries = store.current("entries_raw", _with_hidden(scans.time_entries_raw(tagged, ("user_name",))))
    return sheets, entries


def estimates_from_store(spark: SparkSession, store: LandingStore, pairs: DataFrame | None = None) -> DataFrame:
    """Client-level estimates from a timesheet store.

    With ``pairs`` (user_name, task_name), only those estimates are computed:
    entries are first cut to the pairs' task names, then to the pairs.
    """
    sheets, entries = current_sheets_and_entries(spark, store)
    if pairs is not None:
        entries = entries.join(pairs.select("task_name").distinct(), "task_name", "left_semi")
    named = est.name_time_entries(entries, est.timesheet_owners(sheets))
    if pairs is not None:
        named = named.join(pairs, ["user_name", "task_name"], "left_semi")
    return est.effort_estimates(est.daily_task_hours(named))


def _touched_pairs(spark: SparkSession, store: LandingStore, request_keys: DataFrame,
                   sheet_keys: DataFrame) -> DataFrame:
    """(user_name, task_name) of entries a batch can move: entries of the batch's request
    keys, and entries whose timesheet key is owned by a sheet of those requests."""
    sheets, entries = current_sheets_and_entries(spark, store)
    # Sheets of the batch's requests as stored now, besides the batch's own:
    # a sheet dropped by a new landing changes the owner of entries elsewhere.
    keys = sheet_keys.unionByName(
        sheets.join(request_keys, "request_key", "left_semi").select("timesheet_key")).distinct()
    mine = entries.join(request_keys, "request_key", "left_semi")
    owned = entries.join(keys.withColumnRenamed("timesheet_key", "time_sheet_key"),
                         "time_sheet_key", "left_semi")
    named = est.name_time_entries(mine.unionByName(owned), est.timesheet_owners(sheets))
    return named.where(F.col("user_name").isNotNull() & F.col("task_name").isNotNull()) \
        .select("user_name", "task_name").distinct()


def estimates_stream(spark: SparkSession, landing_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep client-level and user-task estimates current as timesheet landings arrive.

    The first batch computes every estimate. Later batches recompute only the
    (user, task name) pairs the batch can move, as they stood before and
    after its rows were merged. Both estimate tables are landing logs keyed
    by the pair, with the batch as landing time.
    """
    folders = StreamFolders.under(spark, out_dir, "estimates_stream")
    store, merge = _upsert_timesheets(spark, folders.output)
    client_log = LandingStore(spark, f"{folders.output}/client_estimates")
    user_log = LandingStore(spark, f"{folders.output}/user_task_estimates")
    pair_key = F.to_json(F.struct("user_name", "task_name"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        first = user_log.landing_ids().isEmpty()
        request_keys = batch.select("request_key").distinct()
        sheet_keys = batch.select("timesheet_key").distinct()
        # Written under the batch's id before the merge: a batch that is repeated after a
        # stop sees the merged state, and would miss estimates that must go.
        before = None if first else store.once(
            f"touched/{_batch_id(batch_id)}", lambda: _touched_pairs(spark, store, request_keys, sheet_keys))
        merge(batch, batch_id)
        pairs = None
        if not first:
            pairs = before.unionByName(_touched_pairs(spark, store, request_keys, sheet_keys)).distinct() \
                .checkpoint(eager=True)
        # Both logs and their landing ids read the same estimates, computed once.
        client = estimates_from_store(spark, store, pairs).checkpoint()
        tables = {"client_estimates": client, "user_task_estimates": est.user_task_estimates(client)}
        refreshed_at = F.timestamp_micros(F.lit(batch_id)).cast("timestamp_ntz")
        keys = (tables["user_task_estimates"] if first else pairs).select(
            pair_key.alias("_landing_key"), refreshed_at.alias("_fetched_at"))
        for log, name in ((client_log, "client_estimates"), (user_log, "user_task_estimates")):
            rows = tables[name].withColumn("_landing_key", pair_key).withColumn("_fetched_at", refreshed_at)
            log.ingest({name: rows}, keys, write_id=_batch_id(batch_id), skip_known=False)
            _maybe_compact(log, {name: rows}, batch_id)

    source = read_stream(spark, landing_dir, "timesheets", max_files_per_trigger)
    run(source.writeStream.foreachBatch(refresh).option("checkpointLocation", folders.checkpoint))
    schema = _with_hidden(est.user_task_estimates(estimates_from_store(spark, store)))
    return user_log.current("user_task_estimates", schema)


def capacity_plan_stream(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT,
                         out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Refresh the plan as task and completion landings arrive.

    Both landings are read as one stream (a union with a ``_source`` tag), so
    one checkpoint orders all updates. Estimates and the report are read
    whole and do not change while the stream runs, so a micro-batch can only
    change the plan rows of the projects it touches: the first batch lands
    the whole plan, later batches recompute only the touched projects. The
    plan is kept as a landing log keyed by project number with the batch as
    landing time, so each project's rows are those of its latest refresh.
    """
    folders = StreamFolders.under(spark, out_dir, "capacity_plan_stream")
    task_store = LandingStore(spark, f"{folders.output}/project_tasks")
    status_store = LandingStore(spark, f"{folders.output}/task_status")
    plan_log = LandingStore(spark, f"{folders.output}/plan")
    land = Landing(spark, landing_dir)
    empty_tasks = tag_landing(spark.createDataFrame([], LANDED_SCHEMAS["project_tasks"]), "project_tasks")
    empty_status = tag_landing(spark.createDataFrame([], LANDED_SCHEMAS["task_status"]), "task_status")

    def plan_for(projects: DataFrame | None) -> DataFrame:
        tasks = task_store.current("tasks", _with_hidden(scans.scan_project_tasks(empty_tasks)))
        users = task_store.current("assignees", _with_hidden(scans.scan_task_users(empty_tasks)))
        status = status_store.current("completions", _with_hidden(scans.scan_task_status(empty_status)))
        recent = land.recent(params)
        if projects is not None:
            tasks, users, status, recent = (df.join(projects, "project_number", "left_semi")
                                            for df in (tasks, users, status, recent))
        return planning.capacity_plan(recent, tasks, status, users,
                                      land.estimate_chain["user_task_estimates"], params.client_pattern)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        write_id = _batch_id(batch_id)
        tasks = tag_landing(batch.where(F.col("_source") == "project_tasks").drop("_source", "act_complete"),
                            "project_tasks")
        status = tag_landing(batch.where(F.col("_source") == "task_status")
                             .select("task_key", "request_key", "fetched_at", "act_complete"), "task_status")
        task_derived = task_tables(tasks)
        status_derived = {"completions": scans.scan_task_status(status, HIDDEN)}
        task_store.ingest(task_derived, tasks, write_id=write_id, skip_known=False)
        status_store.ingest(status_derived, status, write_id=write_id, skip_known=False)
        _maybe_compact(task_store, task_derived, batch_id)
        _maybe_compact(status_store, status_derived, batch_id)
        touched = batch.select(normalize_project_number("request_key").alias("project_number")).distinct()
        first = plan_log.landing_ids().isEmpty()
        plan = plan_for(None if first else touched)
        keys = touched.unionByName(plan.select("project_number")).distinct() if first else touched
        refreshed_at = F.timestamp_micros(F.lit(batch_id)).cast("timestamp_ntz")
        rows = plan.withColumn("_landing_key", F.col("project_number")).withColumn("_fetched_at", refreshed_at)
        ids = keys.select(F.col("project_number").alias("_landing_key"), refreshed_at.alias("_fetched_at"))
        plan_log.ingest({"plan": rows}, ids, write_id=write_id, skip_known=False)
        _maybe_compact(plan_log, {"plan": rows}, batch_id)

    tasks_in = read_stream(spark, landing_dir, "project_tasks", max_files_per_trigger) \
        .withColumn("_source", F.lit("project_tasks"))
    status_in = read_stream(spark, landing_dir, "task_status", max_files_per_trigger) \
        .withColumn("_source", F.lit("task_status"))
    both = tasks_in.unionByName(status_in, allowMissingColumns=True)
    run(both.writeStream.foreachBatch(refresh).option("checkpointLocation", folders.checkpoint))
    schema = _with_hidden(plan_for(None))
    return plan_log.current("plan", schema).select(*planning.PLAN_COLUMNS)
