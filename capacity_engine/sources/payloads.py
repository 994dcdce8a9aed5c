"""Decoding API response bodies into landed-table rows.

A successful response body is one JSON object ``{"data": {<collection>: [records]}}``.
Each record gives one row of the endpoint's landed table. A column takes the record's
field of the same name, whatever its case and underscores; a missing field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from capacity_engine.sources.landed import landed_schema
from capacity_engine.sources.schemas import LANDING_KEYS

# Per endpoint: the landed table, and the collection under "data".
ENDPOINTS: dict[str, tuple[str, str]] = {
    "employees": ("employees", "employee"),
    "time": ("timesheets", "timesheet"),
    "report": ("project_report", "report"),
    "project": ("project_tasks", "tasks"),
    "tasks": ("task_status", "task"),
}
# Columns whose field has another name.
FIELDS = {"task_users": "taskuser"}
# Put behind a body before parsing: the parser stops after one value, and would not see what follows it.
END = "end of body"


def with_records(responses: DataFrame) -> DataFrame:
    """``responses`` with their ``records``; null for a response that is not usable."""
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(f',"{END}"]')))
    records = F.coalesce(*[
        F.when(F.col("endpoint") == endpoint, F.try_variant_get("json", f"$[0].data.{collection}", "array<variant>"))
        for endpoint, (_, collection) in ENDPOINTS.items()])
    usable = (F.col("status_code") == 200) & (F.try_variant_get("json", "$[1]", "string") == END)
    return responses.withColumn("json", whole).withColumn("records", F.when(usable, records)).drop("json")


def _text(value: Column) -> Column:
    """A value as text; numbers without an exponent."""
    number = F.try_variant_get(value, "$", "decimal(38,10)").cast("string")
    text = F.try_variant_get(value, "$", "string")
    return F.when(F.schema_of_variant(value).isin("DOUBLE", "FLOAT"),
                  F.coalesce(F.regexp_replace(number, r"\.?0+$", ""), text)).otherwise(text)


def _typed(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return _text(value)
    if isinstance(kind, ArrayType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda record: _struct(record, kind.elementType))
    return F.try_variant_get(value, "$", kind.simpleString())


def _field(record: Column, name: str, kind: DataType) -> Column:
    wanted = FIELDS.get(name, name.replace("_", "").lower())
    fields = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))
    same = F.filter(fields, lambda field: F.lower(F.replace(field["key"], F.lit("_"), F.lit(""))) == wanted)
    return _typed(F.get(same, F.lit(0))["value"], kind)


def _struct(record: Column, kind: StructType) -> Column:
    return F.struct(*[_field(record, f.name, f.dataType).alias(f.name) for f in kind.fields])


def parse_payloads(responses: DataFrame, endpoint: str, more: str = "") -> DataFrame:
    """Records of the usable ``endpoint`` responses as rows of its landed table, with ``more`` fields (as DDL).

    A report record's position is the number that its page starts with plus its place
    on the page.
    """
    table, _ = ENDPOINTS[endpoint]
    known = {
        LANDING_KEYS[table]: F.col("request_key"),
        "fetched_at": F.col("fetched_at"),
        "report_pos": F.coalesce(F.col("request_key").try_cast("long"), F.lit(0)) + F.col("pos"),
    }
    records = with_records(responses.where(F.col("endpoint") == endpoint)).select(
        "request_key", "fetched_at", F.posexplode("records").alias("pos", "record"))
    return records.select(*[
        (known[f.name] if f.name in known else _field(F.col("record"), f.name, f.dataType)).cast(f.dataType).alias(f.name)
        for f in landed_schema(table, more).fields])


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no rows because they failed or their body is not as expected, with the reason."""
    reason = F.when(F.coalesce(F.col("status_code") != 200, F.lit(True)), "failed").when(
        ~F.coalesce(F.col("endpoint").isin(*ENDPOINTS), F.lit(False)), "unknown_endpoint").otherwise("bad_body")
    return with_records(responses).where("records IS NULL").select(
        "response_id", "endpoint", "request_key", "fetched_at", "status_code", "body", reason.alias("reject_reason"))
