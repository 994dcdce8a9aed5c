"""The planner as comma-separated sheets, for people who work with spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from capacity_engine.operators import planning
from capacity_engine.params import PlanParams
from capacity_engine.plans.landing import Landing
from capacity_engine.plans.publish import period_labels, report_variables
from capacity_engine.session import checkpoint_root, fresh_folder
from capacity_engine.sources.tables import RunTables

DEFAULT = PlanParams()
FILE_ROWS = 1_000_000  # a spreadsheet opens little more

# Quotes inside a text are doubled, as spreadsheets do; spaces and line breaks stay as they are.
FORMAT = {"header": True, "escape": '"', "emptyValue": "", "nullValue": "", "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_sheet(rows: DataFrame, path: str) -> None:
    """Write rows as text files with a header line, few files as a rule."""
    # As text, times keep their fractions and numbers all their digits.
    texts = rows.select(*[F.col(c).cast("string") for c in rows.columns])
    texts.hint("rebalance").write.options(**FORMAT, quoteAll=True, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_sheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a sheet; an empty text comes back as null, since a cell can't tell them apart."""
    texts = StructType([StructField(name, StringType()) for name in schema.names])
    sheet = spark.read.schema(texts).options(**FORMAT, multiLine=True).csv(path)
    return sheet.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def export_planner_sheets(spark: SparkSession, landing_dir: str, params: PlanParams = DEFAULT,
                          out_dir: str | None = None) -> DataFrame:
    """Write DATA, UNASSIGNED and VARIABLES as sheets of the current planner, and again under the period's name.

    Each planner is a folder, ``planner`` or for example ``planner Late November 2026``, whose last
    run is the current one. Returns the current DATA sheet as read back.
    """
    checkpoint_root(spark)
    tables = RunTables(spark, out_dir or fresh_folder(spark, "sheets"))
    label, = period_labels(spark, [params.as_of])
    plan = Landing(spark, landing_dir).plan(params)
    current, named = tables.path("planner"), tables.path(f"planner {label}")
    write_sheet(plan, f"{current}/DATA")
    data = read_sheet(spark, f"{current}/DATA", plan.schema)
    write_sheet(data, f"{named}/DATA")
    sheets = {"UNASSIGNED": planning.unassigned_for_rule(data, params.as_of, params.unassigned_rule),
              "VARIABLES": report_variables(spark, params)}
    for name, rows in sheets.items():
        for planner in (current, named):
            write_sheet(rows, f"{planner}/{name}")
    tables.finish("planner", f"planner {label}")
    return data
