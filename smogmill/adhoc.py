"""Ad-hoc SQL over a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from smogmill.functions import numbers, scoring
from smogmill.operators import transform
from smogmill.schema import LOCATION, POLLUTANTS, TIME, VALUE_COLUMNS, VALUES, ddl
from smogmill.sources import tables
from smogmill.sources.warehouse import Warehouse

_READING_VALUE_SQL = rf"""
    CASE WHEN text IS NULL OR text = '{numbers.NOT_AVAILABLE}' THEN 0
         WHEN text RLIKE r'\A{numbers.READING_PATTERN}\z' THEN bigint(try_cast(text AS decimal(10)))
    END"""


def register_tables(warehouse: Warehouse) -> list[str]:
    """Register each stored table as a temporary view of the same name and return the names.

    Views cache their file listing, so call this again after a refresh.
    """
    existing_tables = [table for table in tables.PUBLISHED if warehouse.has(table)]
    for table in existing_tables:
        warehouse.read(table).createOrReplaceTempView(table.name)
    return [table.name for table in existing_tables]


def register_functions(spark: SparkSession) -> None:
    """Register SQL UDFs: `reading_value(text)` and the scoring rules over the seven pollutants.

    The scoring functions include `aqi`, `prominent_pollutant` and `sufficiency`. Spark inlines
    SQL UDFs, so they add no overhead over the equivalent expressions.
    """
    definitions = {
        f"{name}({ddl(VALUE_COLUMNS)})": body
        for name, body in scoring.build_scoring_sql().items()
    }
    definitions["reading_value(text string)"] = _READING_VALUE_SQL
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def score_ranges(readings: DataFrame) -> DataFrame:
    """Score each station snapshot in SQL, once each on its minimum, average and maximum values.

    The scores for a `basis` are null if any of its selected values cannot be parsed.
    """
    bases = ("min", "avg", "max")
    keys = ", ".join((TIME, *LOCATION))
    values = ", ".join(VALUES)
    pivot_exprs = (
        f"max(if(pollutant_id = '{p.feed_id}', pollutant_{basis}, NULL)) AS {basis}_{p.column}"
        for basis in bases
        for p in POLLUTANTS
    )
    stack_rows = (
        f"'{basis}', " + ", ".join(f"{basis}_{name}" for name in VALUES)
        for basis in bases
    )
    register_functions(readings.sparkSession)
    statement = f"""
        WITH snapshots AS (
            SELECT {keys}, {", ".join(pivot_exprs)} FROM {{readings}}
            GROUP BY {", ".join(transform.STATION_SNAPSHOT_KEY)}
        ), texts AS (
            SELECT {keys}, stack(3, {", ".join(stack_rows)}) AS (basis, {values}) FROM snapshots
        ), by_basis AS (
            SELECT {keys}, basis, {", ".join(f"reading_value({name}) AS {name}" for name in VALUES)}
            FROM texts
        )
        SELECT {keys}, basis,
               if(is_readable, prominent_pollutant({values}), NULL) AS prominent_pollutant,
               if(is_readable, sufficiency({values}), NULL) AS sufficiency,
               if(is_readable, aqi({values}), NULL) AS aqi
        FROM (SELECT *, isnotnull({" + ".join(VALUES)}) AS is_readable FROM by_basis)"""
    return readings.sparkSession.sql(
        statement, readings=transform.repartition_by_station_snapshot(readings)
    )
