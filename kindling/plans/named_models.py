"""The warehouse's models under their own names in Spark's catalog, for SQL text.

Tables are stored and keep their rows until they are built again; views follow
what they read.  Every model is built after those that it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindling.functions.parse import parse_timestamp_12h_sql
from kindling.functions.text import sql_ident, strip_whitespace_sql
from kindling.plans.incident_schema import BASE_NAMES, raw_type
from kindling.plans.warehouse import publish_star
from kindling.sources.store import TableStore

BASE, FACT, REPEATED = "base_fire_incidents", "fct_fire_incidents", "fct_fire_incidents_unique_incident_exposure"
TABLES = ("dim_time", "dim_district", "dim_battalion", FACT)
KINDS = {BASE: "view", **dict.fromkeys(TABLES, "table"), REPEATED: "view"}

# The three published reports over the names.
REPORT_SQL = {
    "incidents_per_year": f"""
        SELECT CAST(t.year AS INT) AS year, count(f.incident_number) AS total_incidents
        FROM {FACT} AS f JOIN dim_time AS t ON t.time_key = f.incident_time_key
        GROUP BY ALL ORDER BY year""",
    "incidents_by_situation_year": f"""
        SELECT CAST(t.year AS INT) AS year, f.primary_situation, count(f.incident_number) AS total_incidents
        FROM {FACT} AS f JOIN dim_time AS t ON t.time_key = f.incident_time_key
        WHERE f.primary_situation IS NOT NULL
        GROUP BY ALL ORDER BY year, total_incidents DESC, primary_situation""",
    "avg_units_per_battalion": f"""
        SELECT b.battalion_name, avg(f.suppression_units) AS average_suppression_units
        FROM {FACT} AS f JOIN dim_battalion AS b USING (battalion_key)
        WHERE f.suppression_units IS NOT NULL
        GROUP BY ALL ORDER BY average_suppression_units DESC, battalion_name""",
}


def _base_select(raw_path: str) -> str:
    """The base model as SQL text over the stored raw table."""
    text = {"data_loaded_at": parse_timestamp_12h_sql(strip_whitespace_sql(sql_ident("data_loaded_at")))}
    columns = ", ".join(f"{text.get(raw, f'CAST({sql_ident(raw)} AS {raw_type(raw)})')} AS {sql_ident(name)}" for raw, name in BASE_NAMES)
    return f"SELECT {columns} FROM parquet.`{raw_path}`"


def publish_named_models(spark: SparkSession, raw_path: str, store: TableStore, database: str = "default") -> DataFrame:
    """Build the six models from a stored raw table and name them in a database of the catalog.

    The tables' files lie in ``store``.  Returns ``model_name``, ``kind``,
    ``column_count`` and ``row_count`` as a query of each name gives them.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{BASE} AS {_base_select(raw_path)}")
    publish_star(store, spark.read.parquet(raw_path))
    for name in TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{store.current_path(name)}'")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{REPEATED} AS SELECT incident_number, exposure_number, count(*) AS num_occurrences FROM {database}.{FACT} GROUP BY ALL HAVING count(*) > 1")
    built = [(name, kind, len((rows := spark.table(f"{database}.{name}")).columns), rows.count()) for name, kind in KINDS.items()]
    return spark.createDataFrame(built, "model_name string, kind string, column_count int, row_count long")
