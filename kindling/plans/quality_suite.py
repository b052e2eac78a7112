"""The data checks declared on the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindling.operators.quality import Check, run_checks
from kindling.plans.warehouse import Star

# Declared checks, in declaration order: uniqueness and presence of the
# dimension keys and names, presence of the fact's key and foreign keys, the
# fact-to-dimension relationships, and uniqueness of the fact's composite key.
STAR_CHECKS = (
    Check("dim_battalion", "unique", "battalion_key"),
    Check("dim_battalion", "not_null", "battalion_key"),
    Check("dim_battalion", "not_null", "battalion_name"),
    Check("dim_district", "unique", "district_key"),
    Check("dim_district", "not_null", "district_key"),
    Check("dim_district", "not_null", "district_name"),
    Check("dim_time", "unique", "time_key"),
    Check("dim_time", "not_null", "time_key"),
    Check("dim_time", "unique", "date_day"),
    Check("dim_time", "not_null", "date_day"),
    Check("fct_fire_incidents", "not_null", "incident_number"),
    Check("fct_fire_incidents", "not_null", "exposure_number"),
    Check("fct_fire_incidents", "not_null", "incident_time_key"),
    Check("fct_fire_incidents", "relationships", "incident_time_key", "dim_time", "time_key"),
    Check("fct_fire_incidents", "not_null", "district_key"),
    Check("fct_fire_incidents", "relationships", "district_key", "dim_district", "district_key"),
    Check("fct_fire_incidents", "not_null", "battalion_key"),
    Check("fct_fire_incidents", "relationships", "battalion_key", "dim_battalion", "battalion_key"),
    Check("fct_fire_incidents", "unique_combination", "incident_number,exposure_number"),
)


def star_checks(spark: SparkSession, star: Star) -> DataFrame:
    """Failure counts of the nineteen declared checks: ``(model, check, column, failures)``."""
    models = {
        "dim_battalion": star.dim_battalion,
        "dim_district": star.dim_district,
        "dim_time": star.dim_time,
        "fct_fire_incidents": star.fact,
    }
    return run_checks(spark, models, STAR_CHECKS)
