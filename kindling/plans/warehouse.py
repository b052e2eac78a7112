"""The fire-incident star schema: base and staging models, dimensions and fact.

Models are functions from DataFrames to DataFrames.  ``star_frames`` returns
the whole star as lazy DataFrames; ``publish_star`` writes the dimensions
first, reads them back (so they are computed once and their sizes are known
before the fact joins them), then writes the fact.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindling.functions.calendar import date_key
from kindling.functions.keys import surrogate_key
from kindling.functions.parse import parse_timestamp_12h_sql
from kindling.functions.text import sql_ident, strip_whitespace_sql
from kindling.operators.dimensional import date_dimension, lookup_surrogate_keys, value_dimension
from kindling.operators.incremental import incremental_date_filter
from kindling.operators.quality import enforce_key
from kindling.plans.incident_schema import BASE_NAMES, FACT_COLUMNS, FACT_KEY, STAGING_NAMES, raw_type
from kindling.session import work_dir
from kindling.sources.store import TableStore


def base_incidents(raw: DataFrame) -> DataFrame:
    """Give the 66 raw columns readable names and their declared types.

    ``data_loaded_at_dttm`` is the export's own ``data_loaded_at`` text parsed
    as a 12-hour timestamp, not the loader's stamp.
    """
    exprs = []
    for raw_name, base_name in BASE_NAMES:
        if raw_name == "data_loaded_at":
            exprs.append(F.expr(parse_timestamp_12h_sql(strip_whitespace_sql(sql_ident(raw_name)))).alias(base_name))
        else:
            exprs.append(F.col(raw_name).cast(raw_type(raw_name)).alias(base_name))
    return raw.select(*exprs)


def staging_incidents(base: DataFrame) -> DataFrame:
    """Narrow the base model to the 21 columns the star needs (three are renamed)."""
    return base.select(*[F.col(source).alias(name) for name, source in STAGING_NAMES])


def dim_time(staging: DataFrame) -> DataFrame:
    """One row per distinct non-null incident date with its calendar attributes."""
    return date_dimension(staging, "incident_date")


def dim_district(staging: DataFrame) -> DataFrame:
    """Distinct supervisor districts, each keyed by the MD5 of its name."""
    return value_dimension(staging, "district_name", "district_key", "district_name")


def dim_battalion(staging: DataFrame) -> DataFrame:
    """Distinct battalions, each keyed by the MD5 of its name."""
    return value_dimension(staging, "battalion_name", "battalion_key", "battalion_name")


def fact_incidents(
    staging: DataFrame,
    time_dim: DataFrame,
    district_dim: DataFrame,
    battalion_dim: DataFrame,
    dim_rows: tuple[int | None, int | None, int | None] = (None, None, None),
) -> DataFrame:
    """Fact rows: staging rows whose date, district and battalion all have a dimension row.

    Inner joins swap natural values for surrogate keys; rows with a null date,
    district or battalion are dropped.  ``dim_rows`` are the dimensions' row
    counts when known, used to decide whether to broadcast them.
    """
    joined = lookup_surrogate_keys(
        staging,
        [
            (time_dim.select(F.col("date_day"), F.col("time_key").alias("incident_time_key")), "incident_date", "date_day", "incident_time_key", dim_rows[0]),
            (district_dim, "district_name", "district_name", "district_key", dim_rows[1]),
            (battalion_dim, "battalion_name", "battalion_name", "battalion_key", dim_rows[2]),
        ],
    )
    return joined.select(*FACT_COLUMNS)


def fact_rows_direct(staging: DataFrame) -> DataFrame:
    """Fact rows computed without joins, for rows judged against their own snapshot.

    Within one snapshot the dimension lookups only drop rows with a null date,
    district or battalion, and the keys are pure functions of the values, so
    this equals :func:`fact_incidents` over the dimensions of that snapshot.
    """
    eligible = staging.where(
        F.col("incident_date").isNotNull() & F.col("district_name").isNotNull() & F.col("battalion_name").isNotNull()
    )
    return eligible.select(
        *[
            (
                date_key("incident_date").alias(c) if c == "incident_time_key"
                else surrogate_key("district_name").alias(c) if c == "district_key"
                else surrogate_key("battalion_name").alias(c) if c == "battalion_key"
                else F.col(c)
            )
            for c in FACT_COLUMNS
        ]
    )


@dataclass
class Star:
    fact: DataFrame
    dim_time: DataFrame
    dim_district: DataFrame
    dim_battalion: DataFrame
    staging: DataFrame | None = None
    sizes: tuple[int | None, int | None, int | None] = (None, None, None)


def star_frames(raw: DataFrame, materialize_dimensions: bool = False) -> Star:
    """The full star over a raw table.

    Lazily by default, with the fact's keys computed from its values: dimensions
    of unknown size would shuffle the fact on a few frequent values.  With ``materialize_dimensions`` the three small
    dimensions are computed first, checkpointed to the shared checkpoint folder
    and counted, so every join of the fact to them is a broadcast of a known
    size and the fact itself is never shuffled for those joins.
    """
    staging = staging_incidents(base_incidents(raw))
    t, d, b = dim_time(staging), dim_district(staging), dim_battalion(staging)
    sizes = (None, None, None)
    if materialize_dimensions:
        work_dir(raw.sparkSession)
        t, d, b = t.checkpoint(), d.checkpoint(), b.checkpoint()
        sizes = (t.count(), d.count(), b.count())
    fact = fact_incidents(staging, t, d, b, sizes) if materialize_dimensions else fact_rows_direct(staging)
    return Star(fact, t, d, b, staging, sizes)


DIMENSIONS = {"dim_time": (dim_time, "time_key"), "dim_district": (dim_district, "district_key"), "dim_battalion": (dim_battalion, "battalion_key")}


def publish_dimension(store: TableStore, staging: DataFrame, name: str) -> DataFrame:
    """Replace one dimension whole, keyed uniquely, and return it as read back."""
    build, key = DIMENSIONS[name]
    store.publish(name, build(staging), validate=lambda df: enforce_key(df, [key]))
    return store.read(name)


def publish_dimensions(store: TableStore, values: dict[str, DataFrame]) -> tuple[Star, tuple[int, int, int]]:
    """Replace the three dimensions whole, each keyed uniquely; return them as read back with their sizes.

    ``values`` has the rows that each dimension takes its values from.  They don't
    depend on each other, so their jobs run side by side.
    """
    with ThreadPoolExecutor(len(DIMENSIONS)) as pool:
        dims = list(pool.map(lambda name: publish_dimension(store, values[name], name), DIMENSIONS))
        sizes = tuple(pool.map(lambda dim: dim.count(), dims))
    return Star(None, *dims, None, sizes), sizes


def publish_star(store: TableStore, raw: DataFrame) -> Star:
    """Full rebuild: write dim_time, dim_district and dim_battalion, then the fact.

    Each table is replaced whole.  The fact is published only when its key
    (incident_number, exposure_number) is complete and unique.
    """
    staging = staging_incidents(base_incidents(raw))
    star, sizes = publish_dimensions(store, dict.fromkeys(DIMENSIONS, staging))
    star.staging = staging
    fact = fact_incidents(staging, star.dim_time, star.dim_district, star.dim_battalion, sizes)
    store.publish("fct_fire_incidents", fact, validate=lambda df: enforce_key(df, FACT_KEY))
    star.fact = store.read("fct_fire_incidents")
    return star


def latest_fact_date(fact: DataFrame | None):
    """Greatest incident_date of a fact table; ``None`` when there is none or it is empty."""
    if fact is None:
        return None
    return fact.agg(F.max("incident_date").alias("m")).first()["m"]


def fact_delta(star_now: Star, latest_date) -> DataFrame:
    """Fact rows an incremental refresh rewrites: those dated on or after ``latest_date``.

    With no latest date (no fact, or an empty one) every row is in the delta.
    """
    return fact_rows_direct(incremental_date_filter(star_now.staging, "incident_date", latest_date))


def merge_fact(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Replace fact rows whose key is in the delta; every other row stays as it was."""
    kept = existing.join(delta.select(*FACT_KEY), list(FACT_KEY), "left_anti")
    return kept.unionByName(delta.select(*FACT_COLUMNS))


def refresh_fact_frames(existing_fact: DataFrame, raw_now: DataFrame) -> DataFrame:
    """Incremental refresh as a lazy plan: the existing fact merged with the delta from ``raw_now``."""
    latest = latest_fact_date(existing_fact)
    return merge_fact(existing_fact, fact_delta(star_frames(raw_now), latest))
