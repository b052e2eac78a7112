"""Generic warehouse operators: DataFrame in, DataFrame out, independent of any one schema."""

from kindling.operators.cleanse import (
    ColumnCollisionError,
    cast_rename,
    cleanse_by_schema,
    clean_names,
    conform_columns,
    normalize_column_names,
)
from kindling.operators.dimensional import (
    date_dimension,
    join_dimension,
    lookup_surrogate_keys,
    sized_broadcast,
    value_dimension,
)
from kindling.operators.incremental import (
    high_water_mark,
    incremental_date_filter,
    last_row_per_key,
    stamp_load_time,
    upsert,
    watermark_filter,
)
from kindling.operators.layout import clustered_writer, curve_writer
from kindling.operators.profiling import null_rate_profile, unparseable_profile
from kindling.operators.quality import (
    Check,
    QualityCheckFailed,
    check_duplicate_keys,
    check_not_null,
    check_primary_key,
    check_relationships,
    check_unique,
    enforce_key,
    null_counts,
    raise_on_failures,
    run_checks,
    source_freshness,
)

__all__ = [
    "Check",
    "ColumnCollisionError",
    "QualityCheckFailed",
    "cast_rename",
    "check_duplicate_keys",
    "check_not_null",
    "check_primary_key",
    "check_relationships",
    "check_unique",
    "clean_names",
    "cleanse_by_schema",
    "clustered_writer",
    "conform_columns",
    "date_dimension",
    "enforce_key",
    "high_water_mark",
    "incremental_date_filter",
    "join_dimension",
    "last_row_per_key",
    "lookup_surrogate_keys",
    "normalize_column_names",
    "null_counts",
    "null_rate_profile",
    "raise_on_failures",
    "run_checks",
    "sized_broadcast",
    "source_freshness",
    "stamp_load_time",
    "unparseable_profile",
    "upsert",
    "value_dimension",
    "watermark_filter",
]
