"""Surrogate keys for dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for a null part of a multi-column key, so that nulls hash apart from ''.
NULL_PART = "\u0000null\u0000"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hexadecimal MD5 of the value's text.

    One column hashes its text as is ('B01' gives 23a6b509f8c9523a8ae3772ee4f4302b),
    so the same name gets the same key in every build.  Several columns are joined
    with '-' after nulls are replaced by a marker.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    if len(parts) == 1:
        return F.md5(parts[0].cast("string"))
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_PART)) for p in parts]))
