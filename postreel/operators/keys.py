"""Join-key helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread_null_key(key: Column, row_id: Column) -> Column:
    """A join key whose nulls are replaced by distinct never-matching values.

    Rows without a key would otherwise all hash to one shuffle partition. The
    stand-in starts with ``/`` followed by the row id; store-relative paths and
    file stems never start with ``/``, so it can never match.
    """
    return F.coalesce(key, F.concat(F.lit("/"), row_id.cast("string")))
