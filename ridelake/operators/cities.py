"""Names as keys: spellings of one city, or of one vehicle type, count as the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.text import city_key


def type_key(vehicle_type: Column) -> Column:
    """Vehicle type without case, spaces or punctuation: 'E-Bike' and 'ebike' agree."""
    return F.lower(F.regexp_replace(vehicle_type, "[^\\p{L}\\p{N}]", ""))


def with_name_key(rows: DataFrame, column: str, key: str) -> DataFrame:
    """``rows`` with the column ``key``: the name without case, outer spaces and Unicode form.

    The key function (functions.text.city_key) sees distinct spellings only.
    """
    names = rows.select(column).where(F.col(column).isNotNull()).distinct()
    return rows.join(names.select(column, city_key(F.col(column)).alias(key)), column, "left")


def with_city_key(rows: DataFrame) -> DataFrame:
    """``rows`` with ``city_key``, which spellings of one city share."""
    return with_name_key(rows, "city_name", "city_key")
