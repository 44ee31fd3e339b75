"""Text helpers: city-name keys and CSV line splitting."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def city_key(names: Column) -> Column:
    """Unicode NFC, outer white space removed, then full case folding.

    Spark has no built-in Unicode normalisation, so this runs as an
    Arrow-batched function; callers apply it to distinct names only. The
    function is built here so that it ships by value to the workers.
    """
    def normalise(values: pd.Series) -> pd.Series:
        import unicodedata
        return values.map(lambda v: None if v is None
                          else unicodedata.normalize("NFC", v).strip().casefold())
    return pandas_udf(normalise, "string")(names)


def csv_fields(line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """Split one CSV line into raw field texts (array<string>).

    A field is either quoted ("..." with doubled quotes inside, followed by
    the delimiter or the end of the line) or runs to the next delimiter. An empty ``quote`` turns quoting off.
    Quoted fields keep their quotes here; see :func:`csv_value`.
    """
    d, q = re.escape(delimiter), re.escape(quote)
    quoted = f"{q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}(?={d}|\\z)|" if quote else ""
    pattern = f"{d}({quoted}[^{d}]*+)"
    return F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(pattern), 1)


def csv_value(field: Column, quote: str = '"', null_marker: str = "") -> Column:
    """Unquote a raw field; a field that is ``null_marker`` (quoted or not) is NULL."""
    if quote:
        whole = f"(?s)\\A{re.escape(quote)}(.*){re.escape(quote)}\\z"
        field = F.when(field.rlike(whole), F.replace(F.regexp_extract(field, whole, 1), F.lit(quote * 2), F.lit(quote))
                       ).otherwise(field)
    return F.when(field != null_marker, field)
