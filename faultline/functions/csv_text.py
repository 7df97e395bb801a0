"""Parsing for the data loggers' CSV dialect: comma-delimited, with double quotes allowed only around a whole field.

Spark's CSV parser silently repairs malformed quoting and applies one header to all files. These expressions let
ingestion quarantine malformed lines and parse each file with its own header.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"[^"]*+"|[^",]*+)'
_WELL_QUOTED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = r'\G"?+((?<=")[^"]*+|[^,]*+)"?+,'


def is_well_quoted(line: Column) -> Column:
    """Check whether every quote in the line opens or closes a whole field."""
    return ~line.contains('"') | line.rlike(_WELL_QUOTED_LINE)


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields and strip their enclosing quotes."""
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ","))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that Unicode look-alikes never match a header name."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
