"""Parse CSV lines whose schema is known only from each file's header.

Spark's CSV reader applies one schema by position to every file it reads. Input files differ in column
order and count, so each line is split into an array and columns are resolved by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by upstream systems.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_BYTE_ORDER_MARK = "^\N{BYTE ORDER MARK}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by splitting a CRLF file on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas inside double quotes are not delimiters."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def parse_header(header: Column) -> Column:
    """Return the column names in a header line."""
    return F.transform(
        split_fields(F.regexp_replace(header, _BYTE_ORDER_MARK, "")), unquote
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Parse unquoted text as a ``string``, finite ``double`` or exact ``int``. Return null if missing or invalid."""
    if data_type == "string":
        return F.when(~text.isin(*NULL_VALUES), text)
    number = text.try_cast("double")
    if data_type == "double":
        return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)
    if data_type == "int":
        return F.when(
            text.rlike(_DECIMAL) & (F.rint(number) == number), number.try_cast("int")
        )
    raise ValueError(f"CSV columns are string, double or int, not {data_type}")
