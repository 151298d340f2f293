"""Strict CSV parsing.

Spark's CSV reader is permissive: it pads short records, tolerates stray quotes and accepts
values such as `2024-3-1` or `+12`. Quarantining malformed lines requires rejecting these instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNQUOTED_CONTENT = r'[^",]*+'
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_CONTENT_AND_COMMA = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})"?,'

# The only formats accepted for each type. Year 0000 is invalid.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMATS = {
    "date": _DATE,
    "timestamp_ntz": _DATE + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?Z?",
    "int": r"-?[0-9]+",
}
_TRUE_WORDS = ("true", "t", "yes", "y", "1")
_FALSE_WORDS = ("false", "f", "no", "n", "0")


def split_record(line: Column) -> Column:
    """Split a CSV line into fields and strip their outer quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CONTENT_AND_COMMA), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def parse_value(field: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is empty or invalid."""
    type_name = data_type.simpleString()
    if type_name == "string":
        return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
    if type_name == "boolean":
        return F.when(_matches_any_word(field, _TRUE_WORDS), True).when(
            _matches_any_word(field, _FALSE_WORDS), False
        )
    return F.when(field.rlike(rf"\A{_FORMATS[type_name]}\z"), field.try_cast(data_type))


def has_strict_format(data_type: DataType) -> bool:
    """Return whether a parse failure for this type rejects the line. Unrecognized booleans just become null."""
    return data_type.simpleString() in _FORMATS


def _matches_any_word(field: Column, words: tuple[str, ...]) -> Column:
    return field.rlike(rf"(?i)\A *+(?:{'|'.join(words)}) *+\z")
