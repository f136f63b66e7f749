"""Column expressions for strict parsing of a single CSV line.

Spark's built-in CSV functions silently repair malformed quoting and assume one header for all input.
That does not suit exports where each file has its own header and bad lines must be rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# RFC 4180 fields. Possessive quantifiers keep matching linear and avoid stack overflows on
# long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_DIGITS_PATTERN = r"\A[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})\z"


def lines(content: Column) -> Column:
    """Split file content into non-empty lines, stripping line endings and any leading BOM."""
    text = F.regexp_replace(content, r"\A\uFEFF", "")
    return F.array_remove(F.split(text, r"\r?\n"), "")


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    is_well_formed = line.rlike(rf"\A{RECORD_PATTERN}\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def to_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits as an integer of ``data_type``; return null on other input or overflow."""
    return F.when(text.rlike(_DIGITS_PATTERN), text.try_cast(data_type))


def to_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. Other input, including exponents and NaN, yields null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_day_first_date(text: Column) -> Column:
    """Parse a dd.MM.yyyy date, returning null if invalid, regardless of the time parser policy."""
    iso_date = F.regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), iso_date.try_cast("date"))
