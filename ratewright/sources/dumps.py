"""Parse tab-separated shipment dumps: no quoting, no trimming, and ``\\N`` for null.

Spark's casts and CSV reader accept padding, exponents, extra decimal places and dates without a
time. These are invalid in a dump, so each field must match its type's pattern before it is cast.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from ratewright.functions.sql import all_of, case_when_label, quoted
from ratewright.operators.frames import derive
from ratewright.sources import schemas

NULL_MARKER = quoted("\\N")

PATTERNS_BY_TYPE = {
    schemas.INT: r"-?[0-9]+",
    schemas.BIGINT: r"-?[0-9]+",
    schemas.MONEY: r"-?[0-9]{1,14}(\.[0-9]{1,4})?",
    schemas.LOCAL_TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _parse_field(raw_expr: str, data_type: DataType) -> str:
    """Build SQL that parses a field, yielding null for the null marker or an invalid value."""
    if data_type not in PATTERNS_BY_TYPE:
        return f"IF({raw_expr} = {NULL_MARKER}, NULL, {raw_expr})"
    pattern = quoted(rf"\A{PATTERNS_BY_TYPE[data_type]}\z")
    return f"IF({raw_expr} RLIKE {pattern}, TRY_CAST({raw_expr} AS {data_type.simpleString()}), NULL)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into the parcel columns and set ``problem`` for malformed lines.

    ``problem`` is ``field_count`` if the field count is wrong, else the first invalid column name.
    """
    raw_exprs = {
        field: f"get(fields, {index})" for index, field in enumerate(schemas.PARCEL)
    }
    parse_exprs = {
        field.name: _parse_field(expr, field.dataType)
        for field, expr in raw_exprs.items()
    }
    error_conditions = {
        "field_count": f"array_size(fields) IS DISTINCT FROM {len(raw_exprs)}"
    } | {
        field.name: all_of(f"{field.name} IS NULL", f"{expr} <> {NULL_MARKER}")
        for field, expr in raw_exprs.items()
        if field.dataType in PATTERNS_BY_TYPE
    }
    parsed = derive(derive(lines, fields=r"split(line, '\t')"), **parse_exprs)
    return derive(parsed, problem=case_when_label(error_conditions)).drop("fields")
