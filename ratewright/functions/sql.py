"""Composable SQL expression builders. Results can be nested without extra parentheses."""

from collections.abc import Mapping

ALWAYS = "true"


def quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in(column: str, *values: str) -> str:
    return f"({column} IN ({', '.join(map(quoted, values))}))"


def all_of(*conditions: str) -> str:
    return f"({' AND '.join(conditions)})"


def any_of(*conditions: str) -> str:
    return f"({' OR '.join(conditions)})"


def all_not_null(*columns: str) -> str:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(*(f"{column} IS NOT NULL" for column in columns))


def clamp(value: str, low: float, high: float) -> str:
    """Clamp ``value`` to the range [low, high]. The value must not be null."""
    return f"least(greatest({value}, {low}), {high})"


def case_when(cases: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression from an ``{expression: condition}`` mapping, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {value}" for value, condition in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END" if cases else f"({otherwise})"


def case_when_label(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression from a ``{string label: condition}`` mapping, evaluated in order."""
    quoted_cases = {quoted(label): condition for label, condition in cases.items()}
    return case_when(quoted_cases, "NULL" if otherwise is None else quoted(otherwise))


def stack_rows(rows: Mapping[str, str]) -> str:
    """Unpivot with ``stack``: each row contains a label and its comma-separated expressions."""
    stack_args = ", ".join(
        f"{quoted(label)}, {values}" for label, values in rows.items()
    )
    return f"stack({len(rows)}, {stack_args})"
