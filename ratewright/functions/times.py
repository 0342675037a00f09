"""Date keys, periods and durations derived from local timestamps.

Spark's ``date_format`` and ``date_trunc`` convert local timestamps through the session time zone,
which shifts them at DST transitions. These expressions avoid that conversion.
"""

from datetime import date

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

MAX_PLAUSIBLE_DAYS = 60

# Sentinel values that source systems use for unknown dates.
SENTINEL_DATES = (date(1970, 1, 1), date(2099, 12, 31))


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def midnight_literal(day: date) -> str:
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def to_date(moment: str) -> str:
    return f"CAST({moment} AS DATE)"


def is_stand_in(moment: str) -> str:
    return f"({to_date(moment)} IN ({', '.join(map(date_literal, SENTINEL_DATES))}))"


def month_key(moment: str) -> str:
    """Return the month as a yyyyMM integer key."""
    return f"(year({to_date(moment)}) * 100 + month({to_date(moment)}))"


def month_index(moment: str) -> str:
    """Return a month index that increases by one each month, including across year boundaries."""
    return f"(year({to_date(moment)}) * 12 + month({to_date(moment)}))"


def date_key(moment: str) -> str:
    """Return the date as a yyyyMMdd integer key."""
    return f"({month_key(moment)} * 100 + day({to_date(moment)}))"


def time_key(moment: str) -> str:
    """Return the time as an HHmm integer key."""
    return f"(hour({moment}) * 100 + minute({moment}))"


def date_key_to_month_key(key: str) -> str:
    """Convert a yyyyMMdd key to yyyyMM, or to 0 if the key is null."""
    return f"CAST(coalesce({key} DIV 100, 0) AS INT)"


def date_key_to_date(key: str) -> str:
    return f"make_date(INT({key} DIV 10000), INT({key} DIV 100 % 100), {key} % 100)"


def week_start(moment: str) -> str:
    """Return the Monday on or before the date."""
    return f"trunc({to_date(moment)}, 'week')"


def hour_start(moment: str) -> str:
    return (
        f"(CAST({to_date(moment)} AS TIMESTAMP_NTZ) + hour({moment}) * INTERVAL 1 HOUR)"
    )


def calendar_days_between(start: str, end: str) -> str:
    """Return the difference in calendar days, so 23:59 to 00:01 counts as one day."""
    return f"datediff({to_date(end)}, {to_date(start)})"


def elapsed_seconds(start: str, end: str) -> str:
    """Return the elapsed time, truncated to whole seconds."""
    return f"CAST({end} - {start} AS BIGINT)"


def elapsed_days(start: str, end: str) -> str:
    """Return the elapsed time in fractional days."""
    return f"(DOUBLE(CAST({end} - {start} AS DECIMAL(18,6))) / {SECONDS_PER_DAY})"


def plausible_elapsed_days(start: str, end: str) -> str:
    """Return fractional elapsed days, or null if negative or large enough to imply a bad date."""
    is_plausible = (
        f"{end} - {start} BETWEEN INTERVAL 0 DAY AND INTERVAL {MAX_PLAUSIBLE_DAYS} DAY"
    )
    return f"IF({is_plausible}, {elapsed_days(start, end)}, NULL)"
