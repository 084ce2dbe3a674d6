"""Day keys, weekday labels and date parts as built-in Spark expressions.

Trip times are wall-clock values (``timestamp_ntz``), so every day key here is
independent of the session time zone. Legacy layouts store times as text; those
are validated strictly and anything that is not a real date becomes null rather
than an error, so ANSI mode can stay on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a calendar date written yyyy-MM-dd.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Shape of a date and time written yyyy-MM-dd HH:mm:ss, with a space or a T.
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Monthly data files end in _yyyy-mm.parquet.
FILE_MONTH_PATTERN = r"_([0-9]{4})-([0-9]{2})\.parquet$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """Wall-clock calendar date of a timestamp; null stays null."""
    return F.to_date(_col(ts))


def month_of(ts: Column | str) -> Column:
    """First day of a timestamp's wall-clock month."""
    return F.trunc(day_of(ts), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one wall-clock time to another, fractions kept."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(18,6)").cast("double")


def wall_clock(instant: Column | str, zone: str = "UTC") -> Column:
    """Wall-clock time (``timestamp_ntz``) of an instant in an explicit time zone.

    Built from the instant's epoch microseconds, so the session time zone
    plays no part; a plain cast would use it.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch)
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def text_day(text: Column | str) -> Column:
    """Date in the first ten characters of a text, or null.

    The ten characters must read yyyy-MM-dd and name a real calendar day, so
    "2009", "0000-00-00", 30 February and month 13 all give null.
    """
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(DATE_SHAPE), F.try_to_date(head, "yyyy-MM-dd"))


def text_timestamp(text: Column | str) -> Column:
    """Wall-clock timestamp of a text written yyyy-MM-dd HH:mm:ss (space or T), or null."""
    t = _col(text)
    return F.when(t.rlike(DATETIME_SHAPE), t.try_cast("timestamp_ntz"))


def weekday_name(day: Column | str) -> Column:
    """English weekday name, capitalised: "Friday"."""
    return F.date_format(_col(day), "EEEE")


def weekday_number(day: Column | str) -> Column:
    """1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_col(day))


def weekday_ordinal(day: Column | str) -> Column:
    """0 for Sunday to 6 for Saturday; the sort key of weekday reports."""
    return F.dayofweek(_col(day)) - 1


def date_parts(day: Column | str) -> dict[str, Column]:
    """Year, month and day of month of a date, as integers."""
    d = _col(day)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def month_of_file(path: Column | str) -> Column:
    """First day of the month a monthly file names in its _yyyy-mm.parquet suffix."""
    p = _col(path)
    y = F.regexp_extract(p, FILE_MONTH_PATTERN, 1)
    m = F.regexp_extract(p, FILE_MONTH_PATTERN, 2)
    return F.when(y != "", F.try_to_date(F.concat(y, F.lit("-"), m, F.lit("-01")), "yyyy-MM-dd"))
