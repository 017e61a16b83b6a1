"""Calendar months.

Source systems write a month as ``yyyymm``, its *key*. Everywhere else in the library a month is the
date of its first day. Arithmetic on months uses their *number*, which rises by one each month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A valid key is six ASCII digits that name a month in this range. Every table that has one row per month is
# therefore at most 2,400 rows long, whatever the size of the book.
FIRST_MONTH = date(1900, 1, 1)
LAST_MONTH = date(2099, 12, 1)


def to_month_number(month: date) -> int:
    """Months since January of the year 0."""
    return month.year * 12 + month.month - 1


def to_month_key(month: date) -> str:
    """The month as ``yyyymm``."""
    return f"{month:%Y%m}"


def shift_month(month: date, months: int) -> date:
    """First day of the month that lies ``months`` after ``month``."""
    year, offset = divmod(to_month_number(month) + months, 12)
    return date(year, offset + 1, 1)


def month_range(first: date, last: date) -> list[date]:
    """Every month from ``first`` to ``last``, both included."""
    return [
        shift_month(first, step)
        for step in range(to_month_number(last) - to_month_number(first) + 1)
    ]


def month_key(day: str) -> Column:
    """The ``yyyymm`` text of a date column."""
    return F.date_format(day, "yyyyMM")


def month_number(day: str) -> Column:
    """The month number of a date column; the column form of :func:`number_of`."""
    return F.expr(f"year(`{day}`) * 12 + month(`{day}`) - 1")


def month_from_number(number: str) -> Column:
    """First day of the month whose number is in the given column."""
    return F.expr(f"make_date(`{number}` div 12, `{number}` % 12 + 1, 1)")


def months_on_book(month: str, origination: str) -> Column:
    """Calendar months from origination to ``month``; 0 in the month of origination, whatever the day."""
    return month_number(month) - month_number(origination)


def month_key_between(
    key: str, first: date | None = None, last: date | None = None
) -> Column:
    """True for valid month keys from ``first`` to ``last``.

    The bounds are compared with the stored key, not with a date parsed from it, so they prune
    partitions and Parquet row groups.
    """
    lowest = to_month_key(first or FIRST_MONTH)
    highest = to_month_key(last or LAST_MONTH)
    return F.expr(
        f"`{key}` >= '{lowest}' AND `{key}` <= '{highest}' AND {_is_valid_key_sql(key)}"
    )


def month_start(key: str) -> Column:
    """First day of the month that a text or integer key names; null if the key is not valid."""
    return F.expr(
        f"if({_is_valid_key_sql(key)}, make_date({_key_as_int_sql(key)} div 100, {_key_as_int_sql(key)} % 100, 1), NULL)"
    )


def filter_month_range(
    rows: DataFrame, key: str, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Keep the rows whose key is a valid month from ``first`` to ``last``, and add it as ``month``."""
    return rows.filter(month_key_between(key, first, last)).withColumn(
        "month", month_start(key)
    )


def collect_distinct_months(rows: DataFrame) -> list[date]:
    """The distinct values of ``month``, in order. Runs a job; the calendar bounds what it returns."""
    return sorted(row.month for row in rows.select("month").distinct().collect())


def _key_as_int_sql(key: str) -> str:
    return f"try_cast(`{key}` AS INT)"


def _is_valid_key_sql(key: str) -> str:
    # Six bytes that read as a six-digit number leave no room for a sign or a space. This runs for every
    # snapshot row, where a regular expression would take a third of the whole scan.
    digits = _key_as_int_sql(key)
    in_range = f"{digits} >= {to_month_key(FIRST_MONTH)} AND {digits} <= {to_month_key(LAST_MONTH)}"
    return f"octet_length(string(`{key}`)) = 6 AND {in_range} AND ({digits} - 1) % 100 < 12"
