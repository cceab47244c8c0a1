"""Order dates: strict parsing of the raw text and calendar parts of the result.

Valid text is ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``
with an optional fraction of up to six digits, naming a real calendar date and time;
surrounding white space is ignored.  Valid text becomes a zoneless timestamp
(midnight when no time is given); anything else becomes null.  No time zone is ever
applied, so the calendar day of the result is the day written in the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_DATE_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\s*$"


def parse_order_date(text: Column) -> Column:
    """Raw OrderDate text -> ``timestamp_ntz``, null when the text is not a valid date."""
    # try_cast checks the calendar (2024-02-30 and 25:00:00 give null) and skips white space;
    # the pattern restricts which spellings are accepted at all.
    return F.when(text.rlike(ORDER_DATE_TEXT), text.try_cast("timestamp_ntz"))


def order_date_is_bad(text: Column) -> Column:
    """True when the OrderDate text is null, blank or not a valid date."""
    return parse_order_date(text).isNull()


def order_day(ts: Column) -> Column:
    """Calendar date of a zoneless timestamp (time of day dropped)."""
    return F.to_date(ts)


def order_year(ts: Column) -> Column:
    return F.year(ts).cast("bigint")


def order_month(ts: Column) -> Column:
    return F.month(ts).cast("bigint")
