"""Helpers for dates and month numbers. A month number is the number of months since January of year 0."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.config import MID_MONTH_DAY

SECONDS_PER_DAY = 86_400


def month_number_to_date(month_no: Column) -> Column:
    """Convert a month number to the 15th of that month."""
    return F.make_date(
        (month_no / 12).cast("int"), month_no % 12 + 1, F.lit(MID_MONTH_DAY)
    )


def parse_day(text: Column) -> Column:
    """Parse a zero-padded `dd/MM/yyyy` date. Returns null for invalid dates and any other format."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return F.when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"), iso_date.try_cast("date")
    )


def format_day(day: Column | str, separator: str) -> Column:
    """Format a date as zero-padded day, month and year. Series files use `/` as separator, the dataset uses `-`."""
    parts = (F.dayofmonth(day), 2), (F.month(day), 2), (F.year(day), 4)
    dd, mm, yyyy = (F.lpad(part.cast("string"), width, "0") for part, width in parts)
    # Avoid `date_format`: it converts through a time-zone-aware timestamp, which is several times slower.
    return F.concat(dd, F.lit(separator), mm, F.lit(separator), yyyy)


def seconds_since_epoch(day: Column | str, epoch: date) -> Column:
    """Return the seconds from `epoch` to `day` in the Gregorian calendar, independent of the time zone."""
    return F.datediff(day, F.lit(epoch)).cast("long") * SECONDS_PER_DAY


def seconds_in_month(day: Column | str) -> Column:
    return F.dayofmonth(F.last_day(day)) * SECONDS_PER_DAY
