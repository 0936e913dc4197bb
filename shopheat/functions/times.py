"""Event-time helpers. Timestamps are UTC and results are independent of the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopheat.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Event timestamps use the format yyyy-MM-ddTHH:mm:ss.SSS.
_TIMESTAMP_PATTERN = r"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\d\z"


def parse_time(text: ColumnOrName) -> Column:
    """Parse an event timestamp string, returning null for other formats and invalid dates.

    A regex check plus a cast is twice as fast as a pattern-based formatter. An explicit zone suffix
    slows down the cast, so it is omitted when the session time zone is already UTC.
    """
    text = as_column(text)
    is_utc_session = F.current_timezone().isin("UTC", "Etc/UTC")
    utc_text = F.when(is_utc_session, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp_ltz"))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `parse_time` expects, truncating to milliseconds."""
    millis_of_day = F.pmod(F.unix_millis(timestamp), F.lit(DAY * 1000))

    def format_component(
        prefix: str, unit_millis: int, base: int, width: int
    ) -> Column:
        value = F.floor(millis_of_day / unit_millis) % base
        return F.concat(F.lit(prefix), F.lpad(value.cast("string"), width, "0"))

    return F.concat(
        utc_date(timestamp).cast("string"),
        format_component("T", HOUR * 1000, 24, 2),
        format_component(":", MINUTE * 1000, 60, 2),
        format_component(":", 1000, 60, 2),
        format_component(".", 1, 1000, 3),
    )


def slot_index(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the timestamp's time bucket index, counting buckets of `seconds` from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def slot_start(slot: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_seconds(as_column(slot) * seconds)


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    return slot_start(slot_index(timestamp, seconds), seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(slot_index(timestamp, DAY).cast("int"))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_millis(end) - F.unix_millis(start)


@dataclass(frozen=True)
class DateRange:
    """Inclusive date range. With neither bound set, it matches all rows, including null dates."""

    first: date | None = None
    last: date | None = None

    def holds(self, date_col: ColumnOrName) -> Column:
        if self == ALL_DATES:
            return F.lit(True)
        first, last = (F.lit(bound).cast("date") for bound in self._spelled())
        return as_column(date_col).between(first, last)

    def holds_text(self, timestamp: ColumnOrName) -> Column:
        """Like `holds`, for timestamp strings. They sort lexically, enabling Parquet pushdown."""
        if self == ALL_DATES:
            return F.lit(True)
        first, last = self._spelled()
        return as_column(timestamp).between(
            f"{first}T00:00:00.000", f"{last}T23:59:59.999"
        )

    def _spelled(self) -> tuple[str, str]:
        return (self.first or date.min).isoformat(), (self.last or date.max).isoformat()


ALL_DATES = DateRange()
