"""Shop-local date and time helpers, independent of the session and system time zones."""

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    timestamp_millis,
    timestamp_seconds,
    to_utc_timestamp,
    unix_millis,
)

from tillhouse.functions.values import parse_time

SHOP_ZONE = "+08:00"
DAY_MS = 86_400_000

_WALL_CLOCK_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_OFFSET = re.compile(r"(?:UTC|GMT|Z)?(?:([+-])(\d\d?):?(\d\d)?)?")


def millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds."""
    return duration // timedelta(milliseconds=1)


def age_on(day: Column, birthday: Column) -> Column:
    """Return the age in 365-day years, truncated toward zero."""
    return (datediff(day, birthday) / 365).cast("int")


@dataclass(frozen=True)
class ShopClock:
    """Converts between epoch milliseconds and shop-local dates and timestamp strings.

    ``zone`` is an offset such as ``+08:00`` or a region such as ``Europe/Paris``.
    """

    zone: str = SHOP_ZONE

    def wall_ms(self, ms: Column) -> Column:
        """Convert epoch milliseconds to local wall-clock milliseconds since 1970-01-01 00:00."""
        return unix_millis(from_utc_timestamp(timestamp_millis(ms), self.zone))

    def day(self, ms: Column) -> Column:
        """Convert epoch milliseconds to a local date."""
        return date_from_unix_date(floor(self.wall_ms(ms) / DAY_MS).cast("int"))

    def today(self) -> Column:
        """Return the local date at query execution time."""
        return self.day(unix_millis(current_timestamp()))

    def wall_time(self, ms: Column) -> Column:
        """Convert epoch milliseconds to a local timestamp, truncated to the second."""
        seconds = floor(self.wall_ms(ms) / 1000)
        return expr(_WALL_CLOCK_EPOCH) + seconds.cast("interval second")

    def text(self, ms: Column) -> Column:
        """Format epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in local time."""
        return self.wall_time(ms).cast("string")

    def epoch_ms(self, text: Column) -> Column:
        """Parse a local timestamp string to epoch milliseconds, or null if it is invalid."""
        seconds = (parse_time(text) - expr(_WALL_CLOCK_EPOCH)).cast("bigint")
        return unix_millis(to_utc_timestamp(timestamp_seconds(seconds), self.zone))

    def text_of(self, ms: int) -> str:
        """Format epoch milliseconds like ``text``, for a Python int instead of a column."""
        return f"{datetime.fromtimestamp(ms // 1000, self._tzinfo):%Y-%m-%d %H:%M:%S}"

    def start_of(self, day: date) -> int:
        """Return the start of a local date in epoch milliseconds."""
        return 1000 * int(
            datetime(day.year, day.month, day.day, tzinfo=self._tzinfo).timestamp()
        )

    @property
    def _tzinfo(self) -> tzinfo:
        if offset := _OFFSET.fullmatch(self.zone):
            sign, hours, minutes = offset.groups("0")
            return timezone(
                timedelta(hours=int(sign + hours), minutes=int(sign + minutes))
            )
        return ZoneInfo(self.zone)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of shop-local dates from ``first`` to ``last``. ``None`` is unbounded.

    The ``near`` filters compare raw columns with literals to allow Parquet predicate pushdown.
    They pad the range on both sides for joins and patterns that cross midnight.
    """

    first: date | None = None
    last: date | None = None

    _MARGIN = timedelta(days=2)

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def holds(self, day: Column) -> Column:
        """Return whether a date is within the range."""
        return _between(day, self.first, self.last)

    def near_text(self, text: Column) -> Column:
        """Return whether a timestamp string is within the padded range."""
        return _between(text, *(day and day.isoformat() for day in self._widened()))

    def near_ms(self, ms: Column) -> Column:
        """Return whether epoch milliseconds are within the padded range."""
        return _between(
            ms, *(day and millis(day - date(1970, 1, 1)) for day in self._widened())
        )

    def _widened(self) -> tuple[date | None, date | None]:
        return (
            self.first and self.first - self._MARGIN,
            self.last and self.last + self._MARGIN,
        )


ALL_DAYS = DayRange()


def _between(value: Column, lower: object, upper: object) -> Column:
    meets_lower_bound = lit(True) if lower is None else value >= lower
    return meets_lower_bound if upper is None else meets_lower_bound & (value <= upper)
