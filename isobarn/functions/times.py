"""Arithmetic on timezone-naive timestamps, independent of the session time zone.

Spark's `date_trunc`, `date_format` and `timestampdiff` interpret naive timestamps in the session time zone, which
shifts values that fall in a DST transition. These expressions avoid that conversion.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from isobarn.schemas import TIMESTAMP


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, which is how all tables store instants."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(dt: datetime) -> str:
    """Build a SQL timestamp literal, converting timezone-aware datetimes to UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return f"{TIMESTAMP} '{dt.isoformat(sep=' ')}'"


def seconds_between(start: str, end: str) -> str:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return f"CAST(floor(CAST({end} - {start} AS DECIMAL(20,6))) AS BIGINT)"


def epoch_seconds(ts: str) -> str:
    """Convert a UTC timestamp to whole Unix epoch seconds."""
    return seconds_between(timestamp(datetime(1970, 1, 1)), ts)


def timestamp_at_minute(day: str, minutes: str | int) -> str:
    """Return the timestamp `minutes` after midnight on `day`."""
    return f"(CAST({day} AS {TIMESTAMP}) + ({minutes}) * INTERVAL 1 MINUTE)"


def start_of_hour(ts: str) -> str:
    """Truncate a timestamp to the hour."""
    return timestamp_at_minute(f"CAST({ts} AS DATE)", f"60 * hour({ts})")


def end_of_day(ts: str) -> str:
    """Return the last microsecond of the timestamp's day, used as a run time that covers all data arriving that day."""
    return f"(CAST(CAST({ts} AS DATE) AS {TIMESTAMP}) + INTERVAL '23:59:59.999999' HOUR TO SECOND)"


def format_to_minute(ts: str) -> str:
    """Format a timestamp as `yyyy-MM-dd HH:mm`."""
    return f"substring(CAST({ts} AS STRING), 1, 16)"


@dataclass(frozen=True)
class DailySchedule:
    """A daily task schedule in local time. Ambiguous times (DST overlaps) resolve to the earlier instant."""

    hour: int
    minute: int
    zone: str

    def local_date(self, ts: str) -> str:
        """Convert a UTC timestamp to a date in the schedule's time zone."""
        return f"CAST(convert_timezone('UTC', '{self.zone}', {ts}) AS DATE)"

    def due_on(self, day: str) -> str:
        """Return the scheduled run time in UTC for a local date."""
        return f"convert_timezone('{self.zone}', 'UTC', {timestamp_at_minute(day, 60 * self.hour + self.minute)})"

    def next_due(self, ts: str) -> str:
        """Return the first scheduled run time at or after a UTC timestamp."""
        local_day = self.local_date(ts)
        return self.due_on(
            f"date_add({local_day}, CAST({ts} > {self.due_on(local_day)} AS INT))"
        )


# Schedules for the two daily tasks.
FLAT_SCHEDULE = DailySchedule(1, 0, "America/Los_Angeles")
HISTORY_SCHEDULE = DailySchedule(1, 20, "America/Los_Angeles")
TASK_SCHEDULES = {"flat_load": FLAT_SCHEDULE, "history_load": HISTORY_SCHEDULE}

# Run time used when a flat load is merged individually. The delay matches the gap between the two schedules.
RUN_AFTER_LOAD = "dw_createts + INTERVAL 20 MINUTES"
