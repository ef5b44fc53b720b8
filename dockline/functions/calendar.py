"""Calendar attributes of instants, independent of the session time zone.

Dates and hours are derived from epoch arithmetic on the instant shifted by
the offset of an explicit zone, so results do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Full English day names, Monday first (ISO day 1 to 7).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MORNING_PEAK_HOURS = [7, 8, 9]
EVENING_PEAK_HOURS = [16, 17, 18, 19]


# Zone names that Java reads but does not list.
UNLISTED_ZONES = ["EST", "HST", "MST"]


def zone_names(spark: SparkSession) -> list[str]:
    """The IANA time zone names that Spark can convert to."""
    return sorted({*spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds(), *UNLISTED_ZONES})


def local_seconds(ts: Column, tz: str | Column = "UTC") -> Column:
    """Seconds since the epoch of the wall clock in ``tz`` (a name or a column of names) at instant ``ts``."""
    shifted = ts if isinstance(tz, str) and tz.upper() == "UTC" else F.from_utc_timestamp(ts, tz)
    return F.floor(F.unix_micros(shifted) / F.lit(1_000_000))


def local_date(ts: Column, tz: str | Column = "UTC") -> Column:
    return F.date_from_unix_date(F.floor(local_seconds(ts, tz) / 86400).cast("int"))


def local_hour(ts: Column, tz: str | Column = "UTC") -> Column:
    return F.pmod(F.floor(local_seconds(ts, tz) / 3600), F.lit(24)).cast("int")


def iso_day_of_week(ts: Column, tz: str = "UTC") -> Column:
    """ISO weekday, Monday 1 to Sunday 7 (1970-01-01 was a Thursday)."""
    days = F.floor(local_seconds(ts, tz) / 86400)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def day_name(iso_dow: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), iso_dow)


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant, truncated toward negative infinity."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def floor_to(ts: Column, seconds: int) -> Column:
    """Instant floored to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * seconds)


def calendar_columns(ts: Column, tz: str = "UTC") -> dict[str, Column]:
    """The time dimension's attributes of an instant in zone ``tz``."""
    hour = local_hour(ts, tz)
    dow = iso_day_of_week(ts, tz)
    morning = hour.isin(MORNING_PEAK_HOURS)
    evening = hour.isin(EVENING_PEAK_HOURS)
    return {
        "snapshot_date": local_date(ts, tz),
        "hour_of_day": hour,
        "day_of_week": dow,
        "day_name": day_name(dow),
        "is_weekend": dow.isin(6, 7),
        "is_peak_hour": morning | evening,
        "is_morning_peak": morning,
        "is_evening_peak": evening,
    }
