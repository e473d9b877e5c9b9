"""Time helpers that never depend on the session time zone.

Local bar times are zone-free (``TIMESTAMP_NTZ``); instants are UTC
``TIMESTAMP`` values. Dates of instants are taken in an explicit zone, by
converting the instant's UTC wall-clock time, so results are the same under any
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Zone in which load dates and ex-dividend times are shown.
LOCAL_ZONE = "America/Sao_Paulo"
# Format of a load date and of an ex-dividend time.
DATE_FORMAT = "yyyy-MM-dd"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

_MICROS_PER_DAY = 86_400_000_000
# Epoch seconds of 0001-01-02 and 9999-12-31, a day inside the years 1 to 9999 in any zone.
_EPOCH_RANGE = (-62_135_510_400, 253_402_214_400)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """An aware UTC instant."""
    return dt.datetime(year, month, day, hour, minute, tzinfo=dt.timezone.utc)


def local_date_text(instant: dt.datetime, zone: str = LOCAL_ZONE) -> str:
    """Calendar date of an aware instant in ``zone``, as yyyy-MM-dd."""
    return instant.astimezone(ZoneInfo(zone)).strftime("%Y-%m-%d")


def utc_date(ts: Column) -> Column:
    """Calendar date of a UTC instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(ts: Column) -> Column:
    """UTC wall-clock time of an instant as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def zoned_date_text(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Date of an instant in ``zone`` as yyyy-MM-dd text."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))
    return F.date_format(local, DATE_FORMAT)


def epoch_to_local(epoch: Column, zone: str = LOCAL_ZONE) -> Column:
    """Epoch seconds shown as 'yyyy-MM-dd HH:mm:ss' wall-clock time in ``zone``.

    1723420800 gives '2024-08-11 21:00:00' in Sao Paulo. Times outside the years 1 to
    9999 give NULL.
    """
    known = F.when(epoch.between(*_EPOCH_RANGE), epoch)
    ntz = F.timestamp_add("SECOND", known, _epoch_ntz())
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz), DATETIME_FORMAT)


def add_audit_columns(df: DataFrame, run_ts: dt.datetime, zone: str = LOCAL_ZONE) -> DataFrame:
    """Stamp rows with the run: ``load_date`` (run date in ``zone``) and ``ingested_at``.

    One ``run_ts`` is passed to every table of a run, so all share one stamp.
    """
    return df.withColumns(
        {
            "load_date": F.lit(local_date_text(run_ts, zone)),
            "ingested_at": F.lit(run_ts).cast("timestamp"),
        }
    )


def fetch_audit_columns(df: DataFrame, fetched_at: str = "fetched_at", zone: str = LOCAL_ZONE) -> DataFrame:
    """Stamp rows with their own fetch time, for replays of landed documents."""
    return df.withColumns(
        {"load_date": zoned_date_text(F.col(fetched_at), zone), "ingested_at": F.col(fetched_at)}
    )
