"""Wall-clock arithmetic on naive (``TIMESTAMP_NTZ``) meter times.

All expressions are built from date parts, so they never depend on the session
time zone and never shift a time that falls into a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(moment: datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, built from text so no time zone is applied."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def cut_to_minute(ts: ColumnOrName) -> Column:
    """The time with seconds and fractions dropped."""
    t = _col(ts).cast("timestamp_ntz")
    # Taking the seconds off is far cheaper than building the time anew from its parts.
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.date_part(F.lit("second"), t))


def floor_to_slot(ts: ColumnOrName, minutes: int = 15) -> Column:
    """The time floored to its slot: 10:44:59 gives 10:30."""
    t = _col(ts)
    minute = F.minute(t)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute - minute % F.lit(minutes), F.lit(0)
    )


def run_cutoff(now: ColumnOrName, minutes: int = 15, lag_slots: int = 1) -> Column:
    """The latest slot a run started at ``now`` may read: floored, minus the lag."""
    return floor_to_slot(now, minutes) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes * lag_slots))


def next_slot(ts: ColumnOrName, minutes: int = 15) -> Column:
    """The time one slot later; off-grid times stay off-grid."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def is_on_slot(ts: ColumnOrName, minutes: int = 15) -> Column:
    """True when the time lies exactly on a slot boundary."""
    t = _col(ts)
    return t == floor_to_slot(t, minutes)


def billing_month(ts: ColumnOrName) -> tuple[Column, Column]:
    """(year, month) a reading is billed in.

    A stamp marks the end of its interval, so 00:00 on the 1st closes the
    previous month: the month of the time cut to the minute, minus one minute.
    """
    shifted = cut_to_minute(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1))
    return F.year(shifted), F.month(shifted)


def billing_day(ts: ColumnOrName) -> Column:
    """The day a reading belongs to: 00:00 closes the previous day."""
    return F.to_date(_col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1)))


def is_month_end(day: ColumnOrName) -> Column:
    """True on the last calendar day of a month."""
    d = F.to_date(_col(day))
    return d == F.last_day(d)


def iso_minute_text(ts: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm``; seconds are dropped, not rounded."""
    t = _col(ts)
    return F.format_string("%04d-%02d-%02d %02d:%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t))


def dayfirst_text(ts: ColumnOrName) -> Column:
    """``dd/MM/yyyy HH:mm``; seconds are dropped, not rounded."""
    t = _col(ts)
    return F.format_string("%02d/%02d/%04d %02d:%02d", F.dayofmonth(t), F.month(t), F.year(t), F.hour(t), F.minute(t))


def batch_label(ts: ColumnOrName) -> Column:
    """``yyyyMMddHHmm`` of the time, used to name export folders."""
    t = _col(ts)
    return F.format_string("%04d%02d%02d%02d%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t))


def parse_minute_text(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd HH.mm``; any other form gives null."""
    t = _col(text)
    pattern = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2})[:.](\d{2})$"

    def part(i: int) -> Column:
        return F.regexp_extract(t, pattern, i).cast("int")

    return F.when(
        t.rlike(pattern),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )
