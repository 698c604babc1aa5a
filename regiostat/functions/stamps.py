"""Run stamps: file-name stamp and ISO text of a timestamp without zone.

Both are cut from the timestamp's own text, so the session's time zone and
its skipped hours have no part in them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS = 19  # length of ``yyyy-MM-dd HH:mm:ss``


def file_stamp(ts: Column) -> Column:
    """``yyyyMMdd_HHmmss``, 24-hour clock, seconds truncated."""
    return F.translate(F.left(ts.cast("string"), F.lit(SECONDS)), " -:", "_")


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` when the microseconds are not zero."""
    text = F.translate(ts.cast("string"), " ", "T")
    return F.when(F.length(text) > SECONDS, F.rpad(text, SECONDS + 7, "0")).otherwise(text)


def whole_hour(ts: Column) -> Column:
    """The start of the hour of a timestamp without zone, again without zone."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECOND"), ts))
