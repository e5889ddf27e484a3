"""Parsing of a recording's raw start-time text into epoch seconds, as a Column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.functions.columns import is_finite

# Calendar date and time: YYYY-MM-DD, a space or T, HH:MM, optional :SS and fraction,
# optional Z or a numeric offset (+HH, +HHMM or +HH:MM).
DATE_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?"
    r"\s*(Z|[+-]\d{2}(?::?\d{2})?)?$"
)


def start_epoch_seconds(raw) -> Column:
    """Epoch seconds of a start time given as epoch ms, epoch s or UTC date-time text.

    Numbers above 1e12 are milliseconds, above 1e9 seconds, any other number is NULL.
    Text needs a full calendar date; a bare time of day, junk or blank gives NULL.
    """
    s = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    num = s.try_cast("double")
    numeric = (F.when(~is_finite(num), F.lit(None).cast("double"))
               .when(num > 1e12, num / 1000.0)
               .when(num > 1e9, num)
               .otherwise(F.lit(None).cast("double")))

    def part(i):
        return F.regexp_extract(s, DATE_TIME_PATTERN, i)

    matched = s.rlike(DATE_TIME_PATTERN)
    secs = F.when(part(6) == "", F.lit("0")).otherwise(part(6))
    frac = F.when(part(7) == "", F.lit("")).otherwise(part(7))
    sec_dec = F.concat(secs, frac).try_cast("decimal(18,9)")
    ts = F.try_make_timestamp(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), sec_dec, F.lit("UTC"))
    off = part(8)
    off_digits = F.regexp_replace(off, "[^0-9]", "")
    off_h = F.substring(off_digits, 1, 2).try_cast("int")
    off_m = F.when(F.length(off_digits) >= 4, F.substring(off_digits, 3, 2).try_cast("int")).otherwise(0)
    off_sign = F.when(F.substring(off, 1, 1) == "-", -1).otherwise(1)
    offset_s = (F.when((off == "") | (off == "Z"), 0)
                .otherwise(off_sign * (off_h * 3600 + off_m * 60)))
    text_epoch = F.when(matched, F.unix_micros(ts) / 1e6 - offset_s)
    return F.when(num.isNotNull(), numeric).otherwise(text_epoch).cast("double")
