"""Reading logged times written as text in several forms and zones.

Accepted forms: ``YYYY-MM-DD HH:MM:SS[.fraction]`` with a space or ``T`` between date and time,
followed by nothing (taken as UTC), ``Z`` (UTC) or `` +hhmm`` / `` -hhmm`` (converted by that offset).
Fractions are kept to the microsecond. Any other text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOGGED_TIME = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(?:( [+-]\d{4})|(Z))?$"
)


def normalize_timestamp(text: Column | str) -> Column:
    """The UTC wall time of a logged time text, as ``timestamp_ntz``; NULL when unreadable."""
    c = F.col(text) if isinstance(text, str) else text
    ok = c.rlike(LOGGED_TIME)
    date = F.regexp_extract(c, LOGGED_TIME, 1)
    clock = F.regexp_extract(c, LOGGED_TIME, 2)
    frac = F.substring(F.regexp_extract(c, LOGGED_TIME, 3), 1, 6)
    offset = F.regexp_extract(c, LOGGED_TIME, 4)
    wall_text = F.concat(date, F.lit(" "), clock, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(""))
    wall = wall_text.try_cast(T.TimestampNTZType())
    sign = F.when(F.substring(offset, 2, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.substring(offset, 3, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")
    shifted = F.when(offset != "", F.timestamp_add("MINUTE", -sign * minutes, wall)).otherwise(wall)
    return F.when(ok, shifted)


def to_utc_wall_time(col: Column | str) -> Column:
    """A zoned timestamp as the zoneless UTC wall time of the same instant (session zone is UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.TimestampNTZType())
