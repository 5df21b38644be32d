"""Text forms of numbers and times used by exports and metric tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"
HOUR_FOLDER_FORMAT = "yyyy-MM-dd--HH"
MINUTE_FOLDER_FORMAT = "yyyy-MM-dd--HH-mm"


def double_text(x: Column) -> Column:
    """A double as the JVM prints it: 8.0, 121.61231, 1.216124E9; null as 'null'."""
    return F.coalesce(x.cast("string"), F.lit("null"))


def plain_text(x: Column) -> Column:
    """Any value as text, null as 'null', with no quoting or escaping."""
    return F.coalesce(x.cast("string"), F.lit("null"))


def utc_text(ts: Column, fmt: str = WINDOW_LABEL_FORMAT) -> Column:
    """A timestamp as UTC wall-clock text to the second, whatever the session time zone.

    The text is made from the seconds since 1970 without a zone, as a zone's
    clock changes would shift or repeat an hour.  ``fmt`` is one of the
    formats above.
    """
    seconds = F.unix_seconds(ts)
    text = F.substring(F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("string"), 1, 19)
    if fmt == HOUR_FOLDER_FORMAT:
        return F.concat(F.substring(text, 1, 10), F.lit("--"), F.substring(text, 12, 2))
    if fmt == MINUTE_FOLDER_FORMAT:
        return F.concat(F.substring(text, 1, 10), F.lit("--"), F.substring(text, 12, 2), F.lit("-"), F.substring(text, 15, 2))
    return text
