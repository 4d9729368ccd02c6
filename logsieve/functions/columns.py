"""Scalar column expressions.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# User-metadata header that carries an object's loader tag.
TAG_HEADER = "X-Amz-Meta-User.datasourceclass"

# Java regular expressions; \z anchors at the very end, so a stray trailing
# carriage return never slips through as it would with $.
_INT_TEXT = r"^[+-]?[0-9]+\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIME_TEXT = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def tag_of_meta(meta: str | Column = "meta") -> Column:
    """Value of the first metadata entry named exactly ``TAG_HEADER``; null if none."""
    meta = F.col(meta) if isinstance(meta, str) else meta
    hits = F.filter(meta, lambda e: e["name"] == F.lit(TAG_HEADER))
    return F.get(hits, 0)["value"]


def strip_one_cr(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return; nothing else is trimmed."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_valid_action_id(text: Column) -> Column:
    """True when the text is an optionally signed decimal that fits a 32-bit int."""
    return text.rlike(_INT_TEXT) & text.try_cast("int").isNotNull()


def parse_action_id(text: Column) -> Column:
    """ActionID as int ('007' is 7, '+5' is 5); null when the text is not a valid id."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def parse_log_date(text: Column) -> Column:
    """Date of yyyy-[m]m-[d]d text when it is a real calendar date, else null."""
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def hour_of_time(time: str | Column = "Time") -> Column:
    """Hour 0-23 of an HH:MM:SS time text, else null."""
    time = F.col(time) if isinstance(time, str) else time
    hour = F.substring(time, 1, 2).try_cast("int")
    return F.when(time.rlike(_TIME_TEXT) & (hour <= 23), hour).cast("int")


def event_ts(date: str | Column = "Date", time: str | Column = "Time") -> Column:
    """Record timestamp from Date and an HH:MM:SS Time with valid fields, else null."""
    date = F.col(date) if isinstance(date, str) else date
    time = F.col(time) if isinstance(time, str) else time
    h = F.substring(time, 1, 2).try_cast("int")
    m = F.substring(time, 4, 2).try_cast("int")
    s = F.substring(time, 7, 2).try_cast("int")
    ok = date.isNotNull() & time.rlike(_TIME_TEXT) & (h <= 23) & (m <= 59) & (s <= 59)
    ts = F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), h, m, s)
    return F.when(ok, ts)


def action_upper(action: str | Column = "Action") -> Column:
    """Action upper-cased with Unicode rules, so 'get' and 'GET' group together."""
    action = F.col(action) if isinstance(action, str) else action
    return F.upper(action)


def bucket_of(path: Column) -> Column:
    """Bucket part of a 'bucket/key' path: the text before the first '/'."""
    return F.substring_index(path, "/", 1)


def key_of(path: Column) -> Column:
    """Key part of a 'bucket/key' path: everything after the first '/', '' if none."""
    pos = F.instr(path, "/")
    return F.when(pos > 0, path.substr(pos + 1, F.lit(2147483647))).otherwise(F.lit(""))
