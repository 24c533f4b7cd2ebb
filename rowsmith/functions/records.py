"""Record-level expressions: integer ids from text, CSV and JSON rendering, record building."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_from_text(text: Column) -> Column:
    """Read text as a 64-bit integer; surrounding blanks allowed, anything else gives null."""
    return F.trim(text).try_cast("bigint")


def csv_field(value: Column) -> Column:
    """One CSV field: null as empty, quoted (with inner quotes doubled) when it holds a comma,
    a double quote or a line break; other text is written unchanged, blanks included."""
    text = value.cast("string")
    needs_quotes = text.rlike("[,\"\r\n]")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_line(*values: Column) -> Column:
    """Fields joined by commas, each rendered by ``csv_field``."""
    return F.concat_ws(",", *[csv_field(v) for v in values])


def json_object(*columns: str | Column) -> Column:
    """A JSON object of the given columns, in order, with nulls written as ``null``."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def pmod_even(value: Column) -> Column:
    """True for even values, using the non-negative modulo; null stays null."""
    return F.pmod(value, F.lit(2)) == 0


def utc_text(ts: Column) -> Column:
    """Render an instant as ISO 8601 UTC text such as ``2024-03-04T06:12:45Z``, whatever the session zone."""
    # Counted from the epoch without passing through local time, which skips or repeats an hour twice a year.
    wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(ts))
    return F.concat(F.replace(wall.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour an instant falls in, computed on epoch seconds so the session zone does not matter."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """The UTC day an instant falls in, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def line_amount(unitprice: Column, quantity: Column, discount: Column) -> Column:
    """Net amount of an order line, unitprice * quantity * (1 - discount), as exact DECIMAL(38,6)."""
    gross = unitprice * quantity.cast("decimal(10,0)")
    return (gross * (F.lit(1).cast("decimal(1,0)") - discount)).cast("decimal(38,6)")
