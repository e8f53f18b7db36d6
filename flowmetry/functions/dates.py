"""Calendar functions on date strings, as Column expressions.

Formats are given in ``strftime`` notation and translated once, on the
driver, into Spark datetime patterns plus a regular expression that a value
must match in full before it is parsed.  Functions that reformat or shift a
date string return the input unchanged when it does not parse.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# strftime directive -> (Spark parse pattern, Spark format pattern, regex of accepted text)
DIRECTIVES = {
    "%Y": ("yyyy", "yyyy", r"\d{4}"),
    "%m": ("M", "MM", r"\d{1,2}"),
    "%d": ("d", "dd", r"\d{1,2}"),
    "%y": ("yy", "yy", r"\d{2}"),
    "%b": ("MMM", "MMM", r"[A-Za-z]{3}"),
    "%B": ("MMMM", "MMMM", r"[A-Za-z]+"),
    "%H": ("H", "HH", r"\d{1,2}"),
    "%M": ("m", "mm", r"\d{1,2}"),
    "%S": ("s", "ss", r"\d{1,2}"),
}


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'" if re.search(r"[A-Za-z']", text) else text


def translate(fmt: str) -> tuple[str, str, str]:
    """(parse pattern, format pattern, full-match regex) for a strftime format."""
    parse, out, regex = [], [], []
    i = 0
    while i < len(fmt):
        if fmt[i] == "%":
            d = fmt[i:i + 2]
            if d == "%%":
                parse.append("%"), out.append("%"), regex.append("%")
            elif d in DIRECTIVES:
                p, o, r = DIRECTIVES[d]
                parse.append(p), out.append(o), regex.append(r)
            else:
                raise ValueError(f"unsupported date directive {d!r} in {fmt!r}")
            i += 2
        else:
            j = i
            while j < len(fmt) and fmt[j] != "%":
                j += 1
            lit = fmt[i:j]
            parse.append(_quote(lit)), out.append(_quote(lit)), regex.append(re.escape(lit))
            i = j
    return "".join(parse), "".join(out), "^" + "".join(regex) + "$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text: Column | str, fmt: str = "%Y-%m-%d") -> Column:
    """Timestamp (midnight for date formats) of ``text`` under ``fmt``; null when it does not parse."""
    p, _, rx = translate(fmt)
    t = _col(text)
    return F.when(t.rlike(rx), F.try_to_timestamp(t, F.lit(p)))


def parse_ymd(text: Column | str, trim: bool = True) -> Column:
    """Year-month-day with '-' or '/' and 1- or 2-digit month and day; null otherwise.

    Impossible dates (2026-02-30) and empty text are null.
    """
    t = F.trim(_col(text)) if trim else _col(text)
    dashed = F.regexp_replace(t, "/", "-")
    ok = t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$") | t.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$")
    return F.when(ok, F.try_to_timestamp(dashed, F.lit("yyyy-M-d")))


def fmt(ts: Column, out_fmt: str) -> Column:
    return F.date_format(ts, translate(out_fmt)[1])


def ds_format(ds: Column | str, input_format: str = "%Y-%m-%d", output_format: str = "%m/%d/%Y") -> Column:
    """Reformat a date string; the input when it does not parse."""
    return F.coalesce(fmt(parse(ds, input_format), output_format), _col(ds))


def ds_add(ds: Column | str, days: int, date_format: str = "%Y-%m-%d") -> Column:
    """Shift a date string by ``days`` keeping its format; the input when it does not parse."""
    shifted = F.date_add(F.to_date(parse(ds, date_format)), days)
    return F.coalesce(fmt(shifted.cast("timestamp"), date_format), _col(ds))


def ds_subtract(ds: Column | str, days: int, date_format: str = "%Y-%m-%d") -> Column:
    return ds_add(ds, -days, date_format)


def month_start(ds: Column | str, date_format: str = "%Y-%m-%d") -> Column:
    first = F.trunc(F.to_date(parse(ds, date_format)), "month")
    return F.coalesce(fmt(first.cast("timestamp"), date_format), _col(ds))


def month_end(ds: Column | str, date_format: str = "%Y-%m-%d") -> Column:
    last = F.last_day(F.to_date(parse(ds, date_format)))
    return F.coalesce(fmt(last.cast("timestamp"), date_format), _col(ds))


def date_range_array(start: Column | str, end: Column | str, date_format: str = "%Y-%m-%d") -> Column:
    """Every day from the earlier to the later date, inclusive, in the same format.

    When either bound does not parse the result is ``[start, end]`` as given.
    """
    a, b = F.to_date(parse(start, date_format)), F.to_date(parse(end, date_format))
    days = F.sequence(F.least(a, b), F.greatest(a, b), F.expr("INTERVAL 1 DAY"))
    out_pattern = translate(date_format)[1]
    listed = F.transform(days, lambda d: F.date_format(d, out_pattern))
    return F.when(a.isNotNull() & b.isNotNull(), listed).otherwise(F.array(_col(start), _col(end)))


def fiscal_quarter(day: Column, fiscal_start_month: int = 1) -> Column:
    """Struct of fiscal quarter, fiscal year (the calendar year it began), quarter start and end dates."""
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError("fiscal_start_month must be 1 to 12")
    k = F.pmod(F.month(day) - F.lit(fiscal_start_month), F.lit(12))
    q_start = F.add_months(F.trunc(day, "month"), -(k % 3))
    fiscal_year = F.when(F.month(day) >= fiscal_start_month, F.year(day)).otherwise(F.year(day) - 1)
    return F.struct(
        (F.floor(k / 3) + 1).cast("int").alias("quarter"),
        fiscal_year.cast("int").alias("fiscal_year"),
        q_start.alias("quarter_start"),
        F.last_day(F.add_months(q_start, 2)).alias("quarter_end"))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(ts, "EEEE")


def iso_week(ts: Column) -> Column:
    return F.weekofyear(ts)
