"""Strict parsing of order and ship date texts.

A date text is read only when it is exactly ``yyyy-MM-dd`` (midnight) or
``yyyy-MM-dd HH:mm:ss`` and names a real calendar date and time. Anything else
(``M/d/yyyy``, ``bad``, empty, ``2023-02-30``, ``0000-00-00``) becomes null and
the row is kept. Results are ``TIMESTAMP_NTZ``: wall-clock values with no time
zone, so the session time zone cannot shift them.

Parsing is a regular-expression guard followed by ``try_cast``; the guard
rejects the looser forms that Spark's cast accepts (``2023``, ``2023-1-5``,
a ``T`` separator) and ``try_cast`` rejects impossible dates and times.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The two accepted layouts: a date, optionally followed by a space and a time.
DATE_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_order_date(text: Column | str) -> Column:
    """Parse a date text as described in the module docstring."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz")).cast("timestamp_ntz")


def parse_with_format(text: Column | str, fmt: str) -> Column:
    """Parse a date text with an explicit Spark datetime pattern such as
    ``M/d/yyyy``; text that does not match gives null.

    The value is read straight into TIMESTAMP_NTZ, so no time zone (and no
    daylight-saving gap) can move it; ``try_to_timestamp`` only decides
    whether the text is readable, so the strict parser never sees bad text.
    """
    c = F.col(text) if isinstance(text, str) else text
    readable = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    return F.when(readable, F.to_timestamp_ntz(c, F.lit(fmt)))


def _layout(fmt: str) -> str:
    """The regular expression of texts written as ``fmt``: a doubled letter is that
    many digits, a single one is one or two; names of months and the like are any text."""
    parts = []
    for run in re.findall(r"([A-Za-z])(\1*)|'([^']*)'|([^A-Za-z'])", fmt):
        letter, more, quoted, sign = run
        if not letter:
            parts.append(re.escape(quoted or sign))
        elif letter in "yuMdHhmsS" and not (letter == "M" and len(more) > 1):
            parts.append(f"[0-9]{{{len(more) + 1}}}" if more else "[0-9]{1,2}")
        else:
            parts.append(".+?")
    return rf"\A{''.join(parts)}\z"


def parse_usual_or(text: Column | str, fmt: str) -> Column:
    """Parse a date text as :func:`parse_order_date` does, or else as ``fmt`` when it is
    written exactly so and names a real date."""
    c = F.col(text) if isinstance(text, str) else text
    other = F.when(c.rlike(_layout(fmt)), c)
    return F.coalesce(parse_order_date(c), parse_with_format(other, fmt))


def month_text(ts: Column | str) -> Column:
    """The calendar month of a timestamp as 'yyyy-MM' text (null stays null)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM")
