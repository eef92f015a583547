"""Built-in column expressions used across the operators.

All of these stay inside the JVM (no Python UDFs), so they compile into
whole-stage code generation and push down where Spark can push them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderdeck.model import MONEY, MONEY_SUM

# White space removed by "strip": the Unicode White_Space property plus the
# four ASCII separator controls (FS, GS, RS, US) that Python's str.strip also
# removes.
_WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
_STRIP = rf"^{_WS}+|{_WS}+$"


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included.

    Spark's ``trim`` removes only the space character, so a regular
    expression over Unicode white space is used instead.
    """
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _STRIP, "")


def blank_to_null(c: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(c != "", c)


def fold_key(c: Column | str) -> Column:
    """Comparison key that ignores case, accents and surrounding white space.

    Uses the ``UNICODE_CI_AI`` collation, so equality, joins and grouping on the
    result treat 'Émile ' and 'emile' as the same key.
    """
    return F.collate(strip_text(c), "UNICODE_CI_AI")


def amount(quantity: Column | str = "quantity", price: Column | str = "price_at_order") -> Column:
    """Value of an order line: quantity times its stored unit price (exact decimal)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def as_money(c: Column) -> Column:
    return c.cast(MONEY)


def as_money_sum(c: Column) -> Column:
    """Cast a money sum to the reporting type ``decimal(38,2)``."""
    return c.cast(MONEY_SUM)


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def day_range(ts: Column | str, start: dt.date | str, end: dt.date | str) -> Column:
    """``ts`` falls on a calendar date from ``start`` to ``end``, both inclusive.

    Written as a half-open timestamp interval so that Parquet min/max statistics
    can skip row groups; a NULL time is outside every range.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = _as_date(start).isoformat()
    hi = (_as_date(end) + dt.timedelta(days=1)).isoformat()
    # Literals from text: no session time zone is involved.
    return (c >= F.lit(f"{lo} 00:00:00").cast("timestamp_ntz")) & (c < F.lit(f"{hi} 00:00:00").cast("timestamp_ntz"))


def is_plain_int(c: Column) -> Column:
    """True when the (already stripped) text is an optional sign and ASCII digits."""
    return c.rlike(r"^[+-]?[0-9]+$")


def parse_quantity(raw: Column | str) -> Column:
    """Integer quantity of a raw form value, NULL when it does not parse.

    A value parses when, stripped, it is an optional sign followed by ASCII
    digits; '2.5', '1e2', 'x' and non-ASCII digits do not parse.  Values beyond
    the integer range count as its nearest end.
    """
    s = strip_text(raw)
    end = F.when(s.startswith("-"), F.lit(-(2**31))).otherwise(F.lit(2**31 - 1))
    return F.when(is_plain_int(s), F.coalesce(s.try_cast("int"), end))


_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_money(raw: Column) -> tuple[Column, Column]:
    """Parse stripped text as money.

    Returns ``(value, ok)``.  The text must be a plain decimal (no exponent,
    underscore, nan or inf), not negative before rounding, and fit
    ``decimal(10,2)`` after rounding half up.  ``value`` is NULL unless ``ok``.
    """
    plain = raw.rlike(_PLAIN_DECIMAL)
    negative = raw.startswith("-") & raw.rlike("[1-9]")
    # digits after the third cannot change a value that is rounded half up to two
    exact = F.when(plain, F.regexp_extract(raw, r"^[+-]?([0-9]*\.?[0-9]{0,3})", 1).try_cast("decimal(38,3)"))
    rounded = F.round(exact, 2)
    ok = plain & exact.isNotNull() & ~negative & (rounded < F.lit(100000000))
    return F.when(ok, rounded.cast(MONEY)), F.coalesce(ok, F.lit(False))


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, as a long.

    Built from the wall-clock fields, so it orders exactly like the value in
    any session time zone (a cast to a zoned timestamp would not, across a
    daylight-saving gap).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(F.to_date(c)).cast("bigint")
    secs = F.date_part(F.lit("SECOND"), c)
    return (
        day * F.lit(86_400_000_000)
        + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (secs * F.lit(1_000_000)).cast("bigint")
    )
