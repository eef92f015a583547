"""Text cleaning and parsing expressions agree with plain Python on tricky input."""

from __future__ import annotations

import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from orderdeck.functions import parse_money, parse_quantity, strip_text
from tests.bruteforce import parse_int
from tests.bruteforce import parse_money as py_money

# Digits in several scripts, signs, separators, exponents and many kinds of
# white space, including the separators Python's str.strip also removes.
ALPHABET = list("0123456789") * 3 + list("+-.eE_x ") + [
    "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", "​",
    "٣", "०", "１", "nan", "inf", "é",
]


def samples(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    out = ["", " ", "2", " 2 ", "-1", "0", "2.5", "1e2", "x", "١٢", "99.999", "-0.001", "100000000", "1_000",
           "\t120\n", " 240.00 ", "-0", "+7", ".5", "5.", "99999999.995", "99999999.994"]
    for _ in range(n):
        out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(1, 8))))
    return out


def test_strip_matches_python(spark):
    values = samples(400, 1)
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(strip_text("raw")).collect()]
    assert got == [v.strip() for v in values]


def test_quantity_parsing_matches_python(spark):
    values = samples(400, 2)
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(parse_quantity("raw")).collect()]
    assert got == [parse_int(v) for v in values]


def test_money_parsing_matches_python(spark):
    values = samples(400, 3)
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    value, ok = parse_money(strip_text("raw"))
    got = [(r[0], r[1]) for r in df.select(value, ok).collect()]
    want = []
    for v in values:
        m = py_money(v.strip())
        want.append((m, m is not None))
    assert got == want
    assert py_money("99.999") == Decimal("100.00") and py_money("-0.001") is None


def test_plain_integer_rule_is_ascii_only():
    assert re.fullmatch(r"[+-]?[0-9]+", "١٢", flags=re.ASCII) is None


def test_wall_clock_micros_orders_like_the_value_in_any_zone(spark):
    import datetime as dt

    from orderdeck.functions import wall_clock_micros

    values = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 15), dt.datetime(2024, 11, 3, 1, 30),
              dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 1, 1, 0, 0, 0, 1)]
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(wall_clock_micros("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(v - epoch) // dt.timedelta(microseconds=1) for v in values]


def test_money_and_quantity_at_the_edges(spark):
    from pyspark.sql import functions as F

    from orderdeck.functions.exprs import parse_money, parse_quantity

    money = {"-0.00000000001": None, "0.00499999999999": "0.00", "0.005": "0.01", "-0.00": "0.00", "99999999.994999": "99999999.99", "99999999.995": None, ".5": "0.50", "7.": "7.00"}
    df = spark.createDataFrame([(k,) for k in money], "s string")
    got = {r.s: None if r.v is None else str(r.v) for r in df.select("s", parse_money(F.col("s"))[0].alias("v")).collect()}
    assert got == money
    counts = {"-99999999999": -(2**31), "99999999999": 2**31 - 1, " 12 ": 12, "-" + "9" * 60: -(2**31), "1e2": None}
    df = spark.createDataFrame([(k,) for k in counts], "s string")
    assert {r.s: r.v for r in df.select("s", parse_quantity("s").alias("v")).collect()} == counts


def test_shared_folder_is_needed_beyond_one_machine():
    from orderdeck.session import one_machine

    assert one_machine("local[4]") and one_machine("local")
    assert not one_machine("local-cluster[3,2,1024]") and not one_machine("yarn")
