"""Column parsers against plain Python on many generated strings."""

import datetime as dt
import math
import random
import re

from logis.functions.dates import loose_date, strict_date
from logis.functions.text import WHITE_SPACE_CHARS, half_up, parse_decimal, ustrip

ALPHABET = list("0123456789") * 3 + list(".,+-eE ") + ["\xa0", " ", "\t", "n", "a", "1 000", "inf"]
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_decimal(s):
    if s is None:
        return None
    t = s.strip().replace(",", ".")
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def test_white_space_set_is_pythons():
    assert set(WHITE_SPACE_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_parse_decimal_and_strip_match_python(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 9))) for _ in range(4000)]
    texts += [None, "", "1e999", "-0", "5.", ".5", "1.234,50", "nan", " 45,5 ", "1_000", "1d"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: (r["v"], r["t"]) for r in df.select("i", parse_decimal("s").alias("v"), ustrip("s").alias("t")).collect()}
    for i, t in enumerate(texts):
        v, stripped = got[i]
        want = python_decimal(t)
        assert (v is None and want is None) or v == want, (t, v, want)
        assert stripped == (None if t is None else t.strip()), repr(t)


def test_dates_reject_impossible_days(spark):
    texts = ["2021-02-28", "2021-02-30", "2021-2-3", "2021-13-01", "20210101", None, "2024-02-29", "0999-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", strict_date("s").alias("d1"), loose_date("s").alias("d2")).collect()
    got = {r["s"]: (r["d1"], r["d2"]) for r in rows}
    assert got["2021-02-28"] == (dt.date(2021, 2, 28), dt.date(2021, 2, 28))
    assert got["2021-02-30"] == (None, None)
    assert got["2021-2-3"] == (None, dt.date(2021, 2, 3))
    assert got["2021-13-01"] == (None, None) and got["20210101"] == (None, None)
    assert got["2024-02-29"][0] == dt.date(2024, 2, 29)


def test_half_up_rounds_the_scaled_double(spark):
    values = [2.675, 1000.125, 0.125, -0.125, 2.5, -2.5, 2548.575, 1.005, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["r"] for r in df.select(half_up("v", 2).alias("r")).collect()]
    want = []
    for v in values:
        if v is None:
            want.append(None)
        else:
            up = math.floor(abs(v) * 100 + 0.5) / 100
            want.append(-up if v < 0 else up)
    assert got == want
    assert got[1:4] == [1000.13, 0.13, -0.13]
