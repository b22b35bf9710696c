"""Share text: the JVM's text of a double against a Python rendering of the shortest round-trip digits."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from clickshare.functions.shares import share_expr, share_text_expr


def shortest_text(x):
    """Shortest round-trip digits, plain for 0.001 <= |x| < 1e7, else d.dddE[-]n."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = format(Decimal(repr(x)), "f")
        return text if "." in text else text + ".0"
    sign, digits, exponent = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(len(digits) + exponent - 1)


def test_share_text_is_the_shortest_form(spark):
    rng = random.Random(23)
    pairs = [(rng.randint(0, 10 ** rng.randint(1, 9)), rng.randint(1, 10 ** rng.randint(1, 9))) for _ in range(20000)]
    pairs += [(1, 2000), (3, 2), (0, 0), (2, 0), (1, 3), (10 ** 8, 1)]
    df = spark.createDataFrame(pairs, "clicks long, total long")
    got = df.select("clicks", "total", share_text_expr(share_expr("clicks", "total")).alias("text")).collect()
    for r in got:
        expected = shortest_text(r.clicks / r.total) if r.total else ("NaN" if r.clicks == 0 else "Infinity")
        assert r.text == expected, (r.clicks, r.total)
    assert df.select(F.count("*")).first()[0] == len(pairs)
