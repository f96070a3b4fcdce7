"""The strict parsers agree with a plain Python statement of the same rules on arbitrary text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislehouse.functions.parse import parse_decimal, parse_iso_date, parse_whole
from aislehouse.functions.text import clean_text

# Text built from the characters that matter to the rules (digits, signs, dots, blanks,
# letters, dashes); made up for the test, including the feed's known bad spellings.
ALPHABET = "0123456789+-.eE OlN/Aaul-"
SAMPLES = st.lists(st.one_of(
    st.text(alphabet=ALPHABET, max_size=12),
    st.sampled_from(["1O", "12.5.0", "ten", "NULL", "null", "N/A", "n/a", "", "  7 ", "-0", "+3", ".5", "5.",
                     "2024-02-30", "2024-1-05", "2024-12-31", "99999999999999999999"]),
), min_size=1, max_size=60)


def python_clean(v):
    t = v.strip(" ")
    return None if t in ("NULL", "null", "N/A", "") else t


def python_whole(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -2**63 <= n < 2**63 else None


def python_decimal(t):
    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


def python_date(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


# Each example is one Spark job over a whole list of strings; failures are not shrunk.
@settings(max_examples=5, deadline=None, phases=(Phase.explicit, Phase.generate))
@given(values=SAMPLES)
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    t = clean_text(F.col("v"))
    got = df.select("i", t.alias("t"), parse_whole(t).alias("w"), parse_decimal(t).alias("d"),
                    parse_iso_date(t).alias("dt")).orderBy("i").collect()
    for r, v in zip(got, values):
        c = python_clean(v)
        assert (r.t, r.w, r.d, r.dt) == (c, python_whole(c), python_decimal(c), python_date(c)), v


ROWS = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(-5, 20)),                                   # quantity
    st.one_of(st.none(), st.floats(-50, 500, allow_nan=False).map(lambda x: round(x, 2))),  # unit price
    st.one_of(st.none(), st.integers(-20, 150)),                                 # discount percent
    st.one_of(st.none(), st.sampled_from(["Credit Card", "credit card", "CREDIT CARD", "credit  card",
                                          "Debit card", "Cash", "Mobile Wallet", ""])),
    st.one_of(st.none(), st.sampled_from(["00:00:00", "23:59:59", "24:00:00", "9:05:00", "12:61:00"])),
), min_size=1, max_size=40)


@settings(max_examples=5, deadline=None, phases=(Phase.explicit, Phase.generate))
@given(rows=ROWS)
def test_cleaning_matches_python(spark, rows):
    from aislehouse.operators.silver import clean_pos
    from aislehouse.schemas import BRONZE_POS
    day = dt.date(2024, 1, 5)
    data = []
    for i, (q, p, d, pay, clock) in enumerate(rows):
        rec = {f.name: None for f in BRONZE_POS.fields}
        rec.update(transaction_id=str(i), quantity=q, unit_price=p, discount_pct=d, payment_method=pay,
                   transaction_time=clock, transaction_date=day)
        data.append(rec)
    got = clean_pos(spark.createDataFrame(data, BRONZE_POS)).orderBy(F.col("transaction_id").cast("int")).collect()
    for r, (q, p, d, pay, clock) in zip(got, rows):
        want_total = None if None in (q, p, d) else q * p - q * p * d / 100
        code = {"CREDIT CARD": "CC", "DEBIT CARD": "DC"}.get(pay.upper() if pay is not None else None, pay)
        try:
            ts = dt.datetime.combine(day, dt.time.fromisoformat(clock)) \
                if clock and re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", clock) else None
        except ValueError:
            ts = None
        assert r.quantity == (q if q is not None and q > 0 else 0)
        assert r.unit_price == (p if p is not None and p > 0 else 0)
        assert r.discount_pct == (d if d is not None and d >= 0 else 0)
        assert r.payment_method == code and r.transactions_ts == ts
        assert (r.line_total is None and want_total is None) or abs(r.line_total - want_total) < 1e-9
