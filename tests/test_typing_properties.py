"""Typing rules against a plain-Python model, on generated number texts."""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleflake.functions.conform import failed, typed_value
from saleflake.schemas import SALE_FIELDS

FIELD = {f.name: f for f in SALE_FIELDS}

number_text = st.one_of(
    st.integers(min_value=-10**12, max_value=10**12).map(str),
    st.decimals(min_value=Decimal("-1e10"), max_value=Decimal("1e10"), places=3,
                allow_nan=False, allow_infinity=False).map(str),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda i: f"{i}.0"),
    st.sampled_from(["abc", "1.5.2", "", " 7", "1e3", "-0.005", "99999999.995", "2147483648", "-2147483648"]),
)


def model_int(text: str):
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return "refused"
    if value != value.to_integral_value():
        return "refused"
    value = int(value)
    return value if -2**31 <= value < 2**31 else "refused"


def model_money(text: str):
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return "refused"
    return value if abs(value) < Decimal("1e8") else "refused"


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_text, min_size=1, max_size=300))
def test_integer_and_money_typing_follow_the_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t",
        typed_value(FIELD["customer_age"], F.col("t")).cast("int").alias("age"),
        typed_value(FIELD["product_price"], F.col("t")).alias("price"),
    ).collect()
    for row in rows:
        age = "refused" if row["age"] is None else row["age"]
        price = "refused" if row["price"] is None else row["price"]
        assert age == model_int(row["t"]), row
        assert price == model_money(row["t"]), row


date_text = st.one_of(
    st.tuples(st.integers(0, 14), st.integers(0, 32), st.integers(1000, 9999), st.booleans()).map(
        lambda t: (f"{t[0]:02d}/{t[1]:02d}/{t[2]}" if t[3] else f"{t[0]}/{t[1]}/{t[2]}")),
    st.sampled_from(["2021-05-04", "5/4/21", "2/29/2024", "2/29/2023", "5/4/2021 ", "005/4/2021", ""]),
)


def model_date(text: str) -> str:
    if text == "":
        return "ok"
    if not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return "refused"
    month, day, year = (int(p) for p in text.split("/"))
    try:
        datetime.date(year, month, day)
    except ValueError:
        return "refused"
    return "ok"


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_text, min_size=1, max_size=300))
def test_date_text_rule_follows_the_calendar(spark, texts):
    field = FIELD["sale_date"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", failed(field, F.col("t"), F.col("t")).alias("bad")).collect()
    for row in rows:
        assert ("refused" if row["bad"] else "ok") == model_date(row["t"]), row
