"""Decoding topic messages into typed staging rows, and refusing what does not fit."""

from __future__ import annotations

import json
from decimal import Decimal

from helpers import messages, record
from pyspark.sql import functions as F

from saleflake.sources.topic import decode_messages, payload_object, rejected_rows, staged_rows
from saleflake.streaming.ingest import kept_batch


def _decode(spark, payloads):
    decoded = decode_messages(messages(spark, payloads))
    return {r["_seq"]: r for r in decoded.collect()}


def test_numbers_keep_their_literal_and_integral_decimals_become_integers(spark):
    rows = _decode(spark, [
        record(customer_age=25.0, customer_postal_code=41558.0),
        record(customer_age="34", customer_postal_code="00123"),
    ])
    assert rows[0]["reason"] is None and rows[0]["customer_age"] == 25
    assert rows[0]["customer_postal_code"] == "41558.0"
    assert rows[4]["customer_age"] == 34 and rows[4]["customer_postal_code"] == "00123"


def test_decimals_round_half_away_from_zero(spark):
    rows = _decode(spark, [
        record(product_price=2.345, sale_total_price=-2.345, product_rating=4.45),
    ])
    r = rows[0]
    assert r["reason"] is None
    assert r["product_price"] == Decimal("2.35")
    assert r["sale_total_price"] == Decimal("-2.35")
    assert r["product_rating"] == Decimal("4.5")


def test_values_breaking_their_type_refuse_the_row(spark):
    bad = [
        record(customer_age=25.5),
        record(customer_age="abc"),
        record(product_price=123456789.00),
        record(product_rating=123.4),
        record(customer_postal_code="x" * 21),
        record(customer_email="e" * 151),
        record(sale_date="2/30/2021"),
        record(sale_date="2021-05-04"),
        record(product_expiry_date="5/4/21"),
    ]
    rows = _decode(spark, bad)
    assert len(rows) == len(bad)
    expected_field = ["customer_age", "customer_age", "product_price", "product_rating",
                      "customer_postal_code", "customer_email", "sale_date", "sale_date",
                      "product_expiry_date"]
    for i, field in enumerate(expected_field):
        reason = rows[i * 4]["reason"]
        assert reason and field in reason, (field, reason)


def test_payloads_that_are_not_objects_are_refused_with_payload_kept(spark):
    payloads = ['{"id": 1, "customer_first_name": "An', None, "", "[1, 2]", "123"]
    decoded = decode_messages(messages(spark, payloads))
    rejects = {r["_seq"]: r for r in rejected_rows(decoded).collect()}
    assert sorted(rejects) == [0, 4, 8, 12, 16]
    assert rejects[0]["payload"] == payloads[0]
    assert all(r["reason"] for r in rejects.values())
    assert staged_rows(decoded).count() == 0


def test_dates_accept_optional_leading_zeros_and_empty_text(spark):
    rows = _decode(spark, [record(sale_date="05/04/2021"), record(sale_date=""), record(sale_date=None)])
    assert [rows[i]["reason"] for i in (0, 4, 8)] == [None, None, None]
    assert rows[0]["sale_date"] == "05/04/2021"


def test_absent_and_unknown_fields(spark):
    payload = record(extra_field="ignored")
    del payload["store_state"]
    rows = _decode(spark, [payload])
    assert rows[0]["reason"] is None and rows[0]["store_state"] is None


def test_staged_plus_rejected_is_every_message_once(spark):
    payloads = [record(id=i, customer_age=(25.5 if i % 3 == 0 else 30)) for i in range(30)] + ["{broken"]
    decoded = decode_messages(messages(spark, payloads))
    staged = {r["_seq"] for r in staged_rows(decoded).collect()}
    rejected = {r["_seq"] for r in rejected_rows(decoded).collect()}
    assert not staged & rejected
    assert staged | rejected == {4 * i for i in range(len(payloads))}


def test_only_exact_json_objects_are_staged(spark):
    """Made-up payloads that lenient parsers accept, and objects that are odd but valid."""
    valid = json.dumps(record())
    refused = ["{'id': 1}", '{"product_name": NaN}', valid + "]", valid + "}", valid + ", " + valid, valid + '],["id"', valid + ', "end": 1}',
               valid + valid, '{"id": 01}', '{"id": 1,}', "null", "[]"]
    deep = "[" * 40 + "1" + "]" * 40
    accepted = [f'{{"unknown": {deep}, "id": 7}}', '  {"id": 7}\n', '{"unknown": {"a": [{"b": {"c": "}]"}}]}, "id": 7}', '{"unknown": "]", "id": 7}']
    rows = _decode(spark, refused + accepted)
    assert all(rows[4 * i]["reason"] for i in range(len(refused)))
    assert [(rows[4 * i]["reason"], rows[4 * i]["id"]) for i in range(len(refused), len(rows))] == [(None, 7)] * len(accepted)


def test_numbers_inside_nested_values_stay_numbers(spark):
    rows = _decode(spark, ['{"product_name": {"a": [2, {"b": 15}], "c": "7"}, "store_name": 1.50, "id": 3.0, "customer_postal_code": 01000e0}',
                           '{"product_name": {"a": [2, {"b": 15}], "c": "7"}, "store_name": 1.50, "id": 3.0, "customer_postal_code": 1e3}'])
    assert rows[0]["reason"]
    assert (rows[4]["product_name"], rows[4]["store_name"], rows[4]["id"], rows[4]["customer_postal_code"]) == (
        '{"a":[2,{"b":15}],"c":"7"}', "1.50", 3, "1e3")


def test_a_payload_is_parsed_once_for_its_fields(spark):
    parsed = messages(spark, [record()]).select(payload_object(F.col("payload")).alias("sale"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    # Once for the fields, once to see that nothing stands behind the object.
    assert plan.lower().count("from_json(") + plan.lower().count("jsontostructs(") == 2


def test_every_number_keeps_its_literal(spark):
    """Made-up literals, also such as a JSON parser would write in another form."""
    literals = ["0", "-0", "0.0", "-0.0", "7", "-7.25", "1.50", "1.00", "0.001", "0.0001", "0.0009", "100000000", "12345678.5",
                "10000000.0", "999999.999999", "0.1234567890123456789", "123456789012345678901234567890", "1e3", "1E-2"]
    payloads = [f'{{"id": 3, "product_description" : {one}{gap}, "product_price": 2.5}}' for one in literals for gap in ("", " ")]
    rows = _decode(spark, payloads)
    assert [rows[4 * i]["product_description"] for i in range(len(payloads))] == [one for one in literals for _ in range(2)]


def test_a_kept_batch_holds_the_payloads_of_refused_messages_only(spark):
    kept = kept_batch(messages(spark, [record(), record(customer_age=25.5), None]))
    try:
        assert [(r["payload"] is None, r["reason"] is None) for r in kept.orderBy("_seq").collect()] == [(True, True), (False, False), (True, False)]
    finally:
        kept.unpersist()


def test_text_around_an_object_refuses_it_however_the_payload_ends(spark):
    """Made-up payloads: an object alone, with space behind it, with a brace inside a text, and others that are no single object."""
    good = ['{"id": 1}', '{"id": 1} \n', '{"id": 1, "store_name": "a}b"}']
    bad = ['{"id": 1}, {"id": 2}', '{"id": 1}] x}', '{"id": 1} x', '[] }', '"id": 1}', '}', '{"id": 1']
    found = messages(spark, good + bad).select("msg_offset", payload_object(F.col("payload")).alias("sale")).orderBy("msg_offset").collect()
    assert [row["sale"] is not None for row in found] == [True] * len(good) + [False] * len(bad)
