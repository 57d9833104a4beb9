"""Sources at their edges: part files, old files, many partitions, wide and oddly quoted CSV files.

All messages and files here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import time

import pytest
from helpers import messages, record

from saleflake import jobs
from saleflake.sources.topic import decode_messages, stream_messages
from saleflake.streaming import rejects


def seen(spark, stream, scratch: str) -> set[int]:
    """Offsets that reach the sink of a stream that resumes from its checkpoint."""
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch}/checkpoint") \
        .format("parquet").option("path", f"{scratch}/sink").start().awaitTermination()
    return {row.msg_offset for row in spark.read.parquet(f"{scratch}/sink").collect()}


def test_a_table_of_part_files_is_read_and_later_files_are_seen(spark, scratch):
    path = f"{scratch}/tables/sale_messages.parquet"
    messages(spark, [record(id=i) for i in range(30)]).repartition(4).write.parquet(path)
    assert seen(spark, jobs.message_stream(spark, f"{scratch}/tables"), scratch) == set(range(30))
    before = jobs._message_files(spark, f"{scratch}/tables")
    messages(spark, [record()], start_offset=99).write.mode("append").parquet(path)
    assert jobs._message_files(spark, f"{scratch}/tables") != before
    assert seen(spark, jobs.message_stream(spark, f"{scratch}/tables"), scratch) == {*range(30), 99}


def test_an_old_dated_file_that_arrives_late_is_read(spark, scratch):
    topic = f"{scratch}/topic"
    messages(spark, [record()]).coalesce(1).write.parquet(topic)
    assert seen(spark, stream_messages(spark, topic), scratch) == {0}
    messages(spark, [record()], start_offset=5).coalesce(1).write.parquet(f"{scratch}/late")
    part = next(name for name in os.listdir(f"{scratch}/late") if name.endswith(".parquet"))
    os.rename(f"{scratch}/late/{part}", f"{topic}/late-{part}")
    month_ago = time.time() - 30 * 86400
    os.utime(f"{topic}/late-{part}", (month_ago, month_ago))
    assert seen(spark, stream_messages(spark, topic), scratch) == {0, 5}


def test_partition_numbers_never_share_positions(spark):
    high = messages(spark, [record()], partition=4)
    with pytest.raises(Exception, match="partition 4"):
        decode_messages(high).select("_seq").collect()
    assert decode_messages(messages(spark, [record()], start_offset=2, partition=4), stride=10).first()._seq == 24


BASE = json.dumps(record())


@pytest.mark.parametrize(("payload", "code"), [
    (BASE.replace('"01000"', "41558000.0"), "41558000.0"), (BASE.replace('"01000"', "1.50"), "1.50"),
    (BASE.replace('"01000"', "0.0005"), "0.0005"), (BASE.replace('"01000"', "1234567890"), "1234567890"),
    (BASE.replace('"x_product_description"', json.dumps('é"\\ 1, 2]}' * 20_000)), "01000"), (f" {BASE}\n", "01000"),
    (BASE + " x", None), (BASE + BASE, None), (f"{BASE}],[{BASE}", None), (f"[{BASE}]", None), (BASE.replace(": 30,", ": 030,"), None),
    (BASE.replace(": 30,", ": 25.0000001,"), None), (BASE.replace(": 30,", f": 25.{'0' * 30}1,"), None),
])
def test_payloads_are_taken_literally_and_whole(spark, payload, code):
    row = decode_messages(messages(spark, [payload])).first()
    assert (row.reason is None) == (code is not None)
    assert code is None or row.customer_postal_code == code


FILES = {
    "MOCK_DATA_wide.csv": ",".join(f"c{i}" for i in range(140)) + "\n" + ",".join(map(str, range(140))) + "\n",
    "MOCK_DATA_inch.csv": 'id,note\n1,5" pipe\n2,"6"" pipe, long"\n',
    "MOCK_DATA_twice.csv": "id,name,name,,\n1,a,b,c,d\n",
    "MOCK_DATA_open.csv": ",".join(f"c{i}" for i in range(140)) + "\n" + "x," * 139 + '"never closed\n',
    "MOCK_DATA_lines.csv": '"a\nb",id\n1,2\n',
}


def test_rejects_are_counted_once_per_day_and_reason(spark, scratch):
    topic, counts = f"{scratch}/topic", (f"{scratch}/counts", f"{scratch}/checkpoint")
    bad = [record(customer_age="x", sale_quantity="y"), record(customer_age="z"), record(), None, "[]"]
    messages(spark, bad).coalesce(1).write.parquet(topic)
    rejects.count_rejects(stream_messages(spark, topic), *counts).awaitTermination()
    messages(spark, [record(customer_age="late")], start_offset=9).coalesce(1).write.mode("append").parquet(topic)
    for _ in range(2):
        rejects.count_rejects(stream_messages(spark, topic), *counts).awaitTermination()
    got = {row.reason: (row.rejected_messages, row.total_messages) for row in rejects.rejects_summary(spark, counts[0]).collect()}
    assert got == {"customer_age": (3, 6), "sale_quantity": (1, 6), "payload": (2, 6)}


def test_a_later_session_loads_only_new_messages(spark, scratch, data_dir):
    for name in ("prior_customers", "prior_products", "script_log"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/source/{name}.parquet")
    topic = f"{scratch}/source/sale_messages.parquet"
    messages(spark, [record(id=i) for i in range(3)]).coalesce(1).write.parquet(topic)
    first = jobs.stream_into(spark, f"{scratch}/source", f"{scratch}/warehouse").store
    assert first.table("fact_sales").count() == 3
    log = first.read_execution_log().count()
    messages(spark, [record(id=9)], start_offset=50).coalesce(1).write.mode("append").parquet(topic)
    again = jobs.stream_into(spark, f"{scratch}/source", f"{scratch}/warehouse").store
    assert again.read("load_log").orderBy("batch_id").select("facts").collect() == [(3,), (1,)]
    assert again.table("fact_sales").count() == 4 and again.read_execution_log().count() == log
