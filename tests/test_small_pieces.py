"""Small pieces: UTC years under any session time zone, idempotent keyed merges."""

import datetime as dt
import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from annalist.functions.columns import utc_year, valid_customer_id
from annalist.streaming.merge import merge_keys, read_merged


def test_utc_year_ignores_the_session_time_zone(spark):
    instant = dt.datetime(2021, 1, 1, 0, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_year(F.col("ts"))).first()[0] == 2021
        assert df.select(F.year("ts")).first()[0] == 2020
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_customer_id_format(spark):
    # Made-up ids for the test, valid and malformed.
    ids = ["C0000000042", "c0000000042", " C0000000042", "C000000004", "C0000000042\n", "C00000000４2", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    assert [r.ok for r in df.select(valid_customer_id(F.col("id")).alias("ok")).collect()] == [
        True, False, False, False, False, False, False,
    ]


SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])


def test_keyed_merge_replaces_keys_and_replays_safely(spark):
    path = tempfile.mkdtemp(prefix="annalist-merge-") + "/t"
    first = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], SCHEMA)
    merge_keys(spark, path, SCHEMA, first, first, ["k"], 4)
    update = spark.createDataFrame([("b", 20)], SCHEMA)
    keys = spark.createDataFrame([("b",), ("c",)], "k string")
    for _ in range(2):  # the same micro-batch applied twice, as after a restart
        merge_keys(spark, path, SCHEMA, keys, update, ["k"], 4)
        got = sorted(tuple(r) for r in read_merged(spark, path, SCHEMA).collect())
        assert got == [("a", 1), ("b", 20)]


def test_merges_equal_a_dict_and_leave_the_largest_part_alone(spark):
    path = tempfile.mkdtemp(prefix="annalist-merge-") + "/t"
    want = {}
    for number in range(6):  # each merge adds, replaces and removes keys
        update = {f"k{number}": number, f"k{number // 2}": 10 * number}
        gone = f"k{number - 2}"
        want = {k: v for k, v in (want | update).items() if k != gone or k in update}
        keys = spark.createDataFrame([(k,) for k in {*update, gone}], "k string")
        earlier = set(Path(path).rglob("*.parquet"))
        merge_keys(spark, path, SCHEMA, keys, spark.createDataFrame(list(update.items()), SCHEMA), ["k"], 1)
        if number == 3:
            largest = set(Path(path).rglob("*.parquet")) - earlier
        if number > 3:  # the next merges leave the rows of the first four where they are
            assert largest and largest <= set(Path(path).rglob("*.parquet"))
        assert {r.k: r.v for r in read_merged(spark, path, SCHEMA).collect()} == want
