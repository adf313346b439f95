"""The activity stream counts every event, in whatever order the files of an arrival come."""

from collections import Counter

from pyspark.sql import functions as F

from annalist.operators.rollup import facts_from_activity
from annalist.sources import read_activity
from annalist.streaming.jobs import StreamRun, stream_activity_rollup
from tests.conftest import data_dir


def test_no_event_is_lost_with_many_files_per_arrival(spark, tmp_path):
    events = read_activity(spark, data_dir("sf0.001"))
    run = StreamRun(
        landing=str(tmp_path / "landing"), checkpoint=str(tmp_path / "checkpoint"), store=str(tmp_path / "store"), files_per_batch=5, buckets=2
    )
    # Two arrivals, each of 16 files whose rows span all years, some of them sent again in the second one.
    half = F.pmod(F.xxhash64("activity_id"), F.lit(2))
    again = events.where(half == 0).limit(50)
    for number, rows in enumerate([events.where(half == 0), events.where(half == 1).unionByName(again)]):
        rows.repartition(16).write.parquet(f"{run.landing}/arrival={number}")
        got = stream_activity_rollup(spark, run)  # the second call goes on from the first one's checkpoint
    want = facts_from_activity(events)
    got = got.select(*[F.col(c).cast(want.schema[c].dataType) for c in want.columns if c in got.columns])
    assert len(got.columns) > 10
    assert Counter(got.collect()) == Counter(want.select(*got.columns).collect())
