"""Streams read a table alike whether it is one file or a folder of files."""

import shutil

from tallystream.plans import streams
from tests.conftest import data_root
from tests.helpers import rows


def test_streams_read_tables_of_several_files(spark, scratch):
    single = f"{data_root()}/sf0.001"
    spark.read.parquet(f"{single}/messages.parquet").repartition(8).write.parquet(f"{scratch}/messages.parquet")
    for name in ("user_stats", "outgoing_actions"):
        shutil.copy(f"{single}/{name}.parquet", scratch)
    for job in (streams.read_message_stream, streams.run_action_counter, streams.stream_payload_quality):
        assert rows(job(spark, scratch)) == rows(job(spark, single)), job.__name__
