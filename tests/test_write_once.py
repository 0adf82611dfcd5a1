"""Outputs after a crash at the worst moment: all files are in place, but nothing says so, and the batch is run again."""

import os

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import index_stream, rows, run, split_table
from tidings.plans import dashboard
from tidings.sources.tables import read_index
from tidings.streaming import panels


@pytest.fixture(scope="module")
def parts(tmp_path_factory, sf0001):
    root = tmp_path_factory.mktemp("stream-input")
    split_table(os.path.join(sf0001, "message_index.parquet"), str(root / "index-a"), "message_index", 3)
    split_table(os.path.join(sf0001, "topic_records.parquet"), str(root / "log"), "topic_records", 4)
    return root


def lose_last_batch(checkpoint, *outputs):
    """Undo the commit of a stream's last batch, and the markers of what it wrote."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    for output in outputs:
        os.remove(f"{output.format(last)}/_committed")


def test_live_panel_after_a_crash_during_commit(spark, parts, sf0001, scratch_dir):
    out = scratch_dir
    for crash in (True, False):
        stream = index_stream(spark, str(parts / "index-a"))
        run(panels.start_partial_panel(stream, panels.chat_partials, panels.group_activity_panel, out, f"{out}/ckpt", compact_every=3))
        if crash:
            lose_last_batch(f"{out}/ckpt", f"{out}/partials/batch_id={{}}", f"{out}/compacted/upto={{}}", f"{out}/panel/batch_id={{}}")
    assert rows(panels.read_current_panel(spark, out)) == rows(dashboard.group_activity(spark, sf0001))
    counted = read_index(spark, sf0001).where(F.col("chat").isNotNull()).count()
    assert panels.read_partials(spark, out).agg(F.sum("n")).first()[0] == counted
