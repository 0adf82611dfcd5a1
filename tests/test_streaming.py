"""Streams over several micro-batches equal the batch result, and restarts neither lose nor repeat rows."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import norm
from tidings.plans import dashboard
from tidings.schemas import INDEX_SCHEMA, TOPIC_RECORD_SCHEMA
from tidings.sources.tables import stream_table
from tidings.streaming import panels
from tidings.streaming.outbox import start_outbox


def split_table(src, folder, name, parts):
    """Copy a Parquet table into ``parts`` files so a file stream sees several micro-batches."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def parts(tmp_path_factory, sf0001):
    root = tmp_path_factory.mktemp("stream-input")
    split_table(os.path.join(sf0001, "message_index.parquet"), str(root / "index-a"), "message_index", 3)
    split_table(os.path.join(sf0001, "message_index.parquet"), str(root / "index-b"), "message_index", 3)
    split_table(os.path.join(sf0001, "topic_records.parquet"), str(root / "log"), "topic_records", 4)
    return root


def index_stream(spark, folder, max_files=1):
    return stream_table(spark, folder, INDEX_SCHEMA, "message_index-*.parquet", max_files)


def log_stream(spark, folder):
    return stream_table(spark, folder, TOPIC_RECORD_SCHEMA, "topic_records-*.parquet", 1)


def run(query):
    query.awaitTermination()
    return query


def test_outbox_emits_each_key_once(spark, parts, scratch_dir):
    out, ckpt = f"{scratch_dir}/outbox", f"{scratch_dir}/ckpt"
    run(start_outbox(index_stream(spark, str(parts / "index-a")), out, ckpt))
    run(start_outbox(index_stream(spark, str(parts / "index-a")), out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == got.select("chat_id", "reply_to_message_id").distinct().count()
    expected = spark.read.parquet(str(parts / "index-a")).where(F.col("id_chat").isNotNull() & F.col("id_message").isNotNull())
    assert got.count() == expected.select("id_chat", "id_message").distinct().count()


@pytest.mark.parametrize(
    "partial,panel,batch_fn,cols,measures",
    [
        (panels.summary_term_partials, panels.term_panel(20), dashboard.summary_term_frequency, ["term", "n"], ("n",)),
        (panels.chat_partials, panels.group_activity_panel, dashboard.group_activity, ["chat", "n", "pct"], ("n",)),
        (panels.summary_term_partials, panels.word_cloud_panel(40), dashboard.word_cloud_40, ["term", "n", "weight"], ("n",)),
        (panels.summary_level_partials, panels.summary_table_panel, dashboard.summary_table, None, ("n",)),
        (panels.length_partials, panels.length_comparison_panel, dashboard.length_comparison, None, panels.LENGTH_MEASURES),
    ],
)
def test_live_panels_equal_batch_after_restart(spark, parts, sf0001, scratch_dir, partial, panel, batch_fn, cols, measures):
    src = f"{scratch_dir}/in"
    os.makedirs(src)
    names = sorted(os.listdir(parts / "index-b"))
    os.link(parts / "index-b" / names[0], os.path.join(src, names[0]))
    out, ckpt = f"{scratch_dir}/panel", f"{scratch_dir}/ckpt"
    run(panels.start_partial_panel(index_stream(spark, src), partial, panel, out, ckpt, measures=measures, compact_every=2))
    for n in names[1:]:
        os.link(parts / "index-b" / n, os.path.join(src, n))
    q = run(panels.start_partial_panel(index_stream(spark, src), partial, panel, out, ckpt, measures=measures, compact_every=2))
    assert len(q.recentProgress) >= 2
    assert os.listdir(f"{out}/compacted")
    expected = batch_fn(spark, sf0001)
    cols = cols or expected.columns
    assert rows(panels.read_current_panel(spark, out), cols) == rows(expected, cols)


def test_term_counts_by_date_sum_to_panel(spark, parts, sf0001, scratch_dir):
    out, ckpt = f"{scratch_dir}/dated", f"{scratch_dir}/ckpt"
    run(panels.start_partial_panel(index_stream(spark, str(parts / "index-a")), panels.dated_term_partials, None, out, ckpt))
    run(panels.start_partial_panel(index_stream(spark, str(parts / "index-a")), panels.dated_term_partials, None, out, ckpt))
    dated = panels.term_counts_by_date(panels.read_partials(spark, out))
    assert dated.count() == dated.select("event_date", "term").distinct().count()
    top = dated.groupBy("term").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "term").limit(20)
    index = spark.read.parquet(os.path.join(sf0001, "message_index.parquet")).where(F.col("event_date").isNotNull())
    from tidings.operators.terms import top_terms

    assert rows(top) == rows(top_terms(index, "Summary", 20))


class CountingSender:
    """Made-up platform for the test: accepts every reply except chat -1003000000014, which it forbids."""

    def send(self, chat_id, reply_to_message_id, text):
        from tidings.sinks.replies import SendResult

        if chat_id == -1003000000014:
            return SendResult(False, 403, "forbidden")
        return SendResult(True)


def test_outbox_delivery_never_resends(spark, parts, scratch_dir):
    from tidings.streaming.delivery import read_ledger, start_reply_delivery

    out = f"{scratch_dir}/outbox"
    run(start_outbox(index_stream(spark, str(parts / "index-a")), out, f"{scratch_dir}/outbox-ckpt"))
    outbox_schema = spark.read.parquet(out).schema
    ledger = f"{scratch_dir}/ledger"
    for _ in range(2):
        stream = spark.readStream.schema(outbox_schema).parquet(out)
        run(start_reply_delivery(stream, ledger, f"{scratch_dir}/delivery-ckpt", CountingSender, backoff_seconds=0.0))
    # A new delivery query over the same outbox (fresh checkpoint) must not resend delivered replies.
    stream = spark.readStream.schema(outbox_schema).parquet(out)
    run(start_reply_delivery(stream, ledger, f"{scratch_dir}/delivery-ckpt-2", CountingSender, backoff_seconds=0.0,
                             max_failures=2, dead_letter_path=f"{scratch_dir}/dead"))
    dead = spark.read.parquet(f"{scratch_dir}/dead")
    assert dead.count() > 0 and dead.where("chat_id <> -1003000000014").count() == 0
    attempts = read_ledger(spark, ledger)
    sends = attempts.where("ok").groupBy("chat_id", "reply_to_message_id").count()
    assert sends.where("count > 1").count() == 0
    assert sends.count() == spark.read.parquet(out).where("chat_id <> -1003000000014").count()
    failed = attempts.where("not ok").groupBy("chat_id", "reply_to_message_id").count()
    assert failed.count() > 0 and failed.where("count <> 2").count() == 0


def test_publish_update_stream_once_per_update(spark, sf0001, scratch_dir):
    import json

    from tidings.schemas import BOT_UPDATE_SCHEMA
    from tidings.streaming.publish import start_publish_updates

    updates_dir = f"{scratch_dir}/updates"
    split_table(os.path.join(sf0001, "bot_updates.parquet"), updates_dir, "bot_updates", 3)
    stream = stream_table(spark, updates_dir, BOT_UPDATE_SCHEMA, "bot_updates-*.parquet", 1)
    for _ in range(2):
        stream = stream_table(spark, updates_dir, BOT_UPDATE_SCHEMA, "bot_updates-*.parquet", 1)
        query = start_publish_updates(stream, f"{scratch_dir}/ckpt", fmt="text", path=f"{scratch_dir}/topic",
                                      trigger={"availableNow": True})
        query.awaitTermination()
    values = [json.loads(r["value"]) for r in spark.read.text(f"{scratch_dir}/topic").collect()]
    expected = (
        spark.read.parquet(os.path.join(sf0001, "bot_updates.parquet"))
        .where(F.col("message").isNotNull() & F.col("message.text").isNotNull())
        .select("update_id").distinct().count()
    )
    assert len(values) == expected
    assert all(set(v) == {"id_message", "text", "sender", "chat", "id_chat", "timestamp"} for v in values)


def test_ranked_terms_for_any_date_range(spark, parts, sf0001, scratch_dir):
    import datetime as dt

    from tidings.operators.terms import top_terms

    out, ckpt = f"{scratch_dir}/dated", f"{scratch_dir}/ckpt"
    run(panels.start_partial_panel(index_stream(spark, str(parts / "index-a")), panels.dated_term_partials, None, out, ckpt))
    first, last = dt.date(2024, 3, 1), dt.date(2024, 5, 31)
    got = rows(panels.ranked_terms_for_dates(spark, out, first, last, 20))
    index = spark.read.parquet(os.path.join(sf0001, "message_index.parquet"))
    chosen = index.where((F.col("event_date") >= F.lit(first)) & (F.col("event_date") <= F.lit(last)))
    assert got == rows(top_terms(chosen, "Summary", 20)) and got


def test_readers_ignore_uncommitted_folders(spark, parts, scratch_dir):
    out, ckpt = f"{scratch_dir}/panel", f"{scratch_dir}/ckpt"
    run(panels.start_partial_panel(index_stream(spark, str(parts / "index-a")), panels.chat_partials,
                                   panels.group_activity_panel, out, ckpt))
    before_panel = rows(panels.read_current_panel(spark, out))
    before_totals = rows(panels.read_partials(spark, out))
    # Leftovers of attempts that died before committing: files without the _SUCCESS marker.
    for leftover in (f"{out}/panel/batch_id=999", f"{out}/partials/batch_id=999", f"{out}/compacted/upto=999"):
        os.makedirs(leftover)
        with open(f"{leftover}/part-00000.parquet", "wb") as fh:
            fh.write(b"not a finished file")
    assert rows(panels.read_current_panel(spark, out)) == before_panel
    assert rows(panels.read_partials(spark, out)) == before_totals


def test_first_level_of_a_nested_panel_reads_no_text(spark, parts, scratch_dir):
    out = f"{scratch_dir}/panel"
    run(panels.start_partial_panel(index_stream(spark, str(parts / "index-a")), panels.summary_level_partials, None, out, f"{scratch_dir}/ckpt"))
    kept = panels.read_rows(spark, out)
    first = kept.where(F.col("level") == 1)
    assert first.where("chat is not null or text is not null or Summary is not null").isEmpty()
    plan = first.groupBy("event_time").agg(F.sum("n"))._jdf.queryExecution().executedPlan().toString()
    assert "text" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert kept.where("level = 5 and (event_time is null or Summary is null)").isEmpty() and not kept.where("level = 5").isEmpty()
