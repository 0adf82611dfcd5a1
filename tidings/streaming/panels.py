"""Live dashboard panels over the growing index, without complete-mode state.

Every micro-batch is reduced to partial aggregates (term counts, chat counts, leaf counts, length sums)
written once as ``partials/batch_id=<id>`` (see :mod:`tidings.sinks.once`); a replayed batch finds its partials already
committed and skips them, so restarts neither lose nor repeat counts. After each batch the panel is recomputed from the summed
partials and written as ``panel/batch_id=<id>``; the newest committed one is current. Partials are far smaller
than the index (one row per distinct key per batch), and ranked panels for any date range can be read from
per-date partials. Periodic compaction keeps each refresh from re-reading every batch ever written. Readers
only ever look at committed folders.

Nested panels keep counts for each level. A refresh ranks the first level from its own few columns, and of every deeper level
it reads only what lies under the keys that survived: the files are sorted by these keys, so the rest is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators.terms import term_rows
from tidings.operators.topk import nested_top_k, top_k, with_font_weight, with_share
from tidings.session import kept
from tidings.sinks.once import committed_folders, is_committed, write_parquet_once

Reducer = Callable[[DataFrame], DataFrame]

# Nested panels keep partials for each of their levels, told by this column, and sort them by their first keys.
LEVEL = "level"
SORTED_KEYS = 3


def start_partial_panel(
    stream: DataFrame,
    partial: Reducer,
    panel: Reducer | None,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    measures: Sequence[str] = ("n",),
    compact_every: int = 50,
) -> StreamingQuery:
    """Run ``partial`` on every micro-batch and refresh ``panel`` from all partials after it.

    ``measures`` are the additive columns of the partials (the others are keys). Every ``compact_every``
    batches the partials so far are summed into ``compacted/upto=<batch>``, so a refresh reads one compacted
    snapshot plus at most ``compact_every`` recent partials instead of every batch ever written.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_partials(partial(batch), f"{out_dir}/partials/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0 and not is_committed(spark, f"{out_dir}/compacted/upto={batch_id}"):
            _write_partials(read_totals(spark, out_dir, measures, upto=batch_id), f"{out_dir}/compacted/upto={batch_id}")
        if panel is not None and not is_committed(spark, f"{out_dir}/panel/batch_id={batch_id}"):
            write_parquet_once(panel(read_rows(spark, out_dir, upto=batch_id)), f"{out_dir}/panel/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _committed(spark: SparkSession, folder: str, upto: int | None = None) -> dict[int, str]:
    """The committed outputs ``<name>=N`` of ``folder`` up to batch ``upto``: N and the folder with the rows, in order."""
    found = {int(name.split("=", 1)[1]): rows for name, rows in committed_folders(spark, folder).items()}
    return {n: found[n] for n in sorted(found) if upto is None or n <= upto}


def read_rows(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The partial aggregates up to batch ``upto``, not yet summed: the newest committed snapshot and later partials."""
    snapshots = _committed(spark, f"{out_dir}/compacted", upto)
    base = max(snapshots, default=-1)
    recent = [rows for batch, rows in _committed(spark, f"{out_dir}/partials", upto).items() if batch > base]
    found = [("compacted", [snapshots[base]] if snapshots else []), ("partials", recent)]
    frames = [spark.read.option("basePath", f"{out_dir}/{name}").parquet(*paths).drop("upto", "batch_id", "attempt") for name, paths in found if paths]
    if not frames:
        raise FileNotFoundError(f"no committed partial aggregates under {out_dir}")
    return reduce(DataFrame.unionByName, frames)


def read_totals(spark: SparkSession, out_dir: str, measures: Sequence[str] = ("n",), upto: int | None = None) -> DataFrame:
    """Partials summed per key up to batch ``upto``."""
    rows = read_rows(spark, out_dir, upto)
    keys = [c for c in rows.columns if c not in measures]
    return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def _write_partials(rows: DataFrame, output: str) -> None:
    """Write partial aggregates; those kept per level go to a folder for each, in the order of their first keys."""
    if LEVEL not in rows.columns:
        write_parquet_once(rows, output)
        return
    keys = rows.columns[: 1 + SORTED_KEYS]
    with kept(rows) as stored:
        write_parquet_once(stored.repartitionByRange(*keys).sortWithinPartitions(*keys), output, partition_by=[LEVEL])


def read_partials(spark: SparkSession, out_dir: str, measures: Sequence[str] = ("n",)) -> DataFrame:
    """All partial aggregates so far, summed per key."""
    return read_totals(spark, out_dir, measures)


def read_current_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    """The panel written after the latest micro-batch whose panel is committed."""
    panels = _committed(spark, f"{out_dir}/panel")
    return spark.read.parquet(panels[max(panels)])


# ---- reducers --------------------------------------------------------------------------------------------


def summary_term_partials(batch: DataFrame) -> DataFrame:
    return term_rows(batch, "Summary", keep=()).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def dated_term_partials(batch: DataFrame) -> DataFrame:
    dated = batch.where(F.col("event_date").isNotNull())
    return term_rows(dated, "Summary", keep=("event_date",)).groupBy("event_date", "term").agg(
        F.count(F.lit(1)).alias("n")
    )


def chat_partials(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("chat").isNotNull()).groupBy("chat").agg(F.count(F.lit(1)).alias("n"))


SUMMARY_LEVELS = ["event_time", "chat", "id_message", "text", "Summary"]


def _per_level(batch: DataFrame, levels: Sequence[str], *measures: Column) -> DataFrame:
    """``measures`` for every non-null path of the first one, two, ... ``levels``; the deeper ones are null."""
    paths = batch.rollup(*levels).agg(F.grouping_id().alias("_open"), *measures)
    depth = len(levels) - F.length(F.regexp_replace(F.bin("_open"), "0", ""))
    known = [F.col(c).isNotNull() | (F.col(LEVEL) <= i) for i, c in enumerate(levels)]
    return paths.select(depth.alias(LEVEL), "*").drop("_open").where((F.col(LEVEL) > 0) & reduce(Column.__and__, known))


def summary_level_partials(batch: DataFrame) -> DataFrame:
    return _per_level(batch, SUMMARY_LEVELS, F.count(F.lit(1)).alias("n"))


LENGTH_MEASURES = ("text_sum", "text_count", "summary_sum", "summary_count")


def length_partials(batch: DataFrame) -> DataFrame:
    return _per_level(
        batch,
        ["id_message", "chat"],
        F.sum("text_length").alias("text_sum"),
        F.count("text_length").alias("text_count"),
        F.sum("summary_length").alias("summary_sum"),
        F.count("summary_length").alias("summary_count"),
    )


def term_panel(k: int) -> Reducer:
    def panel(partials: DataFrame) -> DataFrame:
        return top_k(partials.groupBy("term").agg(F.sum("n").alias("n")), "term", "n", k)

    return panel


def word_cloud_panel(k: int) -> Reducer:
    def panel(partials: DataFrame) -> DataFrame:
        return with_font_weight(term_panel(k)(partials)).select("term", "n", "weight")

    return panel


def group_activity_panel(partials: DataFrame) -> DataFrame:
    counts = partials.groupBy("chat").agg(F.sum("n").alias("n"))
    return with_share(top_k(counts, "chat", "n", 10)).select("chat", "n", "pct")


def summary_table_panel(partials: DataFrame) -> DataFrame:
    leaves = nested_top_k(partials, SUMMARY_LEVELS, 10, F.sum("n"), score_name="n", level_column=LEVEL)
    return leaves.select(*SUMMARY_LEVELS, F.col("n").cast("bigint"))


def length_comparison_panel(partials: DataFrame) -> DataFrame:
    mean_text = F.try_divide(F.sum("text_sum"), F.sum("text_count"))
    mean_summary = F.try_divide(F.sum("summary_sum"), F.sum("summary_count"))
    leaves = nested_top_k(
        partials,
        ["id_message", "chat"],
        10,
        mean_text.cast("double"),
        leaf_aggs=[mean_summary.cast("double").alias("avg_summary_length")],
        score_name="avg_text_length",
        level_column=LEVEL,
    )
    return leaves.select("id_message", "chat", "avg_text_length", "avg_summary_length")


def term_counts_by_date(partials: DataFrame) -> DataFrame:
    """Read side of the per-date term counts: partial counts summed per (event_date, term)."""
    return partials.groupBy("event_date", "term").agg(F.sum("n").cast("bigint").alias("n"))


def ranked_terms_for_dates(
    spark: SparkSession, out_dir: str, first_day, last_day, k: int = 20
) -> DataFrame:
    """Top ``k`` summary terms over ``[first_day, last_day]`` read from per-date term counts.

    ``out_dir`` holds partials written with :func:`dated_term_partials`; only the summed counts of those dates
    are ranked, so any date range is answered without re-reading the index.
    """
    dated = term_counts_by_date(read_totals(spark, out_dir))
    in_range = dated.where((F.col("event_date") >= F.lit(first_day)) & (F.col("event_date") <= F.lit(last_day)))
    return top_k(in_range.groupBy("term").agg(F.sum("n").cast("bigint").alias("n")), "term", "n", k)
