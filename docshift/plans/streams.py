"""Streaming jobs over the store's change feed and raw export, run to the end of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.operators.split import market_children, reject_reasons
from docshift.plans.common import attach, run_database
from docshift.session import run_folder
from docshift.sources.store import Collection
from docshift.streaming.feed_merge import run_feed_merge
from docshift.streaming.hits_ingest import documents, run_hits_ingest
from docshift.streaming.late_routing import run_late_routing
from docshift.streaming.sources import table_stream
from docshift.streaming.split_sync import run_split_sync
from docshift.streaming.windowed_counts import run_windowed_counts, window_totals


def change_feed_stream_merge(spark: SparkSession, root: str, max_files: int | None = None, run: str | None = None) -> DataFrame:
    """Keep an attached replica current from the change feed read as a stream; return the final replica.

    Called again with the same ``run`` name, it goes on from that run's checkpoint.
    """
    db = run_database(spark, run)
    base = attach(spark, db, "replica_base", root, "replica_docs").read()
    replica = attach(spark, db, "replica_docs", root)
    changes = table_stream(spark, root, "doc_changes", max_files)
    rejects = Collection(spark, f"{db}.change_rejects")
    run_feed_merge(changes, base, replica, rejects, run_folder(spark, "feed_merge", run), Collection(spark, f"{db}.change_conflicts"))
    return replica.read()


def market_split_stream(spark: SparkSession, root: str, max_files: int | None = None, run: str | None = None) -> DataFrame:
    """Keep the market-split documents in step with the sales while changes keep arriving; return them at the end.

    Changes and market entries that can't be written are stored with a reason.  Called again with the same ``run``
    name, it goes on from that run's checkpoint.
    """
    db = run_database(spark, run)
    snapshot = attach(spark, db, "sale_snapshot", root, "sale_docs").read()
    sales = attach(spark, db, "sale_docs", root)
    markets, rejects, conflicts, unwritten = (
        Collection(spark, f"{db}.{name}") for name in ("sale_by_market", "change_rejects", "change_conflicts", "sale_by_market_rejects")
    )
    changes = table_stream(spark, root, "doc_changes", max_files)
    run_split_sync(changes, snapshot, sales, markets, rejects, conflicts, run_folder(spark, "market_split", run))
    unwritten.commit(reject_reasons(market_children(sales.read())))
    return markets.read()


def change_counts_windowed(spark: SparkSession, root: str) -> DataFrame:
    """Changes and distinct documents per 15-minute window and action, counted as a stream."""
    db = run_database(spark)
    counts = Collection(spark, f"{db}.window_doc_counts")
    run_windowed_counts(table_stream(spark, root, "doc_changes"), counts, run_folder(spark, "window_counts"))
    return window_totals(counts.read())


def stream_json_hits_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw export as a stream into a typed collection with quarantine."""
    db = run_database(spark)
    docs = Collection(spark, f"{db}.sale_import")
    quarantine = Collection(spark, f"{db}.hit_quarantine")
    run_hits_ingest(table_stream(spark, root, "hit_lines"), docs, quarantine, run_folder(spark, "hits_ingest"))
    return documents(docs)


def stream_late_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Route feed rows arriving more than two hours after their event to a late table; return it."""
    folder = run_folder(spark, "late_routing")
    run_late_routing(table_stream(spark, root, "doc_changes"), f"{folder}/late", f"{folder}/on_time", f"{folder}/checkpoints")
    return spark.read.parquet(f"{folder}/late")
