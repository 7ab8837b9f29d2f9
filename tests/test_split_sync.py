"""Market documents kept in step by a stream equal the split of the sales as they are in the end."""

import datetime as dt
import json
import os
import tempfile

from docshift import schema as S
from docshift.operators.split import market_children, split_winners
from docshift.plans.feed import rebuild_with_catch_up
from docshift.session import new_run_database
from docshift.sources.store import Collection
from docshift.streaming import split_sync
from docshift.streaming.sources import folder_stream

from .conftest import store
from .test_streaming import feed_folders, grow, rows

FEED = "change_id long, _id string, action string, event_ts timestamp, ingest_ts timestamp, body string"


def sync(spark, db, snapshot, folder, schema, checkpoint):
    sales, markets, rejects, conflicts = (Collection(spark, f"{db}.{n}") for n in ("sales", "markets", "rejects", "conflicts"))
    if not sales.exists():
        sales.commit(snapshot)
    split_sync.run_split_sync(folder_stream(spark, folder, schema, max_files=1), snapshot, sales, markets, rejects, conflicts, checkpoint)
    return markets.read()


def test_stream_with_a_restart_equals_the_split_of_the_rebuilt_sales(spark):
    root, _, folder, later = feed_folders(spark)
    schema = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).schema
    snapshot = spark.read.parquet(os.path.join(root, "sale_docs.parquet"))
    db, checkpoint = new_run_database(spark, "test"), tempfile.mkdtemp(dir="/tmp")
    sync(spark, db, snapshot, folder, schema, checkpoint)
    grow(folder, later)
    found = sync(spark, db, snapshot, folder, schema, checkpoint)
    sales = rebuild_with_catch_up(spark, store("sf0.001"))
    plain = sales.selectExpr("_id", "id", "transform(bus, b -> struct(b.id, b.bu, b.active, b.locales)) AS bus")
    assert rows(found) == rows(split_winners(market_children(plain)))


def test_lost_entries_go_and_the_next_in_line_takes_over(spark, monkeypatch):
    """Sales 7 and 100007 both claim 100007; a micro-batch that stops half way is repeated."""
    sale = lambda id, *markets: {"_id": str(id), "id": id, "bus": [{"id": id * 10, "bu": m} for m in markets]}
    snapshot = spark.createDataFrame([sale(7, "uk", "it"), sale(100007, "fr")], S.SALE_DOC)
    folder, checkpoint, db = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp"), new_run_database(spark, "test")
    at = dt.datetime(2026, 5, 1)

    def change(number, id, *markets):
        body = {"bus": [{"id": id * 10, "bu": m, "active": None, "locales": []} for m in markets]}
        row = (number, str(id), "update", at + dt.timedelta(hours=number), at, json.dumps(body))
        spark.createDataFrame([row], FEED).coalesce(1).write.mode("append").parquet(folder)

    def state():
        found = sync(spark, db, snapshot, folder, spark.createDataFrame([], FEED).schema, checkpoint)
        return {r._id: r.bus.oldId for r in found.collect()}

    change(1, 7, "uk")  # loses "it"
    assert state() == {"100007": 70}  # of the parents "7" and "100007", the greater text wins
    change(2, 7, "de")
    put = Collection.put_beside

    def stop(self, *args, **kwargs):
        put(self, *args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Collection, "put_beside", stop)
    try:
        state()
    except Exception as error:
        assert "stopped" in str(error)
    monkeypatch.setattr(Collection, "put_beside", put)
    assert state() == {"100007": 1000070, "800007": 70}
    change(3, 100007)
    assert state() == {"800007": 70}
