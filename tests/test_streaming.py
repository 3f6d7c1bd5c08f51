import datetime as dt
import os

import pytest

from basketflow.plans.incremental import read_table
from basketflow.sources.feeds import feed_schema
from basketflow.sources.keyed import KeyedTable
from basketflow.streaming import jobs

# Made-up raw orders: o1 comes again as an earlier and as a later row, o2 moves to another day.
ARRIVALS = [
    [("o1", "c1", "shipped", "2021-03-01 10:00:00"), ("o2", "c2", "shipped", "2021-03-02 10:00:00"), (None, "c9", "x", None)],
    [("o1", "c1", "delivered", "2021-03-01 10:00:00"), ("o2", "c1", "canceled", "2021-03-03 10:00:00")],
    [("o1", "c1", "unavailable", "2021-03-01 10:00:00"), ("o3", "c3", "delivered", "2021-03-03 08:00:00")],
]
EXPECTED = {(dt.date(2021, 3, 1), 1, 1, 0), (dt.date(2021, 3, 3), 2, 1, 1)}


def arrive(spark, folder, rows):
    frame = spark.createDataFrame([(*row, None, None, None, None) for row in rows], feed_schema("orders"))
    frame.coalesce(1).write.mode("append").parquet(folder)


def days(spark, table):
    return {tuple(r) for r in read_table(spark, table).select("purchase_date", "orders", "completed", "canceled").collect()}


@pytest.mark.parametrize("stopped_before", ["table", "survivors"])
def test_a_batch_that_comes_again_after_a_stop_counts_once(spark, scratch, monkeypatch, stopped_before):
    source, table, checkpoint = (os.path.join(scratch, n) for n in ("source", "table", "checkpoint"))
    merge = KeyedTable.merge

    def stop(self, rows):
        if self.path.endswith(stopped_before):
            raise RuntimeError("stopped")
        merge(self, rows)

    for rows in ARRIVALS:
        arrive(spark, source, rows)
        with monkeypatch.context() as stopped:
            stopped.setattr(KeyedTable, "merge", stop)
            with pytest.raises(Exception, match="stopped"):
                jobs.daily_orders(spark, source, table, checkpoint)
        jobs.daily_orders(spark, source, table, checkpoint)
    assert days(spark, table) == EXPECTED


def test_daily_totals_need_no_python_per_row(spark, scratch):
    from basketflow.streaming.changes import survivor_changes

    survivors = KeyedTable(spark, os.path.join(scratch, "survivors"), ["order_id"])
    first, second = (
        spark.createDataFrame([(*row, None, None, None, None) for row in rows], feed_schema("orders")) for rows in ARRIVALS[:2]
    )
    survivors.merge(first)
    changes = survivor_changes(second, survivors, "order_id")
    assert sorted((r.order_id, r.order_status, r.sign) for r in changes.collect()) == [
        ("o1", "delivered", 1), ("o1", "shipped", -1), ("o2", "canceled", 1), ("o2", "shipped", -1),
    ]
    assert "Python" not in changes._jdf.queryExecution().toString()


def test_review_scores_follow_replaced_reviews(spark, scratch):
    source, table, checkpoint = (os.path.join(scratch, n) for n in ("source", "table", "checkpoint"))
    day = "2021-03-01 00:00:00"
    # Made-up reviews: r1 gets a row that sorts before its first one, r2 one that sorts after.
    for rows in ([("r1", "o1", "5", day), ("r2", "o2", "1", day)], [("r1", "o1", "2", day), ("r2", "o2", "4", day), (None, "o3", None, None)]):
        frame = spark.createDataFrame([dict(zip(("review_id", "order_id", "review_score", "review_creation_date"), row)) for row in rows],
                                      feed_schema("order_reviews"))
        frame.coalesce(1).write.mode("append").parquet(source)
        jobs.review_scores_by_day(spark, source, table, checkpoint)
    found = read_table(spark, table).select("creation_date", "reviews", "scored", "avg_score", "low_scores").collect()
    assert {tuple(r) for r in found} == {(dt.date(2021, 3, 1), 2, 2, 1.5, 2), (None, 1, 0, None, 0)}
