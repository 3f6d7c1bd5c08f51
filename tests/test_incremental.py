import os

from basketflow.plans.incremental import merge_orders, read_typed_orders, replace_rows, read_table
from basketflow.plans.silver import silver_orders
from basketflow.sources import keyed
from basketflow.sources.feeds import feed_schema

# Made-up raw order rows: an order re-sent as an older version, a repeat and a NULL id.
BATCH_1 = [
    ("o1", "c1", "shipped", "2021-03-01 10:00:00", None, None, None, "2021-03-10 00:00:00"),
    ("o2", "c2", "delivered", "2021-03-02 10:00:00.6", None, None, "2021-03-05 12:00:00", "2021-03-09 00:00:00"),
    (None, "c9", "created", "n/a", None, None, None, None),
]
BATCH_2 = [
    ("o1", "c1", "delivered", "2021-03-01 10:00:00", None, None, "2021-03-04 09:00:00", "2021-03-10 00:00:00"),
    ("o3", "c3", " Canceled ", "2021-03-03 08:00:00", None, None, None, None),
    ("o3", "c3", " Canceled ", "2021-03-03 08:00:00", None, None, None, None),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, feed_schema("orders"))


def typed_set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_replace_merge_and_repeat_is_noop(spark, scratch):
    table = os.path.join(scratch, "orders")
    merge_orders(spark, table, frame(spark, BATCH_1), policy="replace")
    merge_orders(spark, table, frame(spark, BATCH_2), policy="replace")
    once = typed_set(read_typed_orders(spark, table))
    merge_orders(spark, table, frame(spark, BATCH_2), policy="replace")
    assert typed_set(read_typed_orders(spark, table)) == once
    by_id = {r[0]: r for r in once}
    assert by_id["o1"][2] == "delivered" and set(by_id) == {"o1", "o2", "o3", None}


def test_content_merge_equals_batch_typing(spark, scratch):
    table = os.path.join(scratch, "orders")
    merge_orders(spark, table, frame(spark, BATCH_2), policy="content")
    merge_orders(spark, table, frame(spark, BATCH_1), policy="content")
    expected = typed_set(silver_orders(frame(spark, BATCH_1 + BATCH_2)))
    assert typed_set(read_typed_orders(spark, table)) == expected


def test_replace_rows_deletes_failed_keep(spark, scratch):
    from pyspark.sql import functions as F

    table = os.path.join(scratch, "daily")
    replace_rows(spark, table, spark.createDataFrame([("a", 1), (None, 2)], "k string, n long"), ["k"])
    replace_rows(spark, table, spark.createDataFrame([("a", 0), (None, 3)], "k string, n long"), ["k"],
                 keep=F.col("n") > 0)
    assert typed_set(read_table(spark, table)) == [(None, 3)]


def test_merges_go_on_after_an_interrupted_or_empty_first_write(spark, scratch):
    table = os.path.join(scratch, "orders")
    # What a write leaves that was stopped before its first commit.
    os.makedirs(os.path.join(table, "_temporary", "0"))
    merge_orders(spark, table, frame(spark, BATCH_1), policy="replace")
    assert {r[0] for r in typed_set(read_typed_orders(spark, table))} == {"o1", "o2", None}

    late = os.path.join(scratch, "late")
    merge_orders(spark, late, frame(spark, []), policy="content")
    assert typed_set(read_typed_orders(spark, late)) == []
    merge_orders(spark, late, frame(spark, BATCH_1), policy="content")
    assert len(typed_set(read_typed_orders(spark, late))) == 3

    daily = os.path.join(scratch, "daily")
    replace_rows(spark, daily, spark.createDataFrame([], "k string, n long"), ["k"])
    replace_rows(spark, daily, spark.createDataFrame([("a", 1)], "k string, n long"), ["k"])
    assert typed_set(read_table(spark, daily)) == [("a", 1)]


def stored_files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_small_batch_leaves_stored_files_untouched(spark, scratch):
    table = os.path.join(scratch, "orders")
    # Made-up orders, many more than the batches that follow.
    many = [(f"n{i}", "c", "created", None, None, None, None, None) for i in range(5000)]
    merge_orders(spark, table, frame(spark, many), policy="content")
    before = {f: os.stat(f).st_mtime_ns for f in stored_files(table)}
    merge_orders(spark, table, frame(spark, BATCH_1), policy="content")
    assert all(os.stat(f).st_mtime_ns == t for f, t in before.items())
    assert read_typed_orders(spark, table).count() == 5003


def test_compaction_keeps_one_current_row_per_key(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed, "FANOUT", 3)
    for order_by in ([], ["n"]):
        path = os.path.join(scratch, "-".join(["runs", *order_by]))
        current = {}
        for batch in range(11):
            rows = {k: (batch * 7 + len(str(k))) % 5 for k in [None, "all", f"b{batch}", f"b{batch // 2}"]}
            keyed.KeyedTable(spark, path, ["k"], order_by).merge(spark.createDataFrame([*rows.items()], "k string, n long"))
            for k, n in rows.items():
                current[k] = min(n, current.get(k, n)) if order_by else n
            table = keyed.KeyedTable(spark, path)
            assert dict(map(tuple, table.read().collect())) == current
        assert table.read().count() == len(current)
        in_force = len(os.listdir(path)) - 1 - len(table.replaced())
        assert in_force == 3  # eleven merges are one run of nine and two of one


def test_wanted_keys_are_worked_out_once_for_all_runs(spark, scratch):
    table = keyed.KeyedTable(spark, os.path.join(scratch, "numbers"), ["id"])
    for start in range(3):
        table.merge(spark.range(start, start + 4).selectExpr("id", f"{start} AS run"))
    found = table.find(spark.range(1, 5))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 2), (3, 2), (4, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (1, 5") == 1
