import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.operators.dedupe import dedupe, dedupe_losers
from basketflow.operators.ranking import (
    ntile_limits,
    ntile_of,
    with_global_row_number,
    with_ntiles,
    with_row_number_within,
    with_surrogate_key,
)


def tied_rows(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 5.0, 7.5])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, freq int, money double").repartition(13)


def test_global_row_number_matches_builtin(spark):
    df = tied_rows(spark)
    order = [F.col("freq").desc(), F.col("money").desc_nulls_last(), F.col("id").asc()]
    ours = with_global_row_number(df, order, "rn", partitions=7).select("id", "rn")
    builtin = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))


def test_ntile_matches_builtin_for_odd_sizes(spark):
    measures = {"f": F.col("freq"), "m": -F.col("money") * 10, "none": F.lit(None)}
    for n in [1, 3, 5, 7, 12, 23, 1001]:
        df = tied_rows(spark, n)
        ours = with_ntiles(df, 5, measures, "id").select("id", *measures)
        tiles = [F.ntile(5).over(Window.orderBy(m.asc_nulls_last(), "id")).alias(c) for c, m in measures.items()]
        assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, df.select("id", *tiles).collect())), n
    assert with_ntiles(df.where("id < 0"), 5, measures, "id").count() == 0


def test_ntiles_of_values_far_apart(spark):
    # Ranges so wide that limits take several counting passes.
    rng = random.Random(5)
    rows = [(i * 10**9 + 7, rng.choice([rng.randrange(-(10**15), 10**15), 4, None])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    ours = with_ntiles(df, 7, {"tile": F.col("v")}, "id").select("id", "tile")
    builtin = df.select("id", F.ntile(7).over(Window.orderBy(F.col("v").asc_nulls_last(), "id")))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))


def test_ntile_formula(spark):
    df = spark.range(1, 13).select(ntile_of(F.col("id"), 12, 5).alias("t"))
    assert [r["t"] for r in df.collect()] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]


def test_limits_by_period_match_builtin(spark):
    # Rows are made up; in period 9 there are fewer of them than tiles.
    rng = random.Random(3)
    rows = [(p, q, a, a + rng.randrange(4)) for p, q, a in zip(range(1, 5001), rng.sample(range(1, 5001), 5000), [1, 2, 3, 3] * 1250)]
    spans = spark.createDataFrame([*rows, (5001, 5001, 9, 9), (5002, 5002, 9, 9)], "p long, q long, a int, b int")
    by_period = spans.select("*", F.explode(F.sequence("a", "b")).alias("period"))
    limited = by_period.join(ntile_limits(spans, ["p", "q"], "a", "b", 5), "period")
    for i, place in enumerate(["p", "q"]):
        tile = sum(((F.col(place) > F.col(f"limit_{i}_{j}")).cast("int") for j in range(1, 5)), F.lit(1))
        builtin = F.ntile(5).over(Window.partitionBy("period").orderBy(place))
        assert limited.withColumn("tile", tile).withColumn("builtin", builtin).filter("tile <> builtin").count() == 0
    assert limited.count() == by_period.count()


def test_result_independent_of_partitioning(spark):
    df = tied_rows(spark)
    a = with_ntiles(df.repartition(3), 5, {"t": F.col("freq")}, "id").select("id", "t").collect()
    b = with_ntiles(df.repartition(17), 5, {"t": F.col("freq")}, "id").select("id", "t").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_surrogate_keys_are_consecutive_in_id_order(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("é",)], "id string")
    got = [tuple(r) for r in with_surrogate_key(df, "id", "key").orderBy("key").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "é")]


def test_row_number_within_groups(spark):
    df = tied_rows(spark).withColumn("g", F.col("id") % 3)
    ours = with_row_number_within(df, ["g"], [F.col("id").asc()], "rn").select("id", "rn")
    builtin = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("id")).alias("rn"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))


def test_dedupe_keeps_content_first_row_and_counts_losers(spark):
    rows = [("k", "b", None), ("k", "a", "z"), ("k", "a", None), ("k", "a", None), (None, "x", "y"), (None, "w", "y")]
    df = spark.createDataFrame(rows, "key string, c1 string, c2 string").repartition(4)
    kept = sorted(map(tuple, dedupe(df, ["key"]).collect()), key=str)
    assert kept == sorted([("k", "a", "z"), (None, "w", "y")], key=str)
    losers = sorted(map(tuple, dedupe_losers(df, ["key"]).collect()), key=str)
    assert losers == sorted([("k",), ("k",), ("k",), (None,)], key=str)


def test_repeat_rows_spreads_large_counts(spark):
    from basketflow.operators.expand import repeat_rows

    df = spark.createDataFrame([("hot", 250), ("cold", 1), ("none", 0)], "k string, n long")
    out = repeat_rows(df, "n", chunk=40)
    counts = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"hot": 250, "cold": 1}
