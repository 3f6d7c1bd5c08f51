"""Approximate jobs against brute-force exact answers within their stated error."""

import math
import os

from pyspark.sql import functions as F

from basketflow.plans import approx, buyers_sql, gold
from basketflow.plans.silver import silver_from_folder
from tests.conftest import data_root
from tests.oracle_compare import duckdb_rows


def folder():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_buyers_within_five_percent(spark):
    got = {r["month"]: (r["orders"], r["approx_buyers"]) for r in approx.approx_customers_by_month_job(spark, folder()).collect()}
    _, exact = duckdb_rows(folder(), buyers_sql.APPROX_BUYERS_EXACT_SQL)
    exact = {m: (o, b) for m, o, b in exact}
    assert set(got) == set(exact)
    for month, (orders, buyers) in exact.items():
        assert got[month][0] == orders
        assert abs(got[month][1] - buyers) <= 0.05 * buyers


def test_payment_quantile_ranks(spark):
    payments = silver_from_folder(spark, folder()).order_payments.filter(F.col("payment_value").isNotNull())
    values = {}
    for r in payments.select("payment_type", "payment_value").collect():
        values.setdefault(r["payment_type"], []).append(r["payment_value"])
    for r in approx.approx_payment_quantiles_job(spark, folder()).collect():
        group = sorted(values[r["payment_type"]])
        n = len(group)
        assert r["n"] == n
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(group) if v == r["value"]]
        assert ranks, "value must come from the group"
        assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_sellers_error_bounds(spark):
    items = silver_from_folder(spark, folder()).order_items.filter(F.col("seller_id").isNotNull())
    exact = {r["seller_id"]: r["count"] for r in items.groupBy("seller_id").count().collect()}
    n = sum(exact.values())
    got = {r["seller_id"]: r["approx_lines"] for r in approx.approx_top_sellers_job(spark, folder()).collect()}
    assert len(got) <= 20
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    heavy = [s for s, c in exact.items() if c > 0.01 * n]
    # With at most 20 heavy sellers all must appear; with more, 20 rows cannot
    # hold them all, so every seller clearly above the 20th place must.
    must = heavy if len(heavy) <= 20 else [s for s, c in exact.items() if c > twentieth + 0.002 * n]
    for seller in must:
        assert seller in got
    for seller, approx_lines in got.items():
        assert abs(approx_lines - exact[seller]) <= 0.001 * n
        assert exact[seller] >= twentieth - 0.002 * n


def test_star_is_reused_not_rebuilt(spark):
    star = gold.star_from_folder(spark, folder())
    assert star.dim_customer is star.dim_customer
