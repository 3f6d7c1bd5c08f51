import datetime as dt
from decimal import Decimal

from basketflow.plans.rfm import month_ends, rfm_labels, rfm_scores

# Twelve made-up customers: (key, recency, frequency, monetary), the expected
# code and segment in the established order, then in the corrected order.
GOLDEN = [
    (1, 1, 3, "900.00", 111, "Lost", 555, "Champions"),
    (2, 2, 1, "500.00", 121, "Lost", 545, "Champions"),
    (3, 5, 1, "20.00", 124, "At Risk", 542, "Loyal"),
    (4, 10, 2, "10.01", 215, "At Risk", 451, "Loyal"),
    (5, 30, 1, "300.00", 222, "Needs Attention", 444, "Champions"),
    (6, 60, 1, "100.00", 232, "Needs Attention", 434, "Loyal"),
    (7, 90, 1, "100.00", 332, "Needs Attention", 334, "Needs Attention"),
    (8, 120, 1, "80.00", 343, "Needs Attention", 323, "Needs Attention"),
    (9, 150, 4, "700.00", 411, "Promising", 255, "At Risk"),
    (10, 200, 1, "50.00", 443, "Loyal", 223, "Needs Attention"),
    (11, 250, 1, "15.00", 554, "Champions", 112, "Lost"),
    (12, 300, 1, None, 555, "Champions", 111, "Lost"),
]


def metrics(spark):
    rows = [(k, r, f, Decimal(m) if m else None) for k, r, f, m, *_ in GOLDEN]
    return spark.createDataFrame(rows, "customer_key long, recency_days int, frequency_orders int, monetary_value decimal(18,2)")


def test_golden_scores_both_orders(spark):
    for order, code_at, label_at in [("reference", 4, 5), ("best_is_5", 6, 7)]:
        out = rfm_labels(rfm_scores(metrics(spark), score_order=order)).select("customer_key", "rfm_code", "segment_name")
        got = {r["customer_key"]: (r["rfm_code"], r["segment_name"]) for r in out.collect()}
        assert got == {g[0]: (g[code_at], g[label_at]) for g in GOLDEN}, order


def test_month_ends():
    assert month_ends(dt.date(2021, 3, 1), dt.date(2021, 6, 30)) == [
        dt.date(2021, 3, 31), dt.date(2021, 4, 30), dt.date(2021, 5, 31), dt.date(2021, 6, 30)
    ]
    assert month_ends(dt.date(2024, 2, 1), dt.date(2024, 2, 28)) == []


def test_one_month_of_history_equals_the_snapshot_of_that_date(spark):
    import datetime as dt
    import os

    from basketflow.plans.gold import star_from_folder
    from basketflow.plans.rfm import month_end_snapshots, rfm_snapshot

    star, day = star_from_folder(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001"), dt.date(2023, 3, 31)
    one = month_end_snapshots(star.fact_orders, star.fact_payments, day, day)
    whole = rfm_snapshot(star.fact_orders, star.fact_payments, as_of=day)
    rows = lambda df: sorted(map(tuple, df.select(*whole.columns).collect()), key=str)
    assert rows(one) == rows(whole)
