import os

from pyspark.sql import functions as F

from basketflow.operators.layout import z_value
from basketflow.plans.gold import star_from_folder
from basketflow.plans.loads import write_clustered_facts
from basketflow.sources.warehouse import Warehouse
from tests.conftest import data_root


def test_clustered_facts_read_back_whole(spark, scratch):
    star = star_from_folder(spark, os.path.join(data_root(), "sf0.01"))
    warehouse = Warehouse(spark, scratch)
    counts = {r["table_name"]: (r["row_count"], r["cluster_columns"]) for r in write_clustered_facts(star, warehouse).collect()}
    assert counts["fact_orders"][1] == "customer_key,purchase_date_key"
    assert counts["fact_order_items"][1] == "customer_key,product_key"
    for name in ["fact_orders", "fact_order_items"]:
        stored = warehouse.read("gold", name).select(*star[name].columns)
        assert stored.exceptAll(star[name]).count() == 0 and star[name].exceptAll(stored).count() == 0
        assert counts[name][0] == star[name].count()


def test_clustered_files_cover_narrow_key_ranges(spark, scratch):
    star = star_from_folder(spark, os.path.join(data_root(), "sf0.01"))
    warehouse = Warehouse(spark, scratch)
    warehouse.write_clustered(star.fact_order_items, "gold", "items", ["customer_key", "product_key"], partitions=8)
    stored = warehouse.read("gold", "items")
    per_file = stored.groupBy(F.input_file_name().alias("f")).agg(
        (F.max("customer_key") - F.min("customer_key")).alias("customer_span"),
        (F.max("product_key") - F.min("product_key")).alias("product_span"),
    ).collect()
    full = stored.agg((F.max("customer_key") - F.min("customer_key")).alias("c"),
                      (F.max("product_key") - F.min("product_key")).alias("p")).first()
    assert len(per_file) > 1
    mean_customer = sum(r["customer_span"] for r in per_file) / len(per_file)
    mean_product = sum(r["product_span"] for r in per_file) / len(per_file)
    assert mean_customer < full["c"] and mean_product < full["p"]


def test_z_values_interleave_the_bits_of_scaled_columns(spark):
    rows = [(0, 1000), (1000, 0), (1000, 1000), (577, 123), (None, 5), (None, None)]
    df = spark.createDataFrame(rows, "a long, b long")
    for bits in (5, 16, 20):
        top = (1 << bits) - 1
        scaled = [[0 if v is None else int(v * ((top - 1) / 1000.0)) + 1 for v in row] for row in rows]
        expected = [sum((v >> b & 1) << b * 2 + i for b in range(bits) for i, v in enumerate(row)) for row in scaled]
        z = z_value(df, ["a", "b"], bits, {"a": (0, 1000), "b": (0, 1000)})
        assert [r[0] for r in df.select(z).collect()] == expected
        assert str(z).count("shiftright") <= 2 * -(-bits // 8)  # few enough steps for compiled code
