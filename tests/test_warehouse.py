import datetime as dt
import os

from pyspark.sql import functions as F

from basketflow.functions.measures import is_today
from basketflow.plans import specs
from basketflow.plans.gold import star_from_folder
from basketflow.plans.rfm import segment_distribution, snapshot_from_star
from basketflow.plans.silver import silver_from_folder
from basketflow.sources.warehouse import Warehouse
from tests.conftest import data_root


def test_create_layer_declares_schemas_and_is_rerunnable(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_layer("silver", specs.SCHEMAS["silver"])
    wh.create_layer("silver", specs.SCHEMAS["silver"])
    built = silver_from_folder(spark, os.path.join(data_root(), "odd"))
    for name in specs.SCHEMAS["silver"]:
        assert wh.read("silver", name).count() == 0
        assert wh.read("silver", name).schema.simpleString() == built[name].schema.simpleString()


def test_star_schemas_match_declared(spark):
    star = star_from_folder(spark, os.path.join(data_root(), "odd"))
    for name, ddl in specs.SCHEMAS["gold"].items():
        declared = spark.createDataFrame([], ddl).schema
        assert [(f.name, f.dataType) for f in star[name].schema] == [(f.name, f.dataType) for f in declared], name


def test_distribution_on_an_explicit_date_and_today(spark):
    snap = snapshot_from_star(star_from_folder(spark, os.path.join(data_root(), "odd")))
    latest = snap.agg(F.max("snapshot_date")).first()[0]
    assert segment_distribution(snap, latest).collect() == segment_distribution(snap).collect()
    assert segment_distribution(snap, dt.date(1999, 1, 1)).count() == 0
    assert snap.filter(is_today("snapshot_date")).count() == 0


def test_payments_take_their_customer_from_the_order_fact(spark):
    from basketflow.plans.gold import Star
    from basketflow.plans.silver import GivenSilver

    payments = spark.createDataFrame(
        [("o1", 1, "card", 1, 5), ("o2", 1, "card", 1, 7)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value int",
    )
    orders = spark.createDataFrame([("o1", 42), (None, 43)], "order_id string, customer_key long")
    star = Star(GivenSilver({"order_payments": payments}), tables={"fact_orders": orders})
    assert sorted((r.order_id, r.customer_key) for r in star.fact_payments.collect()) == [("o1", 42), ("o2", None)]
