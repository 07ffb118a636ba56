"""A load that broke off leaves files without a success mark; they must neither be read nor cost rows later."""

import os

from ridewise.sources.tables import TableStore


def customers(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id string")


def test_retry_after_a_partial_load_ends_with_all_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("customers").count() == 0
    store.append("customers", customers(spark, "a"), "load1")
    customers(spark, "b", "c").write.parquet(store.load_dir("customers", "load2"))
    os.remove(f"{store.load_dir('customers', 'load2')}/_SUCCESS")
    assert [r.customer_id for r in store.read("customers").collect()] == ["a"]

    feed = customers(spark, "a", "b", "c", "d")
    store.append("customers", feed.join(store.read("customers"), "customer_id", "leftanti"), "load2")
    assert sorted(r.customer_id for r in store.read("customers").collect()) == ["a", "b", "c", "d"]
