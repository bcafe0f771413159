"""Registering, listing, describing and discovering tables."""

import os

from cabstar.sources import catalog
from cabstar.sources.files import csv_export, csv_read_back, parquet_sink


def _listing(folder):
    return sorted((root, f, os.path.getsize(os.path.join(root, f)))
                  for root, _, names in os.walk(folder) for f in names)


def test_register_is_idempotent_and_keeps_the_data(spark, scratch):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id long, name string")
    parquet_sink(a, f"{scratch}/a")
    parquet_sink(a.limit(1), f"{scratch}/b")
    paths = {"a": f"{scratch}/a", "b": f"{scratch}/b", "missing": f"{scratch}/nothing"}
    before = _listing(scratch)
    first = catalog.register_tables(spark, "cat_test", paths, location=f"{scratch}/db").collect()
    second = catalog.register_tables(spark, "cat_test", paths, location=f"{scratch}/db").collect()
    assert first == second
    rows = {r.table_name: r for r in first}
    assert (rows["a"].row_count, rows["a"].column_count, rows["a"].error) == (2, 2, None)
    assert rows["missing"].row_count is None and rows["missing"].error
    assert [f for f in _listing(scratch) if "/db" not in f[0]] == before
    spark.range(1).createOrReplaceTempView("not_in_the_database")
    names = sorted(r.table_name for r in catalog.list_tables(spark, "cat_test").collect())
    spark.catalog.dropTempView("not_in_the_database")
    assert names == ["a", "b"]
    described = catalog.describe_tables(spark, "cat_test", ["a"]).collect()
    assert [(r.column_name, r.data_type, r.ordinal) for r in described] == \
        [("id", "bigint", 1), ("name", "string", 2)]


def test_discovery_refreshes_a_changed_folder_only(spark, scratch):
    root = f"{scratch}/root"
    parquet_sink(spark.createDataFrame([(1,)], "id int"), f"{root}/one")
    parquet_sink(spark.createDataFrame([("x",)], "code string"), f"{root}/two")
    os.makedirs(f"{root}/empty")
    first = {(r.table_name, r.column_name, r.data_type, r.ordinal)
             for r in catalog.discover_tables(spark, root, "disc_test", f"{scratch}/db").collect()}
    assert first == {("one", "id", "int", 1), ("two", "code", "string", 1)}
    parquet_sink(spark.createDataFrame([(1, 2.5)], "id int, extra double"), f"{root}/one")
    second = {(r.table_name, r.column_name, r.data_type, r.ordinal)
              for r in catalog.discover_tables(spark, root, "disc_test", f"{scratch}/db").collect()}
    assert second == {("one", "id", "int", 1), ("one", "extra", "double", 2),
                      ("two", "code", "string", 1)}
    assert spark.table("disc_test.one").columns == ["id", "extra"]


def test_csv_export_round_trip(spark, scratch):
    # Made-up report rows, with text needing quotes.
    df = spark.createDataFrame([("Cash, coins", 3, 12345678.9, 1.5), ('Say "hi"', 1, -0.5, None)],
                               "payment_type_name string, total_trips long, total_revenue double, "
                               "avg_fare double")
    path = f"{scratch}/export"
    csv_export(df, path)
    csv_export(df, path)
    back = csv_read_back(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    header = next(open(os.path.join(path, f)).readline() for f in sorted(os.listdir(path))
                  if f.startswith("part-"))
    assert header.strip() == "payment_type_name,total_trips,total_revenue,avg_fare"
