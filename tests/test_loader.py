"""Loading exports.  The rows are made up for the test."""

from gatelens.sources.loader import load_table, one_per_id
from gatelens.sources.schemas import AUDIT_SCHEMAS
from gatelens.session import fresh_dir


def test_rows_with_an_id_of_their_own_stay_where_they_are(spark):
    rows = spark.range(0, 1000, 1, 4).selectExpr("cast(id as string) id", "id n")
    found = one_per_id(rows.union(rows.where("n < 3")), rows.union(rows.where("n < 3")).select("id"))
    assert sorted(r.n for r in found.collect()) == list(range(1000))
    parts = found.selectExpr("n", "spark_partition_id() part").where("n >= 3").groupBy("part").agg({"n": "max", "*": "count"})
    assert sorted((r["max(n)"], r["count(1)"]) for r in parts.collect()) == [(249, 247), (499, 250), (749, 250), (999, 250)]


def test_copies_nulls_and_a_very_common_id(spark):
    root, out = fresh_dir(spark, "exports"), fresh_dir(spark, "loaded")
    rows = ([(i, f"p{i}", "host", True) for i in range(20)] + [(7, "p7", "host", True)] * 50
            + [(8, None, "host", True), (30, None, "host", True), (30, None, "host", True), (None, "x", "host", True)] * 2)
    for name, some in (("full", rows), ("empty", [])):
        spark.createDataFrame(some, AUDIT_SCHEMAS["platforms"]).write.parquet(f"{root}/{name}/platforms.parquet")
        load_table(spark, f"{root}/{name}", "platforms", f"{out}/{name}")
    kept = spark.read.parquet(f"{out}/full/platforms")
    assert sorted(tuple(r) for r in kept.collect()) == sorted(rows[:20])
    assert spark.read.parquet(f"{out}/full/_rejects/platforms").count() == 8
    assert spark.read.parquet(f"{out}/empty/platforms").count() == 0
