"""Manifests of small tables: every proof leads to the root, and a changed, missing or added row changes it."""

from pyspark.sql import functions as F

from bramble.llm import manifest


def leaves(documents):
    return documents.select("doc_id", "source", manifest.leaf_digest(*map(F.col, documents.columns)).alias("leaf"), F.lit(0).alias("root"))


def proved(documents):
    return manifest.prove(leaves(documents), "source", "doc_id", "leaf")


def test_leaf_separates_null_empty_and_shifted_values(spark):
    rows = spark.createDataFrame([(None, "a"), ("", "a"), ("a", None), ("a", ""), ("1:a", ""), ("ä", "")], "x string, y string")
    assert rows.select(manifest.leaf_digest(F.col("x"), F.col("y"))).distinct().count() == 6


def test_all_rows_are_proved(spark, documents):
    table = documents.unionByName(spark.range(600).select(
        (F.col("id") + 100).alias("doc_id"), F.lit("t").alias("text"), F.lit("en").alias("lang"), F.lit("hot").alias("source"), F.lit(1).cast("long").alias("n_chars")))
    rows = proved(table).select("doc_id", "leaf", "root", "path", manifest.folded_root(F.col("leaf"), F.col("path")).alias("folded"),
                                manifest.folded_root(F.sha2(F.lit("x"), 256), F.col("path")).alias("wrong")).collect()
    assert len(rows) == table.count() and len({r["root"] for r in rows}) == 1
    assert all(r["folded"] == r["root"] != r["wrong"] for r in rows)
    assert {len(r["path"]) for r in rows if (r["doc_id"] or 0) >= 100} == {4}
    again = proved(table.repartition(7)).first()["root"]
    fewer = proved(table.where("doc_id is null or doc_id <> 105")).first()["root"]
    assert again == rows[0]["root"] != fewer


def test_one_row_and_none(spark, documents, empty):
    row, = proved(documents.where("doc_id = 1")).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["path"] == []
    assert proved(empty).count() == 0
