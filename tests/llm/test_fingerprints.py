"""Fingerprints: order of paragraphs, insertion and deletion, and how likeness follows shared text."""

from pyspark.sql import functions as F

from bramble.llm import fingerprints as fp


def one(spark, **texts):
    """A row of fingerprints, one column per text."""
    frame = spark.createDataFrame([tuple(texts.values())], ", ".join(f"{name} string" for name in texts))
    return frame.select(*(fp.fingerprint(F.col(name)).alias(name) for name in texts))


def test_order_of_paragraphs_does_not_matter_but_everything_else_does(spark):
    texts = {"a": "x y\nz\n\nx y", "b": "x y\nx y\nz\n", "c": "x y\nz\n", "d": "x y\nz\nx y", "e": "x  y\nz\n\nx y", "f": "", "g": "\n", "h": None}
    got = one(spark, **texts).first()
    assert got["a"] == got["b"] and got["f"] == got["h"]
    assert len({bytes(got[name]) for name in "acdefg"}) == 6


def test_paragraphs_are_inserted_and_deleted(spark):
    whole, first, last = "one two three\nsix\nseven eight", "one two three\nsix", "seven eight"
    row = one(spark, whole=whole, first=first, last=last)
    got = row.select("whole", "first", fp.inserted(F.col("first"), F.col("last")).alias("more"),
                     fp.deleted(F.col("whole"), F.col("last")).alias("less")).first()
    assert got["more"] == got["whole"] and got["less"] == got["first"]


def test_likeness_follows_the_share_of_common_windows(spark):
    words = [f"w{i}" for i in range(1200)]
    base = " ".join(words)
    for kept in (0, 300, 600, 900, 1200):
        other = " ".join(words[:kept] + [f"v{i}" for i in range(1200 - kept)])
        near = one(spark, a=base, b=other).select(fp.likeness(F.col("a"), F.col("b"))).first()[0]
        assert abs(near - kept / (2400 - kept)) < 0.2
        assert kept < 1200 or near == 1


def test_odd_rows(spark, documents, empty):
    assert fp.fingerprint_texts(empty).count() == 0
    got = fp.fingerprint_texts(documents.withColumn("fingerprint", F.lit(1)))
    assert got.columns == ["doc_id", "lang", "source", "n_chars", "fingerprint"]
    rows = got.collect()
    assert len(rows) == documents.count() and all(len(r["fingerprint"]) == 576 for r in rows)
    assert len({bytes(r["fingerprint"]) for r in rows if r["doc_id"] == 7}) == 1
