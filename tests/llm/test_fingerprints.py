"""Fingerprints: equality, order, insertion and deletion, likeness."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.llm.fingerprints import delete, fingerprint_documents, fingerprint_text, insert, likeness, likeness_of, paragraphs
from tests.llm.rows import no_documents, odd_documents


def test_order_of_paragraphs_does_not_matter():
    assert fingerprint_text("first\nsecond\nthird\n") == fingerprint_text("third\nfirst\nsecond\n")
    assert fingerprint_text("first\nsecond\n") != fingerprint_text("first\nfirst\nsecond\n")


def test_insertion_and_deletion_equal_a_new_fingerprint():
    whole = fingerprint_text("first\nsecond\nthird\n")
    assert insert(fingerprint_text("third\nfirst\n"), "second\n") == whole
    assert delete(whole, "first\nthird\n") == fingerprint_text("second\n")
    assert delete(whole, "first\nsecond\nthird\n") == fingerprint_text(None) == fingerprint_text("")


def test_very_many_equal_lines():
    assert fingerprint_text("\n" * 65_536) != fingerprint_text("")
    assert likeness_of(fingerprint_text("\n" * 32_760), fingerprint_text("\n" * 32_780)) > 0.99


def test_an_edit_inside_a_very_long_line_changes_little():
    line = " ".join(f"word{k * k % 977}" for k in range(4000))
    edited = f"{line[:99]}x{line[99:]}"
    assert "".join(paragraphs(edited)) == edited and len(paragraphs(line)) > 200
    assert likeness_of(fingerprint_text(line), fingerprint_text(edited)) > 0.95


def test_likeness_follows_the_shared_part(spark):
    lines = [f"line {k} of a made-up text\n" for k in range(300)]
    rows = [("".join(lines), "".join(lines[cut:] + [f"other {k} line\n" for k in range(cut)]), 1 - cut / 300) for cut in (0, 30, 100, 300)]
    docs = spark.createDataFrame(rows, "a string, b string, shared double")
    a = fingerprint_documents(docs.withColumn("doc_id", F.lit(1)), text_col="a")
    assert a.distinct().count() == 1
    for a, b, shared in rows:
        pair = spark.createDataFrame([(fingerprint_text(a), fingerprint_text(b))], "a string, b string")
        assert abs(pair.select(likeness(F.col("a"), F.col("b"))).first()[0] - shared) < 0.2


def test_odd_rows(spark):
    rows = fingerprint_documents(odd_documents(spark)).collect()
    assert len(rows) == odd_documents(spark).count()
    assert len({r.fingerprint for r in rows if r.doc_id in (0, 1)}) == 1
    assert all(r.fingerprint for r in rows)
    assert fingerprint_documents(no_documents(spark)).count() == 0
