"""Delimited files with values that need quoting, and with broken records; all made up for the test."""

from __future__ import annotations

from pyspark.sql import types as T

from panelkit.sources.delimited import load_delimited, parsed

SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType()), T.StructField("x", T.DoubleType())])


def test_odd_values_and_broken_records(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('Title, with comma\nn,s,x\n1," a,""b""\r\nc ",0.1\n2,,\n3,"",1e-300\n4,cut off\n5,x,1.5,more\n6,Ä\\,-0.0\n'.encode())
    (tmp_path / "b.csv").write_bytes(b"Title\nn,s,x\nseven,x,1\n8,x,1")
    (tmp_path / "c.csv").write_bytes(b"Title\nn,s,x\n")
    rows = {tuple(r) for r in load_delimited(spark, str(tmp_path), SCHEMA, preamble=2).collect()}
    assert rows == {(1, ' a,"b"\r\nc ', 0.1), (2, None, None), (3, "", 1e-300), (6, "Ä\\", -0.0), (8, "x", 1.0)}
    broken = parsed(spark, str(tmp_path), SCHEMA.fieldNames(), 2).where("broken is not null").collect()
    assert sorted((r.broken.strip(), r.file[-5:]) for r in broken) == [("4,cut off", "a.csv"), ("5,x,1.5,more", "a.csv")]
