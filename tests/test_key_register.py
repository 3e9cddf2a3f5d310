"""Members keep their keys from load to load."""

from __future__ import annotations

from emporium.operators.key_register import KeyRegister


def test_known_members_keep_their_keys(spark, tmp_path):
    frame = lambda *rows: spark.createDataFrame(list(rows), "id string, city string")
    number = lambda df: {(r["id"], r["city"]): r["k"] for r in KeyRegister(spark, str(tmp_path))(df, "k", ["id"]).collect()}
    first = number(frame(("a", "x"), ("b", None), ("b", "y")))
    assert len(set(first.values())) == 3 and min(first.values()) > 0
    second = number(frame(("a", "moved"), ("c", "x"), ("d", "x")))
    assert second["a", "moved"] == first["a", "x"]
    assert min(second["c", "x"], second["d", "x"]) > max(first.values())
    assert number(frame(("b", None), ("b", "y"))) == {k: v for k, v in first.items() if k[0] == "b"}  # a member returns
    assert number(frame()) == {}
    assert KeyRegister(spark, str(tmp_path)).read("k").count() == 5
