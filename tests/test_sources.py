import os


def test_select_by_type(spark):
    from quarry.operators.relational import select_by_type
    df = spark.createDataFrame([(1, "a", 2.0, True)], "i int, s string, d double, b boolean")
    assert select_by_type(df, "numeric").columns == ["i", "d"]
    assert select_by_type(df, "categorical").columns == ["s", "b"]
