"""Dense surrogate keys."""

from gemstar.functions.columns import digits_to_long
from gemstar.operators.keys import dense_keys


def test_keys_are_dense_in_key_order(spark):
    ids = [f"id{i:05d}" for i in range(2500)] + ["", " lead", "Z", "a", "\u00e9"]
    df = spark.createDataFrame([(x,) for x in ids], "k string").repartition(7)
    keys = {r["k"]: r["n"] for r in dense_keys(df, "k", "n", start_after=10).collect()}
    assert keys == {k: 11 + i for i, k in enumerate(sorted(ids, key=str.encode))}


def test_whole_numbers_use_all_of_bigint(spark):
    df = spark.createDataFrame([("1234567890123456789",), ("9223372036854775808",), ("12\n3",), (" 7 ",)], "t string")
    assert [r[0] for r in df.select(digits_to_long(df.t)).collect()] == [1234567890123456789, None, None, 7]
