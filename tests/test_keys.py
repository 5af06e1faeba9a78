"""Dense surrogate ids: numbering in groups equals one global numbering in key order."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from candleworks.operators.keys import assign_surrogate_keys, number_rows

keys = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 6), st.integers(0, 50)), min_size=1, max_size=60, unique=True)


@settings(max_examples=8, deadline=None)
@given(rows=keys, parts=st.integers(1, 4))
def test_grouped_numbering_matches_global_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "symbol_id long, day long, t long").repartition(parts)
    grouped = number_rows(df, "id", ["symbol_id", "day", "t"], F.lit(101), ["symbol_id", "day"])
    flat = df.withColumn("id", F.row_number().over(Window.orderBy("symbol_id", "day", "t")) + 100)
    assert sorted(grouped.collect()) == sorted(flat.select(*grouped.columns).collect())


def test_new_symbols_follow_the_largest_id(spark):
    existing = spark.createDataFrame([("AAA", 7), ("BBB", 3)], "symbol string, symbol_id long")
    natural = spark.createDataFrame([("CCC",), ("AAA",), ("ABA",), ("CCC",)], "symbol string")
    got = {r.symbol: (r.symbol_id, r.is_new) for r in assign_surrogate_keys(existing, natural, "symbol", "symbol_id").collect()}
    assert got == {"AAA": (7, False), "BBB": (3, False), "ABA": (8, True), "CCC": (9, True)}
