"""Facts find their keys when one customer holds almost all sales."""

from __future__ import annotations

from salesloom.operators.joins import null_safe_on


def test_null_safe_join_with_one_dominant_key(spark):
    # Made-up rows for the test: a dominant key, a null key, a key without a match.
    left = spark.createDataFrame([("a", 1, i) for i in range(500)] + [(None, None, 1), ("z", 9, 2)],
                                 "k1 string, k2 int, v int")
    right = spark.createDataFrame([("a", 1, "A"), (None, None, "N")], "r1 string, r2 int, name string")
    joined = left.join(right, null_safe_on(left, right, [("k1", "r1"), ("k2", "r2")]), "left")
    assert {r["name"]: r["count"] for r in joined.groupBy("name").count().collect()} == {"A": 500, "N": 1, None: 1}
