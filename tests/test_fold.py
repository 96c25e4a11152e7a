import random

from pyspark.sql import functions as F

from tickloom.operators.fold import pack_seq, pack_seq_wide, seq_major, seq_minor

BIG = 2**63 - 1


def _pairs(major_bound, minor_bound, n=400, seed=11):
    rnd = random.Random(seed)
    edge_major = [-major_bound, -1, 0, 1, major_bound]
    edge_minor = [-minor_bound, -1, 0, 1, minor_bound]
    pairs = [(a, b) for a in edge_major for b in edge_minor]
    pairs += [(rnd.randint(-major_bound, major_bound), rnd.randint(-minor_bound, minor_bound)) for _ in range(n)]
    # Ties on the major value with different minors.
    pairs += [(7, rnd.randint(-minor_bound, minor_bound)) for _ in range(20)]
    return pairs


def _check_order(spark, pairs, packer):
    df = spark.createDataFrame(pairs, "a bigint, b bigint").withColumn("s", packer(F.col("a"), F.col("b")))
    got = [(r.a, r.b) for r in df.orderBy("s").collect()]
    assert got == sorted(pairs)
    return df


def test_pack_seq_orders_like_pairs_and_round_trips(spark):
    df = _check_order(spark, _pairs(5 * 10**17 - 1, BIG), pack_seq)
    back = df.select("a", "b", seq_major(F.col("s")).alias("a2"), seq_minor(F.col("s")).alias("b2")).collect()
    assert all(r.a == r.a2 and r.b == r.b2 for r in back)


def test_pack_seq_wide_orders_like_pairs(spark):
    _check_order(spark, _pairs(BIG, 5 * 10**17 - 1), pack_seq_wide)
