"""Distributed positions and ranks agree with a plain sort, under any partitioning."""

from pyspark.sql import functions as F

from digitspark.operators import batching
from digitspark.operators.ordering import positions, value_ranks
from digitspark.functions.columns import md5_key


def test_positions_equal_sorted_rank(spark):
    rows = [(g, i, (i * 37) % 101) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g STRING, id BIGINT, v BIGINT").repartition(5)
    out = positions(df, ["g"], F.floor(F.col("v") / 10), [F.col("v"), F.col("id")], out="pos")
    got = {(r.g, r.id): r.pos for r in out.collect()}
    for g in ("a", "b"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (r[2], r[1]))
        for k, r in enumerate(ordered):
            assert got[(g, r[1])] == k


def test_value_ranks_competition_ranking(spark):
    values = [5, 3, 5, 9, 1, 9, 9, 0, 5]
    df = spark.createDataFrame([(v,) for v in values], "total BIGINT")
    ranks = {r.total: r["rank"] for r in value_ranks(df, "total", n_buckets=4).collect()}
    for v in set(values):
        assert ranks[v] == 1 + sum(1 for x in values if x > v)


def test_seeded_shuffle_is_a_repeatable_permutation(spark):
    df = spark.range(1000).withColumnRenamed("id", "image_id")
    a = batching.seeded_shuffle(df.repartition(7), seed=10, bucket_digits=2)
    b = batching.seeded_shuffle(df.repartition(2).orderBy(F.desc("image_id")), seed=10, bucket_digits=1)
    pa = {r.image_id: r.pos for r in a.collect()}
    pb = {r.image_id: r.pos for r in b.collect()}
    assert pa == pb
    assert sorted(pa.values()) == list(range(1000))
    keys = {r.image_id: r.k for r in df.select("image_id", md5_key(10, F.col("image_id")).alias("k")).collect()}
    expected = sorted(range(1000), key=lambda i: (keys[i], i))
    assert [i for i, _ in sorted(pa.items(), key=lambda kv: kv[1])] == expected


def test_minibatch_drops_short_last_batch(spark):
    df = batching.seeded_shuffle(spark.range(300).withColumnRenamed("id", "image_id"))
    full = batching.minibatch(df, 128, drop_last=True)
    assert full.count() == 256
    counts = {r.batch: r["count"] for r in full.groupBy("batch").count().collect()}
    assert counts == {0: 128, 1: 128}
    assert batching.minibatch(df, 128, drop_last=False).count() == 300
    few = batching.seeded_shuffle(spark.range(100).withColumnRenamed("id", "image_id"))
    assert batching.minibatch(few, 128, drop_last=True).count() == 0


def test_shard_plan_balances_batches(spark):
    df = batching.minibatch(batching.seeded_shuffle(spark.range(128 * 11).withColumnRenamed("id", "image_id")), 128)
    plan = batching.shard_plan(df, 4).collect()
    per = {}
    for r in plan:
        per[r.shard] = per.get(r.shard, 0) + 1
        assert r.shard == r.batch % 4 and r.order_in_shard == r.batch // 4 and r.n_rows == 128
        assert r.last_pos - r.first_pos == 127
    assert sorted(per.values()) == [2, 3, 3, 3]
