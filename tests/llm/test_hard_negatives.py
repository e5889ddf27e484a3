import random

from pyspark.sql import functions as F

from lanewatch.llm.hard_negatives import mine_hard_negatives


def by_hand(rows, asks, positives=5, negatives=3):
    """The same answer from a full list of scores per anchor."""
    score = lambda a, b: sum((256 * v // 1) * (256 * w // 1) for v, w in zip(a, b))
    out = []
    for i, anchor in enumerate(rows):
        if not asks(anchor[0]):
            continue
        ranked = sorted(((-int(score(anchor[2], r[2])), r[0], r[1]) for r in rows if len(r[2]) == len(anchor[2])))
        for s, positive, _ in [r for r in ranked if r[2] == anchor[1] and r[1] != anchor[0]][:positives]:
            near = [r for r in ranked if r[2] != anchor[1] and -50 * s <= -100 * r[0] <= -95 * s][:negatives]
            out += [(anchor[0], positive, k, r[1], -s, -r[0]) for k, r in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_full_ranking(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [rng.gauss(0.3, 0.4) for _ in range(6 if i % 9 else 4)]) for i in range(300)]
    rows[7] = (7, rows[8][1], rows[8][2])  # ties
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(7)
    want = by_hand(rows, lambda i: i % 10 == 0)
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100
    in_rounds = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, anchor_bytes=500)
    assert sorted(map(tuple, in_rounds.collect())) == want


def test_hard_negatives_with_large_components_are_exact(spark):
    big = float(2 ** 20)
    rows = [(0, 1, [big, 1.0]), (1, 1, [big, 2.0]), (2, 2, [big * 0.9, 1.0]), (3, 2, [big * 0.9, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == by_hand(rows, lambda i: i == 0)


def test_hard_negatives_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.0], "a"), (1, 1, [1.0, 0.0], "a"), (2, 2, [0.75, 0.5], "b"), (2, 2, [0.75, 0.5], "b"), (3, None, [0.8, 0.0], "c"),
            (4, 2, None, "d"), (5, 2, [nan, 0.8], "e"), (6, 2, [inf, 0.1], "f"), (7, 2, [None, 0.9], "g"), (8, 2, [], "h"),
            (None, 2, [0.8, 0.0], "i"), (9, 2, [0.8, 0.0, 0.1], "j")]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, row string")
    got = sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 2, 65536, 49152)]
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(vectors, F.col("vec_id") == 99).count() == 0
