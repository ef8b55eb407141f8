"""Results must not depend on how the input happens to be partitioned."""

import random

import pytest

from souk.functions.ids import assign_ids


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_ids_are_ranks_whatever_the_partitioning(spark, parts):
    keys = list(range(0, 3000, 3))
    random.Random(parts).shuffle(keys)
    df = spark.createDataFrame([(k, k % 5) for k in keys], "k bigint, g int").repartition(parts)
    got = {r.k: r.id for r in assign_ids(df, ["k"], "id", 100, partitions=parts + 2).collect()}
    assert got == {k: 100 + i + 1 for i, k in enumerate(sorted(keys))}


def test_ids_on_a_compound_key(spark):
    rows = [(o, c) for o in (5, 1, 3) for c in (9, 2)]
    df = spark.createDataFrame(rows, "o bigint, c bigint").repartition(4)
    got = [(r.o, r.c, r.id) for r in assign_ids(df, ["o", "c"], "id", 0, partitions=3).orderBy("id").collect()]
    assert got == [(1, 2, 1), (1, 9, 2), (3, 2, 3), (3, 9, 4), (5, 2, 5), (5, 9, 6)]


def test_checkout_is_the_same_with_other_shuffle_sizes(spark, sf001, scratch):
    from souk.plans import checkout as P
    from souk.sources.sinks import read_output

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out = P.run_checkout(spark, sf001, out=f"{scratch}/p{n}")
            outs.append(sorted(tuple(r) for r in read_output(spark, f"{out}/order_items").collect()))
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_previous_value_with_a_hot_key(spark, parts):
    from souk.functions.sequence import previous_in_key

    rnd = random.Random(parts)
    # Key 1 holds most rows, so it spans several range partitions.
    rows = [(1, s, f"v{s}") for s in range(0, 3000, 2)] + [(k, s, f"w{k}.{s}") for k in range(2, 40)
                                                           for s in rnd.sample(range(100), 5)]
    df = spark.createDataFrame(rows, "k bigint, s bigint, v string").repartition(3)
    got = {(r.k, r.s): r.prev for r in previous_in_key(df, "k", "s", "v", "prev", partitions=parts).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((s, v) for kk, s, v in rows if kk == k)
        for i, (s, v) in enumerate(seq):
            want[(k, s)] = seq[i - 1][1] if i else None
    assert got == want


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_running_total_with_a_hot_key(spark, parts):
    from souk.functions.sequence import place_in_order, running_total

    rnd = random.Random(parts)
    rows = [(1, s, rnd.randint(-5, 5)) for s in range(2000)] + [(k, s, rnd.randint(-5, 5)) for k in range(2, 30) for s in range(4)]
    df = spark.createDataFrame(rows, "k bigint, s bigint, v int").repartition(3)
    placed = place_in_order(df, "k", "s", partitions=parts)
    got = {(r.k, r.s): r.total for r in running_total(placed, "k", "v", "total").collect()}
    want = {}
    for k, s, v in sorted(rows):
        want[k, s] = v + want.get((k, s - 1), 0)
    assert got == want


def test_pairs_of_a_split_order_equal_those_of_a_whole_one(spark):
    from souk.operators.recommendations import bought_together, product_pairs

    # Order 1 holds 40 products, some on several lines; product 99 is unknown.
    lines = [(1, p) for p in range(40)] + [(1, 3), (2, 3), (2, 4), (2, 99), (3, 4), (3, 3), (4, 7)]
    items = spark.createDataFrame(lines, "order_id bigint, product_id bigint")
    products = spark.createDataFrame([(p,) for p in range(40)], "product_id bigint")
    split = sorted(map(tuple, product_pairs(items, products, block=6).collect()))
    assert split == sorted(map(tuple, product_pairs(items, products).collect()))
    assert split == sorted((a, b, 3 if {a, b} == {3, 4} else 1) for a in range(40) for b in range(40) if a != b)
    first = sorted(tuple(r) for r in bought_together(items, products, 2).collect() if r.product_id in (3, 5))
    assert first == [(3, 0, 2, 1), (3, 4, 1, 3), (5, 0, 1, 1), (5, 1, 2, 1)]


def test_lines_are_exchanged_by_order_once_for_pairs(spark):
    from souk.operators.recommendations import product_pairs

    # Lines without an order or a product pair with nothing; order 3 holds one product twice.
    lines = [(1, 5), (1, 6), (1, 6), (2, 6), (2, 5), (2, None), (None, 5), (None, 6), (3, 5), (3, 5)]
    items = spark.createDataFrame(lines, "order_id bigint, product_id bigint").repartition(2)
    pairs = product_pairs(items, spark.createDataFrame([(5,), (6,), (None,)], "product_id bigint"))
    assert sorted(map(tuple, pairs.collect())) == [(5, 6, 2), (6, 5, 2)]
    ran = pairs._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0].splitlines()
    assert sum("hashpartitioning(" in x and "order_id" in x and "ReusedExchange" not in x for x in ran) == 1
