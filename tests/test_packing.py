"""Greedy packing under a byte budget, restarting at every segment."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabletale.operators.numbering import number_rows
from tabletale.operators.pack import segment_documents
from tabletale.options import Options


def brute_force(costs, budget, batch):
    """Reference greedy packing: documents as lists of row numbers."""
    docs, row = [], 0
    for start in range(0, len(costs), batch):
        current, used = [], 0
        for c in costs[start:start + batch]:
            row += 1
            if current and used + c > budget:
                docs.append(current)
                current, used = [], 0
            current.append(row)
            used += c
        if current:
            docs.append(current)
    return docs


def pack(spark, costs, budget, batch):
    # A line of cost c is c-1 bytes of text plus the newline.
    rows = [(i + 1, "x" * (c - 1)) for i, c in enumerate(costs)]
    df = spark.createDataFrame(rows, "row_no long, line string")
    df = df.withColumn("event_time", F.lit(None).cast("string"))
    df = df.withColumn("segment", F.floor((F.col("row_no") - 1) / batch).cast("long"))
    docs = segment_documents(df, Options(budget_bytes=budget, batch_size=batch)).orderBy("doc_index").collect()
    return [list(range(d.row_from, d.row_to + 1)) for d in docs], docs


def test_examples(spark):
    got, _ = pack(spark, [5, 5, 1], 10, 1000)
    assert got == [[1, 2], [3]]
    got, _ = pack(spark, [6, 6, 6, 6, 30, 1], 10, 1000)
    assert len(got) == 6
    got, docs = pack(spark, [2] * 1001, 24000, 1000)
    assert [(d.row_from, d.row_to) for d in docs] == [(1, 1000), (1001, 1001)]
    assert [d.doc_index for d in docs] == [0, 1]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=60),
    st.integers(min_value=1, max_value=50),
    st.integers(min_value=1, max_value=12),
)
def test_matches_brute_force(spark, costs, budget, batch):
    got, docs = pack(spark, costs, budget, batch)
    assert got == brute_force(costs, budget, batch)
    for d in docs:
        assert d.body_bytes <= budget or d.row_count == 1


def test_numbering_with_hot_key_and_groups(spark):
    # One key value holds a third of the rows; ties broken by the second key.
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 17}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = number_rows(df, ["k", "v"], name="n", num_partitions=5).collect()
    want = sorted(rows)
    assert sorted((r.n, r.k, r.v) for r in got) == [(i + 1, k, v) for i, (k, v) in enumerate(want)]
    grouped = number_rows(df, ["v"], partition_by=["k"], name="n", num_partitions=5).collect()
    by_group = {}
    for k, v in sorted(rows, key=lambda x: (x[0], x[1])):
        by_group.setdefault(k, []).append(v)
    for r in grouped:
        assert by_group[r.k].index(r.v) + 1 == r.n


def test_numbering_computes_the_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def doubled(v: int) -> int:
        computed.add(1)
        return 2 * v

    rows = spark.range(500).select(F.udf(doubled, "long")("id").alias("v"))
    numbered = number_rows(rows, ["v"], name="n", num_partitions=5)
    assert sorted((r.n, r.v) for r in numbered.collect()) == [(i + 1, 2 * i) for i in range(500)]
    assert computed.value == 500
