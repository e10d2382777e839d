"""Incremental migration, snapshots, repairs and corpora of two schemas, on rows worked out by hand. All of them are made up."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tabletale.operators.corpus import CorpusBuild
from tabletale.options import Options
from tabletale.sources.catalog import Catalog


def transport_rejecting(*rejected):
    """Accepts all items but those; the relations of the documents of ``tags`` fail."""

    def answer(request):
        broken = lambda i: "target not found" if "tags::rows" in i else None
        return 200, [{"error": "rejected"} if i in rejected else {"result_id": i, "relations_error": broken(i)} for i in request["ids"]]

    return answer


def test_mentions_add_up_to_the_links_of_the_rows(build, spark):
    b = CorpusBuild(spark, build.folder, "demo", Options(batch_size=1), with_parents=True)
    found = sorted(tuple(r) for p in b.packed_plans() for r in b.mentions(p).collect())
    links, visits = "pg::demo.links::rows::0000", "pg::demo.visits::episodes::0000"
    # The second link has no tag; each row is a segment of its own.
    assert found == [
        ("demo.people", "1", f"{links}0", 1), ("demo.people", "1", f"{visits}0", 1), ("demo.people", "1", f"{visits}1", 1),
        ("demo.people", "2", f"{links}1", 1), ("demo.tags", "1", f"{links}0", 1),
    ]


@pytest.fixture(scope="module")
def catalog(build, spark, tmp_path_factory):
    """The small schema with a second one, ``desk``, whose tickets point into it."""
    rows = [("id", 1, 1, None, None), ("person_id", 2, 0, 90, "people"), ("tag_id", 3, 0, 91, "tags")]
    described = spark.createDataFrame(
        [("desk", "tags", at, name, "bigint", "YES", None, key, oid, "demo" if oid else None, target, "id" if oid else None, "a") for name, at, key, oid, target in rows],
        "schema_name string, table_name string, ordinal_position int, column_name string, data_type string, is_nullable string, column_default string, "
        "key_position int, fkey_oid long, target_schema string, target_table string, target_column string, confdeltype string",
    )
    spark.createDataFrame([(1, 1, 7), (2, 9, 7), (3, 9, None), (3, 9, None)], "id long, person_id long, tag_id long").write.parquet(f"{build.folder}/desk_tags.parquet")
    return build.catalog.union(Catalog.described(described)).written(str(tmp_path_factory.mktemp("both")))


def test_histories_follow_several_steps(spark, data_dir):
    from tabletale.jobs import account_histories

    folder = f"{data_dir}/sf0.001"
    read = lambda t: spark.read.parquet(f"{folder}/{t}.parquet").collect()
    known = {r.account_id for r in read("accounts")}
    buyers, owners, expected = {}, {}, Counter()
    for r in read("purchases"):
        buyers.setdefault(r.purchase_id, set()).update({r.account_id} & known)
        expected.update({r.account_id} & known)
    for r in read("support_tickets"):
        reached = ({r.account_id} & known) | buyers.get(r.purchase_id, set())
        owners.setdefault(r.ticket_id, set()).update(reached)
        expected.update(reached)
    for r in read("wishlists"):
        expected.update({r.account_id} & known)
    for r in read("purchase_lines"):
        expected.update(buyers.get(r.purchase_id, ()))
    for r in read("support_ticket_products"):
        expected.update(owners.get(r.ticket_id, ()))
    found = Counter()
    for r in account_histories(spark, folder).collect():
        assert r.text.count("\n") == r.row_count and len(r.text.encode()) <= 24000
        found[int(r.collection.removeprefix("accounts:"))] += r.row_count
    assert found == expected
