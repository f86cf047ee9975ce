import pytest
from pyspark.sql import functions as F

from tidepool.plans import athletes
from tidepool.tables.catalog import Catalog, MergeConflict, differences


@pytest.fixture
def catalog(spark, tmp_path):
    with Catalog(spark, str(tmp_path)) as made:
        made.create_if_missing("t", spark.range(10).withColumn("text", F.lit("it's \\ new")))
        yield made


def ids(table):
    return sorted(r.id for r in table.collect())


def test_old_and_new_layout_are_one_table(spark, catalog):
    catalog.add_partition_field("t", "third", "id % 3")
    catalog.append("t", spark.range(10, 16).withColumn("text", F.lit(None).cast("string")))
    assert [sorted(f) for f in catalog.state("t").folders.values()] == [[], ["third"]]
    assert catalog.read("t").filter("third = 1").count() == 5 and ids(catalog.read("t")) == list(range(16))
    catalog.compact("t", max_rows=5)
    assert ids(catalog.read("t")) == list(range(16)) and catalog.read("t").filter("text is null").count() == 6
    assert {r.third: r.files for r in catalog.file_counts("t").collect()}[1] <= 2
    catalog.delete_where("t", F.col("third") == 1)
    assert list(catalog.state("t").folders.values()) == [["third"]] and catalog.read("t").count() == 11


def test_partitioned_tables_may_lose_all_rows(spark, catalog):
    catalog.add_partition_field("t", "third", "id % 3")
    catalog.append("t", catalog.read("t").limit(0))
    catalog.delete_where("t", F.lit(True))
    assert catalog.read("t").columns == ["id", "text", "third"] and catalog.read("t").count() == 0


def test_branches_merge_once_and_fail_on_conflicts(spark, catalog):
    assert catalog.create_branch("one", ["t"]) and not catalog.create_branch("one", ["t"])
    catalog.create_branch("two", ["t"])
    catalog.delete_where("t", F.col("id") < 4, "one")
    assert len(ids(catalog.read("t"))) == 10
    found = differences(catalog.read("t"), catalog.read("t", "one"), "id")
    assert {(r.id, r.change, r.lines) for r in found.collect()} == {(i, "deleted", 1) for i in range(4)}
    catalog.merge_branch("one", ["t"])
    assert ids(catalog.read("t")) == list(range(4, 10)) == ids(catalog.read("t", "one"))
    with pytest.raises(MergeConflict):
        catalog.merge_branch("two", ["t"])


def test_nothing_differs_after_a_merge(spark, odd_dir, tmp_path):
    with Catalog(spark, str(tmp_path)) as catalog:
        athletes.load_table(catalog, athletes.roster(spark, odd_dir))
        assert athletes.review_branch(catalog, "FR").count() > 0
        catalog.merge_branch("review", [athletes.TABLE])
        assert athletes.review_branch(catalog, "FR").count() == 0
