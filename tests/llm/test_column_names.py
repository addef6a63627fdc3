"""Extra columns whose names the operators might use themselves, and empty tables. All rows are made up."""

from pyspark.sql import functions as F

from tallyhub.llm import decontaminate, licenses, quality, shards, simhash


def documents(spark, *extra):
    rows = [(1, "one two three four five six seven", "x"), (2, "one two three four five six seven", None),
            (3, None, "x"), (4, "unlike all others here", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, note string")
    return docs.select("*", *(F.lit("kept").alias(c) for c in extra))


def test_groups_keep_columns_of_any_name(spark):
    docs = documents(spark, "gone", "__gone", "bits", "component_id")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def test_benchmark_items_keep_columns_of_any_name(spark):
    docs = documents(spark, "data", "__data", "item")
    items = spark.createDataFrame([("a", "three four")], "item_id string, text string")
    kept = decontaminate.without_benchmark_documents(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4]
    assert decontaminate.without_benchmark_documents(docs.limit(0), items).count() == 0


def test_licences_keep_columns_of_any_name(spark):
    files = spark.createDataFrame([("a/LICENSE", "MIT License"), ("a/b.py", None)], "path string, text string")
    files = files.select("*", F.lit("kept").alias("best"), F.lit("kept").alias("near"), F.lit(1).alias("above"))
    found = licenses.scan_licenses(files).collect()
    assert {(r.path, r.best, r.near, r.above) for r in found} == {("a/LICENSE", "kept", "kept", 1),
                                                                 ("a/b.py", "kept", "kept", 1)}
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_slots_replace_a_column_of_that_name(spark):
    rows = documents(spark, "slot").withColumn("shard", F.lit(0))
    found = shards.with_slots(rows)
    assert sorted(found.columns) == sorted(rows.columns)
    assert sorted(r.slot for r in found.collect()) == [0, 1, 2, 3]
    assert shards.with_slots(rows.limit(0)).count() == 0


def test_no_documents_pass_no_rules(spark):
    assert quality.keep_good_documents(documents(spark).limit(0)).count() == 0
