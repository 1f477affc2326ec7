"""Tables whose ids repeat with other texts, and whose column names hold dots, on rows that the tests make up."""

import pytest
from brute_force import kept_words
from conftest import prose
from pyspark.sql import functions as F

from starloom.llm import decontamination, near_duplicates, passages, rows, sharding

LONG = prose(1, 200)


@pytest.fixture(scope="module")
def table(spark):
    near = LONG.replace(LONG.split()[5], "other", 1)
    texts = [(1, prose(2, 90)), (7, prose(3, 150)), (7, LONG), (7, LONG), (8, near), (9, "short"), (9, prose(4, 80) + " " + LONG), (-5, prose(5, 60)), (None, LONG), (None, "short")]
    return spark.createDataFrame([(i, t, "web", "en", 5, "x", 1) for i, t in texts], "doc_id long, text string, source string, lang string, n_chars int, `meta.url` string, `__key` int")


def test_ids_tell_texts_apart(table):
    own, repeated = rows.with_own_keys(table, "doc_id", "text")
    found = own.where("doc_id is not null").select("doc_id", "__id", rows.key_of(F.col("__id")).alias("back")).distinct().orderBy("__id").collect()
    assert repeated and [r.doc_id for r in found] == [r.back for r in found] == [-5, 1, 7, 7, 8, 9, 9]
    assert not rows.with_own_keys(table.where("doc_id < 7"), "doc_id", "text")[1]


def test_near_copies_of_repeated_ids_are_found(table):
    found = near_duplicates.near_duplicates(table)
    assert found.count() == table.count()
    assert [(r.class_id, r.n_links) for r in found.where("doc_id = 8").collect()] == [(7, 1)]
    kept = near_duplicates.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.text[:20]) for r in kept.collect()) == sorted([(0, LONG[:20]), (0, "short"), *((i, prose(s, 9)[:20]) for i, s in ((1, 2), (7, 3), (9, 4), (-5, 5))), (7, LONG[:20]), (9, "short")])


def test_passages_of_repeated_ids_go(table):
    texts = {-5: prose(5, 60), 1: prose(2, 90), 7: LONG, 9: prose(4, 80) + " " + LONG}
    expected = kept_words(texts)[9]
    found = passages.without_repeats(table).collect()
    assert len(found) == table.count()
    assert [(r.kept, r.n_words) for r in found if r.doc_id == 9 and r.n_words > 1] == [expected]
    assert [r.kept for r in found if r.doc_id == 7 and r.n_words == 150] == [prose(3, 150)]


def test_column_names_with_dots_pass(spark, table):
    items = spark.createDataFrame([(1, prose(2, 90))], "item_id long, text string")
    clean = decontamination.decontaminated(table, items)
    assert clean.columns == table.columns and clean.count() == table.count() - 1
    shuffled = sharding.shuffle_into_shards(table, 3)
    assert shuffled.columns == [*table.columns, "shard", "slot"] and shuffled.count() == table.count()


def test_pipeline_takes_odd_tables(spark, table, workdir):
    import corpus_pipeline

    table.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, prose(2, 90))], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    result = corpus_pipeline.run(spark, workdir)
    assert result.columns == [*table.columns, "shard", "slot"]
    assert {r.doc_id for r in result.collect()} <= {-5, 7, 9, None} and result.count() > 3
