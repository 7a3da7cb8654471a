"""Token totals over repeated and revised batches, and the corpus pipeline over odd tables."""

import corpus_pipeline
from paylens.llm import token_totals as totals
from paylens.llm.storage import saved, shared_folder


def test_totals_count_a_batch_once(spark):
    store = shared_folder(spark, "totals-test")
    schema = "source string, lang string, tokenizer string, tokens long"
    first = spark.createDataFrame([("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, None, "v1", None), ("b", "de", "v1", 3)], schema)
    assert totals.totals(spark, store).count() == 0
    assert totals.commit(store, "1", totals.inserted(first))
    assert not totals.commit(store, "1", totals.inserted(first))
    change = spark.createDataFrame([("a", "en", "v1", 10, 12)], "source string, lang string, tokenizer string, old_tokens long, tokens long")
    assert totals.commit(store, "2", totals.revised(change))
    assert totals.commit(store, "3", totals.deleted(first.where("source = 'b'")))
    assert totals.commit(store, "4", totals.inserted(first.limit(0)))
    assert {tuple(r) for r in totals.totals(spark, store).collect()} == {("a", "en", "v1", 2, 17), (None, None, "v1", 1, 0)}


def test_stages_keep_columns_and_shrink(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        kept = saved(stage(spark, docs, odd), "stage-test")
        assert kept.count() <= left, name
        if (name, stage) != corpus_pipeline.STAGES[-1]:
            assert kept.columns == columns
        docs, left = kept, kept.count()
    assert docs.count() > 700


def test_stages_take_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_rows_with_equal_or_missing_ids_are_documents_of_their_own(spark, odd):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    passage = " ".join(f"word{i}" for i in range(30))
    copies = " ".join(f"same{i}" for i in range(40))
    first, second = (" ".join(f"{w}{i}" for i in range(200)) for w in ("one", "two"))
    rows = [(5, f"{passage} {first}", "en", "a", 1), (5, f"{second} {passage}", "en", "a", 1), (None, "quite another text", "en", "a", 1)]
    rows += [(i, copies, "en", "b", 1) for i in (1, 1, None, None, 7)]
    stages = dict(corpus_pipeline.STAGES)
    docs = saved(spark.createDataFrame(rows, schema).coalesce(1), "repeated-ids")
    docs = saved(stages["near duplicates"](spark, docs, odd), "repeated-ids")
    assert sorted(r.text for r in docs.collect()) == sorted([r[1] for r in rows[:3]] + [copies])
    texts = [r.text for r in stages["repeated passages"](spark, docs, odd).collect()]
    assert "quite another text" in texts and copies in texts
    assert sum(passage in t for t in texts) == 1 and len(texts) == 4
