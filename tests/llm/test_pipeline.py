"""The whole corpus pipeline on a small table."""

from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.corpus import stored
from starmart.session import new_run_dir
from tests.llm.rows import documents, odd_texts, prose


def test_pipeline_packs_what_the_stages_keep(spark):
    folder = new_run_dir(spark, "t-corpus")
    clean = {k: prose(f"clean {k}", 200) for k in range(1, 30)}
    documents(spark, clean | odd_texts()).write.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    packed = {r["doc_id"] for r in rows}
    assert set(clean) <= packed
    assert not packed & {100, 101, 102}  # no letters
    assert not packed & {106, 107}  # exact copies of 108
    # 110 lost the passage it shares with 111
    assert b"".join(r["content"] for r in rows if r["doc_id"] == 110).decode() == f"{prose(1, 50)}  {prose(2, 40)}"


def test_repeated_rows_and_rows_without_id_pass_all_stages_once(spark):
    folder = new_run_dir(spark, "t-corpus")
    texts = {k: prose(f"clean {k}", 200) for k in range(1, 10)}
    lone = prose("without an id", 200)
    near = prose("near", 400)
    extra = [(3, texts[3]), (None, texts[4]), (None, lone), (None, lone), (None, "12 34"), (20, near), (None, near + " ")]
    documents(spark, texts, extra).write.parquet(f"{folder}/documents.parquet")
    whole = {}
    for r in corpus_pipeline.run(spark, folder).orderBy("row_key", "start").collect():
        key = r["doc_id"], r["row_key"]
        whole[key] = whole.get(key, b"") + r["content"]
    assert sorted((k or 0, t.decode()) for (k, _), t in whole.items()) == sorted([*texts.items(), (0, lone), (20, near)])


def test_pipeline_on_an_empty_table(spark):
    folder = new_run_dir(spark, "t-corpus")
    documents(spark, {}).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_columns_named_like_those_of_the_stages_decide_nothing(spark):
    """Input columns with the names that the stages use inside, holding nulls and repeats."""
    folder = new_run_dir(spark, "t-corpus")
    texts = {k: prose(f"clean {k // 2}", 200) for k in range(2, 12)}
    docs = documents(spark, texts).withColumns({
        "row_key": F.when(F.col("doc_id") > 4, 7), "given_id": F.lit(None).cast("long"), "others": F.lit("x"),
        "path": F.lit("x"), "place": F.lit(0), "p": F.lit("x"), "id": F.lit(1), "of_group": F.lit(1), "a.b": F.lit(2)})
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, folder), "t-stage")
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 7, 9, 11]
    assert {r["row_key"] for r in kept.collect()} == {None, 7}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()} == {3, 5, 7, 9, 11}


def test_stages_keep_the_columns(spark):
    docs = documents(spark, odd_texts())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
