"""Stages of the corpus preparation on small tables of made-up texts."""

from pyspark.sql import functions as F

from marketlake.llm import stages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], COLUMNS)


def test_columns_of_any_name_come_back_as_they_were(spark, tmp_path):
    names = ["score", "spans", "lang_pred", "row_key", "text_key", "redacted", "base_spans", "component_id", "fingerprint"]
    docs = documents(spark, [(1, "the house and that night", "en"), (2, "ночь и дом, a.b@mail.example.com", "ru")])
    docs = docs.select("*", *[F.lit(0.25).alias(n) for n in names])
    spark.createDataFrame([(1, "no such passage in any of the documents here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in stages.keep_known_languages, stages.drop_near_copies, stages.drop_benchmark_leaks, stages.redact_personal_data:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert [[r[n] for n in names] for r in kept.collect()] == [[0.25] * len(names)] * 2


def test_documents_without_labels_stay(spark):
    docs = documents(spark, [(1, "the house", None), (2, "12 !?", None), (3, None, None), (4, "дом", None)])
    assert sorted(r.doc_id for r in stages.keep_known_languages(spark, docs, "").collect()) == [1, 4]


def test_missing_labels_are_filled(spark):
    docs = documents(spark, [(1, "the house and that night", "en"), (2, "дом и ночь", "ru"), (3, "ночь и дом", None), (4, "the night", "ru")])
    kept = stages.keep_known_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: "en", 2: "ru", 3: "ru", 4: "ru"}


def test_one_document_of_each_group_stays_whatever_its_id(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(None, "a text without id", "en"), (5, "delivered twice", "en"), (5, "delivered twice", "en"), (None, long, "en"), (9, long, "en"),
            (7, long + " end", "en"), (8, "one id", "en"), (8, "for two texts", "en"), (None, "of the benchmark " + long[:80], "en")]
    kept = stages.drop_near_copies(spark, documents(spark, rows), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "a text without id"), (0, rows[8][1]), (5, "delivered twice"), (7, long + " end"), (8, "for two texts"), (8, "one id")]
    spark.createDataFrame([(1, rows[8][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = stages.drop_benchmark_leaks(spark, kept.where("text not like 'word%'"), str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == ["a text without id", "delivered twice", "for two texts", "one id"]
