"""Steps that prepare a corpus, each from documents to documents.

Documents have the columns ``doc_id, text, lang, source, n_chars``, and may have others of any
name. Every step takes ``(spark, docs, tables_dir)`` and returns the columns that it got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import decontamination, language_id, personal_data, piece_encoding, simhash
from marketlake.llm.queries import piece_model_file
from marketlake.sources.tables import materialize, read_table


def _named_apart(docs: DataFrame, *used: str) -> DataFrame:
    """The documents with all columns but the ``used`` ones under names that no operator adds."""
    return docs.toDF(*[c if c in used else f"input_{i}" for i, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told: those without text or letters.

    Labels stay as they are; a document without one gets the language found.
    Without a single label there is no language to tell, and every document with a letter stays.
    """
    model = language_id.learn(docs)
    if not model["languages"]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _named_apart(docs, "text", "lang")
    known = language_id.identify(rows, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*rows.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps exactly one document of each group of near copies: the one with the smallest id, if any has one.

    Ids may be missing or repeated, as for a document delivered twice; each row counts by itself.
    """
    rows = _named_apart(docs, "doc_id", "text")
    # Written once, so that every later read sees the same keys.
    keyed = materialize(rows.withColumn("row_key", F.monotonically_increasing_id()))
    groups = simhash.simhash_groups(keyed, words=3, radius=3, id_column="row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = keyed.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(*rows.columns).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark, whether they have an id or not."""
    rows = _named_apart(docs, "text")
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    found = decontamination.find_contaminated(keyed, read_table(spark, tables_dir, "benchmark"), id_column="text_key")
    return keyed.join(found.select("text_key").distinct(), "text_key", "left_anti").select(*rows.columns).toDF(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind in brackets."""
    rows = _named_apart(docs, "doc_id", "text", "n_chars")
    found = personal_data.annotate(rows, personal_data.learn(rows))
    length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
    return found.withColumn("text", F.col("redacted")).withColumn("n_chars", length).select(*rows.columns).toDF(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the piece ids of each text, ready for training."""
    return piece_encoding.encode(docs, piece_model_file())
