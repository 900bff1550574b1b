"""The operators applied to a folder of tables (``documents``, ``pages``, ``embeddings``, ``benchmark``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    decontamination,
    embedding_dedup,
    importance_sampling,
    language_id,
    language_scoring,
    lexical_search,
    personal_data,
    piece_encoding,
    sharding,
    simhash,
    token_counts,
    token_files,
    url_filter,
)
from marketlake.llm.piece_model import read_model
from marketlake.sources.tables import read_table, scratch_path

#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def write_and_read_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to binary files and lists the documents in them."""
    folder = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return token_files.read_token_files(spark, folder)


def simhash_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash of three-word shingles, at most three bits apart."""
    return simhash.simhash_groups(read_table(spark, tables_dir, "documents"), words=3, radius=3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned without a held-out quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", language_id.is_held_out(F.col("doc_id")))
    model = language_id.learn(docs.where("not held_out"))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return decontamination.find_contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings of the same label with a cosine of at least 0.93."""
    return embedding_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.93)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.annotate(docs, personal_data.learn(docs)).drop("text", "redacted")

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base_spans"), 256).alias("base_sha256"), written("spans").alias("spans"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of SentencePiece tokens of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, piece_model_file()).select("doc_id", "n_tokens")


def encode_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = piece_encoding.encode(docs, piece_model_file())
    back = piece_encoding.decoded(F.col("pieces"), read_model(piece_model_file()))
    return encoded.select("doc_id", "pieces", F.coalesce(back == F.col("text"), F.col("text").isNull()).alias("round_trip"))


def score_document_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under models learned without a held-out tenth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_scoring.score_documents(read_table(spark, tables_dir, "documents"), held_out)


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search.search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words read like the benchmark's."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return importance_sampling.resample(docs, benchmark, percent=10, buckets=10_000, longest=1, min_words=20, seed=2024)


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
