"""Corpus jobs over a folder of Parquet tables: documents, pages and benchmark.

Each job is a function (spark, tables_dir) -> DataFrame with production settings.
``TOKENIZER_DIR`` names the folder of tokenizer files unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parishflow.llm import (
    decontaminate,
    exact_dedup,
    fill_in_middle,
    language,
    license_scan,
    near_dedup,
    packing,
    secret_scan,
    sharding,
    token_counts,
    url_filter,
)
from parishflow.llm import token_files as files
from parishflow.llm.url_filter import Rule
from parishflow.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
# Tokens that a training sequence holds, and that a single prompt may have.
SEQUENCE_TOKENS, PROMPT_TOKENS = 2048, 1024
SHARDS = 8
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, output: str | None = None) -> DataFrame:
    """Writes the token table of all documents (to ``output`` if given) and reads every document back from it."""
    path = output or scratch_path(spark, "tokens")
    files.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer(tokenizer), path)
    return files.read_token_files(spark, path)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, one row per document and passage."""
    return decontaminate.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secret_scan.summarise_secrets(secret_scan.scan_secrets(_table(spark, tables_dir, "documents")))


def url_verdicts(spark: SparkSession, tables_dir: str, rules: list[Rule] = URL_RULES) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), rules)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of documents whose text is identical."""
    return exact_dedup.find_copies(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a prompt."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer(tokenizer), PROMPT_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token pieces packed into training sequences."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    pieces = packing.cut_pieces(docs, _tokenizer(tokenizer), SEQUENCE_TOKENS)
    return packing.pack_sequences(pieces, SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by their id, is held out: the model learns nothing from them.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), docs, model).alias("language"))
    return found.select("doc_id", "held_out", "language.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard of every document, and the one it would have if a shard were appended."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"), shards)


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text rebuilt from it."""
    texts = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restore_text(F.col("output"), F.col("form"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return license_scan.summarise_licenses(license_scan.scan_licenses(_table(spark, tables_dir, "documents")))
