"""Token counts of texts without keeping the ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parishflow.llm.tokens import WordEncoder, broadcast_tokenizer


def token_count(text: Column, df: DataFrame, tokenizer: str) -> Column:
    """Tokens of ``text`` (a string column of ``df``) under the tokenizer file, as a long.

    No begin, end or padding tokens are counted; null counts as an empty text, with 0.
    Only lengths leave the Arrow function.
    """
    shared = broadcast_tokenizer(df.sparkSession, tokenizer)

    @F.arrow_udf("long")
    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(shared)
        for texts in batches:
            yield pa.array((len(ids) // 4 for ids in encoder.encode(texts.to_pylist())), pa.int64())

    return lengths(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, n_bytes (UTF-8), n_tokens, and over_limit (more than ``limit`` tokens).

    Other columns are left out, so they cannot clash; null texts have 0 bytes and tokens.
    """
    return docs.select(
        F.col(key),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text), docs, tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
