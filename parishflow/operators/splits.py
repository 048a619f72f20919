"""Exact holdout splits and samples, reproducible from a seed whatever the partitioning.

Sizes follow the usual holdout conventions: the test set has ceil(share * n)
rows.  A stratified split gives label c floor(T * n_c / n) rows and hands the
remaining rows one each to the labels with the largest fractional parts (ties
to the alphabetically first label).  The per-label counts this needs form a
table of one row per label, so they are brought to the driver; the rows
themselves never are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import choose_first

TEST = "test"
TRAIN = "train"


def largest_remainder_quotas(counts: dict[str, int], total_quota: int) -> dict[str, int]:
    """Share ``total_quota`` among labels in proportion to ``counts`` (largest remainder method)."""
    n = sum(counts.values())
    base = {label: (total_quota * c) // n for label, c in counts.items()}
    left = total_quota - sum(base.values())
    order = sorted(counts, key=lambda label: (-((total_quota * counts[label]) % n), label))
    for label in order[:left]:
        base[label] += 1
    return base


def stratified_split(
    rows: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    test_share: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """``rows`` plus ``conjunto`` ('test' / 'train') with exact per-label test sizes.

    Fails when a label has a single row, as a stratified split cannot keep it
    on both sides.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    if not counts:
        return rows.withColumn("conjunto", F.lit(TRAIN))
    lonely = sorted(label for label, c in counts.items() if c < 2)
    if lonely:
        raise ValueError(f"labels with a single row cannot be stratified: {lonely}")
    n = sum(counts.values())
    total_test = math.ceil(test_share * n)
    quotas = largest_remainder_quotas(counts, total_test)
    quota_df = rows.sparkSession.createDataFrame(
        [(label, q) for label, q in quotas.items()], schema=f"`{label_col}` string, quota bigint"
    )
    chosen = choose_first(rows, key_cols, seed, quota_df, strata=[label_col], flag="_test")
    return chosen.select(*rows.columns, F.when(F.col("_test"), F.lit(TEST)).otherwise(F.lit(TRAIN)).alias("conjunto"))


def random_split(rows: DataFrame, key_cols: Sequence[str], test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``rows`` plus ``conjunto`` with exactly ceil(test_share * n) test rows, unstratified."""
    n = rows.count()
    chosen = choose_first(rows, key_cols, seed, math.ceil(test_share * n), flag="_test")
    return chosen.select(*rows.columns, F.when(F.col("_test"), F.lit(TEST)).otherwise(F.lit(TRAIN)).alias("conjunto"))


def sample_exact(rows: DataFrame, key_cols: Sequence[str], k: int, seed: int) -> DataFrame:
    """Exactly min(k, n) rows, each subset equally likely over seeds; same seed, same rows."""
    chosen = choose_first(rows, key_cols, seed, int(k), flag="_take")
    return chosen.filter(F.col("_take")).select(*rows.columns)
