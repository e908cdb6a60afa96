"""Hold-out splits.

The default split hashes a key (the trimmed text) into 100 buckets, so it is
reproducible, independent of partitioning and keeps equal texts on one side.
The unseeded random split (an independent coin per row, like an
unseeded ``randomSplit``) is kept for comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import split_bucket

TRAIN = "train"
TEST = "test"


def with_hash_split(df: DataFrame, key: str = "text", train_below: int = 80,
                    seed: int = 42) -> DataFrame:
    """Add ``bucket`` (0..99) and ``side`` ('train' when bucket < train_below)."""
    return (df.withColumn("bucket", split_bucket(key, seed))
            .withColumn("side", F.when(F.col("bucket") < train_below, F.lit(TRAIN))
                        .otherwise(F.lit(TEST))))


def with_random_split(df: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Add ``side``: each row independently 'train' with probability ``train_fraction``.

    No seed is given, so reruns differ, as with an unseeded ``randomSplit``.
    """
    return df.withColumn("side", F.when(F.rand() < train_fraction, F.lit(TRAIN))
                         .otherwise(F.lit(TEST)))
