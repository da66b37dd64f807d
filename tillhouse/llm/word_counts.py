"""Select a bounded set of frequent words from a vocabulary that grows with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer words are excluded, so limiting the number of words also bounds their total size in bytes.
MAX_FREQUENT_WORD_BYTES = 48


def select_frequent_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent (``word`` binary, ``count``) rows without a global sort.

    Words are grouped by log count into at most 1,008 buckets, and only whole buckets are selected.
    """
    short_words_df = counts_df.filter(F.length("word") <= MAX_FREQUENT_WORD_BYTES)
    bucket_col = F.floor(16 * F.log2("count"))
    cumulative_words = 0
    for bucket, num_words in sorted(
        short_words_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > limit:
            return short_words_df.filter(bucket_col > bucket)
    return short_words_df
