"""Bloom filtering to avoid shuffling wide rows that cannot match in a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Cap the broadcast at 2^20 64-bit words, regardless of the number of keys.
_MAX_WORDS = 1 << 20


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df``, without shuffling it, into possible matches in ``build_df`` and definite non-matches.

    Each key in ``build_df`` sets one bit of a Bloom filter. Hash collisions only add false
    positives to the first DataFrame, which still needs an exact join.
    """
    num_words = max(1, min(build_df.count(), _MAX_WORDS))

    def get_word_and_mask(df: DataFrame) -> tuple[Column, Column]:
        key_hash = xxhash64(df[key].cast(build_df.schema[key].dataType))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return pmod(shiftright(key_hash, 6), lit(num_words)), bit_mask

    word_index, bit_mask = get_word_and_mask(build_df)
    bloom_filter = broadcast(
        build_df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    word_index, bit_mask = get_word_and_mask(probe_df)
    might_match = (word_index == bloom_filter["word"]) & (
        bit_mask.bitwiseAND(bloom_filter["bits"]) != 0
    )
    return probe_df.join(bloom_filter, might_match, "left_semi"), probe_df.join(
        bloom_filter, might_match, "left_anti"
    )
