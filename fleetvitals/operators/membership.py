"""Pre-filter rows before a shuffle join, using a Bloom filter built from the other side's join keys.

Spark injects runtime Bloom filters only when it finds a selective predicate on the small side of a join. The lookup
tables here have already been written to storage, so their plans contain no such predicate.
"""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    get,
    inline,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

_NUM_HASHES = 4
# 32 MB, which gives a false positive rate of about 1 in 2,500 for ten million keys.
_MOST_WORDS = 2**22


def bloom_might_contain(lookup_keys: DataFrame, *key: Column | str) -> Column:
    """Return a predicate that is true wherever ``key`` matches a row of ``lookup_keys``, with rare false positives.

    ``key`` defaults to the column names of ``lookup_keys``. The filter's size is capped regardless of the number of
    keys: beyond a million keys, the false positive rate rises instead.
    """
    bits = lookup_keys.select(
        inline(
            array(
                *(
                    _bloom_bit_position(lookup_keys.columns, hash_index, _MOST_WORDS)
                    for hash_index in range(_NUM_HASHES)
                )
            )
        )
    )
    nonzero_words = bits.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    # Fold the bit array down to about one set bit per word, so the filter stays small when there are few keys.
    words = np.zeros(
        min(1 << nonzero_words.num_rows.bit_length(), _MOST_WORDS), np.int64
    )
    np.bitwise_or.at(
        words,
        nonzero_words["word"].to_numpy() % len(words),
        nonzero_words["mask"].to_numpy(),
    )
    bloom_filter = lookup_keys.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    )
    probe_bits = (
        _bloom_bit_position(key or lookup_keys.columns, hash_index, len(words))
        for hash_index in range(_NUM_HASHES)
    )
    return reduce(
        operator.and_,
        (
            get(bloom_filter.scalar(), bit.word).bitwiseAND(bit.mask) != 0
            for bit in probe_bits
        ),
    )


def _bloom_bit_position(
    key: list[str] | tuple[Column | str, ...], hash_index: int, words: int
) -> Column:
    key_hash = xxhash64(*key, lit(hash_index))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    return struct(
        pmod(key_hash, lit(words)).cast("int").alias("word"), mask.alias("mask")
    )
