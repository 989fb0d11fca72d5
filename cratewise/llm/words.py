"""Word tokenization on ASCII whitespace (space and the control characters from tab to carriage return)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null. Runs entirely in the JVM."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


class Words:
    """The words of a batch of texts, in order, dictionary-encoded as ``codes`` into a per-batch ``vocabulary``.

    ``owners`` holds the index of each word's text, and ``counts`` holds the number of words per text.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        self.owners = pc.list_parent_indices(word_lists).to_numpy()
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            self.owners = self.owners[non_empty]
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self.counts = np.bincount(self.owners, minlength=len(texts))


def hash_strings(strings: pa.Array, hash_fn: Callable[[bytes], int]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string's bytes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(hash_fn, byte_strings), np.uint64, len(byte_strings))
