"""Exact per-text count metrics, computed lazily."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratewise.llm.ragged import flatten_bytes, lengths_to_segment_ids
from cratewise.llm.words import Words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# In UTF-8, every non-ASCII code point begins with exactly one of these bytes.
_LEAD_BYTES = range(0xC0, 0x100)
_ASCII_WORD_BYTES = [byte for byte in range(0x80) if chr(byte) not in string.whitespace]


class Measures:
    """Cached counts for a batch of texts, keyed by their names in ``MEASURES``: ``measures["n_words"]``."""

    def __init__(
        self, texts: pa.Array, cache: dict[str, np.ndarray] | None = None
    ) -> None:
        self.texts = texts
        self._known = cache or {}
        self._words: Words | None = None

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    def take(self, names: Iterable[str]) -> list[np.ndarray]:
        """Return the counts for each of the named measures."""
        return [self[name] for name in names]

    def share(self, numerator: str, denominator: str) -> np.ndarray:
        """Return the ratio of two measures, treating a zero denominator as 1 so that 0 / 0 is 0."""
        return self[numerator] / np.maximum(self[denominator], 1)

    def of(self, mask: np.ndarray) -> "Measures":
        """Return the measures for the texts selected by ``mask``, preserving cached counts."""
        if mask.all():
            return self
        return Measures(
            self.texts.filter(mask), {name: v[mask] for name, v in self._known.items()}
        )

    def copy(self) -> "Measures":
        """Return a shallow copy with its own cache, initialised from the current one."""
        clone = Measures(self.texts, dict(self._known))
        clone._words = self._words
        return clone

    def words(self) -> Words:
        """Return the texts split into case-sensitive words."""
        if self._words is None:
            self._words = Words(self.texts)
        return self._words

    def bytes_among(self, byte_values: Iterable[int]) -> np.ndarray:
        """Count the bytes in each text that match any of ``byte_values``."""
        if "histogram" not in self._known:
            data, lengths = flatten_bytes(self.texts)
            bins = lengths_to_segment_ids(lengths) * 256 + data
            self._known["histogram"] = np.bincount(
                bins, minlength=256 * len(lengths)
            ).reshape(-1, 256)
        return self._known["histogram"][:, list(byte_values)].sum(axis=1)

    def tally(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text index."""
        return np.bincount(text_indices, minlength=len(self.texts))


def _count_duplicate_lines(measures: Measures) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line in the same text."""
    lines_per_text = pc.split_pattern(measures.texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    keys = (
        pc.list_parent_indices(lines_per_text).to_numpy() * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    keys = np.sort(keys[is_nonblank])
    return measures.tally(keys[1:][keys[1:] == keys[:-1]] // len(lines))


def _count_repeated_ngram_words(measures: Measures) -> np.ndarray:
    """Count words covered by an n-gram that repeats within a text, including its first occurrence.

    N-grams are extended one word at a time, pruning those that no longer repeat.
    """
    words = measures.words()
    end_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[end_offset:] == words.owners[:-end_offset])
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        extended_keys = pa.array(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        ngram_ids = (
            extended_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return measures.tally(words.owners[is_covered])


def _count_consecutive_repeats(measures: Measures) -> np.ndarray:
    """Count words that equal the preceding word in the same text."""
    words = measures.words()
    is_repeated = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    return measures.tally(words.owners[1:][is_repeated])


def _count_distinct_words(measures: Measures) -> np.ndarray:
    words = measures.words()
    keys = np.sort(words.owners * len(words.vocabulary) + words.codes)
    return measures.tally(words.owners[np.diff(keys, prepend=-1) != 0])


MEASURES: dict[str, Callable[[Measures], np.ndarray]] = {
    "n_words": lambda measures: measures.words().counts,
    "n_distinct_words": _count_distinct_words,
    "n_echoed_words": _count_consecutive_repeats,
    "n_repeat_words": _count_repeated_ngram_words,
    "n_lines": lambda measures: measures.bytes_among(b"\n") + 1,
    "n_dup_lines": _count_duplicate_lines,
    "word_chars": lambda measures: measures.bytes_among(
        [*_ASCII_WORD_BYTES, *_LEAD_BYTES]
    ),
    "n_symbols": lambda measures: measures.bytes_among(SYMBOLS.encode()),
    "n_punctuation": lambda measures: measures.bytes_among(string.punctuation.encode()),
    "n_digits": lambda measures: measures.bytes_among(string.digits.encode()),
    "n_capitals": lambda measures: measures.bytes_among(
        string.ascii_uppercase.encode()
    ),
    "n_garbled": lambda measures: pc.count_substring(
        measures.texts, "\ufffd"
    ).to_numpy(),
}
