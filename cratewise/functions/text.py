"""ID formatting and string normalization."""

import unicodedata
from collections.abc import Iterable
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lower,
    lpad,
    replace,
    trim,
    when,
)

from cratewise.functions.columns import ColumnOrName, as_column
from cratewise.functions.lookups import map_lookup


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad a number with zeros to ``width``. Unlike ``lpad``, this never truncates."""
    digits = as_column(number).cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def format_id(*parts: Column | str) -> Column:
    """Concatenate string literals and columns with hyphens. Returns null if any column is null."""
    exprs = []
    for part in parts:
        exprs += [lit("-"), lit(part).cast("string")]
    return concat(*exprs[1:])


def match_ignore_case(text: ColumnOrName, canonical_values: Iterable[str]) -> Column:
    """Return the canonical value matching ``text`` case-insensitively, or null if there is none."""
    canonical_values = list(canonical_values)
    by_lowercase = {value.lower(): value for value in canonical_values}
    return _normalize_if_needed(
        text, canonical_values, map_lookup(lower(text), by_lowercase)
    )


def normalize_spelling(text: ColumnOrName, canonical_values: Iterable[str]) -> Column:
    """Map ``text`` to its canonical value, ignoring case, surrounding spaces and accent encoding.

    Spark has no Unicode normalization, but only accented letters in the canonical values can
    match, so composing just those is enough. A missing accent is still a mismatch.
    """
    canonical_values = list(canonical_values)
    by_normalized = {
        unicodedata.normalize("NFC", value.lower()): value for value in canonical_values
    }
    normalized = lower(trim(text))
    for sequence, letter in _combining_sequences("".join(by_normalized)):
        normalized = replace(normalized, lit(sequence), lit(letter))
    return _normalize_if_needed(
        text, canonical_values, map_lookup(normalized, by_normalized)
    )


def _normalize_if_needed(
    text: ColumnOrName, canonical_values: list[str], normalized: Column
) -> Column:
    """Skip costly Unicode case folding for values that are already canonical, as most are."""
    text = as_column(text)
    return when(text.isin(canonical_values), text).otherwise(normalized)


def _combining_sequences(letters: str) -> list[tuple[str, str]]:
    """Return all (combining sequence, precomposed letter) pairs for ``letters``, longest first."""
    sequences = {}
    for letter in set(letters):
        base, *marks = unicodedata.normalize("NFD", letter)
        for ordered_marks in map("".join, permutations(marks)):
            for num_composed in range(len(ordered_marks)):
                prefix = unicodedata.normalize(
                    "NFC", base + ordered_marks[:num_composed]
                )
                sequence = prefix + ordered_marks[num_composed:]
                if unicodedata.normalize("NFC", sequence) == letter:
                    sequences[sequence] = letter
    return sorted(sequences.items(), key=lambda item: (-len(item[0]), item[0]))
