"""Tests for text metrics and the quality rule cascade that uses them."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratewise.llm.measures import Measures
from cratewise.llm.rule_cascade import (
    PROSE_RULES,
    Rule,
    RuleProfile,
    apply_quality_rules,
    profile_rules,
    run_cascade,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
]
REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a ", "a ", "A ", "é\n", "\n", "#😀", "\r\t"]), max_size=60
).map("".join)
# Deliberately corrupted synthetic texts; each violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_passages": f"{generate_text(2, 30)} {generate_text(2, 30)}",
    "repeated_lines": "\n".join([generate_text(3, 200), *["buy"] * 4]),
    "stuttering": " ".join(
        f"{word} {word}" for word in split_words(generate_text(4, 30))
    ),
    "overlong_words": " ".join(
        word.strip(".") * 9 for word in split_words(generate_text(5, 30))
    ),
    "symbols": generate_text(6, 30).replace(" ", "# "),
    "punctuation": generate_text(7, 30).replace(" ", "!?! "),
    "digits": " ".join(str(7**power) for power in range(30)),
    "capitals": generate_text(8, 30).upper(),
    "garbled": generate_text(9, 30).replace("a", "�"),
}


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(words)),
    ]


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_TEXTS, min_size=1))
def test_measures_match_reference_counts(texts):
    measures = Measures(pa.array(texts))
    assert [
        list(row) for row in zip(*(measures[name] for name in COUNT_COLUMNS))
    ] == list(map(plain_counts, texts))


def test_rules_reject_low_quality_text_and_keep_prose(spark):
    rows = collect_sorted_by_id(
        apply_quality_rules(
            documents(
                spark,
                [
                    *LOW_QUALITY_TEXTS.values(),
                    generate_text(0, 10),
                    generate_text(0, 500),
                ],
            )
        )
    )
    assert [row.rejected_by for row in rows] == [*LOW_QUALITY_TEXTS, None, None]
    assert [row.kept for row in rows] == [False] * len(LOW_QUALITY_TEXTS) + [True, True]


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("idle", "twin", "dear", "cheap")]
    profile = RuleProfile(
        {"idle": 3, "twin": 2, "dear": 10, "cheap": 1},
        {frozenset({"cheap", "twin"}): 30, frozenset({"dear"}): 50, frozenset(): 100},
    )
    assert [rule.name for rule in profile.order(rules)] == [
        "cheap",
        "dear",
        "twin",
        "idle",
    ]


def test_profiling_measures_rule_cost_and_selectivity(spark):
    slow_rule = Rule("slow", lambda m: m["n_words"] < 10 + 0 * sum(range(3_000_000)))
    rules = [slow_rule, Rule("fast", lambda m: m["n_words"] < 10)]
    profile = profile_rules(documents(spark, ["a", "b", generate_text(0, 20)]), rules)
    assert profile.failures == {frozenset({"slow", "fast"}): 2, frozenset(): 1}
    assert [rule.name for rule in profile.order(rules)] == ["fast", "slow"]


def test_cascade_short_circuits_after_first_rejection(spark):
    def is_too_long(measures):
        if measures["n_words"].min() < 10:
            raise RuntimeError("a rejected document went on")
        return measures["n_words"] > 50

    docs = documents(spark, ["a", generate_text(0, 20), generate_text(0, 60)]).coalesce(
        1
    )
    result = run_cascade(docs, [PROSE_RULES[0], Rule("long", is_too_long)])
    assert [row.rejected_by for row in collect_sorted_by_id(result)] == [
        "too_short",
        None,
        "long",
    ]


def test_handles_edge_cases_long_text_duplicate_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, f"{generate_text(1, 400_000)} {generate_text(1, 7)}"]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "n_words")
    rows = collect_sorted_by_id(
        apply_quality_rules(
            docs.union(docs), report=COUNT_COLUMNS, keep=["doc_id", "kept", "a.b"]
        )
    )
    assert rows[::2] == rows[1::2]
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows[::2]] == list(
        map(plain_counts, texts)
    )
    assert [(row.kept, row["a.b"]) for row in rows[::2]] == [(False, "clash")] * len(
        EDGE_CASE_TEXTS
    ) + [(True, "clash")]


def test_handles_empty_table_and_rejects_duplicate_rules(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        apply_quality_rules(documents(spark, []), PROSE_RULES * 2)
