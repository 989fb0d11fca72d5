"""Quality rules, applied as a cascade that short-circuits at a document's first failed rule.

The rules are profiled on a sample for cost and selectivity, then run in descending order of
rejections per second. The order affects only the cost, never which documents are kept.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from cratewise.llm.batches import annotate, slice_batches, sanitized_text
from cratewise.llm.measures import Measures


class Rule(NamedTuple):
    """A named predicate that returns a rejection mask for a batch of texts."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


PROSE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 10),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    Rule("repeated_lines", lambda m: m.share("n_dup_lines", "n_lines") > 0.5),
    Rule("stuttering", lambda m: m.share("n_echoed_words", "n_words") > 0.4),
    Rule("overlong_words", lambda m: m.share("word_chars", "n_words") > 20),
    Rule("symbols", lambda m: m.share("n_symbols", "n_words") > 0.3),
    Rule("punctuation", lambda m: m.share("n_punctuation", "word_chars") > 0.25),
    Rule("digits", lambda m: m.share("n_digits", "word_chars") > 0.5),
    Rule("capitals", lambda m: m.share("n_capitals", "word_chars") > 0.5),
    Rule("garbled", lambda m: m.share("n_garbled", "word_chars") > 0.02),
)


class RuleProfile(NamedTuple):
    """Sample statistics: CPU seconds per rule and document counts per set of failed rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order the rules greedily by rejections per second on the remaining sample.

        Counting only remaining documents prevents two overlapping rules from both running early.
        Rules that reject no additional documents come last, ordered by cost and then input order.
        """
        pending, ordered, remaining = list(rules), [], dict(self.failures)

        def priority(rule: Rule) -> tuple[float, float]:
            cost = max(self.seconds.get(rule.name, 0.0), 1e-9)
            return (
                sum(count for failed, count in remaining.items() if rule.name in failed)
                / cost,
                -cost,
            )

        while pending:
            best = max(pending, key=priority)
            pending.remove(best)
            ordered.append(best)
            remaining = {
                failed: count
                for failed, count in remaining.items()
                if best.name not in failed
            }
        return ordered


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    sample_rows: int = 2000,
    precomputed: Sequence[str] = (),
) -> RuleProfile:
    """Time each rule independently on the executors, using about ``sample_rows`` random documents.

    The ``precomputed`` measures are needed regardless, so they are excluded from each rule's cost.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns, measures = {}, Measures(batch["text"])
            measures.take(precomputed)
            for index, rule in enumerate(rules):
                start_time = time.thread_time()
                columns[f"fails_{index}"] = rule.rejects(measures.copy())
                columns[f"cost_{index}"] = np.full(
                    len(batch), (time.thread_time() - start_time) / len(batch)
                )
            yield pa.record_batch(columns)

    indices = range(len(rules))
    names = [rule.name for rule in rules]
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0).select(
        sanitized_text()
    )
    results = sample.mapInArrow(
        profile_batches,
        ", ".join(f"fails_{i} boolean, cost_{i} double" for i in indices),
    )
    stats = (
        results.groupBy(array(*(f"fails_{i}" for i in indices)))
        .agg(F.count("*"), array(*(F.sum(f"cost_{i}") for i in indices)))
        .collect()
    )
    return RuleProfile(
        {
            name: sum(costs[index] for _, _, costs in stats)
            for index, name in enumerate(names)
        },
        {
            frozenset(n for n, failed in zip(names, fail_flags) if failed): count
            for fail_flags, count, _ in stats
        },
    )


def run_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply the rules in the given order, each only to the documents that passed the earlier ones."""

    def evaluate_rules(texts: pa.Array) -> list:
        measures = Measures(texts)
        report_columns = measures.take(report)
        rejected_by = np.full(len(texts), None, object)
        active_rows = np.arange(len(texts))
        for rule in rules:
            rejected = rule.rejects(measures)
            rejected_by[active_rows[rejected]] = rule.name
            if rejected.all():
                break
            active_rows = active_rows[~rejected]
            measures = measures.of(~rejected)
        reasons = pa.array(rejected_by, pa.string())
        return [*report_columns, reasons.is_null(), reasons]

    result_schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    return annotate(docs, sanitized_text(), evaluate_rules, result_schema, keep)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    *,
    sample_rows: int = 2000,
    report: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Flag each document as ``kept``, or record the rule it failed in ``rejected_by``.

    ``report`` lists measures to return for all documents, including rejected ones. ``rejected_by`` is
    the first failed rule in the profiled order, so it can differ between runs; ``kept`` is deterministic.

    Each row gets one result based only on its full, untruncated text, so duplicate rows get the same
    result. Null text is treated as empty, with no words. An empty table gives an empty result.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each rule a name of its own")
    ordered = profile_rules(docs, rules, sample_rows, report).order(rules)
    return run_cascade(docs, ordered, report=report, keep=keep)
