"""Tests for curriculum planning and schedule-based source mixing."""

from collections import Counter

import pytest

from cratewise.llm.curriculum import (
    plan_curriculum,
    assign_schedules_by_name,
    assign_schedules_round_robin,
    training_order,
    with_training_step,
)
from cratewise.llm.queries import PRODUCTION_MIX, source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    split_words,
)
from tests.support import MANY_PARTITIONS, NO_BROADCASTS, executed_plan, settings


def corpus(spark, sizes):
    rows = [
        (source, "w " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )


def test_targets_follow_weights_and_redistribute_excess_over_cap(spark):
    # In code point order the weights are 5, 2, 1, 5 and 2. Of 6,000 words, "Z" is capped at 200, then "é" at 2,000.
    sizes = {
        "a": [10] * 100,
        "Z": [10] * 10,
        None: [5, 15] * 70,
        "b": [10] * 50,
        "é": [10] * 100,
    }
    plan = plan_curriculum(
        corpus(spark, sizes), **PRODUCTION_MIX, keep=["doc_id", "source"]
    )
    rows, sampled_words = plan.collect(), Counter()
    targets = {"Z": 200, "a": 1520, "b": 760, "é": 2000, None: 1520}
    for row in rows:
        assert (row.source_size, row.target) == (
            sum(sizes[row.source]),
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=7.5)
    assert not any(
        keyword in executed_plan(training_order(plan))
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_every_training_order_prefix_matches_schedule_integrals(spark):
    schedules = assign_schedules_by_name(
        {"fades": (2, 0), "late": (0, 0, 4), "steady": (1,)}
    )
    integrals = {
        "fades": lambda t: 2 * t - t * t,
        "late": lambda t: 4 * max(t - 0.5, 0) ** 2,
        "steady": lambda t: t,
    }
    docs = corpus(spark, dict.fromkeys([*integrals, "unlisted"], [2, 4] * 100))
    rows = training_order(
        plan_curriculum(docs, schedules, keep=["doc_id", "source"])
    ).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    cumulative_words = Counter()
    for row in rows:
        assert cumulative_words[row.source] + row.size / 2 == pytest.approx(
            800 * integrals[row.source](row.position)
        )
        assert row.epoch == cumulative_words[row.source] // 600
        cumulative_words[row.source] += row.size


def test_source_mix_interleaves_all_sources_in_global_order(spark, tmp_path):
    docs = corpus(spark, {"a": [3, 4] * 10, "b": [0, 5] * 10, None: [2] * 90})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    with settings(spark, MANY_PARTITIONS):
        rows = source_mix(spark, str(tmp_path)).collect()
    selected = [row for row in rows if row.taken]
    samples = {
        (row[f"{prefix}_position"], row.doc_id, row[f"{prefix}_step"])
        for row in selected
        for prefix in ("first", "last")
    }
    assert [step for *_, step in sorted(samples)] == list(range(len(samples)))
    assert len(rows) == 130 > len(selected) and len(samples) > len(selected)
    assert all(
        row.taken == row.size * len({row.first_step, row.last_step} - {None})
        for row in rows
    )


def test_rows_with_duplicate_ids_get_distinct_training_steps(spark):
    docs = spark.createDataFrame(
        [(None, source, "w") for source in "bbaa"],
        "doc_id long, source string, text string",
    )
    mix_options = {
        "schedules": assign_schedules_round_robin([(1,)]),
        "budget_share": 1.5,
        "keep": ["doc_id", "source", "number", "steps"],
    }
    docs = with_conflicting_columns(docs, "number", "steps")
    plan = plan_curriculum(docs, **mix_options)
    planned_steps = sorted((row.source, row.steps) for row in plan.collect())
    assert planned_steps == [("a", [0, 4]), ("a", [2]), ("b", [1, 5]), ("b", [3])]
    assert [
        row.source
        for row in collect_sorted_by_id(with_training_step(training_order(plan)))
    ] == list("ababab")


def test_order_is_preserved_when_files_are_read_largest_first(spark, tmp_path):
    skewed_df = spark.range(0, 400, 1, 4).where("id % 100 < id DIV 5 + 3")
    skewed_df.write.parquet(str(tmp_path / "ordered"))
    expected = list(enumerate(row.id for row in skewed_df.collect()))
    for df in (spark.read.parquet(str(tmp_path / "ordered")), skewed_df):
        assert (
            list(map(tuple, collect_sorted_by_id(with_training_step(df)))) == expected
        )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = corpus(spark, {"hot": range(1, 200), "cold": range(1, 90)})
    baseline = collect_sorted_by_id(plan_curriculum(docs, **PRODUCTION_MIX))
    with settings(spark, {**NO_BROADCASTS, "spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_by_id(plan_curriculum(docs.repartition(5), **PRODUCTION_MIX))
            == baseline
        )
    assert (
        collect_sorted_by_id(plan_curriculum(docs, **PRODUCTION_MIX, seed=1))
        != baseline
    )


def test_handles_edge_cases_long_texts_duplicates_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 500_000] * 2
    docs = spark.createDataFrame(
        [(None, None, text) for text in texts],
        "doc_id long, source string, text string",
    )
    conflicting_df = with_conflicting_columns(docs, "size", "shard", "target")
    rows = plan_curriculum(
        conflicting_df,
        assign_schedules_round_robin([(1,)]),
        budget_share=3,
        keep=["size", "shard"],
    ).collect()
    expected = sorted(
        ("clash", len(split_words(text)), 2 * len(split_words(text))) for text in texts
    )
    assert sorted((row.shard, row.size, row.taken) for row in rows) == expected


@pytest.mark.parametrize("sizes", [{}, {"a": [0, 0]}])
def test_corpus_without_words_yields_no_samples(spark, sizes):
    plan = plan_curriculum(corpus(spark, sizes), **PRODUCTION_MIX)
    assert [(row.target, row.taken) for row in plan.collect()] == [(0, 0)] * len(
        sizes.get("a", [])
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError):
        assign_schedules_round_robin([(1, -1)])
