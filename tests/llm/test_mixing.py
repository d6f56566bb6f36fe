import math
import random
from collections import defaultdict

import pytest

from tallyfold.llm import queries
from tallyfold.llm.mixing import plan_mix, replicate_rows
from tallyfold.sources.tables import inline_table
from tests.llm.corpora import generate_text, table, with_edge_case_rows, split_words
from tests.support import to_multiset, get_executed_plan

SCHEMA = "doc_id bigint, text string, source string"


def assert_valid_mixing_plan(plan_rows):
    """Validate a mixing plan and return the target word count for each source.

    Sampling rates must be capped exponential tilts that meet each target. Copy counts must
    round those rates while staying within half the source's largest document of the target.
    """
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
        assert (
            row.size == len(split_words(row.text))
            and row.taken == row.copies * row.size
        )
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
    for rows in rows_by_source.values():
        target = rows[0].target
        assert sum(row.size for row in rows) == rows[0].source_size
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-6
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < 3]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    return {source: rows[0].target for source, rows in rows_by_source.items()}


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    word_counts = {"B": 1000, "a": 10, "é": 100, "😀": 0, None: 890}
    rows = [
        (0, "w " * 10, source)
        for source, size in word_counts.items()
        for _ in range(size // 10)
    ]
    docs_df = table(
        spark, [(n, *row[1:]) for n, row in enumerate(rows)] + [(-1, "", "😀")], SCHEMA
    )
    plan_df = plan_mix(docs_df, queries.round_robin_weights(docs_df))
    # The weights are 1, 2, 3, 1, 2. Three sources hit their cap, leaving 1,670 words to split 1:2.
    expected = {"B": 1670 / 3, "a": 30, "é": 300, "😀": 0, None: 2 * 1670 / 3}
    assert assert_valid_mixing_plan(plan_df.collect()) == pytest.approx(expected)
    assert replicate_rows(plan_df).count() == 56 + 3 + 30 + 111
    assert "Python" not in get_executed_plan(
        plan_df
    ) and "Arrow" not in get_executed_plan(plan_df)


def test_mix_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, like_a_cluster
):
    rng = random.Random(8)
    texts = [generate_text(rng, int(rng.paretovariate(1.2) * 5)) for _ in range(300)]
    sources = ["hot", "hot", "hot", "cold", None, "unweighted"]
    rows = [(*row, rng.choice(sources)) for row in with_edge_case_rows(texts)]
    weights_df = inline_table(
        spark, [("hot", 1), ("cold", 2), (None, 1)], "source string, weight int"
    )
    baseline, repartitioned = (
        plan_mix(
            table(spark, input_rows, SCHEMA, num_partitions), weights_df, share=0.3
        ).collect()
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    assert len(baseline) == len(rows) and to_multiset(
        map(tuple, baseline)
    ) == to_multiset(map(tuple, repartitioned))
    assert assert_valid_mixing_plan(baseline)["unweighted"] == 0


def test_empty_table(spark):
    docs_df = table(spark, [], SCHEMA)
    assert plan_mix(docs_df, queries.round_robin_weights(docs_df)).count() == 0
