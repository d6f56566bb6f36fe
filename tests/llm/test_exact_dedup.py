import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import queries
from tallyfold.llm.exact_dedup import find_exact_duplicates, sha256
from tests.llm.corpora import (
    assert_same_as_sql,
    ascii_lower,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import to_multiset, get_executed_plan

ROWS = with_edge_case_rows(
    ["Hot Text"] * 40 + ["hot TEXT", "hot text ", generate_text(random.Random(1), 9)]
)


def weak_digest(content):
    return (F.length(content) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_groups_by_content_despite_hash_collisions(spark, like_a_cluster, digest):
    expected = []
    for doc_id, text in ROWS:
        group = [
            other_id
            for other_id, other_text in ROWS
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max((member for member in group if member is not None), default=None)
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id))
    result_df = find_exact_duplicates(
        table(spark, ROWS, partitions=5), digest=digest, salts=2
    )
    assert to_multiset(result_df.drop("digest")) == to_multiset(expected)


def test_lowercases_only_ascii_and_uses_no_python_udfs(spark):
    result_df = find_exact_duplicates(table(spark, ROWS)).select("id", "digest")
    digests = [
        (doc_id, hashlib.sha256(ascii_lower(text).encode()).hexdigest())
        for doc_id, text in ROWS
    ]
    assert to_multiset(result_df) == to_multiset(digests)
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_empty_table(spark):
    assert find_exact_duplicates(table(spark, [])).count() == 0


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.exact_duplicate_groups(spark, sample_dir)
    assert_same_as_sql(result_df, queries.EXACT_DUPLICATE_GROUPS_SQL, sample_dir)
