import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfold.llm import jaccard_join, queries
from tallyfold.llm.jaccard_join import ShingleSimilarity
from tests.llm import corpora
from tests.llm.corpora import (
    apply_random_edits,
    null_last,
    generate_text,
    table,
    split_words,
)
from tests.support import to_multiset


def shingles(text):
    words = split_words(text)
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def meets_jaccard_threshold(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def make_corpus():
    rng = random.Random(5)
    shared_prefix = generate_text(rng, 80)
    originals = [generate_text(rng, size) for size in (9, 40, 120, 400)]
    texts = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(6))
        for _ in range(80)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(5, 40))}" for _ in range(30)
    ]
    texts += [" ".join(originals[2].split()[:size]) for size in range(3, 120, 6)]
    texts_at_threshold = ["a b c d e f g", "a b c d e f g h", "A  b\tc d e f g"]
    return corpora.with_edge_case_rows(texts + texts_at_threshold)


ROWS = make_corpus()
SETS = [shingles(text) for _, text in ROWS]
GROUPS = corpora.find_connected_components(
    len(ROWS), lambda a, b: meets_jaccard_threshold(SETS[a], SETS[b])
)


def min_doc_id(members):
    return min((ROWS[member][0] for member in members), key=null_last)


@pytest.mark.parametrize("class_limits", [(32, 1024), (2, 6)])
def test_components_match_brute_force(spark, like_a_cluster, class_limits):
    similarity = ShingleSimilarity(class_limits=class_limits)
    result_df = jaccard_join.similarity_components(table(spark, ROWS), similarity)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(shingle_set), min_doc_id(group), len(group))
        for (doc_id, _), shingle_set, group in zip(ROWS, SETS, GROUPS)
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    canonical_ids = {
        a: min_doc_id(n for n, b in enumerate(SETS) if a == b) for a in SETS if a
    }
    similarity = ShingleSimilarity(class_limits=(2, 6))
    edges_df, members_df = jaccard_join.find_similar_pairs(
        table(spark, ROWS), similarity
    )
    assert {(frozenset(edge[:2]), edge.jaccard) for edge in edges_df.collect()} == {
        (frozenset((canonical_ids[a], canonical_ids[b])), len(a & b) / len(a | b))
        for a in canonical_ids
        for b in canonical_ids
        if a != b and meets_jaccard_threshold(a, b)
    }
    assert to_multiset(members_df) == to_multiset(
        (n, canonical_ids.get(shingle_set, n))
        for (n, _), shingle_set in zip(ROWS, SETS)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    deduped_df = jaccard_join.drop_near_duplicates(table(spark, ROWS))
    assert deduped_df.columns == ["doc_id", "text", *corpora.CONFLICTING_COLUMN_NAMES]
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (min_doc_id(g),) for g in set(map(frozenset, GROUPS))
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.75, 0.9, 1]),
    st.integers(0),
)
def test_sets_at_threshold_share_signature_within_size_bounds(
    overlap, split_fraction, threshold, seed
):
    similarity = ShingleSimilarity(threshold, 5, (3, 6))
    rng = np.random.default_rng(seed)
    num_exclusive = int(overlap / similarity.ratio) - overlap
    tokens = rng.integers(-(2**63), 2**63, overlap + num_exclusive)
    # Worst case: the tokens exclusive to one set have the lowest frequencies.
    frequencies = np.sort(rng.integers(2, rng.integers(3, 12), len(tokens)))
    indexed = []
    for exclusive_indices in np.split(
        np.arange(num_exclusive), [int(num_exclusive * split_fraction)]
    ):
        indices = np.concatenate(
            [exclusive_indices, np.arange(num_exclusive, len(tokens))]
        )
        indices = indices[np.argsort(tokens[indices])]
        signatures = jaccard_join.compute_signatures(
            tokens[indices], frequencies[indices], similarity
        )
        indexed.append((len(indices), dict(zip(*signatures))))
    (size_a, a), (size_b, b) = indexed
    assert any(
        a[signature] >= size_b and b[signature] >= size_a
        for signature in a.keys() & b.keys()
    )


def test_empty_table(spark):
    assert jaccard_join.similarity_components(table(spark, [])).count() == 0


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    corpora.assert_same_as_sql(result_df, queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)
