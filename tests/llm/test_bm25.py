import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyfold.llm import bm25, queries
from tallyfold.llm.corpus import DOCUMENTS
from tests.llm.corpora import (
    null_last,
    generate_text,
    table,
    with_edge_case_rows,
    split_words,
)


def brute_force_bm25(rows, query_rows, k):
    docs = [(doc_id, Counter(split_words(text))) for doc_id, text in rows]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.log1p((len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(terms.total() for _, terms in docs) / len(docs)
    hits = []
    for query_id, text in query_rows:
        query_terms, scored = set(split_words(text)), []
        for doc_id, tf in docs:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            term_scores = [
                idf[t] * tf[t] * 2.2 / (tf[t] + length_norm)
                for t in query_terms & tf.keys()
            ]
            scored += [(math.fsum(term_scores), doc_id)] if term_scores else []
        scored.sort(key=lambda hit: (-hit[0], null_last(hit[1])))
        hits += [
            (query_id, rank, hit_id, score)
            for rank, (score, hit_id) in enumerate(scored[:k], 1)
        ]
    return [pytest.approx(hit, abs=1e-6) for hit in hits]


def collect_sorted_hits(hits):
    return sorted(
        map(tuple, hits.collect()), key=lambda hit: (null_last(hit[0]), hit[1])
    )


def test_top_k_is_exact_across_shards_and_query_blocks(spark, like_a_cluster):
    rng = random.Random(13)
    texts = [generate_text(rng, rng.randint(1, 90)) for _ in range(900)] + [
        "ka lo tied"
    ] * 30
    rows = with_edge_case_rows(texts)
    search_queries = [
        *texts[:25],
        "tied",
        "KA",
        "ka lo mi nu",
        "unheard",
        "",
        None,
        "é",
    ]
    search_queries = [*enumerate(search_queries), (None, "lo")]
    index = bm25.build_index(table(spark, rows), segment_bytes=9000)
    hits = bm25.search(
        index, table(spark, search_queries + search_queries[:1]), 5, terms_per_block=400
    )
    assert collect_sorted_hits(hits) == brute_force_bm25(rows, search_queries, 5)


def test_score_threshold_prunes_long_posting_lists_and_most_documents(monkeypatch):
    texts = [
        f"common {'rare' if doc_id % 100 == 0 else 'other'}" for doc_id in range(1000)
    ]
    row = bm25._build_segment_row(
        pa.record_batch({"id": list(range(1000)), "text": texts})
    )
    segment = bm25._Segment(row, bm25._ScoringParams(3, 1.2, 0.75, 2.0))
    probe_calls, probe = [], segment._probe
    monkeypatch.setattr(
        segment, "_probe", lambda *args: probe_calls.append(args) or probe(*args)
    )
    terms = pa.array([0, 1]).to_numpy()
    weights = pa.array([100.0, 5000.0]).to_numpy()
    docs, scores = segment.competitive(terms, weights, 4000, 3)
    ((tail_terms, _, pivots),) = probe_calls
    assert tail_terms.tolist() == [0] and pivots.tolist() == docs.tolist() == list(
        range(0, 1000, 100)
    )
    assert set(scores) == {5100}


@pytest.mark.parametrize(
    ("docs", "asked"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "a")])]
)
def test_empty_inputs_return_no_hits(spark, docs, asked):
    assert (
        bm25.search(bm25.build_index(table(spark, docs)), table(spark, asked)).count()
        == 0
    )


def test_most_similar_documents_matches_brute_force(spark, sample_dir):
    rows = sorted(
        map(tuple, DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect())
    )
    expected = brute_force_bm25(rows, [row for row in rows if row[0] % 100 == 0], 10)
    assert (
        collect_sorted_hits(queries.most_similar_documents(spark, sample_dir))
        == expected
    )
