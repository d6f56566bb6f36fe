import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfold.llm import queries
from tallyfold.llm.lm_scoring import score_documents
from tests.llm.corpora import (
    ascii_lower,
    null_last,
    generate_text,
    table,
    with_edge_case_rows,
    split_words,
)


def get_bit_contexts(text, depth):
    """Yield (in-byte prefix, preceding bytes, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:n], data[offset - depth : offset][::-1], int(bits[n]))
            for n in range(8)
        )


class ReferenceContextTree:
    """Reference context-tree weighting (CTW), computed as a ratio of weighted probabilities."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.own = defaultdict(float)
        self.split = defaultdict(float)
        for text in texts:
            for prefix, context, bit in get_bit_contexts(text, depth):
                for node in ((prefix, context[:length]) for length in range(depth + 1)):
                    self.own[node] += self.step(node, bit)
                    self.counts[node][bit] += 1
        for prefix, context in sorted(self.own, key=lambda node: -len(node[1])):
            if context:
                self.split[prefix, context[:-1]] += self.weighted((prefix, context))

    def step(self, node, bit):
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    def weighted(self, node, node_delta=0, split_delta=0):
        node_log_prob = self.own[node] + node_delta
        if len(node[1]) == self.depth:
            return node_log_prob
        return np.logaddexp(node_log_prob, self.split[node] + split_delta) - math.log(2)

    def score(self, text):
        total = 0
        for (prefix, context, bit), count in Counter(
            get_bit_contexts(text, self.depth)
        ).items():
            log_prob = 0
            for node in (
                (prefix, context[:length]) for length in range(self.depth, -1, -1)
            ):
                log_prob = self.weighted(
                    node, self.step(node, bit), log_prob
                ) - self.weighted(node)
            total += log_prob * count
        return total / math.log(10)


@pytest.mark.parametrize("depth", [2, 5])
def test_scores_match_reference_implementation(spark, like_a_cluster, depth):
    rng = random.Random(12)
    rows = with_edge_case_rows(
        [generate_text(rng, 25, lang).title() for lang in ("aa", "bb", "cc") * 8]
    )
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 4 < 2
    ]
    tree = ReferenceContextTree(training_texts, depth)
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in [*split_words(text), None]]
        base_score = sum(math.log10((n + 0.1) / smoothed_total) for n in frequencies)
        score = tree.score(text)
        bits_per_byte = -score / math.log10(2) / (len((text or "").encode()) + 1)
        n_known = sum(map(bool, frequencies))
        expected.append(
            (
                doc_id,
                len(frequencies),
                n_known,
                base_score,
                counts.total(),
                score,
                bits_per_byte,
            )
        )

    scored_df = score_documents(
        table(spark, rows), F.col("doc_id") % 4 < 2, depth=depth, block_bytes=700
    )
    actual, expected = (
        sorted(map(tuple, records), key=lambda row: (null_last(row[0]), row[1]))
        for records in (scored_df.collect(), expected)
    )
    assert actual == [pytest.approx(row, abs=1e-5) for row in expected]


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    (row,) = score_documents(table(spark, [(1, "two words")]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_table(spark):
    assert score_documents(table(spark, []), F.lit(True)).count() == 0


def test_held_out_bits_per_byte_is_close_to_training(spark, sample_dir):
    scored_df = queries.language_model_scores(spark, sample_dir)
    median_bits = dict(
        scored_df.groupBy("held_out").agg(F.median("bits_per_byte")).collect()
    )
    assert median_bits[False] < median_bits[True] < min(1.1 * median_bits[False], 2.5)
