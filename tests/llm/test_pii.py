"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from tallyfold.llm import pii, queries
from tallyfold.llm.corpus import DOCUMENTS
from tallyfold.llm.crf import Crf, PackedSequences
from tallyfold.llm.pii_examples import LABELLED_SCHEMA, generate_synthetic_examples
from tallyfold.sources.tables import inline_table
from tests.llm.corpora import generate_text, table, with_edge_case_rows
from tests.support import to_multiset


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(digits):
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 16 <= len(extract_digits(s)) <= 19
        and is_luhn_valid(extract_digits(s)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(extract_digits(s)) <= 15),
}


def find_pii_with_regex(text):
    return tuple(
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    return pii.train_pii_model(generate_synthetic_examples(spark))


def test_preserves_all_regex_matches(spark, like_a_cluster, model):
    rng = random.Random(9)
    fragments = [
        "a",
        "é",
        "😀",
        "@",
        ".",
        "-",
        "_",
        " ",
        "\n",
        "+",
        "(",
        "1",
        "25",
        "0256",
        "007",
    ]
    fragments += ["4111 1111 1111 1111", "b@c.d", "1.2.3", "+1 555 010"]
    rows = with_edge_case_rows(
        ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    )
    results = pii.find_pii(table(spark, rows), model).collect()
    assert to_multiset(
        (row.doc_id, tuple(span[:3] for span in row.spans if not span.by_model))
        for row in results
    ) == to_multiset((doc_id, find_pii_with_regex(text)) for doc_id, text in rows)


def test_model_detects_alternate_formats_without_false_positives(spark, model):
    pii_values = {
        "(555) 010-9922": "phone",
        "555.010.7781": "phone",
        "01 99 00 12 34": "phone",
        "2001:db8:85a3::8a2e:7334": "ip",
        "192[.]0[.]2[.]44": "ip",
        "kim [at] example [dot] org": "email",
        "zoé@exämple.org": "email",
        "3782 822463 10005": "card",
    }
    non_pii_values = [
        "2016-02-29",
        "v3.11.2",
        "1,250,000",
        "12:30",
        "999.1.2.3",
        "4111111111111112",
    ]
    rng, rows, expected = random.Random(10), [], []
    for doc_id, value in enumerate([*pii_values, *non_pii_values] * 20):
        prefix = generate_text(rng, 9, "cc").title()
        suffix = generate_text(rng, 9, "bb")
        rows.append((doc_id, f"{prefix} {value}, {suffix}."))
        if value in pii_values:
            start = len(prefix) + 1
            expected.append((doc_id, pii_values[value], start, start + len(value)))
    spans_df = pii.find_pii(table(spark, rows), model).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert to_multiset(spans_df.filter("by_model").drop("by_model")) == to_multiset(
        expected
    )


def test_long_character_runs_are_fully_scanned_in_linear_time(spark, model):
    text = f"{'a' * 500_000} {'1' * 500_000} x@example.org"
    (row,) = pii.find_pii(table(spark, [(1, text)]), model).select("spans").collect()
    assert [tuple(span) for span in row.spans] == [
        ("email", 1_000_002, len(text), False)
    ]


def test_learns_custom_pii_type_from_labelled_examples(spark):
    examples = [
        (f"my badge AB/{n} is lost", [("badge", 9, 15)]) for n in range(100, 120)
    ]
    examples += [(None, []), ("", None), ("room 12", [(None, 0, 1)])]
    custom_model = pii.train_pii_model(inline_table(spark, examples, LABELLED_SCHEMA))
    result_df = pii.find_pii(
        table(spark, [(1, "see XY/777 or a@b.c at 10.0.0.1"), (2, None)]), custom_model
    )
    assert to_multiset(result_df.select(pii.redact_spans("text"))) == to_multiset(
        [("see <badge> or <email> at <ip>",), (None,)]
    )


def test_empty_tables(spark):
    untrained_model = pii.train_pii_model(inline_table(spark, [], LABELLED_SCHEMA))
    assert (
        pii.find_pii(table(spark, [(1, "(555) 010-9922")]), untrained_model)
        .first()
        .spans
        == []
    )
    assert pii.find_pii(table(spark, []), untrained_model).count() == 0


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(11)
    feature_ids = {"0": 0, "1": 1, "2": 2, "edge": 3}
    crf = Crf(feature_ids, rng.normal(size=(3, 4, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([3, 0, 6, 1, 6, 2])
    token_types = rng.integers(0, 3, lengths.sum())

    def score_path(sequence, path):
        padded = [3, *sequence, 3]
        emissions = (
            crf.weights[n, padded[position + n], y]
            for position, y in enumerate(path)
            for n in range(3)
        )
        return sum(emissions) + sum(
            crf.transitions[pair] for pair in itertools.pairwise(path)
        )

    expected = []
    for sequence in np.split(token_types, np.cumsum(lengths)):
        paths = list(itertools.product(range(3), repeat=len(sequence)))
        expected += paths[np.argmax([score_path(sequence, path) for path in paths])]
    assert (
        crf.viterbi(
            [["0"], ["1"], ["2"]], PackedSequences(token_types, lengths)
        ).tolist()
        == expected
    )


def test_query_returns_match_counts_and_digest(spark, sample_dir):
    texts = dict(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect())
    results = queries.personal_data(spark, sample_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = find_pii_with_regex(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
