import hashlib
import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyfold.llm import bpe, queries
from tallyfold.llm.corpus import DOCUMENTS
from tests.llm.corpora import table, with_edge_case_rows
from tests.support import to_multiset

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / "byte_bpe_50k.json"))
VOCABULARY = queries.load_standard_vocabulary()
PIECES = [
    " ",
    "\n",
    "\t",
    "\r\n",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'",
    "'s",
    "'ll",
    "a",
    "the",
    "é",
    "漢",
    "😀",
    "0",
    ".",
    "=",
    "<|endoftext|>",
    "<|",
    "да",
]
RUNS = st.tuples(st.sampled_from(PIECES), st.sampled_from([1, 1, 1, 2, 3, 301]))
TEXTS = st.lists(RUNS, max_size=30).map(
    lambda runs: "".join(piece * n for piece, n in runs)
)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS | st.text(), min_size=1, max_size=4))
def test_deduplicated_word_encoding_matches_reference_and_round_trips(texts):
    encoded = VOCABULARY.encode(pa.array(texts))
    assert encoded.to_pylist() == [reference_token_ids(text) for text in texts]
    assert VOCABULARY.decode(encoded).to_pylist() == texts


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.floats(0, 1))
def test_concatenate_matches_reference_at_any_split_point(text, split_fraction):
    split_at = int(len(text) * split_fraction)
    halves = (
        np.array(reference_token_ids(half), np.int32)
        for half in (text[:split_at], text[split_at:])
    )
    assert VOCABULARY.concatenate(*halves).tolist() == reference_token_ids(text)


def test_round_trip_with_deep_merge_trees_and_edge_case_rows(spark, like_a_cluster):
    rows = with_edge_case_rows(
        ["a" * 9001, "=" * 30_001, "\n" * 999 + "x", "😀<|endoftext|>" * 90]
    )
    encoded = bpe.encode_documents(table(spark, rows), VOCABULARY, leaf_chars=97)
    actual = bpe.decode_documents(encoded, VOCABULARY).collect()
    assert to_multiset(
        (row.id, tuple(row.token_ids), row.text) for row in actual
    ) == to_multiset(
        (doc_id, tuple(reference_token_ids(text)), text or "") for doc_id, text in rows
    )


def test_decoding_malformed_and_unknown_ids_matches_reference():
    id_lists = [reference_token_ids("漢😀")[1:], [50256, 99_999, 64], []]
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    decoded = VOCABULARY.decode(
        pa.array([*id_lists, None, [None]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [*expected, "", ""]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(TOKENIZER_DIR / "word_bpe_49k.json")


def test_empty_table(spark):
    assert queries.encode_with_digests(table(spark, []), VOCABULARY).count() == 0


def test_token_digests_match_reference(spark, sample_dir):
    expected = []
    for doc in DOCUMENTS.read(spark, sample_dir).collect():
        ids = reference_token_ids(doc.text)
        contents = (struct.pack(f"<{len(ids)}I", *ids), (doc.text or "").encode())
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert to_multiset(queries.token_digests(spark, sample_dir)) == to_multiset(
        expected
    )
