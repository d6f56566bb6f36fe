import hashlib
import random

import corpus_pipeline
from tallyfold.llm.corpus import DOCUMENTS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    split_words,
)
from tests.support import to_multiset, write_tables


def corpus():
    rng = random.Random(14)
    langs = ["aa", "bb", "cc"] * 20
    clean_texts = [
        f"Kalomi nupe.\n{generate_text(rng, 60, lang)}\n{generate_text(rng, 50, lang)}"
        for lang in langs
    ]
    rows = [(n, text, langs[n], f"s{n % 4}") for n, text in enumerate(clean_texts)]
    rows += [
        (60, generate_text(rng, 12_000), None, None),
        (None, generate_text(rng, 40), "aa", "s0"),
    ]
    rows += [
        rows[5],
        (100, clean_texts[0], "aa", "s1"),
        (101, apply_random_edits(rng, clean_texts[3], 1), "aa", "s1"),
    ]
    # Same words with different line breaks: only the document-level Jaccard join detects this.
    words = clean_texts[6].split()[2:]
    rewrapped = "\n".join(" ".join(words[n : n + 22]) for n in range(0, 110, 22))
    rows.append((102, rewrapped, "aa", "s2"))
    rows += [
        (200 + n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS[:4], "12 34"])
    ]
    return [(*row, None) for row in rows]


def test_each_stage_processes_previous_stage_output(spark):
    rows, outputs = corpus(), {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, table(spark, rows, DOCUMENTS.schema), "unused")
        rows = outputs[name] = result_df.collect()
        assert (
            name == "bpe"
            or result_df.dtypes == table(spark, [], DOCUMENTS.schema).dtypes[:5]
        )

    clean_ids = [*range(61), None]
    ids = {
        name: to_multiset(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert ids["language_id"] == to_multiset([*clean_ids, 5, 100, 101, 102])
    assert ids["line_dedup"] == to_multiset([*clean_ids, 102])
    assert sum("Kalomi nupe." in row.text for row in outputs["line_dedup"]) == 1
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert ids["jaccard_join"] == to_multiset(clean_ids)
    assert (
        set(outputs["mixing"]) <= set(outputs["jaccard_join"])
        and max(ids["mixing"].values()) == 3
    )
    word_counts = to_multiset(
        row.source for row in outputs["mixing"] for _ in split_words(row.text)
    )
    assert 1.8 < word_counts["s1"] / word_counts["s0"] < 2.2
    assert to_multiset(
        (row.doc_id, row.decoded_sha256) for row in outputs["bpe"]
    ) == to_multiset(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in outputs["mixing"]
    )


def test_empty_table_runs_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, {DOCUMENTS: []}))
    assert result_df.count() == 0 and result_df.columns[:2] == ["doc_id", "n_tokens"]
