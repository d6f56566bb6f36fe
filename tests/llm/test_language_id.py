import random

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import queries
from tallyfold.llm.corpus import DOCUMENTS
from tallyfold.llm.language_id import identify_language, train_dictionaries
from tests.llm.corpora import SYLLABLES, generate_text, table, with_edge_case_rows
from tests.support import to_multiset

LABELLED_SCHEMA = "text string, lang string"
RNG = random.Random(6)
TRAINING_ROWS = [
    (generate_text(RNG, 80, lang), lang) for lang in SYLLABLES for _ in range(30)
]
TRAINING_ROWS += [
    (None, "aa"),
    ("123", "zz"),
    ("no label", None),
    *TRAINING_ROWS[:1] * 50,
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return train_dictionaries(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, dictionaries
):
    assert (
        train_dictionaries(table(spark, TRAINING_ROWS[::-1], LABELLED_SCHEMA, 1))
        == dictionaries
    )
    labelled_df = table(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    small_dictionaries = train_dictionaries(
        labelled_df, texts_per_language=2, excerpt_chars=9
    )
    assert (
        set(small_dictionaries) == set(SYLLABLES)
        and max(map(len, small_dictionaries.values())) < 80
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_dictionaries(labelled_df, max_languages=2)


def test_classifies_unseen_and_edge_case_texts(spark, like_a_cluster, dictionaries):
    rng = random.Random(7)
    texts = [generate_text(rng, 15, lang) for lang in ("aa", "bb", "cc")]
    texts.append(generate_text(rng, 30, "bb").upper().replace(" ", "!! "))
    texts.append(f"{generate_text(rng, 1000, 'aa')} {generate_text(rng, 9000, 'cc')}")
    texts.append("".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω ", k=400)))
    rows = with_edge_case_rows(texts)
    classified = identify_language(table(spark, rows), dictionaries).collect()
    assert to_multiset((row.doc_id, row.text) for row in classified) == to_multiset(
        rows
    )

    by_text = {row.text: row for row in classified}
    predictions = [(by_text[text].lang_pred, by_text[text].rejected) for text in texts]
    assert predictions[:5] == [(lang, False) for lang in ("aa", "bb", "cc", "bb", "cc")]
    assert predictions[5][0] in SYLLABLES and predictions[5][1]
    for row in classified:
        assert 0 <= row.score <= 1 and row.row == "extra"
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))


def test_empty_training_set_and_empty_input(spark, dictionaries):
    empty_dictionaries = train_dictionaries(table(spark, [], LABELLED_SCHEMA))
    (row,) = identify_language(
        table(spark, [(1, "kalo")]), empty_dictionaries
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
    assert identify_language(table(spark, []), dictionaries).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    classified_df = queries.document_languages(spark, sample_dir).filter("held_out")
    accuracy, rejection_rate = (
        classified_df.join(DOCUMENTS.read(spark, sample_dir), "doc_id")
        .agg(F.expr("avg(int(lang = lang_pred))"), F.expr("avg(int(rejected))"))
        .first()
    )
    assert accuracy >= 0.98 and rejection_rate <= 0.01
