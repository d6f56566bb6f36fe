"""Small synthetic test corpora, randomly generated from fixed seeds."""

import random
import re
import string

import duckdb

from tallyfold.llm.corpus import DOCUMENTS, PAGES
from tallyfold.sources.tables import inline_table
from tests.support import to_multiset

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ye"),
    "bb": ("sch", "ung", "eit", "zwö", "pfl", "ärk", "bch", "gst", "wrd", "ißt"),
    "cc": ("да", "ны", "ко", "пр", "ст", "ше", "жи", "лю", "вя", "го"),
}
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n",
    "x",
    "X",
    "É",
    "é",
    "12 34",
    "😀  漢字\x00\x0b\x1c  İ",
]
# Names that the operators use for their internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "key",
    "node",
    "root",
    "size",
    "block",
    "digest",
    "content",
    "line",
    "lines",
    "kept",
    "first",
    "score",
    "rate",
    "copies",
    "weight",
    "spans",
    "tree",
    "a.b",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(rng, num_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def with_edge_case_rows(texts):
    """Build (id, text) rows, adding edge-case texts, a very long text, and null/duplicate IDs."""
    rng = random.Random(99)
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 12_000)]))
    return [
        *rows,
        rows[0],
        (1, generate_text(rng, 30)),
        (None, texts[2]),
        (None, generate_text(rng, 20)),
    ]


def table(spark, rows, schema="doc_id bigint, text string", partitions=3):
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    df = inline_table(spark, rows, schema)
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return df.selectExpr("*", *extra_columns).repartition(partitions)


def null_last(value):
    return value is None, value


def find_connected_components(num_nodes, has_edge):
    """Return each node's connected component as a set, by brute force over all pairs."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components


def assert_same_as_sql(df, sql, data_dir):
    connection = duckdb.connect()
    for source in (DOCUMENTS, PAGES):
        connection.execute(
            f"CREATE VIEW {source.name} AS FROM '{source.path(data_dir)}'"
        )
    cursor = connection.execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    assert to_multiset(df) == to_multiset(cursor.fetchall())
