import random
from collections import Counter
from string import ascii_letters

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import line_dedup
from tallyfold.llm.corpus import document_key, pack_row
from tallyfold.llm.line_dedup import (
    LineSimilarity,
    _get_distinct_lines,
    _with_lsh_buckets,
    dedup_lines,
)
from tallyfold.llm.linking import link_buckets
from tallyfold.operators.joins import MAX_BROADCAST_BYTES_SETTING
from tallyfold.session import session_settings
from tallyfold.sources.tables import inline_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    find_connected_components,
    apply_random_edits,
    null_last,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import to_multiset


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def brute_force_line_dedup(rows):
    docs = [
        (doc_id, (text or "").split("\n"), text) for doc_id, text in dict.fromkeys(rows)
    ]
    docs.sort(key=lambda doc: null_last(doc[0]))
    line_keys = [
        (doc_index, position)
        for doc_index, (_, lines, _) in enumerate(docs)
        for position, line in enumerate(lines)
        if line.strip(" \t\r\x0b\f")
    ]
    shingle_sets = [
        shingles(docs[doc_index][1][position]) for doc_index, position in line_keys
    ]
    groups = find_connected_components(
        len(shingle_sets), lambda a, b: jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    )
    dropped_keys = {
        key for index, key in enumerate(line_keys) if index != min(groups[index])
    }
    dropped_docs = {doc_index for doc_index, _ in dropped_keys} - {
        doc_index for doc_index, _ in set(line_keys) - dropped_keys
    }
    return [
        (
            doc_id,
            text
            and "\n".join(
                line
                for position, line in enumerate(lines)
                if (doc_index, position) not in dropped_keys
            ),
        )
        for doc_index, (doc_id, lines, text) in enumerate(docs)
        if doc_index not in dropped_docs
    ]


def test_matches_brute_force_dedup(spark, like_a_cluster):
    rng = random.Random(3)
    originals = [generate_text(rng, 30, lang) for lang in ("aa", "aa", "bb", "cc")]
    edit_chain = [generate_text(rng, 40)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        f"Hot header\n{apply_random_edits(rng, rng.choice(originals), n % 5)}\n\n{generate_text(rng, n % 7)}"
        for n in range(70)
    ]
    rows = with_edge_case_rows(
        [*texts, "\n".join(edit_chain), "la " * 50, "la " * 500, "a\na\n \na\n"]
    )
    deduped_df = dedup_lines(table(spark, rows), LineSimilarity(bands=16, rows=2))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert to_multiset(deduped_df) == to_multiset(
        (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for row in brute_force_line_dedup(rows)
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, rows, duplicate_ids = random.Random(4), [], set()
    while len(duplicate_ids) < 400:
        line = generate_text(
            rng, rng.choice((12, 25, 60, 200)), rng.choice(("aa", "bb", "cc"))
        )
        variant = apply_random_edits(rng, line, len(line) // 100 + 1)
        if 0.75 <= (score := jaccard(shingles(line), shingles(variant))) < 0.85:
            rows += [(len(rows), line), (len(rows) + 1, variant)]
            duplicate_ids |= {len(rows) - 1} if score >= 0.8 else set()
    retained_ids = {
        row.doc_id for row in dedup_lines(table(spark, rows)).select("doc_id").collect()
    }
    dropped_ids = set(range(len(rows))) - retained_ids
    assert dropped_ids <= duplicate_ids and len(dropped_ids) >= 0.99 * len(
        duplicate_ids
    )


def test_recall_on_short_lines(spark):
    rng, rows, lengths, pairs_per_length = random.Random(5), [], range(11, 31), 500
    for length in lengths:
        for _ in range(pairs_per_length):
            # Pair a random string with its longest extension that still meets the threshold.
            extended = "".join(rng.choices(ascii_letters, k=length + (length - 7) // 4))
            assert jaccard(shingles(extended), shingles(extended[:length])) >= 0.8
            rows += [(len(rows), extended), (len(rows) + 1, extended[:length])]
    retained_ids = {
        row.doc_id for row in dedup_lines(table(spark, rows)).select("doc_id").collect()
    }
    assert retained_ids >= {doc_id for doc_id, _ in rows[::2]}
    false_negatives = Counter(
        len(line) for doc_id, line in rows[1::2] if doc_id in retained_ids
    )
    assert false_negatives.total() <= 0.01 * pairs_per_length * len(lengths)
    assert all(count <= 0.02 * pairs_per_length for count in false_negatives.values())


def test_verification_handles_multibyte_characters_and_is_exact_at_threshold(spark):
    pairs = [
        ("a", "a"),
        ("a", "a\x00"),
        ("abcdefg", "abcdefgh"),
        ("la " * 9, "la " * 40_000),
    ]
    for first_char in "Aд漢😀":
        line = "".join(chr(ord(first_char) + n) for n in range(27))
        # The line has 20 shingles; its 23-character prefix contains 16 of them (Jaccard 0.8).
        pairs += [(line, line[:length]) for length in (22, 23, 24)]
    similarity = LineSimilarity()
    pairs_df = inline_table(spark, pairs, "one string, other string").selectExpr(
        "*", "struct(one AS line) AS a", "struct(other AS line) AS b"
    )
    similar_df = similarity.with_sets(pairs_df).filter(
        similarity.holds(F.col("a"), F.col("b"))
    )
    expected = [pair for pair in pairs if jaccard(*map(shingles, pair)) >= 0.8]
    assert len(expected) == 10 and to_multiset(
        similar_df.select("one", "other")
    ) == to_multiset(expected)


def test_verification_deduplicates_shingles_in_both_lines(spark):
    rng = random.Random(7)
    # Repeat a random string so that longer prefixes contain duplicate shingles.
    periodic_text = "".join(rng.sample(ascii_letters, 20)) * 9
    lines = [
        periodic_text[:n] + suffix
        for n in (22, 23, 27, 170)
        for suffix in ("", "12345", "123456")
    ]
    pairs = [(left, right) for left in lines for right in lines]
    similarity = LineSimilarity()
    pairs_df = inline_table(spark, pairs, "one string, other string").selectExpr(
        "*", "struct(one AS line) AS a", "struct(other AS line) AS b"
    )
    similar_df = similarity.with_sets(pairs_df).filter(
        similarity.holds(F.col("a"), F.col("b"))
    )
    expected = [pair for pair in pairs if jaccard(*map(shingles, pair)) >= 0.8]
    assert to_multiset(similar_df.select("one", "other")) == to_multiset(expected)


def test_deduplicates_long_documents_with_unique_ids_without_sorting(spark):
    rng = random.Random(8)
    line_pool = ["", " ", *(generate_text(rng, 6) for _ in range(250))]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=n))) for n in (1, 63, 64, 65, 129, 200)
    ]
    rows.append((None, f"{rows[-1][1]}\n{line_pool[-1]}!\nOnly here"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = dedup_lines(table(spark, rows), LineSimilarity(bands=16, rows=2))
        assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
            brute_force_line_dedup(rows)
        )
        assert "Sort" not in deduped_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_shuffles_texts_only_if_retained_positions_exceed_broadcast_limit(
    spark, limit, join
):
    rows = [(1, "Home\nFirst"), (2, "Home\n\nSecond"), (3, "Home"), (None, None)]
    with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: limit}):
        deduped_df = dedup_lines(table(spark, rows))
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        brute_force_line_dedup(rows)
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert join in plan and "Sort" not in plan


def test_two_line_buckets_are_compared_without_pivot(spark, monkeypatch):
    rng, bucket_sizes = random.Random(9), []
    originals = [generate_text(rng, 40) for _ in range(30)]
    variants = [
        apply_random_edits(rng, line, 1 + n % 6) for n, line in enumerate(originals)
    ]
    large_cluster = [
        apply_random_edits(rng, originals[0], 1 + n % 4) for n in range(12)
    ]
    rows = list(enumerate(originals + variants + large_cluster))

    def link_buckets_spy(scratch, members_df, *args):
        bucket_sizes.extend(
            size for _, size in members_df.groupBy("bucket").count().collect()
        )
        return link_buckets(scratch, members_df, *args)

    monkeypatch.setattr(line_dedup, "link_buckets", link_buckets_spy)
    deduped_df = dedup_lines(table(spark, rows), LineSimilarity(bands=16, rows=2))
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        brute_force_line_dedup(rows)
    )
    assert min(bucket_sizes) > 2


def test_verification_is_exact_between_ascii_and_non_ascii_lines(spark):
    line = ascii_letters[:23]
    lines = [
        line,
        *(
            line + suffix[:n]
            for suffix in ("12345", "1234é", "д漢😀éß")
            for n in (4, 5)
        ),
    ]
    pairs = [(left, right) for left in lines for right in lines]
    similarity = LineSimilarity()
    pairs_df = inline_table(spark, pairs, "one string, other string").selectExpr(
        "*", "struct(one AS line) AS a", "struct(other AS line) AS b"
    )
    similar_df = similarity.with_sets(pairs_df).filter(
        similarity.holds(F.col("a"), F.col("b"))
    )
    expected = [pair for pair in pairs if jaccard(*map(shingles, pair)) >= 0.8]
    assert to_multiset(similar_df.select("one", "other")) == to_multiset(expected)


def compute_line_bands(spark, lines, similarity):
    docs_df = inline_table(spark, list(enumerate(lines)), "doc_id bigint, text string")
    keyed_df = pack_row(docs_df, key=document_key("doc_id", "text"))
    return _with_lsh_buckets(
        _get_distinct_lines(keyed_df, F.col("row.text")), similarity
    )


@pytest.mark.parametrize(("bands", "rows"), [(10, 4), (1, 2), (22, 3)])
def test_lsh_bands_use_min_shingle_hash_per_bin(spark, bands, rows):
    rng, num_bins = random.Random(6), bands * rows
    # Random strings, from shorter than one shingle to long enough to fill every bin.
    lines = [
        "".join(rng.choices("abcдж漢", k=n)) for n in (*range(1, 30), 70, 200, 3000)
    ]
    shingle_rows = [
        (n, shingle.encode("utf-16-be"))
        for n, line in enumerate(lines)
        for shingle in shingles(line)
    ]
    hashed_df = inline_table(spark, shingle_rows, "n int, run binary").select(
        "n", F.hash("run")
    )
    minima = [{} for _ in lines]
    for n, hash_value in sorted(hashed_df.collect()):
        minima[n].setdefault((hash_value % 2**32 >> 6) % num_bins, hash_value)

    def get_densified_min_hash(bin_minima, bin_index):
        fallback_bins = random.Random(bin_index).sample(
            [n for n in range(num_bins) if n != bin_index], num_bins - 1
        )
        return next(
            bin_minima[n] for n in (bin_index, *fallback_bins) if n in bin_minima
        )

    expected_rows = [
        (
            n,
            band,
            [
                get_densified_min_hash(bin_minima, bin_index)
                for bin_index in range(band, num_bins, bands)
            ],
        )
        for n, bin_minima in enumerate(minima)
        for band in range(bands)
    ]
    expected_df = inline_table(
        spark, expected_rows, "n int, band int, minima array<int>"
    )
    result_df = compute_line_bands(spark, lines, LineSimilarity(bands=bands, rows=rows))
    assert to_multiset(
        result_df.select("first.key.id", F.posexplode("buckets"))
    ) == to_multiset(expected_df.select("n", "band", F.xxhash64("band", "minima")))


def test_signatures_aggregate_several_shingles_per_row(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        signatures_df = compute_line_bands(spark, ["x" * 1007], LineSimilarity())
        signatures_df.collect()
    plan_node = signatures_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() == 250


def test_empty_table(spark):
    assert dedup_lines(table(spark, [])).count() == 0
