"""Corpus-wide removal of near-duplicate lines, using only DataFrame operations.

Each distinct line gets a MinHash signature over its character shingles. Lines that share an LSH
bucket are compared by exact Jaccard similarity, similar lines are merged into connected components
with union-find, and only the first line of each component is kept.

The signatures use one-permutation hashing with densification (Li, Owen and Zhang, 2012;
Shrivastava, 2017), which hashes each shingle once instead of once per signature position.
"""

import random
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import with_column_no_pushdown
from tallyfold.functions.text import ASCII_SPACE
from tallyfold.llm.corpus import document_key, pack_row, unpack_row
from tallyfold.llm.linking import PairPrefilter, link_buckets
from tallyfold.llm.scratch import Scratch
from tallyfold.operators.joins import broadcast_if_small, fits_broadcast
from tallyfold.operators.skew import find_hot_keys
from tallyfold.session import materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_BITMAP_WORDS = 32
_BUCKETS_PER_LIST = 250_000
# These two settings tune how signatures are computed. Neither affects the signature values.
_SHINGLES_PER_ROW = 4
_COMPILED_CHOICES = 4


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    A line's shingle set contains its distinct n-grams of `shingle_chars` characters, or the line
    itself if it is shorter. Lines with similarity `s` become candidates with probability close to
    `1 - (1 - s**rows)**bands`, by default 99.5% at the threshold. This drops to about 99% for lines
    of up to 30 characters, as two of their few shingles may hash to the same bin. Exact duplicates
    are always detected, using a 128-bit digest. Shingles are compared as 64-bit hashes: for two
    1,000-character lines, a collision occurs about once in 10**13 comparisons.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    rows: int = 4

    def with_sets(self, pairs: DataFrame) -> DataFrame:
        """Replace the node columns `a` and `b` of `pairs` with the inputs that `holds` expects.

        `a` becomes the shingles of the shorter line. `b` becomes a struct counting the shingles
        unique to the longer line (`own`) and common to both (`shared`). `shared` is null if `own`
        is already too large for the pair to meet the threshold.
        """
        a = F.col("a.line")
        b = F.col("b.line")
        num_unshared = F.col("own")
        a_is_shorter = F.octet_length(a) <= F.octet_length(b)
        shorter = F.when(a_is_shorter, a).otherwise(b)
        longer = F.when(a_is_shorter, b).otherwise(a)
        pairs = pairs.withColumn("is_ascii", _is_ascii(a) & _is_ascii(b))
        is_ascii = F.col("is_ascii")
        pairs = pairs.withColumns(
            {
                "a": self._shingles(shorter, is_ascii),
                "b": self._shingles(longer, is_ascii),
            }
        )
        pairs = with_column_no_pushdown(pairs, "own", F.size(F.array_except("b", "a")))
        is_candidate = self._reaches(F.size("b") - num_unshared, F.size("b"))
        num_shared = F.when(is_candidate, F.size(F.array_distinct("b")) - num_unshared)
        return with_column_no_pushdown(pairs, "shared", num_shared).withColumn(
            "b", F.struct(num_unshared, "shared")
        )

    def holds(self, a: Column, b: Column) -> Column:
        """Check whether the exact Jaccard similarity of a pair from `with_sets` meets the threshold.

        Duplicates in `a` can only lower the ratio, so `a` is deduplicated only if the first check fails.
        """
        return b.shared.isNotNull() & (
            self._reaches(b.shared, F.size(a) + b.own)
            | self._reaches(b.shared, F.size(F.array_distinct(a)) + b.own)
        )

    def sketched(self, nodes: DataFrame) -> DataFrame:
        """Return a `sketch` per `node`: its set size and a bitmap with one bit toggled per shingle."""
        aggregated = (
            # `transform` runs without codegen, so deduplicate in a separate, subsequent step.
            nodes.withColumn("shingles", self._shingles(F.col("line"), F.lit(False)))
            .select("node", F.explode(F.array_distinct("shingles")))
            .select("node", F.hash("col").alias("hash"))
            .withColumn("bin", _bin_index("hash", _BITMAP_WORDS))
            .groupBy("node")
            .agg(
                F.count("*"),
                *_aggregate_per_bin("bit_xor(shiftleft(1L, hash & 63))", _BITMAP_WORDS),
            )
        )
        size, *words = (aggregated[name] for name in aggregated.columns[1:])
        bitmap = F.array(*map(F.zeroifnull, words)).alias("bitmap")
        return aggregated.select(
            "node", F.struct(size.alias("size"), bitmap).alias("sketch")
        )

    def may_hold(self, a: Column, b: Column) -> Column:
        """Check from their sketches whether two lines could be similar, with no false negatives.

        Each bit that differs between the bitmaps implies a shingle present in only one line.
        """
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()

        def is_within_bound(distance: Column) -> Column:
            return distance * (denominator + numerator) <= (a["size"] + b["size"]) * (
                denominator - numerator
            )

        bit_counts = F.zip_with(
            a.bitmap, b.bitmap, lambda x, y: F.bit_count(x.bitwiseXOR(y))
        )
        hamming_distance = F.aggregate(
            bit_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return is_within_bound(F.abs(a["size"] - b["size"])) & is_within_bound(
            hamming_distance
        )

    def _reaches(self, overlap: Column, total: Column) -> Column:
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return overlap.cast("bigint") * denominator >= total.cast("bigint") * numerator

    def _shingles(self, line: Column, is_ascii: Column) -> Column:
        """Return the hash of each shingle, sliced from a fixed-width encoding of the line.

        Hashes are comparable only between lines encoded with the same `is_ascii` value.
        """
        ascii_hashes = self._cut(line.cast("binary"), 1)
        utf32_hashes = self._cut(F.encode(line, "UTF-32"), 4)
        return F.when(is_ascii, ascii_hashes).otherwise(utf32_hashes)

    def _cut(self, encoded: Column, char_bytes: int) -> Column:
        width = F.lit(char_bytes * self.shingle_chars)

        def hash_shingles(line_bytes: Column) -> Column:
            starts = F.sequence(
                F.lit(1), _last_shingle_start(line_bytes, width), F.lit(char_bytes)
            )
            return F.transform(
                starts, lambda start: F.xxhash64(F.substring(line_bytes, start, width))
            )

        # Bind the line to a lambda argument so that it is encoded once rather than per shingle.
        return F.transform(F.array(encoded), hash_shingles)[0]


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove exact and near-duplicate lines from `docs`, keeping the first of each component.

    Text is split on line feeds. Lines are ordered by document id (nulls last), then by position;
    texts that share an id are ordered deterministically. Whitespace-only lines are never removed,
    but a document that loses all its non-blank lines is dropped. Null, empty or blank text is
    returned unchanged. Rows with the same id and text count as one document and produce one row.
    Other columns are preserved regardless of name, lines may be of any length, and empty input
    returns no rows.
    """
    keyed = pack_row(docs, key=document_key(id_col, text_col))
    text = F.col("row")[text_col]
    has_duplicate_ids = _has_duplicate_ids(keyed.select("key.id"))
    with Scratch(docs.sparkSession, "lines") as scratch:
        bucketed = _with_lsh_buckets(_get_distinct_lines(keyed, text), similarity)
        # Parquet reads and writes scalar columns much faster than arrays.
        bands = {f"band{n}": F.col("buckets")[n] for n in range(similarity.bands)}
        lines = scratch.store_numbered(
            bucketed.withColumns(bands).drop("buckets", *_DIGEST_COLUMNS), "node"
        )
        members = _find_shared_bucket_members(scratch, lines, list(bands))
        candidate_ids = broadcast_if_small(members.select("node"))
        candidates = scratch.store(
            lines.join(candidate_ids, "node", "semi")[["node", "first"]]
        )
        texts = _lookup_line_texts(candidates, keyed, text)
        nodes = scratch.store(
            texts.dropDuplicates(["node"]) if has_duplicate_ids else texts
        )
        prefilter = PairPrefilter(similarity.sketched, similarity.may_hold)
        large_buckets = members.filter("is_crowded")
        pairs = scratch.store(_pairs_from_two_member_buckets(members))
        union_find = link_buckets(
            scratch,
            large_buckets,
            nodes,
            similarity.holds,
            prefilter,
            similarity.with_sets,
            pairs,
        )

        representatives = (
            union_find.find(candidates).groupBy("root").agg(F.min("first"))
        )
        non_candidates = lines.join(
            broadcast_if_small(candidates.select("node")), "node", "anti"
        )
        kept_lines = non_candidates.select("first").union(representatives.drop("root"))
        bitmaps = materialize(
            _build_kept_line_bitmaps(kept_lines.select("first.key.*", "first.position"))
        )

    # Deduplicate only if needed and avoid a sort-merge join, as both would sort the full texts.
    unique_docs = keyed.dropDuplicates(["key"]) if has_duplicate_ids else keyed
    can_broadcast = fits_broadcast(bitmaps.select("key", F.inline("kept")))
    joined = unique_docs.join(
        bitmaps.hint("broadcast" if can_broadcast else "shuffle_hash"), "key", "left"
    )
    retained_docs = joined.filter(
        F.col("kept").isNotNull() | text.isNull() | _is_blank(text)
    )
    deduped_text = F.when(F.col("kept").isNull(), text).otherwise(
        _concat_kept_lines(F.col("lines"))
    )
    return unpack_row(
        retained_docs.withColumn("lines", F.split(text, "\n")), {text_col: deduped_text}
    )


def _has_duplicate_ids(ids: DataFrame) -> bool:
    return ids.groupBy("id").count().filter("count > 1").count() > 0


def _is_ascii(text: Column) -> Column:
    return (F.length(text) == F.octet_length(text)) & F.is_valid_utf8(text)


def _is_blank(text: Column) -> Column:
    # Trimming copies the text, so short-circuit on the first character where possible.
    return (text < "!") & (F.ltrim(text, F.lit(ASCII_SPACE)) == "")


def _rebuild_document_key() -> Column:
    """Rebuild a `document_key` struct from the `id` and `text_hash` columns."""
    return F.struct(
        F.when(F.col("id").isNull(), True).alias("anonymous"), "id", "text_hash"
    )


def _explode_lines(keyed: DataFrame, text: Column) -> DataFrame:
    """Return one row per `line`, with its location (`place`) and a 128-bit digest."""
    lines = keyed.select(
        "key", F.posexplode(F.split(text, "\n")).alias("position", "line")
    )
    digest_cols = (
        F.xxhash64(F.lit(seed), "line").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    )
    return lines.select(
        "line", F.struct("key", "position").alias("place"), *digest_cols
    )


def _get_distinct_lines(keyed: DataFrame, text: Column) -> DataFrame:
    """Return each distinct non-blank `line` with its `first` location and count (`copies`)."""
    return (
        _explode_lines(keyed, text)
        .filter(~_is_blank(F.col("line")))
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.any_value("line").alias("line"),
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
        )
    )


def _last_shingle_start(line_bytes: Column, width: Column) -> Column:
    """Return the start position of the last `width`-byte shingle. A shorter line is one shingle."""
    return F.greatest(F.length(line_bytes) - width + 1, F.lit(1))


def _shingle_hashes(lines: DataFrame, shingle_chars: int, num_bins: int) -> DataFrame:
    """Explode each `line` into shingle hashes, several per row to amortise the MinHash aggregation.

    `start` is the position of the row's first shingle. Shingle `n` maps to bin `in<n>`, which is
    one-hot encoded in the 64-bit words `bit<n>_<word>`. `filled<word>` is their bitwise OR across
    the row. `entry<n>` is the shingle's hash, or zero if the row has a smaller hash in the same
    bin. A line's last row is padded with its last shingle. Shingles are sliced from UTF-16 bytes,
    which allows random access without scanning from the start of the line.
    """
    width = F.lit(2 * shingle_chars)
    slots = range(_SHINGLES_PER_ROW)
    words = range((num_bins + 63) // 64)
    starts = (
        F.expr(f"if(start + {2 * n} < last, start + {2 * n}, last)") for n in slots
    )
    hashes = [F.hash(F.substring("units", start, width)) for start in starts]

    def bin_mask(n: int, word: int) -> Column:
        mask_sql = f"shiftleft(1L, in{n})"
        return F.expr(
            mask_sql
            if num_bins <= 64
            else f"if(shiftright(in{n}, 6) = {word}, {mask_sql}, 0L)"
        )

    def min_hash_or_zero(n: int) -> Column:
        has_smaller_hash = " OR ".join(
            f"(in{m} = in{n} AND hash{m} < hash{n})" for m in slots if m != n
        )
        return F.expr(f"if({has_smaller_hash}, 0L, bigint(hash{n}))")

    filled_sql = {word: " | ".join(f"bit{n}_{word}" for n in slots) for word in words}
    return (
        lines.withColumn("units", F.coalesce(F.encode("line", "UTF-16BE"), F.lit(b"")))
        .withColumns(
            {
                "size": F.length("units"),
                "last": _last_shingle_start(F.col("units"), width),
            }
        )
        .withColumn(
            "start", F.expr(f"explode(sequence(1, last, {2 * _SHINGLES_PER_ROW}))")
        )
        .withColumns({f"hash{n}": hashes[n] for n in slots})
        .withColumns({f"in{n}": _bin_index(f"hash{n}", num_bins) for n in slots})
        .withColumns(
            {f"bit{n}_{word}": bin_mask(n, word) for n in slots for word in words}
        )
        .withColumns({f"filled{word}": F.expr(filled_sql[word]) for word in words})
        .withColumns({f"entry{n}": min_hash_or_zero(n) for n in slots})
    )


def _min_hash_in_bin(bin_idx: int) -> Column:
    """Aggregate `_shingle_hashes` rows to the minimum hash in bin `bin_idx`, or null if it is empty.

    Each shingle's bin bit is sign-extended into a mask that selects the entry without branching.
    """
    word, bit = divmod(bin_idx, 64)
    entry_sql = " | ".join(
        f"(entry{n} & shiftright(shiftleft(bit{n}_{word}, {63 - bit}), 63))"
        for n in range(_SHINGLES_PER_ROW)
    )
    has_entry = f"filled{word} & shiftleft(1L, {bit}) <> 0"
    return F.expr(f"int(min({entry_sql}) FILTER (WHERE {has_entry})) AS bin{bin_idx}")


def _bin_index(hash_col: str, num_bins: int) -> Column:
    # The remainder is never null. `coalesce` marks it non-nullable so that Spark skips null checks.
    return F.coalesce(F.shiftrightunsigned(hash_col, 6) % num_bins, F.lit(0))


def _aggregate_per_bin(agg_sql: str, num_bins: int) -> list[Column]:
    return [
        F.expr(f"{agg_sql} FILTER (WHERE bin = {n}) AS bin{n}") for n in range(num_bins)
    ]


def _densify_bin(bin_idx: int, num_bins: int) -> Column:
    """Return the value of bin `bin_idx` or, if it is empty, of its first non-empty fallback bin.

    Each bin has its own seeded fallback order. Short lines fill few bins, so with a shared order
    a single shingle would determine most bands.
    """
    fallback_bins = random.Random(bin_idx).sample(
        [n for n in range(num_bins) if n != bin_idx], num_bins - 1
    )
    bin_cols = [f"bin{n}" for n in (bin_idx, *fallback_bins)]
    compiled_cols = bin_cols[:_COMPILED_CHOICES]
    interpreted_cols = bin_cols[_COMPILED_CHOICES:]
    # Later fallbacks are rarely needed. `transform` keeps them from bloating the generated code.
    fallback_sql = f"transform(array(coalesce({', '.join([*interpreted_cols, 'NULL'])})), lent -> lent)[0]"
    return F.expr(f"coalesce({', '.join(compiled_cols)}, {fallback_sql})")


def _with_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace each `line` with `buckets`, an array with one hash per band of its MinHash signature.

    The lines are already partitioned by their digest, so no shingle or signature is shuffled.
    """
    num_bins = similarity.bands * similarity.rows
    # Grouping keys are compared for every shingle, so aggregate metadata from the first row instead.
    metadata_cols = ("copies", "size", "text_hash", "position")
    metadata_aggs = (
        F.expr(f"max({name}) FILTER (WHERE start = 1) AS {name}")
        for name in metadata_cols
    )
    flattened = lines.select("*", "first.key.*", "first.position")
    min_hashes = (
        _shingle_hashes(flattened, similarity.shingle_chars, num_bins)
        .groupBy(*_DIGEST_COLUMNS, "id")
        .agg(*metadata_aggs, *(_min_hash_in_bin(n) for n in range(num_bins)))
    )
    signature = [_densify_bin(n, num_bins) for n in range(num_bins)]
    bands = (signature[band :: similarity.bands] for band in range(similarity.bands))
    buckets = F.array(
        *(F.xxhash64(F.lit(band), *values) for band, values in enumerate(bands))
    )
    return min_hashes.select(
        *_DIGEST_COLUMNS,
        "copies",
        "size",
        F.struct(_rebuild_document_key().alias("key"), "position").alias("first"),
        buckets.alias("buckets"),
    )


def _find_shared_bucket_members(
    scratch: Scratch, lines: DataFrame, bands: list[str]
) -> DataFrame:
    """Return the members of LSH buckets that contain more than one line.

    The pivot priority (`appeal`) is the occurrence count, as the most frequent line is likely to
    be the original.
    """
    bucket = F.explode(F.array(*bands)).alias("bucket")
    members = lines.select(bucket, "node", F.col("copies").alias("appeal"), "size")
    shared_buckets = scratch.store(
        _find_duplicate_buckets(members.select("bucket"), lines.count() * len(bands))
    )
    members = scratch.store(members.join(broadcast_if_small(shared_buckets), "bucket"))
    # Disable the length filter: shingles can repeat within a line, so length cannot rule out a match.
    return members.withColumn("max_partner", F.lit(2**31 - 1))


def _pairs_from_two_member_buckets(members: DataFrame) -> DataFrame:
    """Return the distinct node pairs (`one` < `other`) from buckets with exactly two members."""
    endpoints = F.min("node").alias("one"), F.max("node").alias("other")
    return (
        members.filter("NOT is_crowded")
        .groupBy("bucket")
        .agg(*endpoints)
        .drop("bucket")
        .distinct()
    )


def _find_duplicate_buckets(buckets: DataFrame, rows: int) -> DataFrame:
    """Return each `bucket` that occurs more than once, with `is_crowded` set if more than twice.

    Nearly all buckets are unique, so a grouped count would gain nothing from map-side aggregation
    and would shuffle one row per bucket. Instead, buckets are shuffled as arrays of bounded
    length, which are sorted to make duplicates adjacent.
    """
    is_hot = find_hot_keys(buckets, ["bucket"])
    non_hot_buckets = buckets if is_hot is None else buckets.filter(~is_hot)
    duplicates = (
        non_hot_buckets.groupBy(F.pmod("bucket", rows // _BUCKETS_PER_LIST + 1))
        .agg(F.sort_array(F.collect_list("bucket")).alias("sorted"))
        .select("sorted", F.posexplode("sorted").alias("at", "bucket"))
        .filter("bucket = get(sorted, at - 1) AND NOT bucket <=> get(sorted, at - 2)")
        .selectExpr("bucket", "bucket <=> get(sorted, at + 1) AS is_crowded")
    )
    if is_hot is None:
        return duplicates
    return duplicates.union(
        buckets.filter(is_hot).distinct().withColumn("is_crowded", F.lit(True))
    )


def _lookup_line_texts(lines: DataFrame, keyed: DataFrame, text: Column) -> DataFrame:
    """Look up the `line` of each `node` at its `first` location, once per matching document row."""
    text_hashes = broadcast_if_small(lines.select("first.key.text_hash"))
    first_locations = lines.select(
        "node", "first.key.id", "first.key.text_hash", "first.position"
    )
    join_condition = F.expr(
        "place.key.id <=> id AND place.key.text_hash = text_hash AND place.position = position"
    )
    return (
        _explode_lines(
            keyed.join(
                text_hashes, F.col("key.text_hash") == F.col("text_hash"), "semi"
            ),
            text,
        )
        .join(broadcast_if_small(first_locations), join_condition)
        .select("node", "line")
    )


def _build_kept_line_bitmaps(locations: DataFrame) -> DataFrame:
    """Return each document `key` with its retained line positions as `kept`, an array of bitmaps.

    Each element holds the `bits` for the 64 lines beginning at `start`. Bitwise aggregation needs
    no sort and leaves few rows for `collect_list`.
    """
    return (
        locations.groupBy("id", "text_hash", F.expr("position & -64").alias("start"))
        .agg(F.expr("bit_or(shiftleft(1L, position & 63)) AS bits"))
        .select(
            _rebuild_document_key().alias("key"), F.struct("start", "bits").alias("run")
        )
        .groupBy("key")
        .agg(F.collect_list("run").alias("kept"))
    )


def _concat_kept_lines(lines: Column) -> Column:
    def decode_positions(bitmap: Column) -> Column:
        positions = F.sequence(
            bitmap.start, F.least(bitmap.start + 63, F.size(lines) - 1)
        )
        return F.filter(
            positions,
            lambda position: F.getbit(bitmap.bits, position - bitmap.start) == 1,
        )

    blank_positions = F.transform(
        lines, lambda line, position: F.when(_is_blank(line), position)
    )
    kept_positions = F.flatten(F.transform("kept", decode_positions))
    positions = F.sort_array(F.concat(kept_positions, F.array_compact(blank_positions)))
    return F.array_join(
        F.transform(positions, lambda position: F.get(lines, position)), "\n"
    )
