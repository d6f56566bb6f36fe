"""Compression-based language identification.

Each language is modelled by a zstandard raw-content dictionary built from sample text. A document
is assigned the language whose dictionary compresses it best. The prediction is rejected if the
margin over the runner-up is too small.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import with_column_no_pushdown
from tallyfold.llm.arrays import rebatch_texts_by_bytes
from tallyfold.llm.corpus import pack_row, text_or_empty, unpack_row
from tallyfold.session import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_BATCH_BYTES = 4 * 2**20
_COMPRESSION_LEVEL = 6
# Compress in chunks so that matches within a long text do not outweigh dictionary matches.
_CHUNK_BYTES = 4096
# Pad the input because zstandard skips matching in the final bytes, which could be all of a short text.
_PADDING = bytes(32)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


def train_dictionaries(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 640,
    excerpt_chars: int = 1024,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each language in `labelled` from a bounded sample.

    The sample consists of the middle `excerpt_chars` characters of up to `texts_per_language`
    distinct texts, selected deterministically by text hash. Rows with a null language or no
    letters are skipped. Raises `ValueError` if there are more than `max_languages` languages.
    """
    texts = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    texts = texts.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    texts = texts.withColumn("draw", F.xxhash64("text"))
    strata = texts.groupBy("lang", F.pmod("draw", texts_per_language).alias("stratum"))
    sample_keys = materialize(strata.agg(F.min("draw").alias("draw")))
    if sample_keys.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang_col} names more than {max_languages} languages")

    start = F.greatest((F.length("text") - excerpt_chars) / 2, F.lit(0)).cast("int") + 1
    sample = (
        texts.join(F.broadcast(sample_keys), ["lang", "draw"], "semi")
        .select(
            "lang",
            "draw",
            F.substring("text", start, F.lit(excerpt_chars)).alias("text"),
        )
        .distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    excerpts: dict[str, list[bytes]] = {}
    for lang, excerpt in zip(
        sample["lang"].to_pylist(), _normalise_texts(sample["text"])
    ):
        excerpts.setdefault(lang, []).append(excerpt)
    return {lang: b"".join(parts) + _PADDING for lang, parts in excerpts.items()}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    text_col: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` to `docs`, replacing any columns with those names.

    `lang_pred` is the language whose dictionary best compresses the full text, with ties broken by
    name. `score`, from 0 to 1, is the fraction of bytes saved relative to the runner-up, which may
    be the no-dictionary baseline. Predictions scoring below `min_margin` are `rejected`.

    Text that is null or has no letters is labelled `und`, scored 0 and rejected, as is all text if
    `dictionaries` is empty. Predictions depend only on the text, duplicate rows get the same
    result, and empty input returns no rows.
    """
    languages = sorted(dictionaries)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(dict_bytes)
            for dict_bytes in [*broadcast_dicts.value, _PADDING]
        ]
        for texts in rebatch_texts_by_bytes(batches, _BATCH_BYTES):
            best_idx, score = _select_best_compressor(texts, compressors)
            predicted = pa.array([*languages, UNDETERMINED]).take(best_idx)
            rejected = (score < min_margin) | (best_idx == len(languages))
            yield pa.StructArray.from_arrays(
                [predicted, pa.array(score), pa.array(rejected)],
                ["lang_pred", "score", "rejected"],
            )

    prediction = predict(text_or_empty(F.col("row")[text_col]))
    classified = with_column_no_pushdown(pack_row(docs), "prediction", prediction)
    field_names = classified.schema["prediction"].dataType.names
    return unpack_row(
        classified, {name: F.col("prediction")[name] for name in field_names}
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase each text and collapse each run of non-letter ASCII characters into one space."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" %b " % b" ".join(text.translate(_LETTERS_ONLY).split())
        for text in lowercased
    ]


def _build_compressor(dict_bytes: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(dict_bytes),
        write_content_size=0,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _select_best_compressor(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and margin of the best language compressor for each text.

    The last compressor is the no-language baseline. Its index is returned only when the language
    is undetermined.
    """
    undetermined_idx = len(compressors) - 1
    if not undetermined_idx:
        return np.zeros(len(texts), int), np.zeros(len(texts))
    row_indices, chunks = zip(
        *(
            (row_idx, text[start : start + _CHUNK_BYTES] + _PADDING)
            for row_idx, text in enumerate(_normalise_texts(texts))
            for start in range(0, len(text), _CHUNK_BYTES)
        )
    )
    frame_overhead = len(compressors[-1].compress(b""))
    sizes = np.array(
        [
            np.bincount(
                row_indices,
                [len(compressor.compress(chunk)) - frame_overhead for chunk in chunks],
            )
            for compressor in compressors
        ]
    )
    margin = np.maximum(1 - sizes[:-1].min(axis=0) / np.sort(sizes, axis=0)[1], 0)
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return (
        np.where(has_letter, sizes[:-1].argmin(axis=0), undetermined_idx),
        margin * has_letter,
    )
