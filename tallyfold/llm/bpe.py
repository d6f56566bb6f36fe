"""Byte-level BPE encoding and decoding, with a tree merge for long texts.

A long text is recursively split at its midpoint, regardless of word boundaries, and the leaf chunks
are encoded in separate tasks. The encodings are then merged pairwise up the same tree. Tokens near
a split may be wrong, so a window around it is re-encoded, doubling in size until its edges exactly
match both sides. This guarantees an exact result: a token sequence is the encoding of its text if
the same holds for every adjacent pair, and pre-tokenization needs only a few characters of context.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyfold.llm.arrays import (
    to_list_array,
    byte_lengths,
    join_as_bytes,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from tallyfold.llm.corpus import text_or_empty
from tallyfold.session import materialize, shuffle_partitions

_BATCH_BYTES = 4 * 2**20
_MAX_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 512
_ROWS_PER_DECODE = 256


class ByteBpe:
    """A byte-level BPE vocabulary loaded from a `tokenizers` JSON file.

    Any truncation and padding configured in the file is disabled. Special token strings in the
    input are encoded as those tokens, but no special tokens are added.
    """

    def __init__(self, path: str | os.PathLike) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        special_tokens = _validate_and_get_special_tokens(json.loads(config_json))
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        # The file stores visible Latin-1 bytes as is and maps the rest to U+0100 onwards.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        unicode_to_byte = dict(enumerate(remapped_bytes, 256))
        vocabulary = self._tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            is_special = token in special_tokens
            token_bytes[token_id] = (
                token.encode()
                if is_special
                else token.translate(unicode_to_byte).encode("l1")
            )
        self._spellings = pa.array(token_bytes, pa.binary())
        self._lengths = byte_lengths(self._spellings)
        self._inside_character = np.array(
            [b"\x80" <= token < b"\xc0" for token in token_bytes]
        )
        # Half a window must cover a special token plus the context that pre-tokenization needs.
        self._first_reach = 2 * (
            max((len(token.encode()) for token in special_tokens), default=0) + 20
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word is encoded once and cached."""
        content = join_as_bytes(texts)
        text_offsets = lengths_to_offsets(byte_lengths(texts))
        word_offsets = np.sort(
            np.concatenate([_find_safe_split_points(content), text_offsets]),
            kind="stable",
        )
        words = _to_string_array(content, word_offsets).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        token_offsets = ids_per_word.offsets.take(
            np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(token_offsets, ids_per_word.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        token_bytes = self._spellings.take(
            pa.array(flat_ids, mask=is_unknown)
        ).fill_null(b"")
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        joined = pc.binary_join(to_list_array(token_bytes, lengths), pa.scalar(b""))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the encodings of two texts into the encoding of their concatenation."""
        ids = np.concatenate([left, right])
        boundary = len(left)
        radius = self._first_reach
        while True:
            start = max(boundary - radius, 0)
            stop = min(boundary + radius, len(ids))
            while start and self._inside_character[ids[start]]:
                start -= 1
            while stop < len(ids) and self._inside_character[ids[stop]]:
                stop += 1
            old_ids = ids[start:stop]
            new_ids = self._encode_apart(
                [join_as_bytes(self._spellings.take(old_ids)).decode()]
            )
            margin = radius // 2
            left_matches = start == 0 or np.array_equal(
                old_ids[:margin], new_ids[:margin]
            )
            right_matches = stop == len(ids) or np.array_equal(
                old_ids[-margin:], new_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[stop:]])
            radius *= 2

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        uncached = words.filter(indices < 0)
        ids = self._encode_apart(uncached.to_numpy(zero_copy_only=False).tolist())
        offsets = np.searchsorted(
            lengths_to_offsets(self._lengths[ids]),
            lengths_to_offsets(byte_lengths(uncached)),
        )
        indices[indices < 0] = len(self._known_words) + np.arange(len(uncached))
        all_ids = pa.concat_arrays(
            [self._known_ids, to_list_array(ids, np.diff(offsets))]
        )
        if (
            all_ids.nbytes + self._known_words.nbytes + uncached.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached]),
                all_ids,
            )
        return all_ids.take(indices)

    def _encode_apart(self, texts: list[str]) -> np.ndarray:
        """Encode each text independently and return the concatenated token ids."""
        encodings = (
            self._tokenizer.encode(
                texts[start : start + _WORDS_PER_CALL],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteBpe,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = 16_384,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full text of each input row, returning `id` and `token_ids`.

    `round_trip` adds `packed_ids` (the ids as little-endian uint32) and `decoded` (the decoded
    text). Unlike calling `decode_documents`, this does not need a second Python worker.

    Texts are split into chunks of at most `leaf_chars` characters, which never affects the result.
    A null or empty text has no tokens. Ids may be null or duplicated, and rows are not
    deduplicated. Other columns are ignored, and an empty table yields no rows.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(_PickleByValue(vocabulary))
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    base_schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, token_ids array<int>"
    )
    schema = (
        f"{base_schema}, packed_ids binary, decoded string"
        if round_trip
        else base_schema
    )

    def build_output_batches(
        ids: pa.Array, token_ids: pa.ListArray
    ) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(ids), _ROWS_PER_DECODE):
            row_slice = slice(start, start + _ROWS_PER_DECODE)
            columns = {"id": ids[row_slice], "token_ids": token_ids[row_slice]}
            if round_trip:
                columns["packed_ids"] = _pack_token_ids(token_ids[row_slice])
                columns["decoded"] = broadcast_vocab.value.decode(token_ids[row_slice])
            yield pa.record_batch(columns)

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            yield from build_output_batches(
                batch["id"], broadcast_vocab.value.encode(batch["text"])
            )

    @F.arrow_udf("array<string>")
    def split_texts(batch: pa.Array) -> pa.Array:
        chunks = (_split_into_chunks(text.as_py(), leaf_chars) for text in batch)
        return pa.array(chunks, pa.list_(pa.string()))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            token_ids = broadcast_vocab.value.encode(batch["text"])
            yield batch.drop_columns("text").append_column("token_ids", token_ids)

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        level = [ids.values.to_numpy() for ids in chunks.sort_by("leaf")["token_ids"]]
        while len(level) > 1:
            level = list(
                map(broadcast_vocab.value.concatenate, level[::2], level[1::2])
            )
        merged = to_list_array(level[0], [len(level[0])])
        return pa.Table.from_batches(
            build_output_batches(chunks["id"].combine_chunks()[:1], merged)
        )

    long_texts = materialize(
        texts.filter(is_long).withColumn("tree", F.monotonically_increasing_id())
    )
    long_encoded = (
        long_texts.select(
            "tree", F.posexplode(split_texts("text")).alias("leaf", "text"), "id"
        )
        .repartition(shuffle_partitions(spark), "tree", "leaf")
        .mapInArrow(encode_chunks, f"tree bigint, leaf int, {base_schema}")
        .groupBy("tree")
        .applyInArrow(merge_chunks, schema)
    )
    return (
        texts.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(long_encoded)
    )


def decode_documents(
    encoded: DataFrame,
    vocabulary: ByteBpe,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each row's token ids into `text_col`, replacing any existing column of that name.

    Special tokens are kept in the output. A null or empty list decodes to an empty string, null and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        _PickleByValue(vocabulary)
    )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _ROWS_PER_DECODE):
                yield broadcast_vocab.value.decode(ids.slice(start, _ROWS_PER_DECODE))

    return encoded.withColumn(text_col, decode(ids_col))


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        (row.values.to_numpy().astype("<u4").tobytes() for row in ids), pa.binary()
    )


class _PickleByValue:
    """Wrapper that unpickles to `value`, even on workers without this package installed."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def _split_into_chunks(text: str, leaf_chars: int) -> list[str]:
    num_chunks = 1 << ((len(text) - 1) // leaf_chars).bit_length()
    offsets = (len(text) * i // num_chunks for i in range(num_chunks + 1))
    return [text[start:stop] for start, stop in pairwise(offsets)]


def _find_safe_split_points(content: bytes) -> np.ndarray:
    """Return the offsets of spaces that follow a character known not to be whitespace.

    No token spans such an offset. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
    """
    data = np.frombuffer(b"   " + content, np.uint8)
    spaces = np.flatnonzero(data[3:] == 32)
    third_last = data[spaces]
    second_last = data[spaces + 1]
    last = data[spaces + 2]
    is_unsafe = (
        (last <= 32)
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    return spaces[~is_unsafe]


def _to_string_array(content: bytes, offsets: np.ndarray) -> pa.StringArray:
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(content)
    )


def _validate_and_get_special_tokens(config: dict) -> set[str]:
    """Validate that the tokenizer encodes input bytes unmodified, and return its added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["model"].get("type") != "BPE"
        or config["model"].get("dropout")
        or config["model"].get("ignore_merges")
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
            for t in added_tokens
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be joined exactly")
    return {token["content"] for token in added_tokens}
