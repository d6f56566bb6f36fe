"""PII detection using regular expressions for standard formats and a CRF for the rest.

The CRF uses only word shapes, such as `(ddd)` or `x.dd@x.x`, so it is language-independent. It
detects national phone numbers, IPv6 addresses, obfuscated or accented email addresses, and any
other formats in its labelled training data.
"""

import ipaddress
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnLike, as_column
from tallyfold.llm.arrays import rebatch_texts_by_bytes
from tallyfold.llm.corpus import text_or_empty
from tallyfold.llm.crf import Crf, PackedSequences

KINDS = ("email", "ip", "card", "phone")

# Standard formats. The first two patterns also consume non-matching runs, leaving `found` unset,
# to avoid rescanning a long run from each of its characters.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]+(?P<found>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"
    ),
    "ip": re.compile(r"[0-9]+(?P<found>\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"(?P<found>[0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(?P<found>\+[0-9][ ().0-9-]+[0-9])"),
}
_PATTERN_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}
_MODEL_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16)}

# A shape has one byte per character: x for a lowercase or non-ASCII letter, X for an uppercase
# letter and d for a digit. Other ASCII characters are unchanged.
_TO_SHAPE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(0xC0, 0x100)),
    b"x" * 26 + b"X" * 26 + b"d" * 10 + b"x" * 64,
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
# Matches a shape without surrounding punctuation, keeping a number's leading "+" or "(".
_CORE_PATTERN = re.compile(
    r"(?:\((?=\+?d+\)))?(?:\+(?=d))?[xXd](?:.*[xXd])?", re.DOTALL
)
_BATCH_BYTES = 4 * 2**20
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_model": pa.bool_(),
        }
    )
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class PiiModel:
    """A CRF with BIO labels: 0 is outside, `2k + 1` begins `kinds[k]` and `2k + 2` continues it."""

    kinds: tuple[str, ...]
    crf: Crf


def train_pii_model(
    labelled: DataFrame, *, max_examples: int = 5000, max_chars: int = 1000
) -> PiiModel:
    """Train a PII model on rows of `text` and labelled `spans`.

    Each span has a `kind` and `start` and `end` character offsets. Training uses up to
    `max_examples` rows, sampled by hash from texts of at most `max_chars` characters. Null texts
    and incomplete spans are skipped. A model trained on no examples detects nothing.
    """
    eligible = labelled.select("text", "spans").filter(F.length("text") <= max_chars)
    sample = eligible.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    spans = [
        [span for span in row_spans or [] if span and None not in span.values()]
        for row_spans in sample["spans"].to_pylist()
    ]
    kinds = (
        *KINDS,
        *sorted(
            {span["kind"] for row_spans in spans for span in row_spans} - set(KINDS)
        ),
    )
    shapes = _to_shapes(sample["text"])

    labels = []
    for shape, row_spans in zip(shapes, spans):
        words = list(_WORD_PATTERN.finditer(shape))
        tags = [0] * len(words)
        for span in row_spans:
            overlapping_indices = (
                word_index
                for word_index, word in enumerate(words)
                if word.start() < span["end"] and span["start"] < word.end()
            )
            for position, word_index in enumerate(overlapping_indices):
                tags[word_index] = 2 * kinds.index(span["kind"]) + (
                    2 if position else 1
                )
        labels += tags
    features, sequences, _ = _build_sequences(shapes)
    return PiiModel(
        kinds, Crf.fit(features, sequences, np.array(labels, int), 2 * len(kinds) + 1)
    )


def find_pii(docs: DataFrame, model: PiiModel, *, text_col: str = "text") -> DataFrame:
    """Add a `spans` column of detected PII to `docs`, replacing any existing column of that name.

    Each span has `kind`, `start`, `end` (exclusive, in code points) and `by_model`. Spans are
    sorted in the order of the model's kinds, then by start. Every valid regex match is a span.
    Model predictions are added unless they fall within a regex match or fail validation: a card
    must pass the Luhn check, an IP address must parse, and a phone number must have 7 to 15 digits.

    A null or empty text has no spans. Texts and lines may be any length. Only the text column is
    read, duplicate rows get the same result, and empty input returns no rows.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, by_model: boolean>>")
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts_by_bytes(batches, _BATCH_BYTES):
            yield _find_in_batch(texts, model)

    return docs.withColumn("spans", detect_spans(text_or_empty(text_col)))


def redact_spans(text: ColumnLike, spans: ColumnLike = "spans") -> Column:
    """Replace each span in the text with `<kind>`; overlapping spans share one placeholder."""
    text = as_column(text)

    def redact_span(acc: Column, span: Column) -> Column:
        text_before_span = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        appended = F.concat(
            acc["text"], text_before_span, F.format_string("<%s>", span["kind"])
        )
        redacted = F.when(span["start"] < acc["end"], acc["text"]).otherwise(appended)
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    return F.aggregate(
        F.array_sort(spans, lambda a, b: a["start"] - b["start"]),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_in_batch(texts: pa.Array, model: PiiModel) -> pa.Array:
    shapes = _to_shapes(texts)
    features, sequences, row_indices = _build_sequences(shapes)
    labels = model.crf.viterbi(features, sequences)
    labels_per_text = np.split(
        labels, np.searchsorted(row_indices, np.arange(1, len(texts)))
    )
    spans_per_text = []
    for text, shape, tags in zip(texts.to_pylist(), shapes, labels_per_text):
        pattern_spans = list(_find_pattern_spans(text, shape))
        spans = [(*span, False) for span in pattern_spans]
        if tags.any():
            pattern_mask = np.zeros(len(text), bool)
            for _, start, end in pattern_spans:
                pattern_mask[start:end] = True
            spans += [
                (kind, start, end, True)
                for kind, start, end in _labels_to_spans(shape, tags, model.kinds)
                if not pattern_mask[start:end].all()
                and _is_valid(kind, text[start:end], _MODEL_DIGIT_COUNTS)
            ]
        spans_per_text.append(
            sorted(spans, key=lambda span: (model.kinds.index(span[0]), span[1:]))
        )
    return pa.array(spans_per_text, _SPANS_TYPE)


def _find_pattern_spans(text: str, shape: str) -> Iterator[Span]:
    for kind, pattern in _PATTERNS.items():
        if ("@" if kind == "email" else "d") in shape:
            for match in pattern.finditer(text):
                if match["found"] and _is_valid(kind, match[0], _PATTERN_DIGIT_COUNTS):
                    yield kind, *match.span()


def _is_valid(kind: str, value: str, digit_counts: dict[str, range]) -> bool:
    if kind == "ip" and ":" not in value:
        octets = [octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", value)]
        return len(octets) == 4 and all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
    if kind == "ip":
        try:
            return bool(ipaddress.IPv6Address(value))
        except ValueError:
            return False
    if kind not in digit_counts:
        return True
    digits = re.sub("[^0-9]", "", value)
    return len(digits) in digit_counts[kind] and (kind != "card" or passes_luhn(digits))


def _labels_to_spans(
    shape: str, labels: np.ndarray, kinds: tuple[str, ...]
) -> Iterator[Span]:
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(shape)]
    kind_indices = (labels - 1) // 2
    is_start = (labels % 2 == 1) | (kind_indices != np.append(-2, kind_indices[:-1]))
    boundaries = np.append(np.flatnonzero(is_start), len(labels))
    for start, stop in zip(boundaries, boundaries[1:]):
        if labels[start] and (
            core := _CORE_PATTERN.search(
                shape, word_offsets[start][0], word_offsets[stop - 1][1]
            )
        ):
            yield kinds[kind_indices[start]], *core.span()


def _to_shapes(texts: pa.Array) -> list[str]:
    encoded = texts.cast(pa.binary()).to_pylist()
    return [
        text.translate(_TO_SHAPE, _CONTINUATION_BYTES).decode("ascii")
        for text in encoded
    ]


def _build_sequences(
    shapes: list[str],
) -> tuple[list[list[str]], PackedSequences, np.ndarray]:
    """Return features per distinct word shape, one sequence per line, and each word's row index."""
    lines = pc.split_pattern(pa.array(shapes, pa.string()), "\n")
    tokens = pc.ascii_split_whitespace(lines.flatten())
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    line_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return (
        [_extract_features(shape) for shape in words.dictionary.to_pylist()],
        PackedSequences(
            words.indices.to_numpy().astype(np.int64), np.bincount(line_indices)
        ),
        pc.list_parent_indices(lines).to_numpy()[line_indices],
    )


def _extract_features(shape: str) -> list[str]:
    match = _CORE_PATTERN.search(shape)
    if not match:
        return ["any", "marks alone", f"marks {shape[:2]}"]
    core = match[0].lower()
    digit_run_shape = re.sub("x+", "x", core)
    short_shape = re.sub("d+", "d", digit_run_shape)
    return [
        "any",
        f"outline {short_shape[:12]}",
        f"digit runs {digit_run_shape[:20]}",
        f"alphabet {''.join(sorted(set(core)))}",
        f"digits {min(core.count('d'), 20)}",
        f"after {shape[: match.start()][-1:]}",
        f"before {shape[match.end() :][:1]}",
        *(
            f"holds {symbol} {min(core.count(symbol), 4)}"
            for symbol in set(core) - {"x", "d"}
        ),
    ]
