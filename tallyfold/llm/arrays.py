"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_ROWS = 2**16


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into batches with about `size` bytes in the column `text`.

    A batch exceeds `size` by less than one row, and has at most `MAX_BATCH_ROWS` rows.
    """
    least_per_row = -(-size // MAX_BATCH_ROWS)
    waiting, room = [], size
    for batch in batches:
        ends = lengths_to_offsets(
            np.maximum(byte_lengths(batch["text"]), least_per_row)
        )
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, ends[start] + room)), len(batch))
            waiting.append(batch.slice(start, stop - start))
            room -= ends[stop] - ends[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(waiting)
                waiting, room = [], size
                pa.default_memory_pool().release_unused()
    if waiting:
        yield pa.concat_batches(waiting)


def rebatch_texts_by_bytes(
    batches: Iterable[pa.Array], size: int
) -> Iterator[pa.Array]:
    """`sized_batches` for bare arrays of texts."""
    named = (pa.record_batch({"text": texts}) for texts in batches)
    return (batch["text"] for batch in rebatch_by_bytes(named, size))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def join_as_bytes(texts: pa.Array, separator: bytes = b"") -> bytes:
    """The UTF-8 bytes of all texts, none of them null, with `separator` between them."""
    as_one_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(as_one_list, pa.scalar(separator))[0].as_py()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts with A to Z lower-cased, and the row that each comes from."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat = pieces.flatten()
    is_word = pc.not_equal(flat, "")
    rows = pc.list_parent_indices(pieces).filter(is_word)
    return flat.filter(is_word).dictionary_encode(), rows.to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value and length of each run of equal neighbours."""
    is_border = np.ones(len(values) + 1, bool)
    is_border[1:-1] = values[1:] != values[:-1]
    borders = np.flatnonzero(is_border)
    return values[borders[:-1]], borders[1:] - borders[:-1]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
