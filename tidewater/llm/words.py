"""Words of many texts at once, as Arrow and NumPy arrays.

A word is a run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``most`` bytes (a longer text is a slice of its own); nulls become empty."""
    texts = pc.fill_null(texts, "")
    for first, last in slices_of(pc.binary_length(texts).to_numpy(zero_copy_only=False), most):
        yield texts.slice(first, last - first)


def slices_of(sizes: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """``(first, last)`` of consecutive slices of at most ``most`` in sum; a larger one is a slice of its own."""
    ends, first = np.cumsum(sizes, dtype=np.int64), 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield first, last
        first = last


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``(vocabulary, codes, starts)``: text ``i`` has the words ``vocabulary[codes[starts[i]:starts[i + 1]]]``."""
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    if "" in vocabulary:  # before leading and after trailing white space
        real = codes != vocabulary.index("")
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return vocabulary, codes, starts


def gather_runs(values: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[first[i]:first[i] + lengths[i]]``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(first - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each text's ``values``, where text ``i`` has those from ``starts[i]`` to ``starts[i + 1]``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[starts])


def in_batches(measure, texts: pa.Array) -> pa.Array:
    """``measure`` applied slice by slice, so that memory follows the slice and not the batch."""
    parts = [measure(part) for part in text_slices(texts)]
    return pa.concat_arrays(parts) if parts else measure(pc.fill_null(texts, ""))
