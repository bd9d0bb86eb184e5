"""Words of whole texts as Arrow and NumPy arrays, many texts at a time.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of consecutive slices that together hold all texts, none cut."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()))
    numbers = np.cumsum(sizes) // SLICE_BYTES
    ends = np.append(np.flatnonzero(np.diff(numbers)) + 1, len(texts)) if len(texts) else []
    start = 0
    for end in ends:
        yield int(start), int(end - start)
        start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and how many of them each text has."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    of_text = np.asarray(pc.list_parent_indices(parts).filter(real))
    return words.filter(real), np.bincount(of_text, minlength=len(texts))


def word_numbers(words: pa.Array) -> np.ndarray:
    """A number for each word, equal for equal words of this call alone."""
    return np.asarray(words.dictionary_encode().indices).astype(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    """128 bits of every word as two columns, the same in every task."""
    coded = words.dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, coded.dictionary.cast(pa.binary()).to_pylist()))
    return np.frombuffer(digests, "<u8").reshape(-1, 2)[np.asarray(coded.indices)]


def joined(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """One text for each count, of so many of the words in order, joined by a space."""
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
