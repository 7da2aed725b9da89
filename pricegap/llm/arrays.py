"""NumPy views of Arrow text columns, for vectorized processing within a task.

Ragged arrays are stored as flat values plus offsets (``bounds``): list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"

# Process text in blocks of this many bytes to keep intermediate arrays small.
BLOCK_BYTES = 1 << 20


class TextBuffer(NamedTuple):
    """A batch of texts stored as one contiguous byte buffer with offsets."""

    data: bytes
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts. ``ids`` index into ``vocabulary``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def to_text_buffer(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """Convert a string or binary column to a :class:`TextBuffer`, treating nulls as empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return TextBuffer(b"", np.zeros(1, np.int64))
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return TextBuffer(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])


def iter_row_slices(
    column: pa.Array, target_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a text column into slices of whole rows, about ``target_bytes`` each. Always yields at least one slice."""
    starts = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    boundaries = [0, *run_starts(starts // target_bytes)[1:].tolist(), len(column)]
    return map(slice, boundaries, boundaries[1:])


def byte_isin(data: bytes, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``values``."""
    return np.frombuffer(
        data.translate(bytes(byte in values for byte in range(256))), bool
    )


def split_words(
    texts: TextBuffer, separators: bytes = WHITESPACE, cuts: Sequence[int] = ()
) -> EncodedWords:
    """Tokenize each text on runs of ``separators``, also splitting before the byte offsets in ``cuts``."""
    in_word = ~byte_isin(texts.data, separators)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = continues_word[np.asarray(cuts, np.int64)] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts + 1)),
        pa.py_buffer(texts.data.translate(None, separators)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return EncodedWords(
        encoded.indices.to_numpy(),
        np.searchsorted(starts, texts.bounds),
        encoded.dictionary,
    )


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a binary column to a list of bytes. Several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: EncodedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ``width``-word shingles in text order, and their per-text offsets.

    Hashes are deterministic across processes. A text shorter than ``width`` words has one shingle of all its words,
    and a text with no words has none.
    """
    word_counts = np.diff(words.bounds)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(words.vocabulary)), np.uint64
    )
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = vocab_hashes[words.ids]
    hashes = padded[:-width].copy()
    for offset in range(1, width):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[offset : offset - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(run_start_mask(*columns))
