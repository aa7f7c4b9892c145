"""Working on text columns inside tasks: slices of bounded size, and words as hashes."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from beltline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

# The working arrays of a slice stay in the processor's cache.
SLICE_BYTES = 1 << 19
SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """A byte translation that lower-cases A-Z and turns ``separators`` into spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)
NON_LETTER_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation + string.digits
)

# Masks that keep the first 0 to 8 bytes of a little-endian number.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and ``text``, of the rows that have an id."""
    return docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")


def spare_name(purpose: str) -> str:
    """A name for a working column that clashes with none of the caller's."""
    return f"{purpose}_{uuid4().hex}"


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Consecutive runs of whole rows that hold about ``max_bytes`` of text each."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = [0, *(np.flatnonzero(np.diff(starts // max_bytes)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(cuts, cuts[1:])]


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, cut by the size of their ``text`` column."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            yield batch[rows]


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that runs ``compute``, which gives one value per text, slice by slice."""

    @arrow_udf(returns)
    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in slice_by_bytes(texts, slice_bytes)]
        )

    return over_slices


def concat_text_bytes(
    texts: pa.Array, alphabet: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """All texts as translated UTF-8 with a space before each, and the bounds of the rows.

    Null counts as empty. Spaces follow the last row, so that ``octets`` covers every position.
    """
    encoded = texts.fill_null("").cast(pa.large_binary())
    data = b" ".join([b"", *encoded.to_pylist(), b" " * 8]).translate(alphabet)
    return np.frombuffer(data, np.uint8), lengths_to_offsets(
        pc.binary_length(encoded).to_numpy() + 1
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each position on, as one little-endian number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end. Equal words have equal 64-bit hashes."""

    hashes: np.ndarray
    heads: np.ndarray  # the first eight bytes of each word
    starts: np.ndarray  # in bytes, within the word's own text
    sizes: np.ndarray  # in bytes
    bounds: np.ndarray  # of the texts, in words

    @property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return parent_indices(self.bounds)

    @property
    def remaining(self) -> np.ndarray:
        """How many words each word's text has from that word on."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            self.bounds[-1]
        )


def split_words(texts: pa.Array, alphabet: bytes = WHITESPACE_TRANSLATION) -> Words:
    """Split ``texts`` at the separators of ``alphabet``, ignoring the case of A-Z."""
    data, byte_bounds = concat_text_bytes(texts, alphabet)
    inside = data != SPACE
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]
    eight = sliding_uint64_view(data)
    heads = eight[starts] & PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(heads) + sizes.view(np.uint64) * GOLDEN_RATIO_64

    long = np.flatnonzero(sizes > 8)
    chunks = (sizes[long] - 1) // 8
    word = np.repeat(long, chunks)
    offset = 8 * concat_ranges(np.ones_like(chunks), chunks)
    tails = (
        eight[starts[word] + offset]
        & PREFIX_BYTE_MASKS[np.minimum(sizes[word] - offset, 8)]
    )
    np.add.at(hashes, word, mix64(mix64(tails) + offset.view(np.uint64)))

    bounds = np.searchsorted(starts, byte_bounds)
    own_starts = starts - np.repeat(byte_bounds[:-1] + 1, np.diff(bounds))
    return Words(hashes, heads, own_starts, sizes, bounds)


def split_normalized_words(texts: pa.Array) -> Words:
    """Words in lower case, in any script, and without ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION)
