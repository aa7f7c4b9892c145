"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from beltline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    unpack_list_array,
    concat_ranges,
)
from beltline.llm.texts import slice_by_bytes

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
TOKEN_DTYPE = np.dtype("<u4")
# A digit is a standalone token, so it can delimit words that are encoded in the same call.
WORD_SEPARATOR = "7"
WORDS_PER_CALL = 200
SLICE_BYTES = 1 << 20
_TRAILING_PUNCTUATION_PATTERN = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?]+)$"
_PROBE_TEXT = " One word,  two\twords?!\n1777 a7b é.\vit's\f... \r"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split the ids into pieces of ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``token_ids``, which holds little-endian unsigned 32-bit ids. Only a document's last piece
    may be shorter. ``tokenizer_file`` uses the JSON format of the tokenizers library and only
    needs to exist on the driver. No special tokens are added.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Null ids and
    duplicate rows are preserved, empty input produces empty output, and other columns are ignored.
    """
    tokenizer_json = Tokenizer.from_file(tokenizer_file).to_str()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _encode_by_word
            if _supports_word_level_encoding(tokenizer)
            else _encode_full_texts
        )
        for batch in batches:
            for row_slice, ids, offsets in encode(tokenizer, batch["text"]):
                ids = np.insert(ids, offsets[1:], end_id)
                yield _build_pieces_batch(
                    batch["doc_id"][row_slice], ids, np.diff(offsets) + 1, max_tokens
                )
        # Python workers are reused, so release this memory for the executor's other tasks.
        pa.default_memory_pool().release_unused()

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, PIECES_SCHEMA
    )


EncodedSlices = Iterator[tuple[slice, np.ndarray, np.ndarray]]


def _encode_to_ids(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated ids and per-text counts, encoding one text per call to use one core."""
    encoded = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_DTYPE,
        )
        for text in texts
    ]
    return np.concatenate([np.empty(0, TOKEN_DTYPE), *encoded]), np.array(
        [*map(len, encoded)], np.int64
    )


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer drops whitespace and separates letters, digits and punctuation."""
    probe = pa.array([_PROBE_TEXT])
    if len(_encode_to_ids(tokenizer, [WORD_SEPARATOR])[0]) != 1:
        return False
    by_word, by_text = (
        next(encode(tokenizer, probe))
        for encode in (_encode_by_word, _encode_full_texts)
    )
    return np.array_equal(by_word[1], by_text[1])


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> EncodedSlices:
    for row_slice in slice_by_bytes(texts):
        ids, counts = _encode_to_ids(
            tokenizer, texts[row_slice].fill_null("").to_pylist()
        )
        yield row_slice, ids, lengths_to_offsets(counts)


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> EncodedSlices:
    """Encode each distinct word in a batch once. Several times faster than encoding full texts."""
    slices, words, offsets = slice_by_bytes(texts, SLICE_BYTES), [], []
    for row_slice in slices:
        chunk, chunk_offsets = unpack_list_array(
            pc.ascii_split_whitespace(texts[row_slice])
        )
        words.append(chunk.dictionary_encode())
        offsets.append(chunk_offsets)
    # Unify the per-slice dictionaries by dictionary-encoding their concatenation.
    unified = _dictionary_encode(
        pa.concat_arrays([chunk.dictionary for chunk in words])
    )
    index_maps = np.split(
        unified.indices.to_numpy(), np.cumsum([len(w.dictionary) for w in words])
    )
    words = [chunk.indices.to_numpy() for chunk in words]
    ids_by_word = _encode_words(tokenizer, unified.dictionary)
    for row_slice, chunk_indices, chunk_offsets, index_map in zip(
        slices, words, offsets, index_maps
    ):
        ids, id_offsets = unpack_list_array(ids_by_word.take(index_map[chunk_indices]))
        yield row_slice, ids.to_numpy(), id_offsets[chunk_offsets]


def _dictionary_encode(words: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode ``words`` and free the large hash table Arrow's allocator would retain."""
    pa.default_memory_pool().release_unused()
    encoded = words.dictionary_encode()
    pa.default_memory_pool().release_unused()
    return encoded


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids, splitting off trailing punctuation to deduplicate further."""
    words = pc.replace_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2")
    words = pc.replace_substring(words, WORD_SEPARATOR, f" {WORD_SEPARATOR} ")
    words, offsets = unpack_list_array(pc.ascii_split_whitespace(words))
    parts = _dictionary_encode(words)
    ids, counts = _encode_joined_words(tokenizer, parts.dictionary)
    ids, id_offsets = unpack_list_array(
        to_list_array(ids, lengths_to_offsets(counts)).take(parts.indices)
    )
    return to_list_array(ids, id_offsets[offsets])


def _encode_joined_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    (separator_id,), _ = _encode_to_ids(tokenizer, [WORD_SEPARATOR])
    parts = [_encode_to_ids(tokenizer, [])]
    for row_slice in slice_by_bytes(words):
        for word_batch in batched(words[row_slice].to_pylist(), WORDS_PER_CALL):
            ids, _ = _encode_to_ids(tokenizer, [WORD_SEPARATOR.join([*word_batch, ""])])
            word_ends = np.flatnonzero(ids == separator_id)
            if len(word_ends) == len(word_batch):
                parts.append(
                    (np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1)
                )
            else:  # The separator is itself one of the words, so encode them individually.
                parts.append(_encode_to_ids(tokenizer, list(word_batch)))
    ids, counts = zip(*parts)
    return np.concatenate(ids), np.concatenate(counts)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_tokens)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_idx] - piece_idx * max_tokens, max_tokens
    )
    packed_ids = [
        part.tobytes() for part in np.split(ids, np.cumsum(piece_lengths))[:-1]
    ]
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            piece_idx.astype(np.int32),
            piece_idx * max_tokens,
            piece_lengths,
            packed_ids,
        ],
        ["doc_id", "piece", "start", "length", "token_ids"],
    )
