"""Approximate search for a bounded set of word sequences inside texts, by edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each
step emits the current word, and a hash of the word and step decides whether to advance. Two walks
misaligned by an edit realign by chance and then stay aligned, so a small edit distance maps to a
small Hamming distance. Sampling a few steps of a walk gives a locality-sensitive hash (LSH) key.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from beltline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    sorted_unique,
    top_bits,
    window_hashes,
)
from beltline.llm.chaining import merge_spans
from beltline.llm.texts import Words, split_normalized_words

# Longer items are split into parts; at least one part has at most the item's overall edit rate.
MAX_PART_WORDS = 64
# Supported window widths. Each part is indexed by its prefix, using the largest width that fits.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 7, 10, 12, 15, 20, 25, 30, 35, 40, 45, 50, 55, 60)
STEPS_PER_WORD = 1.6
SAMPLED_STEPS = 4
KEYS_PER_WALK = 4
MAX_WALKS = 256
CALIBRATION_TRIALS = 400
WALK_BATCH_SIZE = 1 << 15


class BitmapFilter:
    """An approximate membership filter for 64-bit hashes, with no false negatives."""

    def __init__(self, hashes: np.ndarray):
        self._bits = (64 * len(hashes) + 64).bit_length()
        slots = top_bits(hashes, self._bits)
        self._bitmap = np.zeros(1 << self._bits - 3, np.uint8)
        np.bitwise_or.at(self._bitmap, slots >> 3, (1 << (slots & 7)).astype(np.uint8))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask that is False for hashes that are definitely absent."""
        slots = top_bits(hashes, self._bits)
        return (self._bitmap[slots >> 3] >> (slots.astype(np.uint8) & 7) & 1).view(bool)


@dataclass(frozen=True)
class CgkWalks:
    """Independent CGK walks over windows of ``width`` words, and the steps sampled from them."""

    width: int
    moves: np.ndarray  # 0 or 1, indexed by [step, walk, low byte of the word hash]
    samples: np.ndarray  # Sampled steps, indexed by [position in key, walk, key]

    def __len__(self) -> int:
        return self.moves.shape[1]

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute LSH keys for the windows at ``starts``, indexed by [walk, key, window]."""
        windows = words[starts[:, None] + np.arange(self.width)]
        # Zero-pad each window, since a walk can advance past its end.
        windows = np.pad(windows, ((0, 0), (0, len(self.moves) - self.width)))
        symbols = windows.ravel()
        walk_ids = np.arange(len(self))[:, None]
        low_bytes = symbols.astype(np.uint8)

        window_offsets = np.arange(len(starts)) * windows.shape[1]
        positions = np.zeros((len(self.moves), len(self), len(starts)), np.uint8)
        for step, moves in enumerate(self.moves[:-1]):
            current_bytes = low_bytes.take(window_offsets + positions[step])
            positions[step + 1] = positions[step] + moves.take(
                256 * walk_ids + current_bytes
            )

        keys = np.arange(self.samples[0].size, dtype=np.uint64).reshape(
            len(self), -1, 1
        )
        for steps in self.samples:
            keys = (
                keys * GOLDEN_RATIO_64
                + symbols.take(window_offsets + positions[steps, walk_ids])
            ) * GOLDEN_RATIO_64
        return keys


def calibrate_walks(
    width: int, num_edits: int, recall: float, rng: np.random.Generator
) -> CgkWalks:
    """Return enough walks to reach the target ``recall`` on windows with ``num_edits`` edits.

    Recall is measured on random sequences with random insertions, deletions and substitutions.
    As in a real search, any window that starts near a match can detect it.
    """
    num_steps = max(width, round(STEPS_PER_WORD * width))
    strata = np.linspace(0, num_steps, SAMPLED_STEPS + 1)[:, None, None]
    shape = SAMPLED_STEPS, MAX_WALKS, KEYS_PER_WALK
    samples = rng.uniform(strata[:-1], strata[1:], shape).astype(np.int64)
    moves = rng.integers(0, 2, (num_steps, MAX_WALKS, 256), np.uint8)

    def slice_walks(start: int, end: int) -> CgkWalks:
        return CgkWalks(width, moves[:, start:end].copy(), samples[:, start:end].copy())

    length = width + 2 * num_edits + 2
    originals = rng.integers(1, 1 << 63, (CALIBRATION_TRIALS, length), np.uint64)
    edited = np.array(
        [_apply_random_edits(words, width, num_edits, rng) for words in originals]
    )
    starts = np.arange(CALIBRATION_TRIALS) * length + 1
    matched = np.zeros(CALIBRATION_TRIALS, bool)
    for num_walks in range(4, MAX_WALKS + 1, 4):
        walks = slice_walks(num_walks - 4, num_walks)
        original_keys = walks.keys(originals.ravel(), starts)
        for shift in (-1, 0, 1):
            matched |= (
                walks.keys(edited.ravel(), starts + shift) == original_keys
            ).any(axis=(0, 1))
        if matched.mean() >= recall:
            return slice_walks(0, num_walks)
    raise ValueError(
        f"a recall of {recall} is out of reach with {num_edits} edits in {width} words"
    )


def _apply_random_edits(
    words: np.ndarray, width: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``words`` with random edits within positions 1 through ``width``."""
    edited = words.tolist()
    for position in sorted(rng.permutation(width)[:num_edits] + 1, reverse=True):
        num_deleted, num_inserted = ((0, 1), (1, 0), (1, 1))[rng.integers(3)]
        edited[position : position + num_deleted] = rng.integers(
            1, 1 << 63, num_inserted
        ).tolist()
    return np.array([*edited, *[0] * num_edits][: len(words)], np.uint64)


class WindowTable:
    """An LSH table for all parts indexed with the same window width."""

    def __init__(
        self, walks: CgkWalks, max_edits: int, words: np.ndarray, starts: np.ndarray
    ):
        self.walks, self.edits = walks, max_edits
        keys, part_starts = zip(*self._keyed(words, starts))
        part_starts = np.concatenate(
            [
                np.resize(batch_starts, len(batch_keys))
                for batch_keys, batch_starts in zip(keys, part_starts)
            ]
        )
        order = np.argsort(keys := np.concatenate(keys))
        self._keys = keys[order]
        self._parts = part_starts[order].astype(np.int32)
        self._known = BitmapFilter(keys)

    def _keyed(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        batch_size = max(1, WALK_BATCH_SIZE // len(self.walks))
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            yield self.walks.keys(words, batch_starts).ravel(), batch_starts

    def collisions(
        self, words: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(window_start, part_start)`` for each window and part that share an LSH key."""
        for keys, batch_starts in self._keyed(words, starts):
            candidates = np.flatnonzero(self._known.may_hold(keys))
            bucket_starts = np.searchsorted(self._keys, keys[candidates])
            bucket_sizes = (
                np.searchsorted(self._keys, keys[candidates], "right") - bucket_starts
            )
            window_starts = np.repeat(
                batch_starts[candidates % len(batch_starts)], bucket_sizes
            )
            pairs = sorted_unique(
                window_starts << 32
                | self._parts[concat_ranges(bucket_starts, bucket_sizes)]
            )
            yield from zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())


class CgkIndex:
    """An index for fuzzy matching of items in texts, within ``max_edit_rate`` edits per word."""

    def __init__(
        self, items: pa.Array, max_edit_rate: float, recall: float, seed: int = 0
    ):
        words = split_normalized_words(items)
        self._words = words.hashes
        self._bounds = words.bounds
        self._rate = max_edit_rate
        self._vocabulary = BitmapFilter(sorted_unique(mix64(words.hashes)))
        self._bigrams = BitmapFilter(sorted_unique(window_hashes(words.hashes, 2)))

        lengths = np.diff(words.bounds)
        part_counts = -(-lengths // MAX_PART_WORDS)
        item_idx = np.repeat(np.arange(len(items)), part_counts)
        part_idx = concat_ranges(0 * part_counts, part_counts)
        starts, ends = (
            words.bounds[item_idx]
            + lengths[item_idx] * [part_idx, part_idx + 1] // part_counts[item_idx]
        )
        widths = np.take(
            WINDOW_WIDTHS, np.searchsorted(WINDOW_WIDTHS, ends - starts, "right") - 1
        )
        self._tables = []
        for width in sorted_unique(widths).tolist():
            max_edits = self._allowance((ends - starts)[widths == width].max())
            walks = calibrate_walks(
                width, max_edits, recall, np.random.default_rng([seed, width])
            )
            self._tables.append(
                WindowTable(walks, max_edits, words.hashes, starts[widths == width])
            )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, item, edit distance, end word offset) for each pair's first best match."""
        words = split_normalized_words(texts)
        spans_by_item = defaultdict(list)
        padded = np.pad(words.hashes, (0, MAX_PART_WORDS))
        for table, starts in self._viable_windows(words):
            for start, part_start in table.collisions(padded, starts):
                item_idx = int(self._bounds.searchsorted(part_start, "right")) - 1
                item_start, item_end = self._bounds[item_idx : item_idx + 2].tolist()
                shift = start - part_start
                margin = self._allowance(item_end - item_start) + table.walks.width
                spans_by_item[item_idx].append(
                    (max(0, item_start + shift - margin), item_end + shift + margin)
                )

        best_matches = {}
        for item_idx, spans in spans_by_item.items():
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            for text_idx, start, end in _split_spans_by_text(
                merge_spans(spans), words.bounds
            ):
                distance, match_end = find_best_match(
                    pattern, words.hashes[start:end].tolist()
                )
                candidate = distance, start + match_end - int(words.bounds[text_idx])
                if distance <= self._allowance(len(pattern)):
                    best_matches[text_idx, item_idx] = min(
                        candidate, best_matches.get((text_idx, item_idx), candidate)
                    )
        return (pair + candidate for pair, candidate in sorted(best_matches.items()))

    def _allowance(self, length: int) -> int:
        return int(self._rate * length + 1e-9)

    def _viable_windows(self, words: Words) -> Iterator[tuple[WindowTable, np.ndarray]]:
        """Yield each table with the start offsets of the candidate windows to embed.

        An edit introduces at most one unknown word and two unknown bigrams. A window with more
        than its edit budget allows cannot start a match, so pruning it does not reduce recall.
        """
        # Padding past the end counts as known.
        unknown_word_cumsum, unknown_bigram_cumsum = (
            lengths_to_offsets(np.pad(~is_known, (0, MAX_PART_WORDS))).astype(np.uint8)
            for is_known in (
                self._vocabulary.may_hold(mix64(words.hashes)),
                self._bigrams.may_hold(window_hashes(words.hashes, 2)),
            )
        )
        num_words = len(words.hashes)
        for table in self._tables:
            width = table.walks.width
            # The uint8 cumulative sums overflow, but their differences over a window are exact.
            unknown_bigrams = (
                unknown_bigram_cumsum[width - 1 : width - 1 + num_words]
                - unknown_bigram_cumsum[:num_words]
            )
            unknown_words = (
                unknown_word_cumsum[width : width + num_words]
                - unknown_word_cumsum[:num_words]
            )
            starts = np.flatnonzero(
                (unknown_bigrams <= 2 * table.edits) & (unknown_words <= table.edits)
            )
            if len(starts):
                yield table, starts


def _split_spans_by_text(
    spans: list[tuple[int, int]], offsets: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Split word spans at text boundaries, yielding ``(text_idx, start, end)``."""
    for start, end in spans:
        start_idx = offsets.searchsorted(start, "right") - 1
        end_idx = offsets[:-1].searchsorted(end)
        for text_idx in range(start_idx, end_idx):
            yield text_idx, max(start, int(offsets[text_idx])), min(
                end, int(offsets[text_idx + 1])
            )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers's bit-parallel algorithm (1999), which stores one column of the dynamic programming
    table as bit vectors of its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask & ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = full_mask & (horiz_neg | ~(diag_zero | horiz_pos))
        vert_neg = horiz_pos & diag_zero
        if distance < best_match[0]:
            best_match = distance, end
    return best_match
