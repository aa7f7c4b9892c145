"""Align documents that share a seed, to find duplicates that its first occurrence does not cover.

1. Seeds are grouped by the cell (a fixed-size word range of one document) where they first occur.
2. Each occurrence yields a context: the words around its seeds, positioned so that equal seeds
   share a column. Identical contexts are exact duplicates, so only the first document's are kept.
   A streak (consecutive repeats of a word or short phrase and its seeds) yields a single context.
3. A cell's contexts are partitioned into tiles of bounded size, so that any two share some tile.
4. A context is aligned with every earlier one that shares a seed and enough n-grams with it to
   remove additional words. Two streaks are aligned once for every relative shift.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    greatest,
    least,
    rank,
    struct,
    xxhash64,
)

from beltline.llm import chaining
from beltline.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    unpack_list_array,
    parent_indices,
    concat_ranges,
    row_sums,
    run_starts,
    sorted_unique,
    stable_sort,
    window_hashes,
)
from beltline.llm.chaining import MAX_EDIT_WORDS, RESYNC_WORDS, SKIPS
from beltline.llm.texts import Words, split_batches_by_size, split_words
from beltline.operators.joins import broadcast_if_small
from beltline.sources.storage import MaterializationScope, release_shuffles

# A context's seeds within one cell are stored as a single 64-bit mask.
CELL_WORDS = 64
# Longer streaks are split across several contexts to bound the context width.
STREAK_WORDS = 64
# Small tiles are searched together, in batches of roughly this many contexts.
BATCH_ROWS = 1024
# Approximate number of context pairs extended per batch.
BATCH_PAIRS = 1 << 14
# Grid rows processed per chunk, sized to fit in the CPU cache.
CACHED_ROWS = 256
# Size of the hash table that marks one context's n-grams. Must be a power of two.
RUN_SLOTS = 1 << 12
SEED_LOCATIONS_DDL = (
    "array<struct<source_id: long, cell: int, seeds: long, offset: int>>"
)
_CELL_KEY = ["source_id", "cell"]
_CHAINS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "links": pa.list_(pa.list_(pa.int32())),
    }
)
_CONTEXT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "cell": pa.int32(),
        "seeds": pa.int64(),
        "repeats": pa.int32(),
        "period": pa.int32(),
        "indent": pa.int32(),
        "words": pa.binary(),
        "offsets": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class SharedSeedSearch:
    """Finds passages that two documents share within ``reach`` words of a common seed."""

    min_words: int
    min_similarity: float
    seed_words: int
    tile_rows: int

    @property
    def reach(self) -> int:
        """Words of context per side of a seed, as also used in chaining to its first occurrence."""
        return 2 * self.min_words

    def requests(self, occurrences: pa.RecordBatch) -> pa.Table:
        """Group seed occurrences into a list of locations (``places``) per document.

        Each location has a cell's ``seeds`` bitmask and the word ``offset`` of grid column 0.
        """
        doc_ids, start, source_ids, source_start = (
            occurrences[name].to_numpy()
            for name in ("doc_id", "start", "source_id", "source_start")
        )
        cells, bits = np.divmod(source_start, CELL_WORDS)
        keys = doc_ids, source_ids, cells, start - bits - self.reach
        order = np.lexsort(keys[::-1])
        group_starts = np.flatnonzero(
            np.any([run_starts(key[order]) for key in keys], axis=0)
        )
        seeds = np.bitwise_or.reduceat(np.int64(1) << bits[order], group_starts)
        doc_ids, source_ids, cells, offsets = (key[order[group_starts]] for key in keys)
        locations = to_struct_array(
            source_id=source_ids, cell=cells, seeds=seeds, offset=offsets
        )
        bounds = np.append(np.flatnonzero(run_starts(doc_ids)), len(doc_ids))
        return pa.table(
            {"doc_id": doc_ids[bounds[:-1]], "places": to_list_array(locations, bounds)}
        )

    def chains(self, requests_df: DataFrame, scope: MaterializationScope) -> DataFrame:
        """Return the ``links`` from ``doc_id`` to ``source_id``, given requests and their texts."""

        def extract_contexts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._surroundings, split_batches_by_size(batches))

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tiles in _batch_slices(
                    batch["holders"].value_lengths().to_numpy(), BATCH_ROWS
                ):
                    yield _to_record_batch(
                        list(self._search(batch[tiles])), _CHAINS_SCHEMA
                    )

        contexts_df = requests_df.mapInArrow(
            extract_contexts,
            "doc_id long, source_id long, cell int, seeds long, repeats int, period int, "
            "indent int, words binary, offsets array<int>",
        )
        digest = xxhash64(*_CELL_KEY, "seeds", "repeats", "period", "indent", "words")
        spark = requests_df.sparkSession
        with MaterializationScope(spark) as local_scope:
            deduplicated_df = local_scope.keep(
                contexts_df.withColumn("digest", digest)
                .withColumn(
                    "rank", rank().over(Window.partitionBy("digest").orderBy("doc_id"))
                )
                .filter("rank = 1")
                .drop("rank")
            )
            tiles_df = self._tiles(deduplicated_df)
            release_shuffles(spark)
            chains_df = tiles_df.mapInArrow(
                search_tiles, "doc_id long, source_id long, links array<array<int>>"
            )
            return scope.keep(chains_df.distinct())

    def _surroundings(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Extract the hashed ``words`` around each streak, starting at grid column ``indent``."""
        words = split_words(batch["text"])
        texts = np.split(words.hashes.astype("<u4"), words.bounds[1:-1])
        ids = batch["doc_id"].to_pylist()
        offsets = defaultdict(list)
        for row, *cell, seeds, offset, repeats, period in self._streaks(
            words, batch["places"]
        ):
            bits = seeds % (1 << CELL_WORDS)
            first = max(offset + (bits & -bits).bit_length() - 1, 0)
            last = offset + (repeats - 1) * period + bits.bit_length() - 1
            context = texts[row][
                first : last + self.seed_words + 2 * self.reach
            ].tobytes()
            offsets[
                ids[row], *cell, seeds, repeats, period, first - offset, context
            ].append(offset)
        return _to_record_batch(
            [(*key, value) for key, value in offsets.items()], _CONTEXT_SCHEMA
        )

    def _streaks(self, words: Words, locations: pa.Array) -> list[list[int]]:
        """Return each streak's row, first location, repeat count and period in words."""
        locations, bounds = unpack_list_array(locations)
        fields = (
            locations.field(name).to_numpy() for name in (*_CELL_KEY, "seeds", "offset")
        )
        table = np.array([parent_indices(bounds), *fields])
        table = table[:, np.lexsort(table[::-1])]
        rows, *_, seeds, offsets = table
        loc_idx, bit = np.nonzero(_unpack_bits(seeds))
        starts = (words.bounds[rows] + offsets + self.reach)[loc_idx] + bit

        # Texts with the same ID share their locations, so bounds-check each against its own text.
        valid = np.ones(len(rows), bool)
        valid[loc_idx[starts + self.seed_words > words.bounds[rows + 1][loc_idx]]] = (
            False
        )
        steps = np.diff(offsets, prepend=0)
        steps[
            np.diff(table[:-1], prepend=-1).any(axis=0)
            | (steps > self.seed_words)
            | ~valid
        ] = 0
        loc_idx, starts = loc_idx[steps[loc_idx] > 0], starts[steps[loc_idx] > 0]
        for word_idx in range(self.seed_words):
            positions = starts + word_idx
            steps[
                loc_idx[
                    words.hashes[positions] != words.hashes[positions - steps[loc_idx]]
                ]
            ] = 0

        table = table[:, valid]
        offsets = offsets[valid]
        steps = steps[valid]
        prev_steps = np.roll(steps, 1)
        is_new = (steps == 0) | ((prev_steps != 0) & (prev_steps != steps))
        is_new |= run_starts(
            (offsets - offsets[is_new][np.cumsum(is_new) - 1]) // STREAK_WORDS
        )
        streak_starts = np.flatnonzero(is_new)
        repeats = np.diff(streak_starts, append=len(is_new))
        periods = steps[streak_starts + repeats - 1] * (repeats > 1)
        return np.vstack((table[:, streak_starts], repeats, periods)).T.tolist()

    def _tiles(self, contexts_df: DataFrame) -> DataFrame:
        """Hash each cell's contexts into blocks of about half a tile; return a row per block pair."""
        oversized_df = (
            contexts_df.groupBy(_CELL_KEY)
            .count()
            .filter(f"count > {self.tile_rows}")
            .selectExpr(
                *_CELL_KEY, f"int(ceil(2 * count / {self.tile_rows})) AS blocks"
            )
        )
        tile_key = [*_CELL_KEY, "low", "high"]
        context = struct(
            *(name for name in _CONTEXT_SCHEMA.names if name not in _CELL_KEY)
        )
        return (
            contexts_df.join(
                broadcast_if_small(oversized_df.hint("rebalance")), _CELL_KEY, "left"
            )
            .fillna(2, ["blocks"])
            .withColumn("own", expr("int(pmod(digest, blocks))"))
            .withColumn(
                "other", explode(expr("array_remove(sequence(0, blocks - 1), own)"))
            )
            .withColumns(
                {"low": least("own", "other"), "high": greatest("own", "other")}
            )
            .repartition(*tile_key)
            .groupBy(tile_key)
            .agg(collect_list(context).alias("holders"))
        )

    def _search(self, tiles: pa.RecordBatch) -> Iterator[tuple]:
        """Yield chains that remove words missed by exact matches and seeds' first occurrences."""
        contexts, bounds = unpack_list_array(tiles["holders"])
        tile_ids = parent_indices(bounds)
        contexts = contexts.take(
            np.lexsort((contexts.field("doc_id").to_numpy(), tile_ids))
        )
        grid = _Grid(contexts, tile_ids, self.reach, self.seed_words)

        offsets, offset_bounds = unpack_list_array(contexts.field("offsets"))
        offsets = offsets.to_numpy().tolist()
        first_ids = tiles["source_id"].to_numpy()[tile_ids]
        first_offsets = tiles["cell"].to_numpy()[tile_ids] * CELL_WORDS - self.reach
        for row, other, links in self._alignments(grid):
            other_offset = min(offsets[offset_bounds[other] : offset_bounds[other + 1]])
            is_first = (grid.ids[other], other_offset) == (
                first_ids[row],
                first_offsets[row],
            )
            if not is_first or grid.periods[row] or grid.periods[other]:
                for offset in offsets[offset_bounds[row] : offset_bounds[row + 1]]:
                    doc_links = [
                        (x + offset, y + other_offset, length) for x, y, length in links
                    ]
                    yield grid.ids[row], grid.ids[other], doc_links

    def _alignments(
        self, grid: "_Grid"
    ) -> Iterator[tuple[int, int, list[chaining.Match]]]:
        """Yield the row, earlier row and links of each alignment that removes additional words.

        The candidates for each of a row's n-grams are tried in growing batches. An untried one
        can only share n-grams whose posting lists are not exhausted, so the search stops once
        those cannot remove more words. A row's most frequent n-grams are skipped entirely, as
        long as they cannot remove anything on their own.
        """
        removed = _dilate_right(grid.repeated(self.min_words), self.min_words)
        index = _Runs(grid, min(RESYNC_WORDS, self.seed_words))

        def filter_active_rows(rows: np.ndarray, num_tried: int) -> np.ndarray:
            active_chunks = (
                chunk[
                    self._adds(index.left(chunk, num_tried), index.size, removed[chunk])
                ]
                for chunk in _parts(rows)
            )
            return np.concatenate([rows[:0], *active_chunks])

        max_postings, rows, high = (
            np.zeros(len(removed), np.int32),
            np.arange(len(removed)),
            0,
        )
        while len(rows := filter_active_rows(rows, high)):
            max_postings[rows] = high = _grow_batch_size(high)

        rows, low = np.flatnonzero(max_postings), 0
        while len(rows):
            for pairs in index.pairs(rows, low, _grow_batch_size(low), max_postings):
                for shifts in grid.shifts(
                    *self._promising(grid, index, removed, *pairs)
                ):
                    for row, other, *shift, first, last in self._long(
                        grid, index, removed, shifts
                    ):
                        if removed[row, first:last].all():
                            continue
                        links = self._aligned(grid, row, other, *shift)
                        spans = chaining.extract_passages(
                            links, self.min_words, self.min_similarity
                        )
                        if not all(
                            removed[row, start:end].all() for start, end in spans
                        ):
                            yield row, other, links
                        for start, end in spans:
                            removed[row, start:end] = True
            low = _grow_batch_size(low)
            rows = filter_active_rows(rows[max_postings[rows] > low], low)

    def _promising(
        self,
        grid: "_Grid",
        index: "_Runs",
        removed: np.ndarray,
        rows: np.ndarray,
        others: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep pairs that share a seed, except streaks that cannot remove more at any shift."""
        mask = grid.seeds[rows] & grid.seeds[others] != 0
        for idx in _parts(
            np.flatnonzero(mask & (grid.periods[rows] + grid.periods[others] > 0))
        ):
            mask[idx] = False
            other_starts = index.shared(
                others[idx], rows[idx], index.earlier[rows[idx]] > 0
            )
            first, last = _outer_run_bounds(other_starts, index.size)
            long_enough = last - first >= int(self.min_similarity * self.min_words)
            idx = idx[long_enough]
            other_starts = other_starts[long_enough]
            row_starts = index.shared(rows[idx], others[idx], other_starts)
            mask[idx] = self._adds(row_starts, index.size, removed[rows[idx]])
        return rows[mask], others[mask]

    def _long(
        self, grid: "_Grid", index: "_Runs", removed: np.ndarray, shifts: np.ndarray
    ) -> list[list[int]]:
        """Return the ``shifts`` whose seeds extend to ``min_words``, with their column ranges.

        Shifts whose range is already fully ``removed`` are dropped.
        """
        rows, others, shift, other_shift, extra_words = shifts
        first = np.zeros_like(rows)
        last = np.full_like(rows, grid.shape[1])
        if index.size == RESYNC_WORDS:
            start, end = _outer_run_bounds(
                _unpack_bits(grid.seeds[rows] & grid.seeds[others]), self.seed_words
            )
            start = self.reach + start
            end = self.reach + end + extra_words - index.size
            first = index.follow(rows, others, start + shift, start + other_shift, -1)
            last = (
                index.follow(rows, others, end + shift, end + other_shift, 1)
                + index.size
            )
        selected = np.flatnonzero(last - first >= self.min_words)
        selected = selected[
            _has_gap(removed[rows[selected]], first[selected], last[selected])
        ]
        return np.vstack((shifts, first, last)).T[selected].tolist()

    def _aligned(
        self,
        grid: "_Grid",
        row: int,
        other: int,
        shift: int,
        other_shift: int,
        extra_words: int,
    ) -> list[chaining.Match]:
        """Extend two contexts' shared seeds and return the matching runs in grid columns."""
        starts = [
            self.reach + bit for bit in _bits(int(grid.seeds[row] & grid.seeds[other]))
        ]
        seeds = chaining.merge_spans(
            (pos, pos + self.seed_words + extra_words) for pos in starts
        )
        indent = int(grid.indents[row])
        other_indent = int(grid.indents[other])
        links = [
            (lo + shift - indent, lo + other_shift - other_indent, hi - lo)
            for lo, hi in seeds
        ]
        links = chaining.align(grid.text(row), grid.text(other), links)
        return [(x + indent, y + other_indent, length) for x, y, length in links]

    def _adds(self, starts: np.ndarray, size: int, removed: np.ndarray) -> np.ndarray:
        """Check per row if the n-grams at ``starts`` could form a passage not fully ``removed``."""
        first, last = _outer_run_bounds(starts, size)
        mask = last - first >= self.min_words
        mask[mask] = _has_gap(removed[mask], first[mask], last[mask])
        if mask.any():
            mask[mask] = (self._cuttable(starts[mask], size) & ~removed[mask]).any(
                axis=1
            )
        return mask

    def _cuttable(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Mark the columns that passages could cover if all n-grams at ``starts`` aligned."""
        matched = _dilate_right(starts, size)
        # A gap between matches starts with an edit and has at least one more per ``size`` words.
        gap_score = (size - 1) / size - self.min_similarity
        gap_score = gap_score if gap_score <= 0 else 1 - self.min_similarity
        scores = np.where(
            _dilate_right(matched, MAX_EDIT_WORDS + 1), gap_score, -matched.shape[1]
        )
        scores[_dilate_right(matched, 2)] = max(gap_score, 0) - self.min_similarity
        scores[matched] = 1 - self.min_similarity
        # A span is similar enough if the prefix sum is no lower at its end than at its start.
        prefix_sums = np.cumsum(scores, axis=1)
        start_sums = np.where(matched, prefix_sums - scores - 1e-6, np.inf)
        end_sums = np.where(matched, prefix_sums, -np.inf)
        min_start = np.minimum.accumulate(start_sums, axis=1)
        max_end = np.maximum.accumulate(end_sums[:, ::-1], axis=1)[:, ::-1][
            :, self.min_words - 1 :
        ]
        in_passage = np.zeros_like(matched)
        in_passage[:, : max_end.shape[1]] = min_start[:, : max_end.shape[1]] <= max_end
        return _dilate_right(in_passage, self.min_words)


class _Grid:
    """One row per context, sorted by tile and document ID, with all words in one flat array."""

    def __init__(
        self,
        contexts: pa.StructArray,
        tile_ids: np.ndarray,
        reach: int,
        seed_words: int,
    ):
        self.ids, self.seeds, self.repeats, self.periods, self.indents = (
            contexts.field(name).to_numpy()
            for name in ("doc_id", "seeds", "repeats", "period", "indent")
        )
        texts = contexts.field("words").to_numpy(zero_copy_only=False)
        self.words = np.frombuffer(b"".join(texts), "<u4")
        self.bounds = lengths_to_offsets(
            [len(text) // self.words.itemsize for text in texts]
        )
        max_streak_span = int(((self.repeats - 1) * self.periods).max())
        self.tiles = tile_ids
        self.shape = (
            len(contexts),
            CELL_WORDS + max_streak_span + seed_words + 2 * reach,
        )
        self.seed_starts = np.zeros(self.shape, bool)
        self.seed_starts[:, reach : reach + CELL_WORDS] = _unpack_bits(self.seeds)

    def shifts(self, rows: np.ndarray, others: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every way to align each pair's seed locations, as columns of five values.

        The values are the two rows, the offset of the seed match in each streak, and the number
        of extra words over which the seeds keep matching. Those later locations are skipped
        because they would produce the same alignment.
        """
        sizes = self.repeats[rows] * self.repeats[others]
        for idx in _batch_slices(sizes, BATCH_PAIRS * 4):
            row = np.repeat(rows[idx], sizes[idx])
            other = np.repeat(others[idx], sizes[idx])
            x, y = np.divmod(
                concat_ranges(np.zeros_like(rows[idx]), sizes[idx]), self.repeats[other]
            )
            same_period = self.periods[row] == self.periods[other]
            keep = (x == 0) | (y == 0) | ~same_period
            row = row[keep]
            other = other[keep]
            x = x[keep]
            y = y[keep]
            same_period = same_period[keep]
            extra = (
                np.minimum(self.repeats[row] - x, self.repeats[other] - y) - 1
            ) * same_period
            period = self.periods[row]
            yield np.array(
                [row, other, x * period, y * self.periods[other], extra * period]
            )

    def text(self, row: int) -> list[int]:
        return self.words[self.bounds[row] : self.bounds[row + 1]].tolist()

    def sorted_runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat grid positions of all ``size``-word n-grams and a mask of group starts.

        A group contains the identical n-grams of one tile, in row order.
        """
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        tile_salts = self.tiles.astype(np.uint64) * GOLDEN_RATIO_64
        keys = []
        for rows in _parts(np.arange(len(counts))):
            start = self.bounds[rows[0]]
            end = self.bounds[rows[-1] + 1]
            hashes = window_hashes(self.words[start:end].astype(np.uint64), size)
            hashes = hashes[concat_ranges(self.bounds[rows] - start, counts[rows])]
            keys.append(hashes + np.repeat(tile_salts[rows], counts[rows]))
        keys, order = stable_sort(np.concatenate(keys))
        positions = concat_ranges(
            np.arange(len(counts)) * self.shape[1] + self.indents, counts
        )
        return positions[order], run_starts(keys)

    def repeated(self, size: int) -> np.ndarray:
        """Mark the start of each ``size``-word n-gram that also occurs in a lower-ID document."""
        positions, is_first = self.sorted_runs(size)
        is_shared = ~(is_first & np.roll(is_first, -1))
        positions = positions[is_shared]
        is_first = is_first[is_shared]
        ids = self.ids[positions // self.shape[1]]
        is_duplicate = np.zeros(self.shape, bool)
        is_duplicate.ravel()[positions] = ids != ids[is_first][np.cumsum(is_first) - 1]
        return is_duplicate


class _Runs:
    """An inverted index of a grid's ``size``-word n-grams.

    ``earlier[row, column]`` counts the contexts with a lower document ID that contain the n-gram
    starting at that position.
    """

    def __init__(self, grid: _Grid, size: int):
        starts, is_first = grid.sorted_runs(size)
        rows = (starts // grid.shape[1]).astype(np.int32)
        is_posting = is_first | run_starts(rows)
        posting_idx = np.cumsum(is_posting, dtype=np.int32) - 1
        list_starts = np.maximum.accumulate(posting_idx * is_first)
        doc_starts = np.maximum.accumulate(
            posting_idx * (is_first | run_starts(grid.ids[rows]))
        )

        self.size = size
        self._rows = rows[is_posting]
        self._seed_starts = grid.seed_starts
        self.earlier = np.zeros(grid.shape, np.int32)
        self.earlier.ravel()[starts] = doc_starts - list_starts
        self._firsts = np.full(grid.shape, -1, np.int32)
        self._firsts.ravel()[starts] = list_starts

    def left(self, rows: np.ndarray, num_tried: int) -> np.ndarray:
        """Mark the starts of seed-reachable n-grams with over ``num_tried`` earlier contexts."""
        return self._reachable(rows, self.earlier[rows] > num_tried)

    def shared(
        self, rows: np.ndarray, others: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Mark the starts of seed-reachable n-grams that ``others`` contain at ``starts``.

        Hash collisions can produce a few false positives.
        """
        ngrams = self._firsts[rows]
        slots = np.zeros(len(rows) * RUN_SLOTS, bool)
        bases = np.arange(len(rows))[:, None] * RUN_SLOTS
        slots[(bases + (self._firsts[others] & (RUN_SLOTS - 1)))[starts]] = True
        return self._reachable(
            rows, slots.take(bases + (ngrams & (RUN_SLOTS - 1))) & (ngrams >= 0)
        )

    def _reachable(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Keep the ``starts`` that an alignment can reach from a seed, one edit at a time."""
        breaks = run_starts(_dilate_right(starts, self.size + MAX_EDIT_WORDS).ravel())
        breaks[:: starts.shape[1]] = True
        edges = np.flatnonzero(breaks)
        seeds = np.flatnonzero(starts & self._seed_starts[rows])
        seeded = np.zeros(len(edges), bool)
        seeded[np.searchsorted(edges, seeds, "right") - 1] = True
        return starts & np.repeat(seeded, np.diff(edges, append=starts.size)).reshape(
            starts.shape
        )

    def pairs(
        self, rows: np.ndarray, low: int, high: int, max_postings: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Pair ``rows`` with earlier contexts ``low`` to ``high`` of each remaining n-gram.

        N-grams with more earlier contexts than their row's ``max_postings`` are skipped.
        """
        for chunk in _parts(rows, BATCH_ROWS):
            within_limit = self.earlier[chunk] <= max_postings[chunk, None]
            idx, columns = np.nonzero(self.left(chunk, low) & within_limit)
            list_starts = self._firsts[chunk[idx], columns]
            unique_idx = np.unique(idx << 32 | list_starts, return_index=True)[1]
            probes = chunk[idx[unique_idx]]
            list_starts = list_starts[unique_idx]
            sizes = np.minimum(self.earlier[probes, columns[unique_idx]], high) - low
            # Keep each row in one batch, so a candidate that shares several n-grams is tried once.
            bounds = np.append(np.flatnonzero(run_starts(probes)), len(probes))
            for batch in _batch_slices(row_sums(sizes, bounds), BATCH_PAIRS):
                idx = slice(bounds[batch.start], bounds[batch.stop])
                others = self._rows[concat_ranges(list_starts[idx] + low, sizes[idx])]
                yield np.divmod(
                    sorted_unique(np.repeat(probes[idx], sizes[idx]) << 32 | others),
                    1 << 32,
                )

    def follow(
        self,
        rows: np.ndarray,
        others: np.ndarray,
        cols: np.ndarray,
        other_cols: np.ndarray,
        step: int,
    ) -> np.ndarray:
        """Return the column of the last n-gram that ``chaining.align`` reaches for each pair.

        All pairs advance together from ``cols`` and ``other_cols``, to the right if ``step`` is 1
        and to the left if it is -1.
        """

        def look_ahead(
            pairs: np.ndarray, distances: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            # No n-gram starts in the last column, so it serves as the out-of-bounds sentinel.
            width = self._firsts.shape[1]
            ngrams, other_ngrams = (
                self._firsts.take(
                    row[pairs, None] * width
                    + (col[pairs, None] + distances).clip(-1, width - 1)
                )
                for row, col in [(rows, x), (others, y)]
            )
            return np.where(ngrams < 0, -2, ngrams), other_ngrams

        x = cols.copy()
        y = other_cols.copy()
        active = np.arange(len(rows))
        scan_offsets = step * np.arange(1, 17)
        resync_offsets = step * (self.size + np.arange(MAX_EDIT_WORDS + 1))
        row_skips, other_skips = np.array(SKIPS).T
        while len(active):
            mismatches = np.not_equal(*look_ahead(active, scan_offsets))
            diverged = mismatches.any(axis=1)
            advance = step * np.where(
                diverged, mismatches.argmax(axis=1), len(scan_offsets)
            )
            x[active] += advance
            y[active] += advance
            ngrams, other_ngrams = look_ahead(active[diverged], resync_offsets)
            matches = ngrams.T[row_skips] == other_ngrams.T[other_skips]
            can_resync = matches.any(axis=0)
            resynced = active[diverged][can_resync]
            skip = matches[:, can_resync].argmax(axis=0)
            x[resynced] += resync_offsets[row_skips[skip]]
            y[resynced] += resync_offsets[other_skips[skip]]
            active = np.concatenate((active[~diverged], resynced))
        return x


def _batch_slices(sizes: np.ndarray, batch_size: int) -> list[slice]:
    """Split ``sizes`` into consecutive slices that each sum to roughly ``batch_size``."""
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(sizes)[:-1] // batch_size)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def _parts(rows: np.ndarray, size: int = CACHED_ROWS) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _grow_batch_size(batch_size: int) -> int:
    return max(4 * batch_size, 1)


def _outer_run_bounds(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each row's first n-gram and the end of its last, or 0 if it has none."""
    last = starts.shape[1] - 1 - starts[:, ::-1].argmax(axis=1)
    return starts.argmax(axis=1), (last + size) * starts.any(axis=1)


def _has_gap(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Check whether each row of ``mask`` has an unset column in ``[start, end)``."""
    columns = np.arange(mask.shape[1])
    return (~mask & (columns >= start[:, None]) & (columns < end[:, None])).any(axis=1)


def _dilate_right(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each true value in ``mask`` to the right so that it spans ``width`` columns."""
    mask, covered = mask.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        mask[:, step:] |= mask[:, :-step]
        covered += step
    return mask


def _unpack_bits(bitmasks: np.ndarray) -> np.ndarray:
    """Unpack 64-bit ``bitmasks`` into boolean rows, least significant bit first."""
    bits = np.unpackbits(bitmasks.astype("<i8").view(np.uint8), bitorder="little")
    return bits.view(bool).reshape(-1, CELL_WORDS)


def _bits(bitmask: int) -> list[int]:
    """Return the positions of the set bits in a signed 64-bit ``bitmask``, in ascending order."""
    bitmask = bitmask % (1 << CELL_WORDS)
    positions = []
    while bitmask:
        positions.append((bitmask & -bitmask).bit_length() - 1)
        bitmask &= bitmask - 1
    return positions


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch(list(map(pa.array, columns, schema.types)), schema)
