"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Select word k-mers as seeds by winnowing, so identical text yields identical seeds.
2. Match each occurrence of a seed to its first occurrence. The cost per document is the same
   whether a passage is shared by two documents or by a third of the corpus.
3. Group the matches between each pair of documents into collinear chains, with gap penalties.
4. Fetch the source excerpt that each chain covers, align it word by word, and remove sufficiently
   long and similar passages from the later document. The ends of all chains are first extended
   in one vectorized pass, to skip aligning chains that cannot remove anything more.
5. Two documents may keep matching after both diverge from the first occurrence. Also compare the
   passages that cross the boundaries of long matches, so no exact duplicate is missed.
6. For near duplicates, search the other documents containing each seed, as described in
   ``seed_holders``. Those that remove more text contribute additional chains.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from beltline.llm import chaining
from beltline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    unpack_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
    sliding_reduce,
    sorted_unique,
    window_hashes,
    window_hashes_at,
)
from beltline.llm.lookups import join_aggregate
from beltline.llm.seed_holders import SEED_LOCATIONS_DDL, SharedSeedSearch
from beltline.llm.texts import (
    Words,
    select_texts_with_id,
    slice_by_bytes,
    split_batches_by_size,
    spare_name,
    split_words,
)
from beltline.operators.joins import broadcast_if_small
from beltline.sources.storage import MaterializationScope, materialize, release_shuffles

# Source excerpts start and end at multiples of this, so that many chains can share one excerpt.
EXCERPT_ALIGNMENT = 16
SPANS_DDL = "array<struct<first_word: int, n_words: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("first_word", pa.int32()), ("n_words", pa.int32())])
)


class _Chain(NamedTuple):
    """Collinear matches, with the source's word hashes starting at word offset ``first``.

    ``reach`` is the span of words in the text that bounds their alignment.
    """

    first: int
    excerpt: bytes
    links: list[chaining.Match]
    reach: chaining.Span


@dataclass(frozen=True)
class SubstringDedup:
    """Removes passages of at least ``min_words`` that also occur in a document with a lower id.

    Words are split on ASCII whitespace, ignoring ASCII case. Passages count as duplicates if their
    similarity is at least ``min_similarity``. One of every ``window`` consecutive k-mers of
    ``seed_words`` words is a seed, so a passage is detected from any unchanged run of
    ``seed_words + window - 1`` words, and often from shorter ones: one seed shared with any earlier
    document is enough. Exact duplicates are always removed in full. ``tile_rows`` is the
    approximate maximum number of documents sharing a seed that a task compares at once.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    window: int = 12
    tile_rows: int = 16_384

    def __post_init__(self) -> None:
        if self.context_words < self.seed_words:
            raise ValueError("min_words must be at least seed_words + window - 1")

    @property
    def context_words(self) -> int:
        """Length in words of a long seed, which extends a short seed with the words after it.

        Every exact duplicate of ``min_words`` contains one. It identifies the right source when a
        passage's short seeds first occur in various documents that each contain only a fragment.
        """
        return self.min_words - self.window + 1

    @property
    def _holder_search(self) -> SharedSeedSearch:
        return SharedSeedSearch(
            self.min_words, self.min_similarity, self.seed_words, self.tile_rows
        )

    def apply(self, docs: DataFrame, spans_column: str = "removed") -> DataFrame:
        """Remove duplicate passages from ``text`` and record their spans in ``spans_column``.

        Each span gives ``first_word`` and ``n_words`` in the original text. The document with
        the lowest id keeps the passage, and duplicates within a single id are retained. Null,
        empty and short texts, and rows without an id, are returned unchanged. Long texts are not
        truncated, and a fully duplicated text becomes empty. Duplicate rows get identical
        results, and empty input yields empty output. Other columns pass through, except that an
        existing ``spans_column`` is overwritten.
        """
        spark = docs.sparkSession
        texts = select_texts_with_id(docs)
        with MaterializationScope(spark) as scope:
            duplicate_seeds = scope.keep(_filter_duplicate_seeds(self._seeds(texts)))
            release_shuffles(spark)
            candidates = scope.keep(
                self._leads(self._occurrences(duplicate_seeds)),
                replacing=duplicate_seeds,
            )
            chains = self._with_stretches(
                candidates.filter("source_id IS NOT NULL").drop("places")
            )
            extra_chains = self._further_chains(candidates, texts, scope)
            cross_doc_chains = chains.filter("source_id < doc_id").union(extra_chains)
            chain_excerpts = _join_excerpts(cross_doc_chains, texts, scope)
            overhangs = self._overhangs(chains, texts, scope)
        release_shuffles(spark)

        chains_col, overhangs_col, dedup_col = map(
            spare_name, ["chains", "overhangs", "cut"]
        )
        chains_by_doc = chain_excerpts.groupBy("doc_id").agg(
            collect_list(struct("first", "excerpt", "links")).alias(chains_col)
        )
        joined = docs.join(chains_by_doc, "doc_id", "left")
        joined = joined.join(overhangs.toDF("doc_id", overhangs_col), "doc_id", "left")
        column_updates = {
            "text": coalesce(col(dedup_col)["text"], "text"),
            spans_column: coalesce(col(dedup_col)["spans"], array().cast(SPANS_DDL)),
        }
        candidate_text = when(
            col(chains_col).isNotNull() | col(overhangs_col).isNotNull(), col("text")
        )
        deduplicated = self._cut(candidate_text, col(chains_col), col(overhangs_col))
        result = joined.withColumn(dedup_col, deduplicated).withColumns(column_updates)
        output_cols = dict.fromkeys([*docs.columns, spans_column])
        return result.select(
            *("`{}`".format(name.replace("`", "``")) for name in output_cols)
        )

    def _seeds(self, texts: DataFrame) -> DataFrame:
        """Extract seeds, with each row covering ``repeats`` consecutive positions from ``start``.

        ``lot`` is the partition key. Two occurrences are enough to prove a seed is duplicated, so
        two per batch are keyed by the seed. The rest are keyed by id to avoid skew on hot seeds.
        """

        def extract_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seeds = pa.concat_batches(
                    map(
                        _collapse_repeats,
                        map(self._winnow, split_batches_by_size([batch])),
                    )
                )
                order = np.argsort(keys := seeds["seed"].to_numpy())
                in_first_two = np.ones(len(keys), bool)
                in_first_two[order[2:]] = keys[order[2:]] != keys[order[:-2]]
                partition_keys = np.where(
                    in_first_two, keys, seeds["doc_id"].to_numpy()
                )
                yield seeds.append_column("lot", pa.array(partition_keys))

        return texts.mapInArrow(
            extract_seeds,
            "seed long, context int, doc_id long, start int, repeats int, lot long",
        )

    def _winnow(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"])
        remaining = words.remaining
        padding = np.zeros(self.window - 1, np.uint64)
        kmers = window_hashes(words.hashes, self.seed_words)
        # A window that crosses a text boundary has a minimum of 0, so it selects no seed.
        kmers[remaining < self.seed_words] = 0
        minima = sliding_reduce(
            np.concatenate((padding, kmers, padding)), self.window, np.minimum
        )
        selected = np.flatnonzero(
            (sliding_reduce(minima, self.window, np.maximum) == kmers) & (kmers != 0)
        )
        contexts = kmers[selected]
        for shift in range(self.context_words - self.seed_words, 0, -self.seed_words):
            contexts = mix64(
                contexts * GOLDEN_RATIO_64 + kmers.take(selected + shift, mode="clip")
            )
        contexts = contexts.astype(np.int32)
        row_indices = np.searchsorted(words.bounds, selected, "right") - 1
        return pa.record_batch(
            {
                "seed": kmers[selected].view(np.int64),
                "context": pa.array(
                    contexts, mask=remaining[selected] < self.context_words
                ),
                "doc_id": batch["doc_id"].to_numpy()[row_indices],
                "start": (selected - words.bounds[row_indices]).astype(np.int32),
            }
        )

    def _occurrences(self, duplicate_seeds: DataFrame) -> DataFrame:
        """Join each occurrence of a seed to its source, the seed's first occurrence.

        Rows are flagged ``chained`` (chain with the source), ``searched`` (search other documents
        with the seed), or both. A seed that occurs only twice has no candidate but its source.

        A document is its own source when it repeats a long seed that later documents also contain.
        These matches are never removed, but a later document may duplicate text at their ends.
        """
        short_seed = struct(
            col("seed").alias("key"), lit(self.seed_words).alias("length")
        )
        long_seed = struct(
            when(col("context").isNotNull(), xxhash64("seed", "context")).alias("key"),
            lit(self.context_words).alias("length"),
        )
        seed_variants = inline(array(short_seed, long_seed))
        seeds = duplicate_seeds.select(
            "doc_id", "start", "repeats", seed_variants
        ).filter("key IS NOT NULL")
        first_occurrences = (
            seeds.groupBy("key")
            .agg(
                F.min(struct("doc_id", "start")).alias("origin"),
                F.max("doc_id").alias("last"),
                (F.sum("repeats") > 2).alias("common"),
            )
            .filter("origin.doc_id < last")
            .selectExpr(
                "key",
                "origin.doc_id AS source_id",
                "origin.start AS source_start",
                "common",
            )
        )
        is_self_match = (
            f"length = {self.context_words} AND source_start < start + repeats - 1"
        )
        return (
            join_aggregate(seeds, first_occurrences, "key")
            .selectExpr(
                *("doc_id", "start", "repeats", "source_id", "source_start", "length"),
                f"source_id < doc_id OR ({is_self_match}) AS chained",
                f"common AND length = {self.seed_words} AS searched",
            )
            .filter("chained OR searched")
        )

    def _leads(self, occurrences: DataFrame) -> DataFrame:
        """Return one row per chain, plus one per document with its seed ``places`` to search."""

        def build_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(_expand_repeats, _rebatch_by_document(batches)):
                chains = _build_chains(batch.filter(batch["chained"]))
                requests = self._holder_search.requests(batch.filter(batch["searched"]))
                candidates = pa.concat_tables(
                    [chains, requests], promote_options="default"
                )
                yield from candidates.combine_chunks().to_batches()

        return (
            occurrences.repartition("doc_id")
            .sortWithinPartitions("doc_id")
            .mapInArrow(
                build_candidates,
                f"doc_id long, source_id long, links array<array<int>>, places {SEED_LOCATIONS_DDL}",
            )
        )

    def _further_chains(
        self, candidates: DataFrame, texts: DataFrame, scope: MaterializationScope
    ) -> DataFrame:
        """Find chains to documents other than the first one that contains a seed."""
        requests = candidates.filter("source_id IS NULL").select("doc_id", "places")
        return self._with_stretches(
            self._holder_search.chains(_join_texts(requests, texts), scope)
        )

    def _with_stretches(self, chains: DataFrame) -> DataFrame:
        """Add the word offsets ``first`` and ``last`` of the source excerpt each chain needs."""
        # A passage shorter than 2 * min_words may meet the similarity threshold only as a whole.
        start = f"links[0][1] - {2 * self.min_words}"
        end = f"element_at(links, -1)[1] + element_at(links, -1)[2] + {2 * self.min_words}"
        return chains.withColumns(
            {
                "first": expr(
                    f"greatest({start}, 0) DIV {EXCERPT_ALIGNMENT} * {EXCERPT_ALIGNMENT}"
                ),
                "last": expr(
                    f"(({end}) DIV {EXCERPT_ALIGNMENT} + 1) * {EXCERPT_ALIGNMENT}"
                ),
            }
        )

    def _overhangs(
        self, chains: DataFrame, texts: DataFrame, scope: MaterializationScope
    ) -> DataFrame:
        """Find each document's exact duplicates of ``min_words`` that no single match covers.

        Such a duplicate contains a long seed, so it extends past that seed's match by less than a
        window. So does its earlier occurrence, unless the seed's source also contains all of it.
        It is therefore enough to compare passages crossing the ends of long matches, on both sides.
        """
        link = col("link")
        boundary_windows = [
            struct(col(id_col).alias("doc_id"), window_start.alias("first"))
            for id_col, start in [("doc_id", link[0]), ("source_id", link[1])]
            for window_start in [
                start - self.window + 1,
                start + link[2] - self.min_words + 1,
            ]
        ]
        requests = (
            chains.select("doc_id", "source_id", explode("links").alias("link"))
            .filter(link[2] >= self.context_words)
            .select(inline(array(*boundary_windows)))
            .groupBy("doc_id")
            .agg(collect_set("first").alias("firsts"))
        )

        def hash_passages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(self._straddling, split_batches_by_size(batches))

        passage_hashes = scope.keep(
            _join_texts(scope.keep(requests), texts).mapInArrow(
                hash_passages, "key long, doc_id long, start int"
            )
        )
        first_occurrences = (
            passage_hashes.groupBy("key")
            .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"))
            .filter("source_id < last")
        )
        return materialize(
            join_aggregate(passage_hashes, first_occurrences, "key")
            .filter("source_id < doc_id")
            .groupBy("doc_id")
            .agg(collect_set(struct("start", "key")).alias("overhangs"))
        )

    def _straddling(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Hash passages of ``min_words`` at ``window - 1`` positions from each of ``firsts``."""
        words = split_words(batch["text"])
        window_starts, offsets = unpack_list_array(batch["firsts"])
        row_indices = np.repeat(parent_indices(offsets), self.window - 1)
        starts = (
            window_starts.to_numpy()[:, None] + np.arange(self.window - 1)
        ).ravel()
        in_bounds = (starts >= 0) & (
            starts + self.min_words <= np.diff(words.bounds)[row_indices]
        )
        positions = sorted_unique((words.bounds[row_indices] + starts)[in_bounds])
        row_indices = np.searchsorted(words.bounds, positions, "right") - 1
        return pa.record_batch(
            {
                "key": self._passage_keys(words, positions),
                "doc_id": batch["doc_id"].to_numpy()[row_indices],
                "start": (positions - words.bounds[row_indices]).astype(np.int32),
            }
        )

    def _passage_keys(self, words: Words, positions: np.ndarray) -> np.ndarray:
        return window_hashes_at(words.hashes, self.min_words, positions).view(np.int64)

    def _confirmed(
        self, words: Words, overhangs: pa.Array
    ) -> list[list[chaining.Span]]:
        """Return each text's overhang spans, dropping those from another text with the same id."""
        entries, offsets = unpack_list_array(overhangs)
        starts, keys = (field.to_numpy() for field in entries.flatten())
        row_indices = parent_indices(offsets)
        is_valid = starts + self.min_words <= np.diff(words.bounds)[row_indices]
        is_valid[is_valid] = (
            self._passage_keys(words, (words.bounds[row_indices] + starts)[is_valid])
            == keys[is_valid]
        )
        spans = zip(
            starts[is_valid].tolist(), (starts[is_valid] + self.min_words).tolist()
        )
        return _split_by_row(list(spans), lengths_to_offsets(is_valid)[offsets])

    def _cut(self, text: Column, chains: Column, overhangs: Column) -> Column:
        """Return the deduplicated ``text`` and removed ``spans``, or null if nothing is removed."""

        def align_chains(
            word_hashes: np.ndarray, chains: list[_Chain]
        ) -> list[chaining.Span]:
            """Align chains longest first, skipping any bounded by or well inside a known span."""
            if not chains:
                return []
            doc_hashes = _truncate_hashes(word_hashes).tolist()
            spans = []
            for chain in sorted(chains, key=_chain_sort_key):
                if chaining.contains_span(spans, chain.reach):
                    continue
                if not chaining.covers_chain(spans, chain.links, 2 * self.min_words):
                    links = [
                        (x, y - chain.first, length) for x, y, length in chain.links
                    ]
                    runs = chaining.align(
                        doc_hashes, np.frombuffer(chain.excerpt, "<u4").tolist(), links
                    )
                    if passages := chaining.extract_passages(
                        runs, self.min_words, self.min_similarity
                    ):
                        spans = chaining.merge_spans(spans + passages)
            return spans

        def deduplicate_slice(
            texts: pa.Array, chains: pa.Array, overhangs: pa.Array
        ) -> pa.Array:
            words, results = split_words(texts), []
            long_chains = _unpack_chains(chains, words, self.min_words)
            candidates_by_row = zip(long_chains, self._confirmed(words, overhangs))
            for row, (row_chains, exact_spans) in enumerate(candidates_by_row):
                word_slice = slice(words.bounds[row], words.bounds[row + 1])
                spans = chaining.merge_spans(
                    align_chains(words.hashes[word_slice], row_chains) + exact_spans
                )
                text = spans and _remove_spans(
                    texts[row].as_py(), words, word_slice, spans
                )
                removed_spans = [(start, end - start) for start, end in spans]
                results.append((text, removed_spans) if spans else None)
            return pa.array(
                results,
                pa.struct([("text", pa.string()), ("spans", _SPANS_ARROW_TYPE)]),
            )

        @arrow_udf(f"text string, spans {SPANS_DDL}")
        def deduplicate_texts(
            texts: pa.Array, chains: pa.Array, overhangs: pa.Array
        ) -> pa.Array:
            return pa.concat_arrays(
                [
                    deduplicate_slice(texts[rows], chains[rows], overhangs[rows])
                    for rows in slice_by_bytes(texts)
                ]
            )

        # Mark as nondeterministic to prevent filter pushdown, which would rerun every alignment.
        return deduplicate_texts.asNondeterministic()(text, chains, overhangs)


def _collapse_repeats(seeds: pa.RecordBatch) -> pa.RecordBatch:
    """Run-length encode consecutive positions with the same seed and context as ``repeats``."""
    # The null sentinel is outside the int32 range, so it cannot equal a real context.
    contexts = seeds["context"].cast(pa.int64()).fill_null(1 << 32)
    keys = [key.to_numpy() for key in (seeds["seed"], seeds["doc_id"], contexts)]
    keys.append(seeds["start"].to_numpy() - np.arange(len(seeds)))
    run_offsets = np.flatnonzero(np.any([run_starts(key) for key in keys], axis=0))
    repeats = pa.array(np.diff(run_offsets, append=len(seeds)), pa.int32())
    return seeds.take(run_offsets).append_column("repeats", repeats)


def _expand_repeats(occurrences: pa.RecordBatch) -> pa.RecordBatch:
    """Expand each run into ``repeats`` rows. A seed's first occurrence is not chained to itself."""
    starts = occurrences["start"].to_numpy()
    repeats = occurrences["repeats"].to_numpy()
    cols = {
        name: np.repeat(occurrences[name].to_numpy(zero_copy_only=False), repeats)
        for name in (
            "doc_id",
            "source_id",
            "source_start",
            "length",
            "chained",
            "searched",
        )
    }
    cols["start"] = concat_ranges(starts, repeats).astype(np.int32)
    cols["chained"] &= (cols["source_id"] < cols["doc_id"]) | (
        cols["source_start"] < cols["start"]
    )
    return pa.record_batch(cols)


def _filter_duplicate_seeds(seeds: DataFrame) -> DataFrame:
    """Keep only the occurrences of seeds that appear more than once."""
    occurrence_count = count("*").over(Window.partitionBy("lot"))
    seeds_with_counts = seeds.withColumn("occurrences", occurrence_count)
    return seeds_with_counts.filter("lot != seed OR occurrences > 1").drop(
        "lot", "occurrences"
    )


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``doc_id`` so that no id is split across batches."""
    pending = []
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        if last_doc_start := int(np.searchsorted(doc_ids, doc_ids[-1])):
            yield pa.concat_batches([*pending, batch[:last_doc_start]])
            pending = []
        pending.append(batch[last_doc_start:])
    if pending:
        yield pa.concat_batches(pending)


def _build_chains(matches: pa.RecordBatch) -> pa.Table:
    """Chain the ``matches`` of each (document, source) pair, returning one row per chain."""
    matches = matches.sort_by([("doc_id", "ascending"), ("source_id", "ascending")])
    doc_ids = matches["doc_id"].to_numpy()
    source_ids = matches["source_id"].to_numpy()
    pair_starts = np.flatnonzero(run_starts(doc_ids) | run_starts(source_ids))
    chains_by_pair = [
        [
            segment
            for chain in chaining.find_collinear_chains(runs)
            for segment in chaining.split_at_large_gaps(chain)
        ]
        for runs in _merge_adjacent_matches(
            matches, np.append(pair_starts, len(doc_ids))
        )
    ]
    pair_starts = pair_starts[
        parent_indices(lengths_to_offsets([len(chains) for chains in chains_by_pair]))
    ]
    links = pa.array(
        [chain for chains in chains_by_pair for chain in chains],
        pa.list_(pa.list_(pa.int32())),
    )
    return pa.table(
        {
            "doc_id": doc_ids[pair_starts],
            "source_id": source_ids[pair_starts],
            "links": links,
        }
    )


def _merge_adjacent_matches(
    matches: pa.RecordBatch, pair_offsets: np.ndarray
) -> list[list[chaining.Match]]:
    """Merge each pair's overlapping or adjacent matches that lie on the same diagonal."""
    start, source_start, length = (
        matches[name].to_numpy().astype(np.int64)
        for name in ("start", "source_start", "length")
    )
    pair = parent_indices(pair_offsets)
    diagonal = source_start - start
    order = np.lexsort((start, diagonal, pair))
    pair, diagonal, start, end = (
        pair[order],
        diagonal[order],
        start[order],
        (start + length)[order],
    )
    # Offset each diagonal past the previous one, so a single running maximum handles them all.
    group_offset = np.cumsum(run_starts(pair) | run_starts(diagonal)) << 32
    max_end = np.maximum.accumulate(end + group_offset)
    run_offsets = np.flatnonzero(
        start + group_offset > np.concatenate(([0], max_end[:-1]))
    )
    start = start[run_offsets]
    end = np.maximum.reduceat(end, run_offsets)
    runs = np.column_stack((start, start + diagonal[run_offsets], end - start)).tolist()
    return _split_by_row(
        runs, np.searchsorted(pair[run_offsets], np.arange(len(pair_offsets)))
    )


def _split_by_row(values: list, offsets: np.ndarray) -> list[list]:
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _unpack_chains(
    chains: pa.Array, words: Words, min_words: int
) -> list[list[_Chain]]:
    """Return each row's chains that can span ``min_words``. Most others are just common phrases."""
    entries, row_offsets = unpack_list_array(chains)
    excerpt_starts, excerpts, chain_groups = entries.flatten()
    links, group_offsets = unpack_list_array(chain_groups)
    triples, link_offsets = unpack_list_array(links)
    links = triples.flatten().to_numpy().reshape(-1, 3)
    excerpt_indices = parent_indices(group_offsets)
    row_offsets = group_offsets[row_offsets]
    excerpt_starts = excerpt_starts.to_numpy()[excerpt_indices]
    excerpts = excerpts.to_numpy(zero_copy_only=False)

    outer_links = links[np.array([link_offsets[:-1], link_offsets[1:] - 1])].astype(
        np.int64
    )
    outer_links[..., 1] -= excerpt_starts
    starts, ends = _compute_alignment_bounds(
        words, parent_indices(row_offsets), excerpts, excerpt_indices, outer_links
    )
    selected = np.flatnonzero(ends - starts >= min_words)
    link_counts = np.diff(link_offsets)[selected]
    links = _split_by_row(
        links[concat_ranges(link_offsets[selected], link_counts)].tolist(),
        lengths_to_offsets(link_counts),
    )
    alignment_bounds = zip(starts[selected].tolist(), ends[selected].tolist())
    long_chains = map(
        _Chain,
        excerpt_starts[selected].tolist(),
        excerpts[excerpt_indices[selected]],
        links,
        alignment_bounds,
    )
    return _split_by_row(list(long_chains), np.searchsorted(selected, row_offsets))


def _compute_alignment_bounds(
    words: Words,
    rows: np.ndarray,
    excerpts: np.ndarray,
    excerpt_indices: np.ndarray,
    outer_links: np.ndarray,
) -> np.ndarray:
    """Compute the start and end offsets that bound each chain's alignment in the texts ``rows``.

    ``outer_links`` holds the first link of every chain, followed by the last link of every chain.
    Source positions are relative to ``excerpts[excerpt_indices]``.
    """
    text_hashes = _truncate_hashes(words.hashes)
    source_hashes = np.frombuffer(b"".join(excerpts), "<u4")
    source_offsets = lengths_to_offsets(
        [len(excerpt) // source_hashes.itemsize for excerpt in excerpts]
    )
    directions = np.repeat([-1, 1], len(rows))
    rows = np.tile(rows, 2)
    excerpt_indices = np.tile(excerpt_indices, 2)
    positions = outer_links.reshape(-1, 3).T[:2]
    lengths = outer_links[..., 2].ravel()
    words_after = np.diff(words.bounds)[rows], np.diff(source_offsets)[excerpt_indices]
    words_after = words_after - positions - lengths
    starts = positions + (words.bounds[rows], source_offsets[excerpt_indices])

    # A link may come from another text with the same id, in which case it imposes no bound.
    is_match = (words_after >= 0).all(axis=0)
    text_indices, source_indices = (
        concat_ranges(side_starts, lengths * is_match) for side_starts in starts
    )
    mismatches = np.flatnonzero(
        text_hashes[text_indices] != source_hashes[source_indices]
    )
    is_match[
        np.searchsorted(lengths_to_offsets(lengths * is_match), mismatches, "right") - 1
    ] = False

    available_words = np.where(directions < 0, positions, words_after)
    chain_ends = np.vstack(
        (
            directions,
            starts + np.where(directions < 0, -1, lengths),
            available_words * is_match,
        )
    )
    extensions = np.where(
        is_match,
        chaining.max_extension_lengths(text_hashes, source_hashes, chain_ends),
        available_words[0],
    )
    return (
        positions[0] + np.where(directions < 0, -extensions, lengths + extensions)
    ).reshape(2, -1)


def _chain_sort_key(chain: _Chain) -> tuple:
    """Define a total order, so the result does not depend on the order chains were collected in."""
    return -chaining.chain_span_length(chain.links), chain.links, chain.excerpt


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype("<u4")


def _join_texts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join on ``doc_id``, with a semi join first so unrequested texts need not be shuffled."""
    requested_texts = texts.join(
        broadcast_if_small(requests.select("doc_id")), "doc_id", "semi"
    )
    # Spark may retain the shuffles of its most recent job, so release them after the count.
    release_shuffles(texts.sparkSession)
    return requested_texts.join(requests, "doc_id")


def _join_excerpts(
    chains: DataFrame, texts: DataFrame, scope: MaterializationScope
) -> DataFrame:
    """Join each document's chain ``links`` to the word hashes of the source excerpts they need.

    The result outlives ``scope``. Each excerpt is stored once, however many documents need it.
    """

    @arrow_udf("array<binary>")
    def extract_excerpts(source_texts: pa.Array, excerpt_spans: pa.Array) -> pa.Array:
        excerpts = []
        for rows in slice_by_bytes(source_texts):
            words = split_words(source_texts[rows])
            hashes_by_text = np.split(
                _truncate_hashes(words.hashes), words.bounds[1:-1]
            )
            for hashes, spans in zip(hashes_by_text, excerpt_spans[rows].to_pylist()):
                excerpts.append(
                    [hashes[span["first"] : span["last"]].tobytes() for span in spans]
                )
        return pa.array(excerpts, pa.list_(pa.binary()))

    join_keys = ["source_id", "first", "last"]
    chain_groups = materialize(
        chains.groupBy("doc_id", *join_keys).agg(collect_list("links").alias("links"))
    )
    requests = scope.keep(
        chain_groups.groupBy(col("source_id").alias("doc_id")).agg(
            collect_set(struct("first", "last")).alias("stretch")
        )
    )
    source_excerpts = materialize(
        _join_texts(requests, texts)
        .select(
            "doc_id", "stretch", extract_excerpts("text", "stretch").alias("excerpt")
        )
        .select(
            col("doc_id").alias("source_id"), inline(arrays_zip("stretch", "excerpt"))
        )
        .select("source_id", "stretch.*", "excerpt")
        .distinct()
    )
    return chain_groups.join(source_excerpts, join_keys)


def _remove_spans(
    text: str, words: Words, word_slice: slice, spans: list[chaining.Span]
) -> str:
    """Remove each span and its trailing whitespace, or leading whitespace if it ends the text."""
    encoded = text.encode()
    byte_offsets = words.starts[word_slice]
    segments, position = [], 0
    for start, end in spans:
        segment = encoded[position : byte_offsets[start]]
        segments.append(segment if end < len(byte_offsets) else segment.rstrip())
        position = byte_offsets[end] if end < len(byte_offsets) else len(encoded)
    return b"".join([*segments, encoded[position:]]).decode()
