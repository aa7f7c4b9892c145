"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Signature trees find the matching pairs. A single tree over the whole corpus would prune nothing,
because its upper bitmaps would be saturated, so documents are partitioned first:

1. Documents with identical shingle sets are deduplicated, and shingle frequencies are counted.
2. Prefix filtering: with shingles sorted rarest first, two similar sets share a prefix shingle.
   Documents sharing one join the neighbourhood of the smallest id among them (the anchor).
3. Each neighbourhood is split into tiles of bounded size, and each tile is self-joined by a tree.
4. If a neighbourhood still has several components, its tile pairs are also joined, except those
   within its largest component. The cost of a huge near-duplicate group is thus roughly linear
   in its size, and no edge that affects connectivity is lost.

Shingles are compared by 64-bit fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from beltline.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    sorted_unique,
    window_hashes,
)
from beltline.llm.components import EDGES_DDL, connected_components, spanning_edges
from beltline.llm.lookups import join_aggregate
from beltline.llm.signature_tree import find_similar_pairs
from beltline.llm.texts import (
    select_texts_with_id,
    split_batches_by_size,
    split_words,
    make_text_udf,
)
from beltline.operators.joins import broadcast_if_small
from beltline.sources.storage import MaterializationScope, materialize, release_shuffles

SKETCH_STRIPES = 256
# Shingles whose count exceeds the median by 2 ** CROWDING_THRESHOLD are salted to avoid skew.
CROWDING_THRESHOLD = 10
# The top bits of a fingerprint encode the shingle length, so the longest shingles sort first.
LENGTH_BITS = 5


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents by the Jaccard similarity of their ``shingle_words``-word shingle sets.

    Words are split on ASCII whitespace, ignoring the case of A-Z. A text shorter than a shingle
    yields a single shingle of all its words. The tile and sketch settings only affect
    performance: a tile holds about ``tile_documents`` documents or ``tile_shingles`` shingles,
    and shingle frequencies are estimated with ``2 ** sketch_bits`` counters.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    tile_documents: int = 400
    tile_shingles: int = 400_000
    sketch_bits: int = 21

    def __post_init__(self) -> None:
        if not (self.shingle_words > 0 and 0 < self.threshold <= 1):
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        The component id is the smallest id in the connected component; the threshold is inclusive.
        Null or blank texts have no shingles and never match, and long texts are not truncated.
        Rows with the same id share a component. Rows with a null id never match and have a
        null component. Empty input gives empty output, and other columns are ignored.
        """
        with MaterializationScope(docs.sparkSession) as scope:
            stats = scope.keep(self._census(docs))
            doc_stats = stats.filter("stripe IS NULL").select(
                "doc_id", "n_shingles", "digest"
            )
            valid = doc_stats.filter("doc_id IS NOT NULL AND n_shingles > 0")
            min_ids = valid.groupBy("digest").agg(F.min("doc_id").alias("low"))
            with_min_id = join_aggregate(valid, min_ids, "digest")
            exact_edges = scope.keep(with_min_id.selectExpr("doc_id AS high", "low"))

            texts = select_texts_with_id(docs)
            deduped = texts.join(
                broadcast_if_small(_find_exact_duplicate_ids(exact_edges)),
                "doc_id",
                "anti",
            )
            postings = scope.keep(
                _filter_shared_postings(
                    self._postings(deduped, self._commonness(stats))
                )
            )
            release_shuffles(docs.sparkSession)
            members = scope.keep(self._neighbourhoods(postings), replacing=postings)
            components = self._components(
                texts, members, exact_edges.filter("high != low"), scope
            )
            return materialize(
                doc_stats.join(
                    components.toDF("doc_id", "low"), "doc_id", "left"
                ).select(
                    "doc_id",
                    "n_shingles",
                    coalesce("low", "doc_id").alias("component_id"),
                )
            )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` with the smallest id in each group, preserving all columns.

        Rows with the same id and text are deduplicated. All rows with a null id are kept.
        """
        id_status = (
            self.groups(docs)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
            .count()
        )
        affected = materialize(id_status.filter("NOT stays OR count > 1"))
        deduped = docs.join(
            broadcast_if_small(affected.select("doc_id")), "doc_id", "anti"
        )
        repeated_ids = affected.filter("stays").select("doc_id")
        if not repeated_ids.isEmpty():
            repeated_docs = docs.join(
                broadcast_if_small(repeated_ids), "doc_id", "semi"
            )
            deduped = deduped.union(repeated_docs.dropDuplicates(["doc_id", "text"]))
        return deduped.to(docs.schema)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted fingerprints of each text's distinct shingles.

        Long shingles sort first. They tend to be the rarest, so length is a good tiebreaker for
        the many shingles whose counts are too low to distinguish.
        """
        words = split_words(texts)

        def compute_fingerprints(span: slice, width: int) -> np.ndarray:
            offsets = lengths_to_offsets(
                np.concatenate((words.sizes[span], np.zeros(width - 1, np.int64)))
            )
            length = np.minimum(
                (offsets[width:] - offsets[:-width]) * 2 // width, 2**LENGTH_BITS - 1
            )
            hashes = mix64(
                window_hashes(words.hashes[span], width) * GOLDEN_RATIO_64
                + np.uint64(width)
            )
            return ~length.view(np.uint64) << 64 - LENGTH_BITS | hashes >> LENGTH_BITS

        all_fingerprints = compute_fingerprints(slice(None), self.shingle_words)
        sets = []
        for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            if end - start >= self.shingle_words:
                sets.append(
                    sorted_unique(
                        all_fingerprints[start : end - self.shingle_words + 1]
                    )
                )
            else:
                sets.append(
                    compute_fingerprints(slice(start, end), max(1, end - start))[:1]
                )
        return sets

    def _counter_of(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (1 << self.sketch_bits) - 1

    def _census(self, docs: DataFrame) -> DataFrame:
        """Compute each set's size and digest and each task's striped counters in a single scan."""

        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            names = ["doc_id", "n_shingles", "digest", "stripe", "counts"]
            counts = np.zeros(1 << self.sketch_bits, np.int64)
            for batch in split_batches_by_size(batches):
                sets = self.shingle_sets(batch["text"])
                np.add.at(counts, self._counter_of(np.concatenate(sets)), 1)
                digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
                nulls = pa.nulls(len(sets), pa.int64()), pa.nulls(
                    len(sets), pa.binary()
                )
                yield pa.record_batch(
                    [batch["doc_id"], [*map(len, sets)], digests, *nulls], names
                )
            if counts.any():
                stripes = (
                    np.minimum(counts, 0xFFFF).astype("<u2").reshape(SKETCH_STRIPES, -1)
                )
                nulls = [
                    pa.nulls(SKETCH_STRIPES, dtype)
                    for dtype in ("int64", "int64", "binary")
                ]
                packed = [stripe.tobytes() for stripe in stripes]
                yield pa.record_batch(
                    [*nulls, np.arange(SKETCH_STRIPES), packed], names
                )

        return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            compute_stats,
            "doc_id long, n_shingles long, digest binary, stripe long, counts binary",
        )

    def _commonness(self, stats: DataFrame) -> np.ndarray:
        """Return the base-2 logarithm of each sketch counter's excess over the median."""

        def sum_counts(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffers = (
                packed.as_buffer() for batch in batches for packed in batch["counts"]
            )
            total = sum(
                np.frombuffer(buffer, "<u2").astype(np.float32) for buffer in buffers
            )
            yield pa.record_batch(
                {"stripe": [key[0].as_py()], "counts": [total.tobytes()]}
            )

        stripes = (
            stats.filter("stripe IS NOT NULL")
            .select("stripe", "counts")
            .groupBy("stripe")
        )
        counts = np.zeros(1 << self.sketch_bits, np.float32).reshape(SKETCH_STRIPES, -1)
        for row in stripes.applyInArrow(
            sum_counts, "stripe long, counts binary"
        ).collect():
            counts[row.stripe] = np.frombuffer(row.counts, np.float32)
        excess = np.maximum(counts.ravel() - np.median(counts), 0)
        return np.ceil(np.log2(1 + excess)).astype(np.uint8)

    def _postings(self, texts: DataFrame, log_counts: np.ndarray) -> DataFrame:
        """Emit postings for each set's rarest shingles, enough that similar sets must share one.

        ``reach`` is the maximum size of a similar set whose first shared shingle is this one.
        """
        numer, denom = self.threshold.as_integer_ratio()

        def get_prefix(shingles: np.ndarray) -> np.ndarray:
            order = np.argsort(log_counts[self._counter_of(shingles)], kind="stable")
            return shingles[order[: len(shingles) * (denom - numer) // denom + 1]]

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches):
                sets = self.shingle_sets(batch["text"])
                prefixes = [get_prefix(shingles) for shingles in sets]
                lengths = [len(prefix) for prefix in prefixes]
                shingle = np.concatenate(prefixes)
                size = np.repeat([*map(len, sets)], lengths)
                rank = np.arange(len(size)) - np.repeat(
                    lengths_to_offsets(lengths)[:-1], lengths
                )
                yield pa.record_batch(
                    {
                        "shingle": shingle.view(np.int64),
                        "doc_id": np.repeat(batch["doc_id"].to_numpy(), lengths),
                        "size": size,
                        "reach": (size - rank) * (numer + denom) // numer - size,
                        "crowded": log_counts[self._counter_of(shingle)]
                        > CROWDING_THRESHOLD,
                    }
                )

        return texts.mapInArrow(
            emit_postings,
            "shingle long, doc_id long, size long, reach long, crowded boolean",
        )

    def _neighbourhoods(self, postings: DataFrame) -> DataFrame:
        """Return ``anchor``, ``doc_id`` and ``share``, the document's fraction of a tile.

        Shares are decimals so that their sums are deterministic when a lost task is recomputed.
        """
        anchors = (
            postings.groupBy("shingle")
            .agg(F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last"))
            .filter("anchor != last")
        )
        share = greatest(col("size") / self.tile_shingles, lit(1 / self.tile_documents))
        return (
            join_aggregate(postings, anchors, "shingle")
            .groupBy("anchor", "doc_id")
            .agg(F.max(least(share, lit(0.5))).cast("decimal(8, 7)").alias("share"))
        )

    def _components(
        self,
        texts: DataFrame,
        members: DataFrame,
        exact_edges: DataFrame,
        scope: MaterializationScope,
    ) -> DataFrame:
        # Materialize the edges first, or contraction would need a second Python worker per task.
        edges = scope.keep(
            self._links(_assign_tiles(members), _get_member_texts(members, texts))
        )
        components = connected_components(exact_edges.union(edges), scope)

        tile_pairs = scope.keep(_unresolved_tile_pairs(members, components))
        if tile_pairs.isEmpty():
            return components
        edges = scope.keep(
            self._links(tile_pairs, _get_member_texts(tile_pairs, texts)),
            replacing=edges,
        )
        return connected_components(components.union(edges), scope)

    def _links(self, tiles: DataFrame, doc_texts: DataFrame) -> DataFrame:
        """Join each tile pair using a signature tree and return edges between matching groups."""

        def join_tile(table: pa.Table) -> pa.Table:
            sets = self.shingle_sets(table["text"].combine_chunks())
            offsets = lengths_to_offsets([*map(len, sets)])
            groups = table["group"].to_numpy()
            pairs = find_similar_pairs(
                np.concatenate(sets), offsets, groups, self.threshold
            )
            return pa.table(list(spanning_edges(*groups[pairs])), ["high", "low"])

        keys = ["anchor", "tile", "other"]
        tile_texts = tiles.join(doc_texts, "doc_id").selectExpr(
            *keys, "group", "explode(texts) AS text"
        )
        return tile_texts.groupBy(keys).applyInArrow(join_tile, EDGES_DDL)


def _find_exact_duplicate_ids(exact_edges: DataFrame) -> DataFrame:
    """Return the ids for which every shingle set also belongs to a smaller id."""
    by_id = exact_edges.groupBy(col("high").alias("doc_id")).agg(
        F.max("low").alias("low")
    )
    return by_id.filter("low < doc_id").select("doc_id")


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Drop postings whose shingle occurs in no other set of compatible size (the vast majority)."""
    salted = postings.withColumn("salt", when(col("crowded"), col("doc_id")))
    size_window = Window.partitionBy("shingle", "salt").orderBy("size")
    preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    has_candidate = (
        col("salt").isNotNull()
        | (lead("size").over(size_window) <= col("reach"))
        | (F.max("reach").over(preceding_window) >= col("size"))
        & (F.min("size").over(preceding_window) <= col("reach"))
    )
    return (
        salted.withColumn("keep", has_candidate)
        .filter("keep")
        .select("shingle", "doc_id", "size")
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each member's distinct texts, which are half the shuffle size of its shingle sets."""
    member_texts = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "semi"
    )
    return member_texts.groupBy("doc_id").agg(collect_set("text").alias("texts"))


def _tile_id(num_tiles: Column | str) -> Column:
    return pmod(xxhash64("anchor", "doc_id"), num_tiles)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into tiles, replicating its anchor to connect them."""
    counts = members.groupBy("anchor").agg(
        ceil(F.sum("share")).cast("long").alias("tiles")
    )
    tile_ids = when(expr("doc_id = anchor"), expr("sequence(0, tiles - 1)")).otherwise(
        array(_tile_id("tiles"))
    )
    tiled = join_aggregate(members, counts, "anchor").withColumn(
        "tile", explode(tile_ids)
    )
    return tiled.selectExpr(
        "anchor", "tile", "tile AS other", "doc_id", "doc_id AS group"
    )


def _unresolved_tile_pairs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Generate tile pairs for neighbourhoods that were split and still have several components.

    Members outside the largest component are assigned to the first ``loose`` tiles. Only pairs
    that include one of those tiles can add an edge that merges components.
    """
    labelled = members.join(components.toDF("doc_id", "low"), "doc_id", "left").select(
        "anchor", "doc_id", "share", coalesce("low", "doc_id").alias("group")
    )
    layouts = (
        labelled.groupBy("anchor", "group")
        .agg(F.sum("share").alias("share"))
        .groupBy("anchor")
        .agg(
            F.max(struct("share", "group")).alias("main"), F.sum("share").alias("total")
        )
        .filter("total > 1 AND total > main.share")
        .selectExpr(
            "anchor",
            "main.group AS main",
            "CAST(ceil(total - main.share) AS long) AS loose",
            "CAST(ceil(main.share) AS long) AS settled",
        )
    )
    in_largest = col("group") == col("main")
    tile_id = when(in_largest, col("loose") + _tile_id("settled")).otherwise(
        _tile_id("loose")
    )
    num_partners = when(in_largest, col("loose")).otherwise(
        col("loose") + col("settled")
    )
    return (
        join_aggregate(labelled, layouts, "anchor")
        .withColumn("own", tile_id)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .selectExpr(
            "anchor",
            "least(own, partner) AS tile",
            "greatest(own, partner) AS other",
            "doc_id",
            "group",
        )
    )
