"""Detect and remove documents that contain exact or slightly reworded benchmark items.

Items are indexed by CGK embeddings and the index is shipped to every task, so the corpus is
scanned without a shuffle. Only matches verified by exact edit distance are reported.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    octet_length,
    pmod,
    sha2,
    size,
    xxhash64,
)

from beltline.llm.cgk_index import CgkIndex
from beltline.llm.texts import make_text_udf
from beltline.operators.joins import union_all
from beltline.sources.storage import MaterializationScope, materialize

MATCHES_DDL = "array<struct<item_id: long, edit_distance: int, end_word: int>>"
_MATCH_TYPE = pa.struct(
    [("item_id", "int64"), ("edit_distance", "int32"), ("end_word", "int32")]
)
# Only a few windows per batch are embedded, so large batches amortize the per-call overhead.
BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Decontamination:
    """Searches documents for items in ``benchmark``, which has columns ``item_id`` and ``text``.

    A document contains an item if some span of its words can be transformed into the item with
    at most ``max_edit_rate`` word insertions, deletions and substitutions per item word.
    Case and ASCII punctuation are ignored. Exact occurrences are always found; occurrences at
    the maximum allowed edit distance are found with a probability of about ``recall``.

    The benchmark is indexed in blocks of about ``block_bytes`` of text, and the corpus is
    scanned once per block. Items that are null or have no words never match, a null item id
    is reported as null, and items are deduplicated.
    """

    benchmark: DataFrame
    max_edit_rate: float = 0.2
    recall: float = 0.97
    block_bytes: int = 4_000_000

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and its ``matches``, sorted by item, for each input row.

        Each match has ``item_id``, the minimum ``edit_distance``, and ``end_word``, the exclusive
        end of the first span with that distance. Null and empty texts have no matches, and long
        texts are not truncated. Null ids and duplicate rows are preserved, empty input gives
        empty output, and other columns are ignored.
        """
        searched, matches_col = self._search(docs.select("doc_id", "text"))
        return searched.select("doc_id", matches_col.alias("matches"))

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
        searched, matches_col = self._search(docs)
        return searched.filter(size(matches_col) == 0).select(docs["*"])

    def _search(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        """Return ``docs``, possibly with extra columns, and a column expression for its matches."""
        items = self.benchmark.select(col("item_id").cast("long"), "text")
        items = items.filter("text IS NOT NULL").distinct()
        (total_bytes,) = items.agg(F.sum(octet_length("text"))).first()
        num_blocks = -(-(total_bytes or 1) // self.block_bytes)
        if num_blocks == 1:
            return docs, array_sort(self._matches_among(items))

        # Scan once per block so that no task holds more than one index in memory.
        digest = sha2(docs["text"], 256)
        with MaterializationScope(docs.sparkSession) as scope:
            items, block_hits = scope.keep(items), []
            for block in range(num_blocks):
                subset = items.filter(
                    pmod(xxhash64("item_id", "text"), num_blocks) == block
                )
                hits = docs.select(
                    digest.alias("digest"), explode(self._matches_among(subset))
                )
                block_hits.append(scope.keep(hits))
            by_text = union_all(block_hits).groupBy("digest")
            matched = materialize(
                by_text.agg(array_sort(collect_set("col")).alias("matches"))
            )
        joined = docs.join(matched, digest == matched["digest"], "left")
        return joined, coalesce(matched["matches"], array().cast(MATCHES_DDL))

    def _matches_among(self, items: DataFrame) -> Column:
        block = items.toArrow()
        item_ids = block["item_id"].to_pylist()
        index = CgkIndex(
            block["text"].combine_chunks(), self.max_edit_rate, self.recall
        )

        def search(texts: pa.Array) -> pa.Array:
            matches = [[] for _ in range(len(texts))]
            for text_idx, item_idx, distance, end in index.search(texts):
                matches[text_idx].append((item_ids[item_idx], distance, end))
            return pa.array(matches, pa.list_(_MATCH_TYPE))

        return make_text_udf(search, MATCHES_DDL, BATCH_BYTES)("text")
