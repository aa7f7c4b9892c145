"""Language identification using bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic byte n-grams. The filters share their hash
functions and are stored bit-sliced, one bit per language in every slot, so the bitwise AND of an
n-gram's slots gives all languages that contain it. Hits are counted per text and language and
corrected for the filter's false positive rate. The language with the most hits is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, explode, expr

from beltline.llm.arrays import to_list_array, to_struct_array, mix64, row_sums
from beltline.llm.texts import (
    NON_LETTER_TRANSLATION,
    PREFIX_BYTE_MASKS,
    SPACE,
    concat_text_bytes,
    sliding_uint64_view,
    slice_by_bytes,
    make_text_udf,
)
from beltline.sources.storage import MaterializationScope

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# Use smaller batches than most text UDFs, since this one needs more memory per input byte.
BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class NgramFilters:
    """Configuration for building the per-language Bloom filters.

    N-grams are ``orders`` bytes long, at most 7, and are extracted from lowercased words padded
    with a space on each side. An n-gram is added to a language's filter if its relative frequency
    is at least ``min_frequency``, which also bounds the number of entries, and at least
    ``min_ratio`` times its frequency in any other language, which excludes quoted foreign text.
    Each filter has ``2 ** slot_bits`` bits and uses ``hashes`` hash functions.
    """

    orders: tuple[int, ...] = (3, 5)
    min_frequency: float = 2e-6
    min_ratio: float = 0.3
    slot_bits: int = 20
    hashes: int = 3

    def __post_init__(self) -> None:
        if self.hashes * self.slot_bits > 63 or not all(
            2 <= order <= 7 for order in self.orders
        ):
            raise ValueError(
                "the slots must fit into one hash, and n-grams take 2 to 7 bytes"
            )

    def fit(self, docs: DataFrame) -> "LanguageIdentifier":
        """Build the filters from the ``text`` and ``lang`` columns of ``docs``.

        Rows where either is null are ignored. Duplicate rows are counted each time.
        """
        with MaterializationScope(docs.sparkSession) as scope:
            counts = scope.keep(self._counts(docs.select("lang", "text").dropna()))
            totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
            top_langs = (
                totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
            )
            if len(top_langs) > MAX_LANGUAGES:
                raise ValueError(f"the filters hold at most {MAX_LANGUAGES} languages")
            words = self._filter_words(counts.join(broadcast(totals), "lang")).toArrow()

        languages = [row.lang for row in top_langs]
        filters = np.zeros((len(languages), 1 << self.slot_bits - 6), "<i8")
        lang_indices = pc.index_in(
            words["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        filters[lang_indices, words["word"].to_numpy()] = words["bits"].to_numpy()
        masks = np.zeros((1 << self.slot_bits, -(-len(languages) // 8)), np.uint8)
        for lang_idx, bits in enumerate(filters.view(np.uint8)):
            masks[:, lang_idx // 8] |= (
                np.unpackbits(bits, bitorder="little") << lang_idx % 8
            )
        fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / len(masks)
        return LanguageIdentifier(self, languages, masks, fill_ratios**self.hashes)

    def ngrams(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the integer-encoded n-grams and their per-text offsets for each order."""
        data, offsets = concat_text_bytes(pc.utf8_lower(texts), NON_LETTER_TRANSLATION)
        size, is_letter = offsets[-1], data != SPACE
        for order in self.orders:
            within_word = is_letter[:size] | is_letter[1 : size + 1]
            for i in range(1, order - 1):
                within_word &= is_letter[i : size + i]
            starts = np.flatnonzero(within_word)
            ngrams = (
                sliding_uint64_view(data)[starts] & PREFIX_BYTE_MASKS[order]
            ) << 8 | order
            yield ngrams, np.searchsorted(starts, offsets)

    def slots(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the slot indices of ``ngrams``, one array per hash function."""
        hashed = mix64(ngrams).view(np.int64)
        slot_mask = (1 << self.slot_bits) - 1
        return [hashed >> i * self.slot_bits & slot_mask for i in range(self.hashes)]

    def _counts(self, docs: DataFrame) -> DataFrame:
        def count_ngrams(texts: pa.Array) -> pa.Table:
            total = pa.table(
                {"ngram": pa.array([], "int64"), "count": pa.array([], "int64")}
            )
            pending = []
            for chunk in (chunks := slice_by_bytes(texts)):
                for ngrams, _ in self.ngrams(texts[chunk]):
                    value_counts = np.unique(ngrams.view(np.int64), return_counts=True)
                    pending.append(pa.table(list(value_counts), total.column_names))
                if (
                    sum(map(len, pending)) > max(len(total), 1 << 20)
                    or chunk is chunks[-1]
                ):
                    grouped = pa.concat_tables([total, *pending]).group_by(
                        "ngram", False
                    )
                    total = grouped.aggregate([("count", "sum")]).rename_columns(
                        ["ngram", "count"]
                    )
                    pending = []
            return total

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch["lang"].unique():
                    counts = count_ngrams(
                        batch["text"].filter(pc.equal(batch["lang"], lang))
                    )
                    counts = counts.append_column("lang", pa.repeat(lang, len(counts)))
                    yield from counts.to_batches()

        partial_counts = docs.mapInArrow(
            count_partition, "ngram long, count long, lang string"
        )
        return partial_counts.groupBy("lang", "ngram").agg(
            F.sum("count").alias("count")
        )

    def _filter_words(self, counts: DataFrame) -> DataFrame:
        """Return the nonzero 64-bit words of each language's Bloom filter."""

        @arrow_udf("array<long>")
        def hash_to_slots(ngrams: pa.Array) -> pa.Array:
            slots = np.column_stack(self.slots(ngrams.to_numpy().view(np.uint64)))
            return to_list_array(slots.ravel(), np.arange(len(slots) + 1) * self.hashes)

        frequency = col("count") / col("total")
        selected_ngrams = (
            counts.filter(frequency >= self.min_frequency)
            .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
            .filter(frequency >= self.min_ratio * col("highest"))
        )
        return (
            selected_ngrams.select(
                "lang", explode(hash_to_slots("ngram")).alias("slot")
            )
            .groupBy("lang", expr("slot DIV 64").alias("word"))
            .agg(expr("bit_or(shiftleft(1L, CAST(slot % 64 AS int)))").alias("bits"))
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted Bloom filters for ``languages``, in descending order of training text size."""

    settings: NgramFilters
    languages: list[str]
    masks: np.ndarray  # indexed by slot, one bit per language
    false_positive_rates: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each input row.

        The score is the predicted language's share of all corrected hits. Ties, such as a text
        with no known n-grams, resolve to the language with the most training text. Texts that are
        null or have no letters get ``und`` with score 0, as do all texts if no language was
        learned. Long texts are not truncated. Null ids and duplicate rows are preserved, empty
        input gives empty output, and other columns are ignored.
        """
        identify = make_text_udf(
            self._identify, "lang_pred string, score double", BATCH_BYTES
        )
        return docs.select("doc_id", identify("text").alias("found")).select(
            "doc_id", "found.*"
        )

    def hits(self, texts: pa.Array) -> np.ndarray:
        """Return an unbiased estimate of the number of matching n-grams per text and language."""
        hits = np.zeros((len(texts), len(self.languages)))
        n_probes = np.zeros((len(texts), 1))
        for ngrams, offsets in self.settings.ngrams(texts):
            first_slots, *other_slots = self.settings.slots(ngrams)
            hit_masks = self.masks.take(first_slots, axis=0)
            for slots in other_slots:
                hit_masks &= self.masks.take(slots, axis=0)
            for i in range(len(self.languages)):
                hits[:, i] += row_sums(hit_masks[:, i // 8] >> i % 8 & 1, offsets)
            n_probes[:, 0] += np.diff(offsets)
        fp_rates = self.false_positive_rates
        return (hits - n_probes * fp_rates) / np.maximum(1 - fp_rates, 1e-9)

    def _identify(self, texts: pa.Array) -> pa.Array:
        # Append a column of zeros for "und"; argmax selects it only if there are no languages.
        hits = np.pad(np.maximum(self.hits(texts), 0), ((0, 0), (0, 1)))
        has_letters = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        best_idx = np.where(has_letters, hits.argmax(axis=1), len(self.languages))
        score = hits[np.arange(len(hits)), best_idx] / np.maximum(
            hits.sum(axis=1), 1e-9
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=labels.take(best_idx), score=score)
