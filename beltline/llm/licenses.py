"""License notice detection using a positional index of each template's rarest words.

Each template is indexed by the two words of its first key phrase that have the highest inverse
document frequency (IDF) across all templates. Occurrences of these words in a text are looked up
in the index, and each posting gives a candidate start position for its template. Where both words
give the same start, the key phrases are verified and the rest of the notice is scored.

The index is small enough to embed in the query plan. The scan is a single pass of built-in
functions, with no join or shuffle.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    contains,
    create_map,
    expr,
    flatten,
    forall,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from beltline.llm.license_templates import TEMPLATES, Template

# Matches a run of a-z, digits and non-ASCII characters. Apply after lowercasing A-Z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maximum distance of a word from its expected position. The first key phrase gets no slack.
SLACK_WORDS = 3


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches``, sorted by position, for each input row.

    A match has ``first_word``, the start position of its first key phrase; ``template``, an index
    into ``templates``; ``label``; and ``score``, the IDF-weighted fraction of the template's words
    that are present. A match requires all key phrases and a score of at least ``min_score``.
    Overlapping matches are all returned.

    Null and empty texts have no words or matches, and long texts are not truncated. Null ids and
    duplicate rows are preserved, empty input gives empty output, and other columns are ignored.
    """
    index = _TemplateIndex(templates)
    text = coalesce("text", lit(""))
    lower = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words, positions = col("words"), col("rare")
    return (
        docs.select(
            "doc_id", regexp_extract_all(lower, lit(WORD_PATTERN), 0).alias("words")
        )
        .withColumn("rare", index.rare_positions(words))
        .select(
            "doc_id",
            size(words).cast("long").alias("n_words"),
            index.verified(words, index.candidates(words, positions), min_score).alias(
                "matches"
            ),
        )
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


class _TemplateIndex:
    """Positional index of template words, with IDF weights and column expressions for matching.

    A candidate is encoded as the integer ``first_word * len(templates) + template``.
    """

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        self._wordings = [_words(template.notice) for template in templates]
        self._phrases = [
            [
                (len(_words(template.notice[: match.start()])), _words(match[1]))
                for match in re.finditer(r"\[(.*?)]", template.notice)
            ]
            for template in templates
        ]
        if not templates or not all(
            phrases and phrases[0][1] for phrases in self._phrases
        ):
            raise ValueError("a scan needs templates, and each of them a key phrase")
        doc_freq = Counter(word for words in self._wordings for word in set(words))
        self._idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freq.items()
        }

        # Postings for the two rarest words, stored as deltas: position + delta = candidate.
        self._postings = defaultdict(list), defaultdict(list)
        for template_idx, ((_, phrase), *_) in enumerate(self._phrases):
            by_idf = sorted(
                enumerate(phrase), key=lambda x: (-self._idf[x[1]], -len(x[1]))
            )
            for postings, (offset, word) in zip(self._postings, by_idf * 2):
                postings[word].append(template_idx - offset * len(templates))

    def rare_positions(self, words: Column) -> Column:
        """Return the positions of the indexed words in ``words``."""
        terms = sorted({word for postings in self._postings for word in postings})
        return array_compact(
            transform(words, lambda word, i: when(word.isin(terms), i))
        )

    def candidates(self, words: Column, positions: Column) -> Column:
        """Return the sorted candidates produced by both of a template's indexed words."""

        def probe(postings: dict[str, list[int]]) -> Column:
            lookup = create_map(
                *(lit(item) for entry in postings.items() for item in entry)
            )

            def probe_position(position: Column) -> Column:
                base = position.cast("long") * len(self._templates)
                return transform(
                    try_element_at(lookup, words[position]), lambda p: base + p
                )

            return flatten(array_compact(transform(positions, probe_position)))

        return sort_array(array_intersect(*map(probe, self._postings)))

    def verified(self, words: Column, candidates: Column, min_score: float) -> Column:
        """Return a match for each candidate that has all key phrases and meets ``min_score``."""
        n_templates = len(self._templates)
        catalog = array(*map(self._catalog_entry, range(n_templates)))

        def slice_words(start: Column, length: Column) -> Column:
            return F.slice(words, greatest(start, lit(0)) + 1, length)

        def verify(candidate: Column) -> Column:
            template_idx = pmod(candidate, n_templates).cast("int")
            start = ((candidate - template_idx) / n_templates).cast("int")
            template = catalog[template_idx]

            def is_present(span: Column) -> Column:
                window = slice_words(
                    start + span.offset - span.slack, span.length + 2 * span.slack
                )
                return contains(concat_ws(" ", lit(""), window, lit("")), span.text)

            missing_weights = F.filter(
                template.words, lambda word: ~is_present(word)
            ).weight
            score = aggregate(
                missing_weights, lit(1.0), lambda acc, weight: acc - weight
            )
            match = struct(
                start.cast("long").alias("first_word"),
                template_idx.alias("template"),
                template.label.alias("label"),
                score.alias("score"),
            )
            return when((start >= 0) & forall(template.phrases, is_present), match)

        return F.filter(
            transform(candidates, verify), lambda match: match.score >= min_score
        )

    def _catalog_entry(self, template_idx: int) -> Column:
        """Build a struct of a template's label, key phrases and weighted words.

        Offsets are relative to the first key phrase.
        """
        notice_words = self._wordings[template_idx]
        phrases = self._phrases[template_idx]
        base = phrases[0][0]
        total_idf = sum(self._idf[word] for word in notice_words)

        def to_sql(offset: int, words: list[str], slack: int = SLACK_WORDS) -> str:
            weight = sum(self._idf[word] for word in words) / total_idf
            return (
                f"named_struct('offset', {offset - base}, 'length', {len(words)}, 'slack', {slack},"
                f" 'text', ' {' '.join(words)} ', 'weight', {weight}D)"
            )

        phrase_exprs = [
            to_sql(*phrases[0], slack=0),
            *(to_sql(*phrase) for phrase in phrases[1:]),
        ]
        word_exprs = [
            to_sql(offset, [word]) for offset, word in enumerate(notice_words)
        ]
        return struct(
            lit(self._templates[template_idx].label).alias("label"),
            expr(f"array({', '.join(phrase_exprs)})").alias("phrases"),
            expr(f"array({', '.join(word_exprs)})").alias("words"),
        )
