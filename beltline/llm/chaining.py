"""Chain exact matches between two word sequences and align the chains into passages."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from operator import itemgetter

import numpy as np

# A run of matching words: (text start, source start, length).
Match = tuple[int, int, int]
Span = tuple[int, int]

# Penalty for each word a chain skips in either sequence; a matched word scores 1.
GAP_COST = 0.25
# Maximum number of words a single edit may span within a passage.
MAX_EDIT_WORDS = 10
# Number of consecutive matching words required to resynchronize after a mismatch.
RESYNC_WORDS = 3
SKIPS = sorted(
    ((dx, dy) for dx in range(MAX_EDIT_WORDS + 1) for dy in range(MAX_EDIT_WORDS + 1)),
    key=lambda skip: (max(skip), abs(skip[0] - skip[1])),
)[1:]
# Number of words inspected after a mismatch to decide whether and where an alignment resumes.
LOOKAHEAD = MAX_EDIT_WORDS + RESYNC_WORDS
# Number of chain ends extended per batch.
ENDS_PER_BATCH = 1 << 13
# End-of-sequence padding sentinels, which never match anything in the other sequence.
_PAST_FIRST = [object()] * LOOKAHEAD
_PAST_SECOND = [object()] * LOOKAHEAD


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._tree = [self.NOTHING] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Store ``entry`` at zero-based ``position`` unless a greater entry is already there."""
        position += 1
        while position < len(self._tree):
            self._tree[position] = max(self._tree[position], entry)
            position += position & -position

    def best(self, count: int) -> tuple[float, int]:
        """Return the maximum entry among the first ``count`` positions."""
        max_entry = self.NOTHING
        while count:
            max_entry = max(max_entry, self._tree[count])
            count &= count - 1
        return max_entry


def find_collinear_chains(matches: Sequence[Match]) -> list[list[Match]]:
    """Partition ``matches`` into chains that advance in both sequences, highest score first.

    The gap cost is linear, so a predecessor's contribution to any later match differs from
    ``score + GAP_COST * (text end + source end)`` only by a term that depends on the later match.
    A sweep over the text inserts each match when it ends, keyed by its source end, so finding
    the best predecessor is a prefix-maximum query. The total running time is O(n log n).
    """
    if len(matches) == 1:
        return [list(matches)]
    source_ends = sorted({src_pos + length for _, src_pos, length in matches})
    if all(src_pos < source_ends[0] for _, src_pos, _ in matches):
        return [[match] for match in sorted(matches, key=itemgetter(2), reverse=True)]
    tree = MaxFenwickTree(len(source_ends))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    events = [(start, True, idx) for idx, (start, _, _) in enumerate(matches)]
    events += [
        (start + size, False, idx) for idx, (start, _, size) in enumerate(matches)
    ]
    for text_pos, is_start, idx in sorted(events):
        _, src_pos, length = matches[idx]
        if is_start:
            score, best_idx = tree.best(bisect_right(source_ends, src_pos))
            score -= GAP_COST * (text_pos + src_pos)
            scores[idx] = length + max(score, 0)
            predecessors[idx] = best_idx if score > 0 else -1
        else:
            score = scores[idx] + GAP_COST * (text_pos + src_pos + length)
            tree.offer(bisect_left(source_ends, src_pos + length), (score, idx))

    chains, visited = [], {-1}
    for idx in sorted(range(len(matches)), key=lambda idx: -scores[idx]):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def split_at_large_gaps(chain: Sequence[Match]) -> list[list[Match]]:
    """Split ``chain`` where the text and source gaps differ by more than a single edit allows.

    Aligning the segments separately lets each one extend past the other.
    """
    segments = [[chain[0]]]
    for (text_pos, src_pos, _), match in zip(chain, chain[1:]):
        if abs((match[0] - text_pos) - (match[1] - src_pos)) > MAX_EDIT_WORDS:
            segments.append([])
        segments[-1].append(match)
    return segments


def align(text: list[int], source: list[int], chain: Iterable[Match]) -> list[Match]:
    """Fill the gaps in ``chain`` and extend its ends with additional runs of matching words.

    Matches whose words are not actually equal are dropped.
    """
    chain = [
        (i, j, length)
        for i, j, length in chain
        if i + length <= len(text) and text[i : i + length] == source[j : j + length]
    ]
    runs, prev_end = [], (0, 0)
    for (i, j, length), next_match in zip(
        chain, [*chain[1:], (len(text), len(source))]
    ):
        # Bound the search: at most a few text words can be aligned per source word.
        min_start = max(prev_end[0], i - 4 * (j - prev_end[1]) - MAX_EDIT_WORDS)
        left_runs = _greedy_match_runs(
            text[min_start:i][::-1], source[prev_end[1] : j][::-1]
        )
        runs += [(i - x - size, j - y - size, size) for x, y, size in left_runs][::-1]
        runs.append((i, j, length))
        i, j = i + length, j + length
        max_end = min(next_match[0], i + 4 * (next_match[1] - j) + MAX_EDIT_WORDS)
        right_runs = _greedy_match_runs(text[i:max_end], source[j : next_match[1]])
        runs += [(i + x, j + y, size) for x, y, size in right_runs]
        prev_end = runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]
    gap_runs = []
    for (x, y, size), (i, j, _) in zip(runs, runs[1:]):
        x, y = x + size, y + size
        if 1 < max(i - x, j - y) <= MAX_EDIT_WORDS:
            gap_runs += [
                (x + a, y + b, 1)
                for a, b in _unedited_word_positions(text[x:i], source[y:j])
            ]
    return sorted(runs + gap_runs)


def _unedited_word_positions(
    first: list[int], second: list[int]
) -> list[tuple[int, int]]:
    """Return the positions of unchanged words in a minimum-edit alignment of short sequences."""
    if set(first).isdisjoint(second):
        return []
    equal_pairs = [
        (x, y) for x, w1 in enumerate(first) for y, w2 in enumerate(second) if w1 == w2
    ]
    best_paths = {(-1, -1): (0, [])}
    for x, y in [*equal_pairs, (len(first), len(second))]:
        best_paths[x, y] = min(
            (edits + max(x - a, y - b) - 1, [*path, (x, y)])
            for (a, b), (edits, path) in best_paths.items()
            if a < x and b < y
        )
    return best_paths[len(first), len(second)][1][:-1]


def _greedy_match_runs(first: list[int], second: list[int]) -> Iterator[Match]:
    """Yield matching runs from the start, taking the cheapest skip past each mismatch."""
    x = y = 0
    while remaining := min(len(first) - x, len(second) - y):
        size = 0
        while size < remaining and first[x + size] == second[y + size]:
            size += 1
        if size:
            yield x, y, size
        if remaining - size < RESYNC_WORDS:
            return
        x, y = x + size, y + size
        left = first[x : x + LOOKAHEAD]
        right = second[y : y + LOOKAHEAD]
        if set(left).isdisjoint(right):
            return
        left = left + _PAST_FIRST
        right = right + _PAST_SECOND
        for a, b in SKIPS:
            if (
                left[a] == right[b]
                and left[a : a + RESYNC_WORDS] == right[b : b + RESYNC_WORDS]
            ):
                x, y = x + a, y + b
                break
        else:
            return


def max_extension_lengths(
    texts: np.ndarray, sources: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the maximum number of text words that ``align`` can add at each chain end.

    Each column of ``ends`` has five values: the direction (1 or -1), the next positions in
    ``texts`` and ``sources``, and the number of words remaining in each. Words are 32-bit hashes.
    """
    directions, x, y, text_limit, src_limit = ends
    text_offset = np.zeros_like(x)
    src_offset = np.zeros_like(y)
    text_skips, src_skips = np.array(SKIPS).T
    sides = [
        (texts, x, text_limit, text_offset, -1),
        (sources, y, src_limit, src_offset, -2),
    ]

    def read_lookahead(indices: np.ndarray) -> Iterator[np.ndarray]:
        for words, starts, limit, offset, sentinel in sides:
            distances = offset[indices] + np.arange(LOOKAHEAD)[:, None]
            window = words.take(
                starts[indices] + directions[indices] * distances, mode="clip"
            )
            yield np.where(distances < limit[indices], window, np.int64(sentinel))

    pending = np.flatnonzero(np.minimum(text_limit, src_limit) > 0)
    for start in range(0, len(pending), ENDS_PER_BATCH):
        active = pending[start : start + ENDS_PER_BATCH]
        while len(active):
            text, source = read_lookahead(active)
            size = np.logical_and.accumulate(text == source).sum(axis=0)
            text_offset[active] += size
            src_offset[active] += size
            mismatch = size == 0
            equal = text.compress(mismatch, axis=1)[:, None] == source.compress(
                mismatch, axis=1
            )
            for _ in range(RESYNC_WORDS - 1):
                equal = equal[:-1, :-1] & equal[1:, 1:]
            in_sync = equal[text_skips, src_skips]
            can_resync = in_sync.any(axis=0)
            resynced = active[mismatch][can_resync]
            skip = in_sync[:, can_resync].argmax(axis=0)
            text_offset[resynced] += text_skips[skip] + RESYNC_WORDS
            src_offset[resynced] += src_skips[skip] + RESYNC_WORDS
            active = np.concatenate((active[~mismatch], resynced))
    return text_offset


def extract_passages(
    runs: Sequence[Match], min_words: int, min_similarity: float
) -> list[Span]:
    """Return the text spans of an alignment that meet the length and similarity thresholds.

    Similarity is ``matched words / (matched words + edits)``.
    """
    if chain_span_length(runs) < min_words:
        return []
    edits = [0] + [
        max(text_pos - prev_run[0], src_pos - prev_run[1]) - prev_run[2]
        for prev_run, (text_pos, src_pos, _) in zip(runs, runs[1:])
    ]
    breaks = [
        0,
        *(idx for idx, count in enumerate(edits) if count > MAX_EDIT_WORDS),
        len(runs),
    ]
    passages = []
    for first, last in zip(breaks, breaks[1:]):
        end = runs[last - 1][0] + runs[last - 1][2]
        # A span is similar enough if the running score is no lower at its end than at its start.
        start_scores, end_scores, score = [], [], 0.0
        for idx in range(first, last):
            start_scores.append(score := score - min_similarity * edits[idx])
            end_scores.append(score := score + (1 - min_similarity) * runs[idx][2])
        suffix_max = list(accumulate(reversed(end_scores), max))
        for idx, start_score in enumerate(start_scores, first):
            if end - runs[idx][0] < min_words:
                break
            text_pos, _, length = runs[
                last - 1 - bisect_left(suffix_max, start_score - 1e-9)
            ]
            if text_pos + length - runs[idx][0] >= min_words:
                passages.append((runs[idx][0], text_pos + length))
            if text_pos + length == end:
                break
    return merge_spans(passages)


def chain_span_length(chain: Sequence[Match]) -> int:
    """Return the number of text words spanned by ``chain``."""
    return chain[-1][0] + chain[-1][2] - chain[0][0] if chain else 0


def covers_chain(spans: Sequence[Span], chain: Sequence[Match], margin: int) -> bool:
    """Check whether one of the sorted ``spans`` covers ``chain`` plus ``margin`` words per side."""
    return contains_span(
        spans, (chain[0][0] - margin, chain[-1][0] + chain[-1][2] + margin)
    )


def contains_span(spans: Sequence[Span], span: Span) -> bool:
    """Check whether one of the sorted ``spans`` contains ``span``."""
    idx = bisect_right(spans, span[0], key=itemgetter(0))
    return idx > 0 and spans[idx - 1][1] >= span[1]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open ``spans`` and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
