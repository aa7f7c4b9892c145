"""Count tokens with a unigram language model, running Viterbi segmentation over a shared trie.

A pre-token is a run of non-whitespace characters prefixed with the word boundary marker. Its
tokens are the pieces of its most likely segmentation. The forward score of a prefix does not
depend on its suffix, so the distinct pre-tokens in a few megabytes of text share one trie. Each
node is scored once, and the terminal nodes hold the token counts. No shuffle is required.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from beltline.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    unpack_list_array,
    concat_ranges,
    row_sums,
)
from beltline.llm.texts import make_text_udf

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
NUM_CODE_POINTS = 0x110000
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
# Costs are fixed-point negative log probabilities, so that ties do not depend on float rounding.
COST_SCALE = 1_000_000
# Penalty for an unknown character relative to the rarest piece, in nats.
UNKNOWN_PENALTY = 10
TRIE_BYTES = 4 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary with piece probabilities, stored as a trie rooted at state 0."""

    edges: np.ndarray  # sorted edge keys: state * NUM_CODE_POINTS + code point
    targets: np.ndarray  # target state of each edge
    costs: np.ndarray  # cost of the piece ending at each state, or -1 if there is none
    unknown_cost: int
    byte_fallback: bool

    @classmethod
    def of(cls, log_probs: Mapping[str, float], byte_fallback: bool = True) -> Self:
        """Build a model from a mapping of pieces to log probabilities.

        An out-of-vocabulary character counts as one token per UTF-8 byte if ``byte_fallback``
        is set, and as a single token otherwise.
        """
        edges, costs = {}, [-1]
        for piece, log_prob in log_probs.items():
            state = 0
            for character in piece:
                state = edges.setdefault(
                    state * NUM_CODE_POINTS + ord(character), len(costs)
                )
                if state == len(costs):
                    costs.append(-1)
            costs[state] = round(-log_prob * COST_SCALE)
        # Append an unreachable sentinel edge to keep binary search results in bounds.
        keys, targets = np.array(
            [*sorted(edges.items()), (len(costs) * NUM_CODE_POINTS, 0)]
        ).T
        unknown_cost = max(costs) + UNKNOWN_PENALTY * COST_SCALE
        return cls(
            keys.copy(), targets.copy(), np.array(costs), unknown_cost, byte_fallback
        )

    def segment(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and cost of each pre-token's best segmentation.

        The trie is built one level at a time. Each node inherits its parent's partial piece
        matches, along with the forward score at the start of each match.
        """
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        code_points = np.frombuffer("".join(pretokens).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(lengths)[:-1]
        final_scores = np.zeros((2, len(pretokens)), np.int64)

        active = np.flatnonzero(lengths)
        node = np.zeros(len(active), np.int64)
        forward = np.zeros((2, 1), np.int64)  # cost and token count per node
        matches = np.zeros(
            (4, 1), np.int64
        )  # node, state, starting cost, starting token count
        for depth in range(lengths.max(initial=0)):
            edge_keys = node * NUM_CODE_POINTS + code_points[offsets[active] + depth]
            level_keys, node = np.unique(edge_keys, return_inverse=True)
            forward, matches = self._next_level(
                *np.divmod(level_keys, NUM_CODE_POINTS), forward, matches
            )
            finished = lengths[active] == depth + 1
            final_scores[:, active[finished]] = forward[:, node[finished]]
            active, node = active[~finished], node[~finished]
        return final_scores[1], final_scores[0]

    def _next_level(
        self,
        parent: np.ndarray,
        code_points: np.ndarray,
        forward: np.ndarray,
        matches: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.arange(len(parent))
        match_counts = np.bincount(matches[0], minlength=forward.shape[1])
        matches = matches[
            :,
            concat_ranges(
                lengths_to_offsets(match_counts)[parent], match_counts[parent]
            ),
        ]
        matches[0] = np.repeat(nodes, match_counts[parent])
        edge_keys = matches[1] * NUM_CODE_POINTS + code_points[matches[0]]
        edge_indices = np.searchsorted(self.edges, edge_keys)
        matches[1] = self.targets[edge_indices]
        matches = matches[:, self.edges[edge_indices] == edge_keys]

        node, state, cost, tokens = matches[:, self.costs[matches[1]] >= 0]
        unknown_tokens = 1 + self.byte_fallback * np.searchsorted(
            UTF8_LENGTH_THRESHOLDS, code_points, "right"
        )
        node = np.concatenate((node, nodes))
        cost = np.concatenate(
            (cost + self.costs[state], forward[0, parent] + self.unknown_cost)
        )
        tokens = np.concatenate((tokens + 1, forward[1, parent] + unknown_tokens))
        best = np.full((2, len(nodes)), np.iinfo(np.int64).max)
        np.minimum.at(best[0], node, cost)
        is_min_cost = cost == best[0, node]
        np.minimum.at(best[1], node[is_min_cost], tokens[is_min_cost])

        matches = np.hstack((matches, np.vstack((nodes, np.zeros_like(nodes), best))))
        return best, matches[:, np.argsort(matches[0], kind="stable")]


def load_sentencepiece_log_probs(path: str) -> dict[str, float]:
    """Load the regular pieces and their log probabilities from a SentencePiece model file.

    Unigram models store log probabilities directly. BPE models store integer merge ranks,
    which are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pretokens``, ``n_tokens`` and ``log_prob`` for each input row.

    Null, empty and blank texts produce zeros, and long texts are not truncated. Ties between
    equally likely segmentations are broken by fewest tokens. Null ids and duplicate rows are
    preserved, empty input produces empty output, and other columns are ignored.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        words, offsets = unpack_list_array(pc.utf8_split_whitespace(texts))
        encoded = words.dictionary_encode()
        pretokens = [
            word and WORD_BOUNDARY_MARKER + word
            for word in encoded.dictionary.to_pylist()
        ]
        token_counts, costs = (
            values[encoded.indices.to_numpy()] for values in model.segment(pretokens)
        )
        return to_struct_array(
            n_pretokens=row_sums(token_counts > 0, offsets),
            n_tokens=row_sums(token_counts, offsets),
            log_prob=-row_sums(costs, offsets) / COST_SCALE,
        )

    count_udf = make_text_udf(
        count_batch, "n_pretokens long, n_tokens long, log_prob double", TRIE_BYTES
    )
    return docs.select("doc_id", count_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
