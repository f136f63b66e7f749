"""Single-pass Viterbi segmentation of a word into SentencePiece pieces.

An Aho-Corasick automaton over the vocabulary scans the word once. At each position its output links
list the pieces that end there, and each match relaxes the best score for that position.

A unigram model scores pieces by log-probability and allows any transition between them. Byte-pair
encoding (BPE) scores are merge ranks, which are not additive. BPE pieces therefore all have the same
cost, and a transition is valid only if running BPE on the two concatenated pieces reproduces them.
Exactly one path through a word satisfies this rule, and it matches running BPE on the whole word.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

_CACHED_PAIRS = 1 << 21


class PieceLattice:
    """Segments words using the given piece ``scores``. Set ``is_bpe`` for a BPE model."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self.alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        if not all(map(self.alphabet.issuperset, scores)):
            raise ValueError("Every character of a piece must be a piece itself.")
        self._scores = scores
        # Transition cache, filled lazily: piece -> {previous piece: whether the transition is valid}.
        self._verdicts = {piece: {} for piece in scores} if is_bpe else {}
        self._verdict_count = 0
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            edge_score = -1.0 if is_bpe else score
            transitions = self._verdicts.get(piece)
            self._automaton.add_word(
                piece, (piece, len(piece), edge_score, transitions)
            )
        self._automaton.make_automaton()

    def segment(self, word: str) -> list[str]:
        """Return the best segmentation of ``word``, whose characters must all be in the alphabet."""
        # Both lists are indexed by a piece's last character. Index -1 is a start-of-word sentinel.
        best_scores = [-math.inf] * len(word) + [0.0]
        best_pieces = [""] * len(best_scores)
        for end, (piece, length, score, transitions) in self._automaton.iter(word):
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                is_valid = transitions is None or transitions.get(
                    best_pieces[end - length]
                )
                if is_valid or (
                    is_valid is None and self._judge(best_pieces[end - length], piece)
                ):
                    best_scores[end], best_pieces[end] = path_score, piece

        pieces, end = [], len(word) - 1
        while end >= 0:
            pieces.append(best_pieces[end])
            end -= len(best_pieces[end])
        return pieces[::-1]

    def _judge(self, prev_piece: str, piece: str) -> bool:
        self._verdict_count += 1
        if self._verdict_count % _CACHED_PAIRS == 0:
            for transitions in self._verdicts.values():
                transitions.clear()
        return self._verdicts[piece].setdefault(
            prev_piece, self._survives_merging(prev_piece, piece)
        )

    def _survives_merging(self, prev_piece: str, piece: str) -> bool:
        """Check whether running BPE on the concatenated pieces reproduces the same pieces."""
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            ranks = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_rank := max(ranks)) == -math.inf:
                break
            merge_index = ranks.index(best_rank)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([prev_piece, piece] if prev_piece else [piece])
