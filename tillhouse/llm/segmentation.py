"""Batch subword segmentation using a Viterbi search that reuses work across common prefixes.

The best segmentation of a prefix does not depend on what follows it. Sorted order is a depth-first traversal of the words'
trie, so forward scores are kept on a stack: moving to the next word pops back to the common prefix and extends from there.

In a unigram model, the best path has the highest total score. A BPE model uses merge priorities instead, but the same
search finds its segmentation, because that is the only path on which no two adjacent pieces would have merged
differently (Berglund and van der Merwe, NCMA 2023). For BPE, all other transitions are disallowed.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

_DISALLOWED_SCORE = -math.inf

# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0

# The transition caches are cleared once they exceed this many entries in total.
_MAX_CACHE_SIZE = 1_000_000


class Segmenter:
    """Segments words into the pieces in ``scores``. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._by_merges = by_merges
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:size] for piece in scores for size in range(len(piece) + 1)
        } | {""}
        self._forget()

    def _forget(self) -> None:
        # Reset the caches: transitions by piece prefix and next character, allowed predecessors, and merge histories.
        self._steps: dict[str, dict[str, tuple]] = defaultdict(dict)
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(lambda: {"": True})
        self._histories: dict[str, list[tuple[float, str, str]]] = {}

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. Input order does not affect the segmentation, but sorted input is fastest."""
        if (
            sum(map(len, chain(self._steps.values(), self._may_follow.values())))
            > _MAX_CACHE_SIZE
        ):
            self._forget()

        # One stack entry per prefix of the current word: the best path's score, its last piece, a backpointer,
        # the longest suffix that is also a prefix of some piece, and the transitions from that suffix.
        root = (0.0, "", None, "", self._steps[""])
        stack = [root]
        previous_word = ""
        by_merges = self._by_merges
        for word in words:
            common_prefix_len = 0
            for char, previous_char in zip(word, previous_word):
                if char != previous_char:
                    break
                common_prefix_len += 1
            del stack[common_prefix_len + 1 :]
            entry, previous_word = stack[-1], word

            for char in word[common_prefix_len:]:
                candidates, suffix, transitions = entry[4].get(char) or self._step(
                    entry[3], char
                )
                best_score = _DISALLOWED_SCORE
                for (
                    piece,
                    stack_offset,
                    piece_score,
                    allowed_predecessors,
                ) in candidates:
                    predecessor = stack[stack_offset]
                    if by_merges:
                        is_allowed = allowed_predecessors.get(predecessor[1])
                        if is_allowed is None:
                            is_allowed = allowed_predecessors[predecessor[1]] = (
                                self._stay_apart(predecessor[1], piece)
                            )
                        if is_allowed:
                            entry = (
                                predecessor[0] + piece_score,
                                piece,
                                predecessor,
                                suffix,
                                transitions,
                            )
                            break
                    elif predecessor[0] + piece_score > best_score:
                        best_score = predecessor[0] + piece_score
                        entry = (best_score, piece, predecessor, suffix, transitions)
                stack.append(entry)

            pieces = []
            while entry is not root:
                pieces.append(entry[1])
                entry = entry[2]
            pieces.reverse()
            yield pieces

    def _step(self, suffix: str, char: str) -> tuple[list[tuple], str, dict]:
        """Cache and return the pieces ending at ``char`` after ``suffix`` (longest first), the next suffix and its transitions."""
        suffixes = [
            sys.intern((suffix + char)[start:]) for start in range(len(suffix) + 2)
        ]
        pieces = [
            s
            for s in suffixes
            if len(s) == 1 or s in self._scores and self._can_form(s)
        ]
        scores = [self._scores.get(piece, self._unknown_score) for piece in pieces]
        candidates = [
            (piece, -len(piece), score, self._may_follow[piece])
            for piece, score in zip(pieces, scores)
        ]
        next_suffix = next(s for s in suffixes if s in self._beginnings)
        self._steps[suffix][char] = candidates, next_suffix, self._steps[next_suffix]
        return self._steps[suffix][char]

    def _can_form(self, piece: str) -> bool:
        return not self._by_merges or self._history(piece)[-1][1] == piece

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return a piece's BPE merge history: each merge's priority and the first and last symbols just before it."""
        if piece not in self._histories:
            symbols, history = list(piece), []
            while True:
                merge_priorities = [
                    self._scores.get(left + right, _DISALLOWED_SCORE)
                    for left, right in zip(symbols, symbols[1:])
                ]
                priority = max(merge_priorities, default=_DISALLOWED_SCORE)
                history.append((priority, symbols[0], symbols[-1]))
                if priority == _DISALLOWED_SCORE:
                    break
                merge_index = merge_priorities.index(priority)
                symbols[merge_index : merge_index + 2] = [
                    symbols[merge_index] + symbols[merge_index + 1]
                ]
            self._histories[piece] = history
        return self._histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether two adjacent pieces both form before any merge across their boundary. Ties go to the leftmost merge."""
        left_history = iter(self._history(left))
        right_history = iter(self._history(right))
        (left_priority, _, left_symbol), (right_priority, right_symbol, _) = next(
            left_history
        ), next(right_history)
        while True:
            boundary_priority = self._scores.get(
                left_symbol + right_symbol, _DISALLOWED_SCORE
            )
            crosses_boundary = (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            )
            if crosses_boundary or left_priority == right_priority == _DISALLOWED_SCORE:
                return not crosses_boundary
            if left_priority >= right_priority:
                left_priority, _, left_symbol = next(left_history)
            else:
                right_priority, right_symbol, _ = next(right_history)
