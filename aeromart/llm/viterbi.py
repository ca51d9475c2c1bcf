"""Subword tokenization using a Viterbi search that reuses work across shared prefixes."""

from collections.abc import Iterable, Iterator, Mapping
from math import inf

_UNKNOWN_PENALTY = 10
_MAX_CACHE_SIZE = 200_000


class BpeMergeRules:
    """Constraints of byte-pair encoding, which merges the top-scoring pair first, leftmost on ties.

    A sequence of pieces is the encoding of its text if and only if every adjacent pair, encoded in
    isolation, yields the same two pieces (Berglund and van der Merwe, 2023). The encoding is
    therefore a path in which each step depends only on the previous one.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}

    def can_form(self, piece: str) -> bool:
        """Return whether BPE merges the characters of ``piece`` into that single piece."""
        return self._history(piece)[-1][1] == piece

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether encoding ``left + right`` never merges across their boundary."""
        is_compatible = self._verdicts.get((left, right))
        if is_compatible is None:
            if len(self._verdicts) >= _MAX_CACHE_SIZE:
                self._verdicts.clear()
            is_compatible = self._verdicts[left, right] = self._replay(left, right)
        return is_compatible

    def _replay(self, left: str, right: str) -> bool:
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_score, _, left_symbol = next(left_steps)
            else:
                right_score, right_symbol, _ = next(right_steps)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each step of encoding a piece."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while not steps or steps[-1][0] > -inf:
                pair_scores = [
                    self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
                ]
                steps.append((max(pair_scores, default=-inf), symbols[0], symbols[-1]))
                if pair_scores:
                    i = pair_scores.index(steps[-1][0])
                    symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._histories[piece] = steps
        return self._histories[piece]


class ViterbiSegmenter:
    """Finds the highest-scoring segmentation among those allowed by ``rules``.

    Without rules this is the best path under a unigram model. With rules only one path is valid,
    the byte-pair encoding. An out-of-vocabulary character becomes its own piece.
    """

    def __init__(self, scores: Mapping[str, float], rules: BpeMergeRules | None = None):
        self._scores, self._rules = scores, rules
        self._unknown_score = min(scores.values(), default=0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._moves: dict[str, tuple[str, list[tuple[str, int, float]]]] = {}

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word.

        Iterating over sorted words is a depth-first traversal of their trie. ``path`` has an entry
        for each node from the root to the current word: its forward score, the last piece of its
        best path, and its longest suffix that is a prefix of some piece. The next word reuses the
        entries for the common prefix, so only its remaining characters are searched.
        """
        path, prev_word = [(0.0, "", "")], ""
        transitions, rules = self._moves, self._rules
        for word in words:
            common_prefix_len = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            for character in word[common_prefix_len:]:
                suffix = path[-1][2] + character
                suffix, candidates = transitions.get(suffix) or self._move(suffix)
                best_score, best_piece = -inf, character
                for piece, length, score in candidates:
                    forward_score, prev_piece, _ = path[-length]
                    if rules is None:
                        if forward_score + score > best_score:
                            best_score = forward_score + score
                            best_piece = piece
                    elif not prev_piece or rules.stay_apart(prev_piece, piece):
                        best_score = forward_score + score
                        best_piece = piece
                        break
                path.append((best_score, best_piece, suffix))

            pieces, end = [], len(word)
            while end:
                pieces.append(path[end][1])
                end -= len(pieces[-1])
            yield pieces[::-1]
            prev_word = word

    def _move(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix of ``text`` that starts a piece, and the pieces ending ``text``."""
        suffixes = [text[start:] for start in range(len(text))]
        pieces = [
            piece
            for piece in suffixes[:-1]
            if piece in self._scores
            and (self._rules is None or self._rules.can_form(piece))
        ]
        if len(self._moves) >= _MAX_CACHE_SIZE:
            self._moves.clear()
        self._moves[text] = (
            next((suffix for suffix in suffixes if suffix in self._beginnings), ""),
            [
                (p, len(p), self._scores.get(p, self._unknown_score))
                for p in [*pieces, text[-1]]
            ],
        )
        return self._moves[text]
