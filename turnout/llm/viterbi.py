"""Single-pass subword tokenization using an Aho-Corasick automaton and Viterbi search.

After each character, the automaton's output links list exactly the pieces that end there, and each
of them relaxes the best score at that position. No substring lookups are needed.

This is sufficient for a unigram model. In a byte-pair encoding (BPE) model the scores are merge
ranks, so maximizing their sum does not give the expected encoding. Adjacent pieces must therefore
also be consistent with the merge order. The BPE encoding is the only path that meets this rule.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator, Mapping

from turnout.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

_NO_PIECE = -1


class AhoCorasickAutomaton:
    """A trie of vocabulary pieces, with failure links and output links. State 0 is the root."""

    def __init__(self, ids: Mapping[str, int]) -> None:
        self.moves: list[dict[str, int]] = [{}]
        self.pieces = [_NO_PIECE]
        for piece, id_ in ids.items():
            state = 0
            for char in piece:
                state = self.moves[state].setdefault(char, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.pieces.append(_NO_PIECE)
            self.pieces[state] = id_

        # Link to the longest proper suffix that is a state (failure) or a whole piece (output).
        self.failures, self.outputs = [0] * len(self.moves), [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.moves[parent].items():
                self.failures[state] = suffix = self.step(self.failures[parent], char)
                is_piece = self.pieces[suffix] != _NO_PIECE
                self.outputs[state] = suffix if is_piece else self.outputs[suffix]
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.moves[state]:
            state = self.failures[state]
        return self.moves[state].get(char, 0)


class MergeOrder:
    """The BPE merges that build each piece, used to check which pieces can be adjacent."""

    def __init__(self, model: PieceModel) -> None:
        self.texts = model.pieces
        self.ids = model.ids_of_kind(NORMAL)
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(model.scores), reverse=True))
        }
        self.ranks = [
            ranks[score] if len(text) > 1 else -1
            for text, score in zip(self.texts, model.scores)
        ]
        self.halves = {
            id_: self._last_merge(text) for text, id_ in self.ids.items() if text[1:]
        }
        self.ids = {
            text: id_ for text, id_ in self.ids.items() if self.halves.get(id_, True)
        }

    def allows(self, left: int, right: int) -> bool:
        """Return whether both pieces are complete before any merge across their boundary applies.

        Undoes their merges in reverse order. Among merges of equal rank, the leftmost has priority.
        """
        rank_limit = math.inf
        while True:
            merged_id = self.ids.get(self.texts[left] + self.texts[right])
            if merged_id is not None and self.ranks[merged_id] < rank_limit:
                return False
            if self.ranks[left] > self.ranks[right]:
                rank_limit = self.ranks[left]
                left = self.halves[left][1]
            elif self.ranks[right] >= 0:
                rank_limit = self.ranks[right] + 1
                right = self.halves[right][0]
            else:
                return True

    def _last_merge(self, text: str) -> tuple[int, ...]:
        """Return the ids of the two pieces that merge into `text`, or () if it is unreachable."""
        parts = list(text)
        while len(parts) > 2:
            pair_ids = (
                self.ids.get(left + right) for left, right in zip(parts, parts[1:])
            )
            merges = [
                (self.ranks[id_], pos)
                for pos, id_ in enumerate(pair_ids)
                if id_ is not None
            ]
            if not merges:
                return ()
            pos = min(merges)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return (
            tuple(map(self.ids.get, parts))
            if {*text, *parts} <= self.ids.keys()
            else ()
        )


class Segmenter:
    """Subword tokenizer. Out-of-vocabulary characters fall back to bytes or the unknown id."""

    def __init__(self, model: PieceModel) -> None:
        self.order = MergeOrder(model) if model.merges else None
        ids = self.order.ids if self.order else model.ids_of_kind(NORMAL)
        self.automaton = AhoCorasickAutomaton(ids)
        self.scores = model.scores
        self.lengths = [len(piece) for piece in model.pieces]
        self.unknown_score = (
            min((model.scores[id_] for id_ in ids.values()), default=0) - 10
        )
        self.unknown_ids = list(model.ids_of_kind(UNKNOWN).values())
        self.byte_ids = [id_ for _, id_ in sorted(model.ids_of_kind(BYTE).items())]

    def encode(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids on each text's best path, breaking ties by the longer final piece.

        Search state is reused for the prefix shared with the last text, so sorted input is fastest.
        """
        states = [0]
        best_scores = [0.0]
        backpointers = [_NO_PIECE]
        prev_text = ""
        for text in texts:
            prefix_len = 0
            for char, prev_char in zip(text, prev_text):
                if char != prev_char:
                    break
                prefix_len += 1
            del (
                states[prefix_len + 1 :],
                best_scores[prefix_len + 1 :],
                backpointers[prefix_len + 1 :],
            )
            self._extend(text[prefix_len:], states, best_scores, backpointers)
            yield self._trace_back(text, backpointers)
            prev_text = text

    def _extend(
        self,
        text: str,
        states: list[int],
        best_scores: list[float],
        backpointers: list[int],
    ) -> None:
        """Append each character's automaton state, best score and the piece that achieves it."""
        order = self.order
        scores = self.scores
        lengths = self.lengths
        step = self.automaton.step
        pieces = self.automaton.pieces
        outputs = self.automaton.outputs
        for char in text:
            states.append(match := step(states[-1], char))
            max_score = -math.inf
            best_piece = _NO_PIECE
            length = 0
            while match:
                if (piece := pieces[match]) != _NO_PIECE:
                    length = lengths[piece]
                    if (score := best_scores[-length] + scores[piece]) > max_score:
                        prev_piece = backpointers[-length]
                        if (
                            order is None
                            or prev_piece == _NO_PIECE
                            or order.allows(prev_piece, piece)
                        ):
                            max_score, best_piece = score, piece
                match = outputs[match]
            if length != 1 and best_scores[-1] + self.unknown_score > max_score:
                max_score = best_scores[-1] + self.unknown_score
                best_piece = _NO_PIECE
            best_scores.append(max_score)
            backpointers.append(best_piece)

    def _trace_back(self, text: str, backpointers: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            if backpointers[end] != _NO_PIECE:
                ids.append(backpointers[end])
                end -= self.lengths[backpointers[end]]
                continue
            end -= 1
            if self.byte_ids:
                ids += [self.byte_ids[byte] for byte in reversed(text[end].encode())]
            else:
                ids += self.unknown_ids
        return ids[::-1]
