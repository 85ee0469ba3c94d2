"""Viterbi segmentation of sorted words into subword pieces, reusing work on common prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The search keeps the path
from the root on a stack, where each node stores the best forward score of its prefix and a
backpointer to the start of its last piece. For each new word, the stack is popped to the common
prefix and only the remaining suffix is computed.

In a unigram model, a path's score is the sum of its pieces' log-probabilities. A BPE model has
merge ranks instead, which cannot be meaningfully summed. For BPE, a transition scores 0 if merging
would leave the two adjacent pieces unchanged, and is disallowed otherwise. Exactly one path is
valid, the one produced by merging the whole word, so the same search reproduces BPE tokenization.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0


class _MemoDict(dict):
    """A dictionary that computes and caches missing values on first access."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str):
        self[key] = value = self._compute(key)
        return value


class PieceLattice:
    """A segmentation lattice over a vocabulary that maps each piece to its id and score.

    An out-of-vocabulary character falls back to the ``byte_ids`` of its UTF-8 bytes, or to
    ``unknown_id`` if no byte ids are given.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        is_bpe: bool,
        unknown_id: int,
        byte_ids: Sequence[int] = (),
    ):
        self._ids = {piece: piece_id for piece, (piece_id, _) in pieces.items()}
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._prefixes = {
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._merges = is_bpe
        self._unknown_id = unknown_id
        self._byte_ids = byte_ids

    def _edge(self, piece: str) -> tuple[int, float, _MemoDict, str, list[int]]:
        """Build a lattice edge: (stack offset, score, valid-predecessor lookup, piece, ids).

        The ids are stored in reverse to match the backtracking order.
        """
        if piece in self._ids:
            ids = [self._ids[piece]]
        elif self._byte_ids:
            ids = [self._byte_ids[byte] for byte in reversed(piece.encode())]
        else:
            ids = [self._unknown_id]
        score = 0.0 if self._merges else self._scores.get(piece, self._unknown_score)
        return (
            -len(piece),
            score,
            _MemoDict(partial(self._may_follow, piece)),
            piece,
            ids,
        )

    @contextmanager
    def _automaton(self) -> Iterator[_MemoDict]:
        """Yield the start state of a lazily built piece-matching automaton.

        Each state represents the longest suffix of the input so far that is a prefix of some
        piece. It maps a character to the next state and the edges that end at that character.
        """

        def transition(suffix: str, char: str) -> tuple[_MemoDict, list[tuple]]:
            suffixes = [(suffix + char)[start:] for start in range(len(suffix) + 2)]
            incoming_edges = [
                edges[s] for s in suffixes if s in self._ids or len(s) == 1
            ]
            return (
                states[next(s for s in suffixes if s in self._prefixes)],
                incoming_edges,
            )

        edges = _MemoDict(self._edge)
        states = _MemoDict(lambda suffix: _MemoDict(partial(transition, suffix)))
        yield states[""]
        # Break reference cycles between states so memory is freed without a full GC pass.
        for cache in (*states.values(), states, edges):
            cache.clear()

    def _may_follow(self, right: str, left: str) -> bool:
        """Check whether BPE-merging ``left + right``, best rank first, gives the same pieces."""
        if not self._merges:
            return True
        parts = list(left + right)
        get_rank = self._scores.get
        no_merge = -math.inf
        ranks = [get_rank(a + b, no_merge) for a, b in pairwise(parts)]
        while ranks and (best_rank := max(ranks)) > no_merge:
            idx = ranks.index(best_rank)
            parts[idx] += parts.pop(idx + 1)
            del ranks[idx]
            if idx > 0:
                ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], no_merge)
            if idx < len(ranks):
                ranks[idx] = get_rank(parts[idx] + parts[idx + 1], no_merge)
        return parts == ([left, right] if left else [right])

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word. Any order works, but sorted input is fastest."""
        with self._automaton() as start_state:
            yield from _iter_viterbi_paths(words, start_state)


def _iter_viterbi_paths(
    words: Iterable[str], start_state: _MemoDict
) -> Iterator[list[int]]:
    # Each node is (forward score, last piece, ids of that piece, backpointer, automaton state).
    root = (0.0, "", [], None, start_state)
    stack, prev_word = [root], ""
    for word in words:
        prefix_len = 0
        for word_char, prev_char in zip(word, prev_word, strict=False):
            if word_char != prev_char:
                break
            prefix_len += 1
        del stack[prefix_len + 1 :]
        node, prev_word = stack[-1], word
        for char in word[prefix_len:]:
            state, edges = node[4][char]
            best_score = -math.inf
            for offset, score, can_follow, piece, ids in edges:
                prev_node = stack[offset]
                if can_follow[prev_node[1]] and prev_node[0] + score > best_score:
                    best_score = prev_node[0] + score
                    node = (best_score, piece, ids, prev_node, state)
                    # Scores are never positive, so a path scoring 0 is already optimal.
                    if not best_score:
                        break
            stack.append(node)
        path = []
        while node is not root:
            path += node[2]
            node = node[3]
        yield path[::-1]
