"""A DFA that accepts exactly the token sequences produced by a BPE merge list.

See Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", CIAA 2024. The
construction starts from a single state with a self-loop for each base symbol. Each merge ``u v``
adds an arc ``uv`` parallel to every path ``u``, ``v``, and redirects the ``u`` arcs to a copy of
their target state that has no ``v`` arc.

An explicit transition table for a large vocabulary would have billions of arcs. Two properties
keep it compact. First, all arcs with the same label share a target state. Second, arcs can be
numbered so that those removed by a merge are contiguous, so each state is a short list of ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

_PREFIX = ()


class Merge(NamedTuple):
    left: int
    right: int
    result: int


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE tokenization DFA with a range-compressed transition table.

    ``arcs`` maps each token string to its token ID, arc index and target state. Prefixes of token
    strings are also included, with an empty entry. A state is a slice of ``gaps`` holding the
    starts and ends of its excluded arc index ranges. The initial state excludes no arcs.
    """

    arcs: dict[str, tuple]
    gaps: array

    @classmethod
    def compile(cls, symbols: Mapping[int, str], merges: Sequence[Merge]) -> Self:
        """Build the automaton from base symbols and merge rules.

        ``symbols`` maps each base token ID to a single character; ``merges`` are in rank order.
        Raises ValueError unless each merge creates a new token from previously defined tokens.
        """
        token_texts = dict(symbols)
        for left, right, result in merges:
            if (
                result in token_texts
                or left not in token_texts
                or right not in token_texts
            ):
                raise ValueError(
                    f"The merge that makes token {result} is out of order."
                )
            token_texts[result] = token_texts[left] + token_texts[right]
        arc_indices, range_ends = _number_arcs(symbols, merges)
        typecode = "H" if len(token_texts) < 2**16 else "I"
        targets = dict.fromkeys(symbols, array(typecode))
        for left, right, result in merges:
            if (
                left in targets
                and right in targets
                and _has_arc(targets[left], arc_indices[right])
            ):
                targets[result] = targets[right]
                # Also remove the arcs of tokens that later merges build with ``right`` as a prefix.
                targets[left] = _remove_arc_range(
                    targets[left], arc_indices[right], range_ends[right]
                )
            range_ends[left] = arc_indices[result]

        arcs = {
            text[:end]: _PREFIX
            for text in token_texts.values()
            for end in range(len(text))
        }
        gaps = array(typecode)
        for token, state in targets.items():
            arcs[token_texts[token]] = (
                token,
                arc_indices[token],
                len(gaps),
                len(gaps) + len(state),
            )
            gaps.extend(state)
        return cls(arcs, gaps)

    def encode(self, word: str) -> list[int]:
        """Encode a word as token IDs, using longest-match-first search with backtracking.

        Each prefix has a unique path, so a position that led to a dead end is never retried and
        the running time is linear in the length of the word.
        """
        arcs, gaps = self.arcs, self.gaps
        path, dead_ends = [(None, 0, 0, 0)], set()
        position = low = high = 0
        while position < len(word):
            end = position + 1
            while end < len(word) and word[position : end + 1] in arcs:
                end += 1
            while end > position:
                arc = arcs[word[position:end]]
                if (
                    arc
                    and not bisect_right(gaps, arc[1], low, high) & 1
                    and end not in dead_ends
                ):
                    path.append((arc[0], end, arc[2], arc[3]))
                    break
                end -= 1
            else:
                dead_ends.add(position)
                path.pop()
            _, position, low, high = path[-1]
        return [step[0] for step in path[1:]]


def _number_arcs(
    symbols: Mapping[int, str], merges: Sequence[Merge]
) -> tuple[dict, dict]:
    """Assign arc indices by preorder traversal, visiting the latest merge first.

    Each merged token is a child of its left token. Returns each token's arc index and the
    exclusive end of its subtree's index range.
    """
    children = defaultdict(list)
    subtree_sizes = defaultdict(lambda: 1)
    for left, _, result in reversed(merges):
        children[left].append(result)
        subtree_sizes[left] += subtree_sizes[result]
    arc_indices, stack = {}, list(symbols)
    while stack:
        token = stack.pop()
        arc_indices[token] = len(arc_indices)
        stack.extend(reversed(children[token]))
    return arc_indices, {
        token: i + subtree_sizes[token] for token, i in arc_indices.items()
    }


def _has_arc(state: array, arc_index: int) -> bool:
    return bisect_right(state, arc_index) % 2 == 0


def _remove_arc_range(state: array, start: int, end: int) -> array:
    """Return a copy of the state that also excludes the arcs in ``[start, end)``."""
    low = bisect_left(state, start)
    high = bisect_right(state, end)
    new_bounds = [
        bound for bound, index in ((start, low), (end, high)) if index % 2 == 0
    ]
    return state[:low] + array(state.typecode, new_bounds) + state[high:]
