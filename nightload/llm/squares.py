"""Find the periodic runs of a sequence in a single pass, using a suffix automaton.

The suffixes of the input so far correspond to the states on the suffix-link path from the newest
state to the root. Each state is coloured with the end position of its last occurrence, so appending
a symbol recolours that whole path. A link-cut tree does this in one *access*, because the path
splits into a few single-colour segments, which are exactly the tree's preferred paths.

If the distance to the previous occurrence of a segment's longest string is at most that string's
length, the two occurrences are adjacent or overlap. They form a square whose period is that
distance, and the period is minimal because no occurrence lies between them. The string cannot be
extended to the left, so it also determines the start of the run.
"""

from collections.abc import Hashable, Iterable

NONE, ROOT = 0, 1


class LinkCutTree:
    """A link-cut tree. Each preferred path is a splay tree whose root stores the path's colour."""

    def __init__(self):
        # For the root of a splay tree, ``up`` is the path-parent pointer.
        self.up, self.higher, self.deeper, self.colour = ([NONE] * 2 for _ in range(4))

    def add_leaf(self, parent: int) -> int:
        self.up.append(parent)
        self.higher.append(NONE)
        self.deeper.append(NONE)
        self.colour.append(NONE)
        return len(self.up) - 1

    def insert_above(self, node: int) -> int:
        """Insert a new node of the same colour between ``node`` and its parent."""
        self._splay(node)
        new_node = self.add_leaf(node)
        if left_child := self.higher[node]:
            self.higher[new_node], self.up[left_child] = left_child, new_node
        self.higher[node] = new_node
        return new_node

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Recolour the path to the root and return each old segment's deepest node and colour."""
        segments = []
        previous = NONE
        colours = self.colour
        deeper = self.deeper
        while node:
            self._splay(node)
            if old_colour := colours[node]:
                segments.append((node, old_colour))
                colours[deeper[node]] = old_colour
            deeper[node] = previous
            previous, node = node, self.up[node]
        colours[previous] = colour
        return segments

    def _splay(self, node: int) -> None:
        parents = self.up
        left = self.higher
        right = self.deeper
        old_root = node
        while left[parent := parents[node]] == node or right[parent] == node:
            old_root, grandparent = parent, parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                old_root = grandparent
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == node)
                self._rotate(parent if is_zig_zig else node)
            self._rotate(node)
        self.colour[node] = self.colour[old_root]

    def _rotate(self, node: int) -> None:
        parents = self.up
        left = self.higher
        right = self.deeper
        parent = parents[node]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        same_side[parent] = inner_child = opposite_side[node]
        opposite_side[node] = parent
        parents[inner_child], parents[parent], parents[node] = parent, node, grandparent


class SuffixAutomaton:
    """An online suffix automaton that tracks the last end position of every substring."""

    def __init__(self):
        self.moves: list[dict] = [{}, {}]
        self.links, self.longest = [NONE, NONE], [0, 0]
        self.tree, self.newest = LinkCutTree(), ROOT

    def append(self, symbol: Hashable) -> list[tuple[int, int]]:
        """Append a symbol and return (state, previous end position) for the repeated suffixes.

        Of the states that share a previous end position, only the longest is returned.
        """
        transitions = self.moves
        links = self.links
        max_lengths = self.longest
        pending_states = []
        state = self.newest
        parent = ROOT
        while state and symbol not in transitions[state]:
            pending_states.append(state)
            state = links[state]
        if state:
            parent = transitions[state][symbol]
            if max_lengths[parent] > max_lengths[state] + 1:
                original = parent
                parent = self._split(parent, state, symbol)
                if original in pending_states:
                    pending_states.append(parent)
        end = max_lengths[self.newest] + 1
        self.newest = self.tree.add_leaf(parent)
        self._add_state({}, parent, end)
        for state in pending_states:
            transitions[state][symbol] = self.newest
        return self.tree.access(self.newest, end)

    def _split(self, original: int, state: int, symbol: Hashable) -> int:
        """Clone ``original`` to hold its shorter strings, those reached through ``state``."""
        clone = self.tree.insert_above(original)
        self._add_state(
            self.moves[original].copy(), self.links[original], self.longest[state] + 1
        )
        self.links[original] = clone
        while state and self.moves[state][symbol] == original:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add_state(self, transitions: dict, link: int, max_length: int) -> None:
        self.moves.append(transitions)
        self.links.append(link)
        self.longest.append(max_length)


def find_runs(symbols: Iterable[Hashable]) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for every run, sorted by start and then period.

    A run is a maximal repetition: it spans at least two periods and cannot be extended either way.
    """
    automaton, run_ends = SuffixAutomaton(), {}
    for end, symbol in enumerate(symbols, start=1):
        for state, last_end in automaton.append(symbol):
            period, match_length = end - last_end, automaton.longest[state]
            if period <= match_length:
                # Each further square with this start and period extends the run by one symbol.
                run_ends[last_end - match_length, period] = end
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]
