"""Deterministic weighted finite-state transducers and their composition."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

# Maps (state, input symbol) to (next state, output symbol, weight).
TransitionFn = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` holds (next state, output, weight). The initial state is 0."""

    arcs: list[list[tuple[int, int, float]]]

    @classmethod
    def build(
        cls, start: Hashable, transition: TransitionFn, symbols: int
    ) -> "Transducer":
        """Build the arc table for all states reachable from ``start`` through ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append([])
            for symbol in range(symbols):
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], int(output), weight))
        return cls(arcs)

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which reads this transducer's output. Weights are multiplied."""

        def transition(states: Sequence[int], symbol: int):
            self_state, intermediate, self_weight = self.arcs[states[0]][symbol]
            other_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer.build((0, 0), transition, len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
