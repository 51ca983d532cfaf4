"""Compute minimum-cost edit scripts that make turns match ``(system? (user assistant)+)?``.

The pattern is a four-state automaton. A backward pass computes the cost-to-go from each state
before each row, checkpointing these vectors only every sqrt(n) rows. The forward pass recomputes
one block of vectors at a time and always takes the alphabetically first *tight* edit: one whose
cost equals the decrease in cost-to-go. Edits are deterministic in every state, so this yields the
lexicographically smallest minimum-cost script.

Each row is encoded as one character: the first letter of its role, or ``o`` for any other role,
in uppercase if the text is truncated; or ``x`` if the row must be deleted.
"""

from collections.abc import Iterator, Sequence
from math import inf, isqrt
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# State transitions for kept rows, then the role and next state for inserted or relabelled rows.
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)

Vector = Sequence[float]


class EditStep(NamedTuple):
    """An ``edit`` at index ``row`` (None for an insert) and the resulting ``state``."""

    edit: str
    row: int | None
    new_role: str | None
    cost: int
    state: int


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for a ``truncated`` row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def at_the_end(self) -> Vector:
        """Return the cost-to-go from each state when no rows remain."""
        return self._with_inserts(
            [0 if state in _ACCEPTING_STATES else inf for state in STATES]
        )

    def before(self, rows: str, costs: Vector) -> Vector:
        """Return the cost-to-go from each state before ``rows``, given the ``costs`` after them."""
        for row in reversed(rows):
            costs = self._with_inserts(
                [
                    min(cost + costs[dst] for _, cost, dst in self._uses(row, src))
                    for src in STATES
                ]
            )
        return costs

    def crossings(self, rows: str) -> list[Vector]:
        """Return the transition cost matrix of ``rows``, indexed by end state, then start state."""
        return [
            self.before(rows, [0 if src == dst else inf for src in STATES])
            for dst in STATES
        ]

    def walk(
        self, rows: str, state: int = START, end_costs: Vector | None = None
    ) -> Iterator[EditStep]:
        """Yield optimal edits for ``rows``. Without ``end_costs``, finish in an accepting state."""
        block_size = isqrt(len(rows)) or 1
        block_starts = range(0, len(rows), block_size)
        checkpoints = [end_costs or self.at_the_end()]
        for start in reversed(block_starts[1:]):
            checkpoints.append(
                self.before(rows[start : start + block_size], checkpoints[-1])
            )
        for start in block_starts:
            block = rows[start : start + block_size]
            vectors = [checkpoints.pop()]
            for row in reversed(block):
                vectors.append(self.before(row, vectors[-1]))
            while len(vectors) > 1:
                index = start + len(block) + 1 - len(vectors)
                step = self._first_tight(
                    rows[index], index, state, vectors[-1], vectors[-2]
                )
                yield step
                state = step.state
                if step.row is not None:
                    vectors.pop()
        while end_costs is None and state not in _ACCEPTING_STATES:
            yield (step := self._insertion(state))
            state = step.state

    def _uses(self, row: str, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield ``(edit, cost, next_state)`` for each edit that consumes the row."""
        yield "D", self.delete, state
        if row != "x":
            penalty = self.truncated * row.isupper()
            if (state, row.lower()) in _TRANSITIONS:
                yield "K", penalty, _TRANSITIONS[state, row.lower()]
            yield "R", self.rerole + penalty, _STATE_AFTER_EXPECTED[state]

    def _insertion(self, state: int) -> EditStep:
        return EditStep(
            "I", None, _EXPECTED_ROLE[state], self.insert, _STATE_AFTER_EXPECTED[state]
        )

    def _with_inserts(self, costs: list[float]) -> Vector:
        """Relax costs via inserts. One pass suffices: two inserts after a user turn are a cycle."""
        for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
            costs[state] = min(
                costs[state], self.insert + costs[_STATE_AFTER_EXPECTED[state]]
            )
        return costs

    def _first_tight(
        self, row: str, index: int, state: int, costs: Vector, next_costs: Vector
    ) -> EditStep:
        optimal_steps = [
            EditStep(
                edit,
                index,
                _EXPECTED_ROLE[state] if edit == "R" else None,
                cost,
                next_state,
            )
            for edit, cost, next_state in self._uses(row, state)
            if cost + next_costs[next_state] == costs[state]
        ]
        if self.insert + costs[_STATE_AFTER_EXPECTED[state]] == costs[state]:
            optimal_steps.append(self._insertion(state))
        return min(optimal_steps)
