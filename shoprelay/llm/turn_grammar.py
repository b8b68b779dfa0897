"""Define the valid role sequences of a conversation and the cost of repairing invalid ones.

The automaton has a start state, an end state and one state per role, for the latest speaker. Each
turn is a matrix of state transition costs, so the cheapest repair is a minimum-cost path through a
chain of matrices, and a run of turns can be summarised by their min-plus product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np

START, END = "start", "end"

ALTERNATING_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant", "tool"),
}
# Alternative role names used in chat datasets, mapped to their canonical roles.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}


@dataclass(frozen=True)
class TurnGrammar:
    """Allowed role transitions and the cost of each repair operation.

    A turn can be merged into the previous message if their roles match, be relabelled, or have
    empty messages inserted before it. Assigning a role to a turn with no known role costs `guess`.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    aliases: Mapping[str, str] = field(default_factory=ROLE_ALIASES.copy)
    merge: int = 2
    insert: int = 3
    relabel: int = 6
    guess: int = 1

    @cached_property
    def states(self) -> list[str]:
        """The automaton states in index order: start, each role, end."""
        return [START, *(role for role in self.follows if role != START), END]

    @cached_property
    def moves(self) -> dict[tuple[int, int], tuple[int, list[str] | None]]:
        """The minimum cost and roles to insert (None for a merge) for each state transition."""
        transitions = {}
        for source, source_name in enumerate(self.states[:-1]):
            frontier = [(source_name, [])]
            for state, inserted_roles in frontier:
                for role in self.follows.get(state, ()):
                    if (source, self.states.index(role)) not in transitions:
                        cost = self.insert * len(inserted_roles)
                        transitions[source, self.states.index(role)] = (
                            cost,
                            inserted_roles,
                        )
                        frontier.append((role, [*inserted_roles, role]))
            if (source, len(self.states) - 1) not in transitions:
                raise ValueError(f"no conversation can end after {source_name}")
            if source and self.merge < transitions.get((source, source), [np.inf])[0]:
                transitions[source, source] = self.merge, None
        return transitions

    @cached_property
    def matrices(self) -> np.ndarray:
        """The transition cost matrix of a turn, indexed by the state of its original role.

        The first matrix is for an unknown role, and the last is for ending the conversation.
        """
        n_states = len(self.states)
        transition_costs = np.full((n_states, n_states), np.inf)
        for transition, (cost, _) in self.moves.items():
            transition_costs[transition] = cost
        label_costs = np.full((n_states, n_states), float(self.relabel))
        label_costs[0], label_costs[-1], label_costs[:, -1] = self.guess, np.inf, np.inf
        np.fill_diagonal(label_costs, 0)
        return transition_costs + label_costs[:, None, :]


def min_plus_product(matrices: np.ndarray) -> np.ndarray:
    """Return the minimum cost between each pair of states through the whole chain of matrices."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def find_min_cost_path(
    matrices: np.ndarray, start_state: int, end_state: int
) -> list[int]:
    """Return the Viterbi path, including both endpoints. Ties go to the lower state index."""
    costs, backpointers = matrices[0][start_state], []
    for matrix in matrices[1:]:
        candidate_costs = costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        costs = candidate_costs.min(axis=0)
    path = [end_state]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return [start_state, *reversed(path)]
