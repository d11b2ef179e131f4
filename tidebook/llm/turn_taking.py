"""Minimum-cost edits that enforce role alternation: an optional system message, then user/assistant pairs.

A run of messages is modelled as a lattice with one node per (position, grammar state) and one arc per allowed edit.
Dynamic programming computes each node's minimum cost-to-go. The arcs consistent with these costs form exactly the
optimal repairs, and `path_ranking` breaks ties by choosing the lexicographically smallest sequence of edit codes.

All functions are vectorized across runs. Costs are integers, stored as doubles so that they can be infinite.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tidebook.llm.arrays import concat_ranges
from tidebook.llm.path_ranking import find_lexicographic_min_paths

EDIT_CODES = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)

NUM_STATES = 4
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(NUM_STATES)

# For each state, the next state after the expected user or assistant message.
_REQUIRED_STATE = np.array([AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER])

# A message's kind is its role code (1-based index into ROLE_INITIALS, or 0 for any other role), plus TRUNCATED or
# UNUSABLE if applicable. A role code is also the state it transitions to. Every conversation is terminated by `END`.
ROLE_INITIALS = ("s", "u", "a")
TRUNCATED, UNUSABLE, END = 4, 8, 12


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a truncated message that is not deleted. Keeping a message is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost something, and no cost may be negative"
            )

    @cached_property
    def arcs(self) -> tuple[np.ndarray, np.ndarray]:
        """Transition tables of cost and next state, indexed by [next message kind, state, edit]."""
        costs = np.full((END + 1, NUM_STATES, len(EDIT_CODES)), np.inf)
        next_states = np.zeros((END + 1, NUM_STATES, len(EDIT_CODES)), int)
        costs[:END, :, DELETE], next_states[:, :, DELETE] = self.delete, np.arange(
            NUM_STATES
        )
        costs[:, :, INSERT], next_states[:, :, INSERT] = self.insert, _REQUIRED_STATE
        for kind in range(UNUSABLE):
            role = kind % TRUNCATED
            penalty = self.truncated * (kind >= TRUNCATED)
            is_role_allowed = (
                np.arange(NUM_STATES) == START
                if role == AFTER_SYSTEM
                else _REQUIRED_STATE == role
            )
            costs[kind, is_role_allowed, KEEP], next_states[kind, :, KEEP] = (
                penalty,
                role,
            )
            costs[kind, :, REROLE], next_states[kind, :, REROLE] = (
                self.rerole + penalty,
                _REQUIRED_STATE,
            )
        costs[END, [START, AFTER_ASSISTANT], KEEP] = 0
        return costs, next_states


@dataclass(frozen=True)
class EditSteps:
    """Edit sequences for a batch of runs. Run r has the edits `offsets[r]:offsets[r + 1]`.

    For each edit, `places` holds the index within the run of the message it applies to or is inserted before, and
    `states` holds the resulting state.
    """

    edits: np.ndarray
    places: np.ndarray
    states: np.ndarray
    costs: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Lattice:
    """Edit lattice for a batch of non-empty message runs. Run r has the messages `kinds[offsets[r]:offsets[r + 1]]`."""

    kinds: np.ndarray
    offsets: np.ndarray
    costs: EditCosts

    @cached_property
    def _firsts(self) -> np.ndarray:
        """The start position of each run. A run has one position before each message and one after the last."""
        return self.offsets[:-1] + np.arange(len(self.offsets) - 1)

    def crossing_costs(self) -> np.ndarray:
        """Return the minimum cost of each run, indexed by [run, exit state, entry state]."""
        costs_by_exit_state = np.where(np.eye(NUM_STATES), 0, np.inf)
        return np.stack(
            [
                self._costs_to_go(exit_costs)[self._firsts]
                for exit_costs in costs_by_exit_state
            ],
            axis=1,
        )

    def cheapest_steps(
        self, entry_states: np.ndarray, exit_costs: np.ndarray
    ) -> EditSteps:
        """Return each run's minimum-cost edits from its entry state.

        `exit_costs` is the cost of the rest of the conversation from each exit state.
        """
        (costs, next_states), cost_to_go = (
            self.costs.arcs,
            self._costs_to_go(exit_costs).ravel(),
        )
        lengths = np.diff(self.offsets)
        positions = concat_ranges(self._firsts, lengths)[:, None, None]
        src_nodes = positions * NUM_STATES + np.arange(NUM_STATES)[:, None]
        dst_nodes = (
            positions + (np.arange(len(EDIT_CODES)) != INSERT)
        ) * NUM_STATES + next_states[self.kinds]
        message_indices, states, edits = optimal_arcs = np.nonzero(
            costs[self.kinds] + cost_to_go[dst_nodes] == cost_to_go[src_nodes]
        )
        src_nodes = src_nodes[message_indices, states, 0]
        dst_nodes = dst_nodes[optimal_arcs]

        path, offsets = find_lexicographic_min_paths(
            src_nodes, dst_nodes, edits, self._firsts * NUM_STATES + entry_states
        )
        step_costs = (cost_to_go[src_nodes[path]] - cost_to_go[dst_nodes[path]]).astype(
            np.int64
        )
        return EditSteps(
            edits[path],
            concat_ranges(0, lengths)[message_indices[path]],
            dst_nodes[path] % NUM_STATES,
            step_costs,
            offsets,
        )

    def _costs_to_go(self, exit_costs: np.ndarray) -> np.ndarray:
        """Compute the minimum cost-to-go for each position and state, in a single backward pass over all runs."""
        (costs, next_states), lengths = self.costs.arcs, np.diff(self.offsets)
        consuming_edits = [DELETE, KEEP, REROLE]
        costs = costs[:, :, consuming_edits]
        next_states = next_states[:, :, consuming_edits]
        cost_to_go = np.empty((len(self.kinds) + len(lengths), NUM_STATES))
        cost_to_go[self._firsts + lengths] = exit_costs
        active_runs = np.arange(len(lengths))
        for steps_from_end in range(1, lengths.max(initial=0) + 1):
            active_runs = active_runs[lengths[active_runs] >= steps_from_end]
            message_indices = self.offsets[active_runs + 1] - steps_from_end
            kinds = self.kinds[message_indices]
            positions = message_indices + active_runs
            min_costs = (
                costs[kinds]
                + cost_to_go[positions[:, None, None] + 1, next_states[kinds]]
            ).min(axis=2)
            # Two iterations suffice: a third consecutive insertion would only return to the state after the first.
            for _ in range(2):
                min_costs = np.minimum(
                    min_costs, self.costs.insert + min_costs[:, _REQUIRED_STATE]
                )
            cost_to_go[positions] = min_costs
        return cost_to_go
