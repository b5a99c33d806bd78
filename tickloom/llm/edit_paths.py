"""Find the minimum-cost edits that make blocks of turns conform to a role grammar, one Arrow batch at a time.

A node is a position in a block paired with a grammar state; an arc is an edit. Dynamic programming finds the arcs on
minimum-cost paths. Ties are broken by the lexicographically smallest audit string, the sequence of a path's edit
letters. Audit strings are never materialized for comparison. Instead, as in suffix array construction by prefix
doubling, nodes are ranked by the first 1, 2, 4, ... letters of their smallest audit string. Each iteration combines
two ranks from the previous one through a jump pointer, whose distance then doubles.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np

from tickloom.llm.batches import offsets_of

# A turn's condition, independent of its role: it can be kept for free, can be kept with a penalty, or must be deleted.
SOUND, TRUNCATED, UNUSABLE = CONDITIONS = range(3)

_MAX_INT64 = np.iinfo(np.int64).max


@dataclass(frozen=True)
class RoleGrammar:
    """A finite automaton over role initials that starts in state 0. The default accepts ``(s?(ua)+)?``.

    ``moves`` holds the transitions of each state. Edits can only assign the roles in ``assignable``.
    """

    moves: tuple[Mapping[str, int], ...] = (
        {"s": 1, "u": 2},
        {"u": 2},
        {"a": 3},
        {"u": 2},
    )
    accepting: tuple[int, ...] = (0, 3)
    assignable: tuple[str, ...] = ("user", "assistant")

    @property
    def initials(self) -> list[str]:
        return sorted({initial for moves in self.moves for initial in moves})

    @property
    def legal_pairs(self) -> list[str]:
        """The pairs of role initials that may appear consecutively."""
        transitions = (
            transition for moves in self.moves for transition in moves.items()
        )
        return sorted(
            {
                first + second
                for first, state in transitions
                for second in self.moves[state]
            }
        )

    @property
    def end(self) -> int:
        """The sentinel exit state of a conversation's last block. Other blocks exit in the next block's entry state."""
        return len(self.moves)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, and ``truncated`` is added for each truncated turn not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError("no edit may pay, and an insertion must cost something")


class EditTransitions:
    """Lookup tables for the cost (``price``) and ``target`` state of each edit, indexed by position kind, state and edit.

    A turn's kind is its condition plus three times the one-based index of its role initial (0 if unknown). Each block
    ends with a sentinel position whose kind is ``first_exit`` plus the block's exit state.
    """

    def __init__(self, grammar: RoleGrammar, costs: EditCosts):
        roles = grammar.assignable
        n_states = len(grammar.moves)
        self.edits = [
            ("D", None),
            *product("I", roles),
            ("K", None),
            *product("R", roles),
        ]
        self.letters = np.array([ord(letter) for letter, _ in self.edits], np.uint8)
        self.consumes = self.letters != ord("I")
        turn_kinds = list(product([None, *grammar.initials], CONDITIONS))
        self.first_exit = len(turn_kinds)

        self.price = np.full(
            (len(turn_kinds) + n_states + 1, n_states, len(self.edits)), np.inf
        )
        self.target = np.zeros(self.price.shape, np.int64)
        for (kind, (initial, condition)), state in product(
            enumerate(turn_kinds), range(n_states)
        ):
            keep_cost = (0, costs.truncated, np.inf)[condition]
            cost_by_letter = {
                "D": costs.delete,
                "I": costs.insert,
                "K": keep_cost,
                "R": costs.rerole + keep_cost,
            }
            for edit, (letter, role) in enumerate(self.edits):
                target = (
                    state
                    if letter == "D"
                    else grammar.moves[state].get(role[0] if role else initial)
                )
                if target is not None:
                    self.price[kind, state, edit], self.target[kind, state, edit] = (
                        cost_by_letter[letter],
                        target,
                    )
        # Insertions attach to the following turn, so trailing insertions are only allowed at the end of a conversation.
        self.price[-1], self.target[-1] = (
            np.where(self.consumes, np.inf, self.price[0]),
            self.target[0],
        )

        identity_costs = np.where(np.eye(n_states), 0, np.inf)
        cost_by_target = self.price[..., None] + identity_costs[self.target]
        insert_costs = np.minimum(
            identity_costs,
            cost_by_target[0][:, ~self.consumes].min(axis=1, initial=np.inf),
        )
        for _ in range(n_states):
            insert_costs = (insert_costs[:, :, None] + insert_costs).min(axis=1)
        # Minimum costs between states across one turn and its preceding insertions, and from each state to each exit.
        self.over_turn = (
            insert_costs[:, :, None]
            + cost_by_target[:, None, :, self.consumes].min(axis=3)
        ).min(axis=2)
        self.to_exit = np.vstack(
            [
                identity_costs,
                insert_costs[:, list(grammar.accepting)].min(axis=1, initial=np.inf),
            ]
        )
        if np.isinf(self.to_exit[grammar.end, 0]):
            raise ValueError(
                "the grammar must accept some conversation of assignable roles, or the empty one"
            )


class EditPaths:
    """For each position and state, the minimum ``cost`` to the block's exit and the ``rank`` of the smallest audit string.

    ``kinds`` holds the turn kinds of all blocks, concatenated. Equal audit strings have equal ranks, even across blocks.
    """

    def __init__(
        self,
        transitions: EditTransitions,
        kinds: np.ndarray,
        lengths: np.ndarray,
        exit_states: np.ndarray,
    ):
        self._arcs = transitions
        self.starts = offsets_of(lengths + 1)[:-1]
        kinds = np.insert(
            kinds, np.cumsum(lengths), transitions.first_exit + exit_states
        )
        self.cost = self._costs_to_go(kinds, lengths, exit_states)
        self._states = self.cost.shape[1]

        next_positions = np.arange(len(kinds))[:, None, None] + transitions.consumes
        self._heads = (
            next_positions * self._states + transitions.target[kinds]
        ).reshape(self.cost.size, -1) % self.cost.size
        cost_via_arc = (
            transitions.price[kinds].reshape(self._heads.shape)
            + self.cost.ravel()[self._heads]
        )
        self._optimal = np.isfinite(cost_via_arc) & (
            cost_via_arc == self.cost.reshape(-1, 1)
        )
        self.rank = self._ranks().reshape(self.cost.shape)

    def _costs_to_go(
        self, kinds: np.ndarray, lengths: np.ndarray, exit_states: np.ndarray
    ) -> np.ndarray:
        """Compute each node's minimum cost to its block's exit in a backward pass vectorized across all blocks."""
        cost = np.empty((len(kinds), self._arcs.to_exit.shape[1]))
        positions = self.starts + lengths
        cost[positions] = self._arcs.to_exit[exit_states]
        while len(
            positions := positions[kinds[positions - 1] < self._arcs.first_exit] - 1
        ):
            cost[positions] = (
                self._arcs.over_turn[kinds[positions]] + cost[positions + 1, None]
            ).min(axis=2)
        return cost

    def _ranks(self) -> np.ndarray:
        """Rank nodes by their smallest audit strings, doubling the prefix length until every string is covered.

        Paths with the same letters consume the same turns, so a node's smallest prefix leads to a single position and
        a set of ``reachable`` states there. A node without outgoing arcs ranks first and points to itself.
        """
        nodes = np.arange(self.cost.size)
        n_states = self._states
        is_terminal = ~self._optimal.any(axis=1)
        first_edit = self._optimal.argmax(axis=1)
        rank = np.where(is_terminal, 0, self._arcs.letters[first_edit]).astype(np.int64)
        pointer = np.where(is_terminal, nodes, self._heads[nodes, first_edit])
        reachable = np.zeros((len(nodes), n_states), bool)
        reachable[nodes, pointer % n_states] = True
        source_nodes, edits = np.nonzero(
            self._optimal & (self._arcs.letters == rank[:, None])
        )
        reachable[source_nodes, self._heads[source_nodes, edits] % n_states] = True

        active_nodes = np.flatnonzero(~is_terminal)
        while len(active_nodes):
            positions = pointer[active_nodes] // n_states
            successor_ranks = np.where(
                reachable[active_nodes],
                rank.reshape(-1, n_states)[positions],
                _MAX_INT64,
            )
            midpoints = positions * n_states + successor_ranks.argmin(axis=1)
            is_tied = successor_ranks == rank[midpoints, None]
            reachable[active_nodes] = (
                is_tied[:, :, None]
                & reachable.reshape(-1, n_states, n_states)[positions]
            ).any(axis=1)
            pointer[active_nodes] = pointer[midpoints]
            rank_pairs = rank * (rank.max() + 1)
            rank_pairs[active_nodes] += rank[midpoints]
            rank = np.unique(rank_pairs, return_inverse=True)[1]
            active_nodes = active_nodes[~is_terminal[midpoints]]
        return rank

    def least(
        self, entry_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's minimum-cost path from its entry state, breaking ties by the smallest audit string.

        The three arrays hold the block, the position within the block and the edit of every step.
        """
        sort_keys = (self._arcs.letters.astype(np.int64) << 40) + self.rank.ravel()[
            self._heads
        ]
        best_edit = np.where(self._optimal, sort_keys, _MAX_INT64).argmin(axis=1)
        nodes = np.arange(self.cost.size)
        has_successor = self._optimal.any(axis=1)
        pointer = np.where(has_successor, self._heads[nodes, best_edit], nodes)

        # Pointer doubling: the first 2**k steps and a pointer that jumps 2**k steps give the next 2**k.
        path = self.starts * self._states + entry_states
        path = path[has_successor[path]]
        steps = np.zeros(len(path), np.int64)
        jump_length = 1
        while (can_extend := has_successor[pointer[path]]).any():
            path = np.append(path, pointer[path[can_extend]])
            steps = np.append(steps, steps[can_extend] + jump_length)
            pointer = pointer[pointer]
            jump_length = 2 * jump_length
        path = path[np.lexsort((steps, path // self._states))]
        blocks = np.searchsorted(self.starts, path // self._states, "right") - 1
        return blocks, path // self._states - self.starts[blocks], best_edit[path]
