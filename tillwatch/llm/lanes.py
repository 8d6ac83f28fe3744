"""Vectorised execution of a state machine over a long input.

The input is split into lanes that advance in lockstep, each from a speculative initial state. Each
lane is then rerun from the final state of the previous lane until it converges with its earlier
run. The result is identical to a sequential run, and machines that converge quickly need only a
few extra steps (Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", 2014).
"""

from collections.abc import Callable
from itertools import accumulate

import numpy as np

LANE_LENGTH = 100

# A vectorised step costs about as much as this many scalar steps, even for a single lane.
_SCALAR_STEPS_PER_VECTOR_STEP = 100


def run_state_machine(
    step: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial_state: np.ndarray,
    symbols: np.ndarray,
    single_step: Callable[[int, int], int] | None = None,
) -> np.ndarray:
    """Return the state after each symbol. States and symbols are integers or rows of integers.

    ``step(states, symbols)`` advances many independent machines and must not mutate its arguments.
    If ``single_step`` is given, it is used as a scalar fallback, which is faster when convergence
    takes many lanes.
    """
    num_lanes = -(-len(symbols) // LANE_LENGTH)
    padding = symbols[-1:].repeat(num_lanes * LANE_LENGTH - len(symbols), axis=0)
    by_lane = np.concatenate([symbols, padding]).reshape(
        num_lanes, LANE_LENGTH, *symbols.shape[1:]
    )
    by_step = np.ascontiguousarray(by_lane.swapaxes(0, 1))

    states = np.empty(
        (LANE_LENGTH, num_lanes, *initial_state.shape), initial_state.dtype
    )
    state = np.broadcast_to(initial_state, states.shape[1:])
    for position in range(LANE_LENGTH):
        states[position] = state = step(state, by_step[position])

    stale_lanes = np.arange(1, num_lanes)
    num_passes = 0
    while stale_lanes.size:
        if single_step and num_passes * _SCALAR_STEPS_PER_VECTOR_STEP > num_lanes:
            sequential_states = accumulate(
                symbols.tolist(), single_step, initial=initial_state.item()
            )
            return np.fromiter(sequential_states, initial_state.dtype)[1:]
        num_passes += 1
        state = states[-1, stale_lanes - 1]
        for position in range(LANE_LENGTH):
            state = step(state, by_step[position, stale_lanes])
            differs = (
                (state != states[position, stale_lanes])
                .reshape(len(stale_lanes), -1)
                .any(axis=1)
            )
            stale_lanes = stale_lanes[differs]
            state = state[differs]
            if not stale_lanes.size:
                break
            states[position, stale_lanes] = state
        stale_lanes = stale_lanes[stale_lanes < num_lanes - 1] + 1
    return states.swapaxes(0, 1).reshape(num_lanes * LANE_LENGTH, *initial_state.shape)[
        : len(symbols)
    ]
