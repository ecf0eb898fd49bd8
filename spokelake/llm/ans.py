"""Static range asymmetric numeral systems (Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` of a block is assigned to state ``i % num_lanes``, and all states share one stream of
32-bit words. Each coding step is therefore a single vectorized operation over all lanes.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

PRECISION_BITS = 20
STATE_LOWER_BOUND = 2**31
MAX_LANES = 2048
SYMBOLS_PER_LANE = 256


class FrequencyTable:
    """Quantized symbol frequencies that sum to ``2 ** PRECISION_BITS`` slots."""

    def __init__(self, frequencies: np.ndarray) -> None:
        if frequencies.sum() != 2**PRECISION_BITS:
            raise ValueError(f"frequencies must add up to {2**PRECISION_BITS}")
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Give each observed symbol one slot and allocate the rest in proportion to ``counts``."""
        is_present = counts > 0
        remaining_slots = 2**PRECISION_BITS - int(is_present.sum())
        if remaining_slots < 0:
            raise ValueError(
                f"at most {2**PRECISION_BITS} different symbols can be coded"
            )
        frequencies = is_present + np.floor(
            counts / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += 2**PRECISION_BITS - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols`` and return the initial decoder states and the word stream."""
        num_lanes = min(MAX_LANES, max(1, len(symbols) // SYMBOLS_PER_LANE))
        states = np.full(num_lanes, STATE_LOWER_BOUND, np.uint64)
        words = [np.empty(0, np.uint32)]
        for offset in reversed(range(0, len(symbols), num_lanes)):
            lane_symbols = symbols[offset : offset + num_lanes].astype(np.intp)
            state = states[: len(lane_symbols)]
            frequency = self.frequencies.take(lane_symbols)
            if not frequency.all():
                raise ValueError("the table has no slot for a symbol of this block")
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION_BITS) >= frequency)
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + self.starts.take(lane_symbols)
            )
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the output of :meth:`encode`."""
        states = states.copy()
        symbols = np.empty(count, "<u4")
        words_read = 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & (2**PRECISION_BITS - 1)
            lane_symbols = self._symbol_of_slot.take(slot.view(np.int64)).astype(
                np.intp
            )
            symbols[offset : offset + len(lane_symbols)] = lane_symbols
            state >>= PRECISION_BITS
            state *= self.frequencies.take(lane_symbols)
            state += slot - self.starts.take(lane_symbols)
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            state[renorm_lanes] = (state[renorm_lanes] << 32) | words[
                words_read : words_read + len(renorm_lanes)
            ]
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != STATE_LOWER_BOUND).any():
            raise ValueError("the block was not coded with this table")
        return symbols
