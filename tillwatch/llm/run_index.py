"""A run-length compressed Burrows-Wheeler transform (BWT) index over a block of texts.

Repeated substrings produce long runs of one symbol in the BWT. The index stores a few values per
run, sampled from its first and last suffixes, and neither the texts nor their suffix array (Gagie,
Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space", 2018).
"""

from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import changes, sliding_uint64, sizes_to_offsets
from tillwatch.llm.texts import TextBlock

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_INDEX_BYTES = 2**_BITS - 256


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded BWT, whose rows are the sorted suffixes of all texts.

    ``targets`` is the LF mapping of each run's first suffix: the row reached by prepending the
    run's symbol. ``shared_above`` is the longest common prefix (LCP), in bytes, of that row and the
    previous one. ``shared_below`` is the equivalent for the run's last suffix and the next row.
    """

    run_offsets: np.ndarray
    targets: np.ndarray
    shared_above: np.ndarray
    shared_below: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> "RunLengthIndex":
        """Index a block. Each text gets a unique sentinel, so matches never cross texts."""
        if len(block.data) > MAX_INDEX_BYTES:
            raise ValueError(f"an index holds at most {MAX_INDEX_BYTES} bytes")
        symbols = block.data.astype(np.int32) + len(block)
        symbols[block.offsets[1:] - 1] = np.arange(len(block))
        bwt_positions = (build_suffix_array(symbols) - 1) % len(symbols)
        bwt = symbols[bwt_positions]
        run_offsets = np.append(np.flatnonzero(changes(bwt)), len(symbols))

        run_heads = bwt[run_offsets[:-1]].astype(np.min_scalar_type(len(block) + 255))
        order = np.argsort(run_heads, kind="stable")
        first_rows = run_offsets[order]
        last_rows = run_offsets[order + 1] - 1
        lcp = _common_prefix_lengths(
            block, bwt_positions[last_rows[:-1]], bwt_positions[first_rows[1:]]
        )
        targets, lcp_above, lcp_below = np.zeros((3, len(order)), np.int32)
        targets[order] = sizes_to_offsets(last_rows - first_rows + 1)[:-1]
        lcp_above[order[1:]] = lcp_below[order[:-1]] = lcp
        return cls(
            run_offsets.astype(np.int32), targets, lcp_above, lcp_below, block.offsets
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each block position.

        All texts are traversed backwards through the BWT in lockstep. Within a run, the adjacent
        suffix is preceded by the same symbol, so the LCP grows by one. At a run boundary, the
        stored sample gives the LCP with the new neighbour.
        """
        lengths = np.diff(self.text_offsets) - 1
        rows = np.argsort(-lengths).astype(np.int32)
        text_ends = self.text_offsets[rows + 1] - 1
        active_counts = len(rows) - np.cumsum(np.bincount(lengths))[:-1]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self.text_offsets[-1], np.int32)
        run_ends = self.run_offsets[1:]
        for step, count in enumerate(active_counts.tolist(), start=1):
            rows = rows[:count]
            run = run_ends.searchsorted(rows, "right")
            offset_in_run = rows - self.run_offsets[run]
            lcp_above = np.where(
                offset_in_run, lcp_above[:count] + 1, self.shared_above[run]
            )
            lcp_below = np.where(
                rows + 1 < run_ends[run], lcp_below[:count] + 1, self.shared_below[run]
            )
            rows = self.targets[run] + offset_in_run
            match_lengths[text_ends[:count] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique."""
    ranks = np.append(symbols, 0).astype(np.int32)
    suffixes = np.arange(len(symbols))
    tied_rows = suffixes.copy()
    positions = suffixes.copy()
    prefix_length = 1
    while tied_rows.size:
        rank_pairs = (
            ranks[positions].astype(np.int64) << _BITS
            | ranks[positions + prefix_length]
        )
        packed_keys = np.sort(rank_pairs << _BITS | positions)
        suffixes[tied_rows] = positions = packed_keys & 2**_BITS - 1
        is_first = changes(packed_keys >> _BITS)
        ranks[positions] = np.maximum.accumulate(tied_rows * is_first)
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        tied_rows = tied_rows[tied]
        positions = positions[tied]
        prefix_length = 2 * prefix_length
    return suffixes


def _common_prefix_lengths(
    block: TextBlock, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of positions, stopping at text boundaries."""
    text_ends = np.repeat(block.offsets[1:] - 1, np.diff(block.offsets))
    max_lengths = np.minimum(text_ends[left] - left, text_ends[right] - right)
    words = sliding_uint64(block.data)
    lcp = np.zeros(len(left), np.int64)
    active, offset = np.arange(len(left)), 0
    while active.size:
        diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
        lcp[active] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lcp, max_lengths)
