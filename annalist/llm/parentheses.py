"""A tree as balanced parentheses, with the range of the nesting depth kept per block.

Each node is an opening parenthesis, its subtree, and a closing one. The depth
changes by one from sign to sign, so a block of signs holds a wanted depth exactly
if it lies between the block's least and greatest. Blocks of blocks work alike, so
the sign that closes a node is found in few steps, for all nodes at once.
"""

from __future__ import annotations

import numpy as np

#: Signs of a block, and blocks of the next larger one.
FAN = 16


class Parentheses:
    """``opening`` has True for each opening sign and must be balanced. Nodes are numbered as they open."""

    def __init__(self, opening: np.ndarray):
        self.opens = np.flatnonzero(opening)
        self.depth = np.cumsum(np.where(opening, 1, -1))
        self.blocks: list[tuple[np.ndarray, np.ndarray]] = []  # per level the least and greatest depth, by block
        low = high = self.depth
        while not self.blocks or len(low) > 1:
            gap = -len(low) % FAN
            low = np.pad(low, (0, gap), constant_values=np.iinfo(np.int64).max).reshape(-1, FAN)
            high = np.pad(high, (0, gap), constant_values=np.iinfo(np.int64).min).reshape(-1, FAN)
            self.blocks.append((low, high))
            low, high = low.min(1), high.max(1)

    def _holds(self, level: int, block: np.ndarray, depth: np.ndarray) -> np.ndarray:
        low, high = self.blocks[level]
        return (low[block] <= depth[:, None]) & (depth[:, None] <= high[block])

    def closes(self) -> np.ndarray:
        """Where each node closes: the first sign behind its opening one that lies less deep."""
        wanted = self.depth[self.opens] - 1
        at = self.opens + 1
        height = np.zeros(len(at), np.int64)
        open_ = np.arange(len(at))
        for level in range(len(self.blocks)):  # up, to the first block behind the node that holds the depth
            block, inner = at[open_] // FAN, at[open_] % FAN
            holds = self._holds(level, block, wanted[open_]) & (np.arange(FAN) >= inner[:, None])
            hit = holds.any(1)
            at[open_] = np.where(hit, block * FAN + holds.argmax(1), block + 1)
            height[open_] = level
            open_ = open_[~hit]
        for level in reversed(range(len(self.blocks) - 1)):  # and down into it
            down = np.flatnonzero(height > level)
            at[down] = at[down] * FAN + self._holds(level, at[down], wanted[down]).argmax(1)
        return at

    def ends(self) -> np.ndarray:
        """The number behind the last node of each node's subtree: the signs opened before it closes."""
        closes = self.closes()
        return (closes + 1 + self.depth[closes]) // 2

    def leaves(self) -> np.ndarray:
        """Which nodes close at once."""
        return self.depth[self.opens + 1] < self.depth[self.opens]
