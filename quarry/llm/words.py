"""Words of many texts at once, with fingerprints of words and of runs of words."""

from __future__ import annotations

import numpy as np

from quarry.llm.hashing import powers

_WORD = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
# A-Z in lower case, everything that is in no word a blank.
_NORMAL = bytes(c if c in _WORD else 32 for c in bytes(range(256)).lower())


class Words:
    """The words of a list of texts, with a 64-bit fingerprint for each."""

    def __init__(self, texts: list[str]):
        raw = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.buffer = b" ".join([*raw, b""]).translate(_NORMAL)
        letters = np.frombuffer(self.buffer, np.uint8)
        inside = np.r_[False, letters != 32, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        power, inverse = powers(max(20, len(letters).bit_length()))
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters * power[:len(letters)], out=sums[1:])
        self.prints = (sums[self.ends] - sums[self.starts]) * inverse[self.starts]
        self.prints ^= self.prints >> np.uint64(29)
        # Where each text starts in the buffer.
        self.bounds = np.cumsum([0] + [len(r) + 1 for r in raw])
        # The first word of each text, and one past the last.
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.owner = np.repeat(np.arange(len(raw)), np.diff(self.firsts))

    def runs(self, length: int, at: np.ndarray | None = None) -> np.ndarray:
        """Fingerprints of ``length`` consecutive words, from every word or those in ``at``."""
        if at is None:
            at = np.arange(max(0, len(self.prints) - length + 1))
        total = np.full(len(at), length, np.uint64)
        for step in range(length):
            total = total * np.uint64(0xD6E8FEB86659FD93) + self.prints[at + step]
        total ^= total >> np.uint64(32)
        return total * np.uint64(0xD6E8FEB86659FD93)

    def within(self, at: np.ndarray, length: int) -> np.ndarray:
        """Which runs of ``length`` words from ``at`` stay inside one text."""
        inside = (at >= 0) & (at + length <= len(self.prints))
        inside[inside] = self.owner[at[inside]] == self.owner[at[inside] + length - 1]
        return inside

    def text(self, at: int, length: int) -> str:
        return b" ".join(self.buffer[self.starts[at]:self.ends[at + length - 1]].split()).decode(
            "utf-8", "surrogatepass")
