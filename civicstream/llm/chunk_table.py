"""Token ids of whole texts by way of their distinct chunks.

Where a tokenizer's pieces never cross certain boundaries, a text's ids are
those of the chunks between them, in order. Texts repeat their words, so each
distinct chunk is segmented once and its ids are joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: Characters of distinct chunks in a worker's table before it starts a new one. The one before is kept for as long.
TABLE_CHARS = 4_500_000


class ChunkTable:
    """Distinct chunks with what ``segment`` makes of them."""

    def __init__(self, segment: Callable[[list[str]], Iterable], most_chars: int = TABLE_CHARS):
        self.segment, self.most_chars, self.entries, self.older, self.chars = segment, most_chars, {}, {}, 0

    def look_up(self, chunks: list[str]) -> list:
        """The entry of each chunk, by position."""
        try:
            return list(map(self.entries.__getitem__, chunks))
        except KeyError:
            if self.chars > self.most_chars:
                self.entries, self.older, self.chars = {}, self.entries, 0
            missing = [c for c in set(chunks) if c not in self.entries]
            new = [c for c in missing if c not in self.older]
            self.entries.update((c, self.older[c]) for c in missing if c in self.older)  # common chunks stay
            self.entries.update(zip(new, self.segment(new), strict=True))
            self.chars += sum(map(len, missing))
            return list(map(self.entries.__getitem__, chunks))
