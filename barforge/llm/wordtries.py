"""Double-array tries over numbered words, grown level by level and mapped into memory by tasks.

A phrase is a path: its first word names a slot, each further word the ``width``
bytes of its number. From slot ``s`` byte ``b`` leads to slot ``base[s] + b``,
provided that its ``check`` is ``s``. A trie holds the phrases whose first word
has one remainder modulo the number of tries, so no worker needs more of them
than it looks up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from barforge.llm.sharedfiles import mapped, save

#: A slot with more children gets 256 slots of its own; the others share.
CROWDED = 32


def _bases(parent: np.ndarray, byte: np.ndarray, first: int, nodes: int) -> tuple[np.ndarray, int]:
    """A base for each parent so that no two children share a slot from ``first`` on, and the end of the slots."""
    children, bases = np.bincount(parent, minlength=nodes), np.zeros(nodes, np.int64)
    crowded = np.flatnonzero(children > CROWDED)
    bases[crowded] = first + 256 * np.arange(len(crowded))
    first += 256 * len(crowded)
    edges = np.flatnonzero(children[parent] <= CROWDED)
    size = 3 * len(edges) + 256
    used, owner, rng = np.zeros(size + 256, bool), np.zeros(size + 256, np.int64), np.random.default_rng(0)
    most = CROWDED
    while most:  # parents with many children come first, while there is room
        left = edges[(children[parent[edges]] <= most) & (children[parent[edges]] > most // 2)]
        while len(left):
            own, place = np.unique(parent[left], return_inverse=True)
            tried = rng.integers(0, size, len(own))
            at = tried[place] + byte[left]
            owner[at] = place
            failed = np.bincount(place, used[at] | (owner[at] != place), len(own)) > 0
            bases[own[~failed]] = first + tried[~failed]
            used[at[~failed[place]]] = True
            left = left[failed[place]]
        most //= 2
    return bases, first + size + 256


def grown(base: np.ndarray, check: np.ndarray, slots: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays with one more word after phrases that end in ``slots``, and the slots where the new phrases end.

    The pairs of ``slots`` and ``words`` are distinct, and ``slots`` have no children yet.
    """
    own, node = np.unique(slots, return_inverse=True)
    parents, bytes_, nodes = [], [], len(own)
    for shift in range(8 * (width - 1), -1, -8):
        keys, place = np.unique(node * 256 + (words >> shift & 255), return_inverse=True)
        parents.append(keys >> 8)
        bytes_.append(keys & 255)
        node = nodes + place
        nodes += len(keys)
    parent, byte = np.concatenate(parents), np.concatenate(bytes_)
    bases, size = _bases(parent, byte, len(base), nodes)
    slot = np.concatenate((own, bases[parent] + byte))
    base, check = (np.concatenate((x, np.full(size + 256 - len(x), fill, np.int32))) for x, fill in ((base, 0), (check, -1)))
    inner = np.unique(parent)
    base[slot[inner]] = bases[inner]
    check[slot[len(own) :]] = slot[parent]
    return base, check, slot[node]


@dataclass
class WordTries:
    """Where the tries are. ``levels`` has the greatest number of words in the phrases of each trie."""

    folder: str
    tries: int
    words: int
    levels: np.ndarray = field(init=False)

    def __post_init__(self):
        self.levels = np.ones(self.tries, np.int64)

    @property
    def width(self) -> int:
        """Bytes of a word's number."""
        return max(1, (self.words.bit_length() + 7) // 8)

    def arrays(self, trie: int) -> tuple[np.ndarray, np.ndarray]:
        level = int(self.levels[trie])
        if level > 1:
            return mapped(self.folder, f"base-{level}-{trie}"), mapped(self.folder, f"check-{level}-{trie}")
        size = self.words // self.tries + 257
        return np.zeros(size, np.int32), np.full(size, -1, np.int32)

    def grow(self, trie: int, level: int, slots: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Store the trie with phrases of ``level`` words and return the slots where they end."""
        base, check, ends = grown(*self.arrays(trie), slots, words, self.width)
        if len(base) * self.tries >= 2**31:
            raise ValueError("a phrase's number has 31 bits: ask for more occurrences")
        save(self.folder, f"base-{level}-{trie}", base)
        save(self.folder, f"check-{level}-{trie}", check)
        return ends

    def walk(self, numbers: np.ndarray, follows: np.ndarray, words: int) -> np.ndarray:
        """Slots that phrases of 1 to ``words`` words reach from every position of a text, or -1.

        ``numbers`` has the word at each position (-1: unknown) and ``follows``
        whether the next position continues it.
        """
        out = np.full((words, len(numbers)), -1, np.int64)
        start = np.flatnonzero(numbers >= 0)
        start = start[np.argsort(numbers[start] % self.tries, kind="stable")]
        out[0, start] = numbers[start] // self.tries
        cuts = np.searchsorted(numbers[start] % self.tries, np.arange(self.tries + 1))
        for trie in np.flatnonzero(np.diff(cuts)) if words > 1 else []:
            base, check = self.arrays(int(trie))
            at = start[cuts[trie] : cuts[trie + 1]]
            slot = out[0, at]
            for level in range(1, words):
                on = follows[at + level - 1]
                at, slot = at[on], slot[on]
                on = numbers[at + level] >= 0
                at, slot = at[on], slot[on]
                word = numbers[at + level]
                for shift in range(8 * (self.width - 1), -1, -8):
                    to = base[slot] + (word >> shift & 255)
                    on = check[to] == slot
                    at, slot, word = at[on], to[on].astype(np.int64), word[on]
                out[level, at] = slot
        return out
