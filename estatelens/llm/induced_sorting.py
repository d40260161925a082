"""Sorted suffixes of many short texts by induction, with queues on disk.

A suffix that is smaller than the next one at its left end can be placed as
soon as that next one is: taking sorted suffixes in order and putting each one's
left neighbour into the queue of its first symbol sorts the neighbours too.
Only suffixes at local minima must be sorted beforehand. They are named by the
stretch up to the next minimum, which the same induction sorts, and the much
shorter sequence of names is sorted in turn.

Queued suffixes carry the length of the prefix they share with the one before
them in their queue: one more than the smallest shared length met since. So
repeats can be read off the result without comparing texts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

END = 0  # closes each text; bytes are symbols 1 to 256
SYMBOLS = 257
QUEUE_ENTRIES = 1 << 20
ENTRY = np.dtype([("at", np.int64), ("shared", np.uint8)])


class Queues:
    """One first-in first-out queue of suffixes for each first symbol; what exceeds memory goes to disk."""

    def __init__(self, in_memory: int = QUEUE_ENTRIES):
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
        self.files: dict[int, object] = {}
        self.in_memory, self.held = in_memory, 0

    def put(self, symbol: int, at: np.ndarray, shared: np.ndarray) -> None:
        entries = np.empty(len(at), ENTRY)
        entries["at"], entries["shared"] = at, shared
        self.waiting[symbol].append(entries)
        self.held += len(entries)
        if self.held > self.in_memory:
            for s, parts in enumerate(self.waiting):
                if parts:
                    file = self.files.get(s) or self.files.setdefault(s, tempfile.TemporaryFile())
                    file.write(np.concatenate(parts).tobytes())
                    parts.clear()
            self.held = 0

    def take(self, symbol: int) -> np.ndarray:
        """All suffixes queued for ``symbol`` since the last call."""
        parts = self.waiting[symbol]
        self.waiting[symbol] = []
        self.held -= sum(map(len, parts))
        if file := self.files.pop(symbol, None):
            file.seek(0)
            parts = [np.frombuffer(file.read(), ENTRY), *parts]
            file.close()
        return np.concatenate(parts) if parts else np.zeros(0, ENTRY)


def _smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest of ``values[start:end]`` for each of many non-empty ranges."""
    table = [values]
    while 2 << len(table) - 1 <= len(values):
        last, half = table[-1], 1 << len(table) - 1
        table.append(np.minimum(last[:-half], last[half:]))
    level = np.frexp((end - start).astype(np.float64))[1] - 1
    out = np.empty(len(start), values.dtype)
    for k in np.unique(level):
        rows = np.flatnonzero(level == k)
        out[rows] = np.minimum(table[k][start[rows]], table[k][end[rows] - (1 << int(k))])
    return out


class Texts:
    """Texts over symbols, each closed by ``END``, and the kinds of their suffixes."""

    def __init__(self, symbols: np.ndarray, cap: int):
        size = len(symbols)
        padded = np.append(symbols, np.zeros(3, np.uint16))
        self.symbols, self.cap = padded[:size], cap
        self.fours = np.ndarray(size, np.uint64, padded, strides=(2,))
        self.open = (padded[:size] != END) & (padded[1:size + 1] != END) & (padded[2:size + 2] != END) & (padded[3:] != END)
        ends = np.flatnonzero(np.append(symbols[1:] != symbols[:-1], True))  # of runs of one symbol
        runs = np.diff(ends, prepend=-1)
        rising = symbols[ends] < symbols[np.minimum(ends + 1, size - 1)]
        rising[-1] = True
        self.small = np.repeat(rising, runs)  # smaller than the suffix after it
        self.run = np.repeat(ends, runs) - np.arange(size) + 1
        minimum = self.small.copy()
        minimum[0] = False
        minimum[1:] &= ~self.small[:-1]
        self.minima = np.flatnonzero(minimum)

    def seam(self, one: int, other: int) -> int:
        """Shared prefix of a falling and a rising suffix with the same first symbol."""
        return min(int(self.run[one]), int(self.run[other]), self.cap)

    def _induce(self, scanned: np.ndarray, queues: Queues, since: np.ndarray, small: bool) -> None:
        """Queue the left neighbours of ``scanned`` that are of the wanted kind."""
        if not len(scanned):
            return
        shared, left = scanned["shared"], scanned["at"] - 1
        symbol = self.symbols[np.maximum(left, 0)]
        own = self.symbols[scanned["at"]]
        wanted = np.flatnonzero((left >= 0) & (symbol != END) & (self.small[np.maximum(left, 0)] == small)
                                & ((symbol <= own) if small else (symbol >= own)))
        met = np.zeros(SYMBOLS, np.int64)
        if len(wanted):
            order = wanted[np.argsort(symbol[wanted], kind="stable")]
            to = symbol[order]
            first = np.append(True, to[1:] != to[:-1])
            start = np.where(first, 0, np.append(0, order[:-1] + 1))
            least = _smallest(shared, start, order + 1).astype(np.int16)
            least[first] = np.minimum(least[first], since[to[first]])
            least = np.minimum(least + 1, self.cap).astype(np.uint8)
            cuts = np.flatnonzero(first)
            for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                queues.put(int(to[a]), left[order[a:b]], least[a:b])
                met[to[a]] = order[b - 1] + 1
        since[met == 0] = np.minimum(since[met == 0], shared.min())
        pushed = np.flatnonzero(met)
        since[pushed] = 255
        some = pushed[met[pushed] < len(shared)]
        if len(some):
            since[some] = _smallest(shared, met[some], np.full(len(some), len(shared)))

    def induce(self, seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Falling and rising suffixes of each first symbol in order, from sorted minima."""
        bounds = np.searchsorted(self.symbols[seeds["at"]], np.arange(SYMBOLS + 1))
        queues, since, falling = Queues(), np.full(SYMBOLS, -1, np.int16), []
        for symbol in range(SYMBOLS):
            parts = []
            while len(part := queues.take(symbol)):  # neighbours may start with the same symbol
                parts.append(part)
                self._induce(part, queues, since, small=False)
            falling.append(np.concatenate(parts) if parts else np.zeros(0, ENTRY))
            own = seeds[bounds[symbol]:bounds[symbol + 1]].copy()
            if len(own):
                own["shared"][0] = self.seam(falling[-1]["at"][-1], own["at"][0]) if parts else 0
                self._induce(own, queues, since, small=False)
        queues, since, rising = Queues(), np.full(SYMBOLS, -1, np.int16), [np.zeros(0, ENTRY)] * SYMBOLS
        for symbol in range(SYMBOLS - 1, -1, -1):
            parts = []
            while len(part := queues.take(symbol)):
                parts.append(part)
                self._induce(part, queues, since, small=True)
            down = falling[symbol][::-1].copy()
            if len(down):  # read backwards, each shares with the one that came after it
                down["shared"][1:] = falling[symbol]["shared"][:0:-1]
                down["shared"][0] = self.seam(down["at"][0], parts[-1]["at"][-1]) if parts else 0
                self._induce(down, queues, since, small=True)
            if parts:
                whole = np.concatenate(parts)
                up = whole[::-1].copy()
                up["shared"][1:] = whole["shared"][:0:-1]
                up["shared"][0] = self.seam(falling[symbol]["at"][-1], up["at"][0]) if len(down) else 0
                rising[symbol] = up
        yield from zip(falling, rising)

    def common_prefix(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Shared symbols of pairs of suffixes, up to the cap or the end of a text."""
        shared, going = np.zeros(len(one), np.int64), np.arange(len(one))
        while len(going):  # four symbols at once, as long as none of them closes a text
            a, b = one[going] + shared[going], other[going] + shared[going]
            going = going[(self.fours[a] == self.fours[b]) & self.open[a]]
            shared[going] += 4
            going = going[shared[going] < self.cap]
        going = np.flatnonzero(shared < self.cap)
        for _ in range(3):
            a, b = (self.symbols[side[going] + shared[going]] for side in (one, other))
            going = going[(a == b) & (a != END)]
            shared[going] += 1
        return np.minimum(shared, self.cap).astype(np.uint8)

    def sorted_minima(self) -> np.ndarray:
        """The suffixes at local minima in order, with shared prefixes."""
        minima = self.minima
        seeds = np.zeros(len(minima), ENTRY)
        seeds["at"] = minima[np.argsort(self.symbols[minima], kind="stable")]
        seeds["shared"] = 1
        # Induced from unsorted minima, suffixes are in order up to the next minimum only.
        is_minimum = np.zeros(len(self.symbols), bool)
        is_minimum[minima] = True
        found = np.concatenate([r["at"][is_minimum[r["at"]]] for _, r in self.induce(seeds)]
                               + [minima[self.symbols[minima] == END]])
        found = np.concatenate([found[self.symbols[found] == END], found[self.symbols[found] != END]])
        place = np.empty(len(self.symbols), np.int64)
        place[minima] = np.arange(len(minima))
        length = np.diff(minima, append=len(self.symbols) - 1) + 1
        length[self.symbols[minima] == END] = 1
        size = length[place[found]]
        equal = size[1:] == size[:-1]
        pairs = np.flatnonzero(equal)
        reach = self.common_prefix(found[pairs], found[pairs + 1])
        ends = self.symbols[found[pairs] + size[pairs] - 1] == END
        equal[pairs] = reach >= np.minimum(size[pairs] - ends, self.cap)
        name = np.empty(len(minima), np.int64)
        name[place[found]] = np.cumsum(np.append(True, ~equal))
        return self._by_names(name)

    def _by_names(self, name: np.ndarray) -> np.ndarray:
        """Sort minima by the names from there to the end of their text, twice as many each time."""
        closing = np.flatnonzero(self.symbols[self.minima] == END)
        left = closing[np.searchsorted(closing, np.arange(len(name)))] - np.arange(len(name))
        step = 1
        while step <= left.max(initial=0) and step < self.cap:
            after = np.where(step <= left, name[np.minimum(np.arange(len(name)) + step, len(name) - 1)], 0)
            _, renamed = np.unique(name * (name.max() + 1) + after, return_inverse=True)
            done = renamed.max() == len(name) - 1
            name, step = renamed + 1, 2 * step
            if done:
                break
        out = np.zeros(len(name), ENTRY)
        out["at"] = self.minima[np.argsort(name, kind="stable")]
        if len(out):
            out["shared"][1:] = self.common_prefix(out["at"][:-1], out["at"][1:])
        return out


def sorted_suffixes(texts: list[bytes], cap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of all texts in order: text number, start, and symbols shared with the one before (up to ``cap``).

    Suffixes that agree in ``cap`` bytes or up to the end of a text may be in any order.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + 1
    joined[starts + sizes] = END
    sorter = Texts(joined, cap)
    both = [part for pair in sorter.induce(sorter.sorted_minima()) for part in pair]
    found = np.concatenate(both)
    text = np.searchsorted(starts, found["at"], "right") - 1
    return text, found["at"] - starts[text], found["shared"]
