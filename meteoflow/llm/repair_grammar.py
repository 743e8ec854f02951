"""The cheapest repair of many similar sequences, worked out once for every part they share.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new one, over and over, until no pair
occurs twice. What a stretch of rows can do is a small min-plus matrix: for each state of the conversation
before it and after it, the least cost and the edits that reach it. A rule's matrix is the product of its two
parts, so each is computed once, from the bottom up, however often and in however many sequences it occurs.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 3, 4, 3, 3
#: Where a user turn and an assistant turn lead.
AFTER_USER = {START: USER, SYSTEM: USER, ASSISTANT: USER}
AFTER_ASSISTANT = {USER: ASSISTANT}
#: Symbols of rows: one that has to go, and (role initial, cut off or not) of the others.
GONE = 0
ROW_SYMBOLS = {(role, cut): 1 + 2 * k + cut for k, role in enumerate("sua?") for cut in (0, 1)}
FIRST_RULE = 1 + len(ROW_SYMBOLS)
SHORT = 64
_MOD, _BASE = (1 << 61) - 1, 1_000_003


class Rope:
    """A long text as a tree of its parts, joined at once and compared by hash."""

    __slots__ = ("left", "right", "length", "hash", "power")

    def __init__(self, left: Rope | str, right: Rope | str):
        self.left, self.right = left, right
        a, b = _measure(left), _measure(right)
        self.length, self.hash, self.power = a[0] + b[0], (a[1] * b[2] + b[1]) % _MOD, a[2] * b[2] % _MOD


def _measure(x: Rope | str) -> tuple[int, int, int]:
    """Length, polynomial hash, and the power of the base that shifts by the length."""
    if isinstance(x, Rope):
        return x.length, x.hash, x.power
    return len(x), reduce(lambda h, c: (h * _BASE + ord(c)) % _MOD, x, 0), pow(_BASE, len(x), _MOD)


def join(a: Rope | str, b: Rope | str) -> Rope | str:
    if not a or not b:
        return a or b
    if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= SHORT:
        return a + b
    return Rope(a, b)


def text_of(x: Rope | str) -> str:
    parts, todo = [], [x]
    while todo:
        x = todo.pop()
        if isinstance(x, Rope):
            todo += [x.right, x.left]
        else:
            parts.append(x)
    return "".join(parts)


def before(a: Rope | str, b: Rope | str) -> bool:
    """Whether ``a`` sorts before ``b``. Equal parts at the same place are passed over by their hash."""
    if isinstance(a, str) and isinstance(b, str):
        return a < b
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y or (isinstance(x, Rope) and isinstance(y, Rope) and (x.length, x.hash) == (y.length, y.hash)):
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            left += [x[n:]] if x[n:] else []
            right += [y[n:]] if y[n:] else []
            continue
        split_left = isinstance(x, Rope) and (isinstance(y, str) or x.length >= y.length)
        left += [x.right, x.left] if split_left else [x]
        right += [y] if split_left else [y.right, y.left]
    return bool(right)


#: (state before, state after) to (cost, edits); what is missing can't be reached.
Matrix = dict[tuple[int, int], tuple[int, "Rope | str"]]


def product(a: Matrix, b: Matrix) -> Matrix:
    """What two stretches can do one after the other: least cost first, then the edits that sort first.

    Equally dear edits of the same rows never continue each other, since every insertion costs something. So the
    best edits of a whole are made of the best edits of its parts.
    """
    out: Matrix = {}
    for (p, r), (cost, edits) in a.items():
        for q in range(r, 4) if r < USER else (USER, ASSISTANT):
            if (step := b.get((r, q))) is not None:
                total, best = cost + step[0], out.get((p, q))
                if best is None or total <= best[0]:
                    joined = join(edits, step[1])
                    if best is None or total < best[0] or before(joined, best[1]):
                        out[p, q] = total, joined
    return out


def insertions() -> Matrix:
    """Turns that may be put in at any one place. A user and an assistant turn together change nothing after a turn."""
    out: Matrix = {(s, s): (0, "") for s in range(4)}
    one = {(s, t): (INSERT_COST, INSERT) for after in (AFTER_USER, AFTER_ASSISTANT) for s, t in after.items()}
    two = {k: v for k, v in product(one, one).items() if k not in out and k not in one}
    return out | one | two


def row_matrix(role: str, cut: int, gone: bool = False) -> Matrix:
    """A row with the insertions before it: deleted, kept in its role, or given another one."""
    out: Matrix = {(s, s): (DELETE_COST, DELETE) for s in range(4)}
    if not gone:
        kept = {"s": {START: SYSTEM}, "u": AFTER_USER, "a": AFTER_ASSISTANT}.get(role, {})
        for cost, letter, moves in ((REROLE_COST, REROLE, AFTER_USER | AFTER_ASSISTANT), (0, KEEP, kept)):
            out |= {step: (cost + cut * CUT_COST, letter) for step in moves.items()}
    return product(insertions(), out)


ROWS = {GONE: row_matrix("?", 0, gone=True)} | {symbol: row_matrix(*row) for row, symbol in ROW_SYMBOLS.items()}


def re_pair(sequences: Sequence[bytes]) -> tuple[list[list[int]], list[tuple[int, int]]]:
    """The sequences with frequent pairs replaced, and the pair that each new symbol, from FIRST_RULE on, stands for.

    Pairs wait in a heap by their number of places. A count that has sunk since is put back.
    """
    symbols: list[int] = []
    for s in sequences:
        symbols += [*s, -1]  # no pair spans the border
    n = len(symbols)
    after, back = list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i in range(n - 1):
        if symbols[i] >= 0 and symbols[i + 1] >= 0:
            places[symbols[i], symbols[i + 1]].add(i)
    heap = [(-len(at), pair) for pair, at in places.items() if len(at) > 1]
    heapq.heapify(heap)
    rules: list[tuple[int, int]] = []
    while heap:
        count, pair = heapq.heappop(heap)
        at = places.get(pair, ())
        if len(at) < 2:
            continue
        if len(at) < -count:
            heapq.heappush(heap, (-len(at), pair))
            continue
        new, touched = FIRST_RULE + len(rules), set()
        rules.append(pair)
        for i in sorted(places.pop(pair)):
            j = after[i]
            if symbols[i] != pair[0] or j >= n or symbols[j] != pair[1]:
                continue  # overlapped the place before it, as in aaa
            h, k = back[i], after[j]
            for place, old in ((h, (symbols[h], pair[0])), (j, (pair[1], symbols[k]))):
                if old in places:
                    places[old].discard(place)
            symbols[i], symbols[j], after[i], back[k] = new, -2, k, i
            for place, made in ((h, (symbols[h], new)), (i, (new, symbols[k]))):
                if place >= 0 and min(made) >= 0:
                    places[made].add(place)
                    touched.add(made)
        for made in touched:
            if len(places[made]) > 1:
                heapq.heappush(heap, (-len(places[made]), made))
    out, i = [], 0
    for _ in sequences:
        own: list[int] = []
        while symbols[i] != -1:
            own.append(symbols[i])
            i = after[i]
        out.append(own)
        i = after[i]
    return out, rules


def transfer_matrices(sequences: Sequence[bytes]) -> list[Matrix]:
    """The matrix of each sequence of row symbols, each rule being worked out once."""
    packed, rules = re_pair(sequences)
    known = dict(ROWS)
    for k, (a, b) in enumerate(rules):
        known[FIRST_RULE + k] = product(known[a], known[b])
    out = []
    for own in packed:
        parts = [known[s] for s in own] or [{(s, s): (0, "") for s in range(4)}]
        while len(parts) > 1:  # in pairs, so that ropes stay shallow
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        out.append(parts[0])
    return out


def cheapest(parts: Sequence[Matrix]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from the matrices of its stretches."""
    done: Matrix = {(START, START): (0, "")}
    for m in (*parts, insertions()):
        done = product(done, m)
    best = None
    for end in ENDS:
        found = done.get((START, end))
        if found and (best is None or found[0] < best[0] or (found[0] == best[0] and before(found[1], best[1]))):
            best = found
    return best[0], text_of(best[1])
