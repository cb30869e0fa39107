"""A byte-level BPE tokenizer compiled into two finite-state transducers that
count tokens without making them.

The first one reads characters and cuts the text where the tokenizer's split
pattern does.  It has eight states, so the effect of any stretch of text is a
map from states to states, and there are few such maps.  A text is cut into
chunks; their maps are found side by side and composed in a prefix scan.

The second one reads the bytes of a piece.  A state is all that later bytes can
depend on: every place where a token may still be open, with the token before
it and the number of tokens up to there.  Each transition carries the change in
the number of tokens.  States are compiled when a text first needs them.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from cardwatch.llm.text import mix, runs

#: What the split pattern of byte-level tokenizers tells apart: 's|'t|'re|'ve|'m|'ll|'d|
#:  ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+ .  SHORT and LONG are apostrophes
#: of contractions, BLANK and BREAK a blank or other white space before text.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACES, BLANK, BREAK = range(8)
_FRESH, _JOIN, _IN_LETTERS, _IN_NUMBER, _IN_OTHER, _IN_SPACES, _ONE_MORE, _TWO_MORE = range(8)
_NONE = -1
_NEVER = 2**62
#: Longer pieces are read in parts of so many bytes.
_PART = 256


@cache
def character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer's library has it, whose
    Unicode version may be another than Python's.  Planes from the fourth on
    hold neither letters nor numbers nor white space."""
    code = np.array([*range(0xD800), *range(0xE000, 0x40000)])
    cut = lambda before, after: {place[0] for _, place in ByteLevel(add_prefix_space=False).pre_tokenize_str("".join(f"{before}{chr(c)}{after}" for c in code))}
    starts = lambda pieces, k: np.isin(3 * np.arange(len(code)) + k, np.fromiter(pieces, np.int64))
    mixed, marks = cut("a", "1"), cut("-", "-")
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[code[starts(marks, 1)]] = SPACES
    classes[code[~starts(mixed, 2)]] = NUMBER
    classes[code[~starts(mixed, 1)]] = LETTER
    classes[0x20] = SPACES
    return classes


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts at this character."""
    if symbol == LETTER and state in (_ONE_MORE, _TWO_MORE):
        return (_FRESH if state == _ONE_MORE else _ONE_MORE), False
    if symbol in (SHORT, LONG) and state not in (_JOIN, _IN_OTHER):
        return (_ONE_MORE if symbol == SHORT else _TWO_MORE), True
    if symbol in (BLANK, BREAK):
        return (_JOIN if symbol == BLANK else _FRESH), True
    run = {LETTER: _IN_LETTERS, NUMBER: _IN_NUMBER, SPACES: _IN_SPACES}.get(symbol, _IN_OTHER)
    return run, state not in (run, _JOIN)


@cache
def _state_maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maps from states to states that any text can have, the first 16 for
    single characters (inside a text, then at its start); the number of the map
    that two of them give one after the other; where pieces start."""
    inner = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(8)]
    single = inner + [(image[_FRESH],) * 8 for image in inner]
    maps = list(dict.fromkeys(single))
    for image in maps:
        maps += [new for then in single if (new := tuple(then[s] for s in image)) not in maps]
    number = {image: i for i, image in enumerate(maps)}
    after = np.array([[number[tuple(then[s] for s in image)] for then in maps] for image in maps], np.int16)
    first = np.array([number[image] for image in single], np.int16)
    return np.array(maps, np.int8), after, first


def scan(maps: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The composition of all maps up to and with each one, in log(n) steps."""
    width = 1
    while width < len(maps):
        maps = np.concatenate([maps[:width], after[maps[:-width], maps[width:]]])
        width *= 2
    return maps


def _symbols(data: np.ndarray, lead: np.ndarray, last: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """What the first transducer reads for each character: its class, with
    white space before other text and apostrophes of contractions told apart."""
    code = data[lead].astype(np.int64)
    wide = np.flatnonzero(code >= 0xC0)
    size = 2 + (code[wide] >= 0xE0) + (code[wide] >= 0xF0)
    value = code[wide] & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        value[more] = value[more] << 6 | data[np.minimum(lead[wide[more]] + k, len(data) - 1)] & 0x3F
    code[wide] = np.minimum(value, 0x10FFFF)
    kind = classes[code]
    inside = np.flatnonzero(~last[:-1])
    before_text = inside[(kind[inside] == SPACES) & (kind[inside + 1] != SPACES)]
    kind[before_text] = np.where(code[before_text] == 0x20, BLANK, BREAK)
    quote = inside[code[inside] == ord("'")]
    then = code[quote + 1]
    kind[quote[np.isin(then, [*b"stmd"])]] = SHORT
    quote, then = (x[~last[quote + 1]] for x in (quote, then))
    both = then << 8 | code[np.minimum(quote + 2, len(code) - 1)]
    kind[quote[np.isin(both, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")])]] = LONG
    return kind


def split(data: np.ndarray, starts: np.ndarray, classes: np.ndarray, chunk: int = 512) -> np.ndarray:
    """Where pieces start in UTF-8 bytes that hold texts starting at ``starts``,
    given the class of every code point."""
    maps, after, single = _state_maps()
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    opening = np.zeros(len(data), bool)
    opening[starts] = True
    opening = opening[lead]
    symbols = _symbols(data, lead, np.append(opening[1:], True), classes) + 8 * opening
    rows = -(-len(lead) // chunk)
    read = np.zeros(rows * chunk, np.int16)
    read[: len(lead)] = single[symbols]
    read = np.ascontiguousarray(read.reshape(rows, chunk).T)
    for k in range(1, chunk):
        read[k] = after[read[k - 1], read[k]]
    entry = np.append(_FRESH, maps[scan(read[-1], after), _FRESH][:-1])
    state = np.append(_FRESH, maps[read, entry].T.ravel()[: len(lead) - 1])
    begins = np.array([[_step(s, symbol)[1] for symbol in range(8)] for s in range(8)])
    return lead[begins[state, symbols & 7] | opening]


class Table:
    """A hash table from 64-bit keys to numbers, for many keys at a time."""

    def __init__(self, bits: int = 12):
        self.keys, self.values, self.used = np.full(1 << bits, _NONE, np.int64), np.full(1 << bits, _NONE, np.int64), 0

    def _places(self, keys: np.ndarray, add: bool) -> np.ndarray:
        last = len(self.keys) - 1
        at, left = (mix(keys.view(np.uint64)) & np.uint64(last)).astype(np.int64), np.arange(len(keys))
        while len(left):
            if add:
                free = left[self.keys[at[left]] == _NONE]
                self.keys[at[free]] = keys[free]
            there = self.keys[at[left]]
            left = left[(there != keys[left]) & (there != _NONE)]
            at[left] = (at[left] + 1) & last
        return at

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of the keys, -1 for unknown ones."""
        return self.values[self._places(keys, add=False)]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Adds different new keys."""
        self.used += len(keys)
        if self.used * 2 > len(self.keys):
            old = self.keys != _NONE
            keys, values = np.append(self.keys[old], keys), np.append(self.values[old], values)
            self.__init__(int(self.used).bit_length() + 2)
            self.used = len(keys)
        self.values[self._places(keys, add=True)] = values


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and lengths."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class TokenMachine:
    """Counts the tokens of pieces.  ``merges`` has two tokens in each row: bytes
    are 0 to 255, and the merge in row r makes token 256 + r."""

    def __init__(self, merges: np.ndarray, most_states: int = 400_000):
        self.most_states = most_states
        self.left, self.right = (np.append(np.arange(256), side) for side in merges.T.astype(np.int64))
        self.pairs = Table()
        self.pairs.put(self.left[256:] << 32 | self.right[256:], np.arange(256, len(self.left)))
        spelled = [bytes([b]) for b in range(256)]
        for a, b in merges.tolist():
            spelled.append(spelled[a] + spelled[b])
        edges, tokens = {}, {}
        for token, word in enumerate(spelled):
            node = 0
            for byte in word:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            tokens[node] = token
        if len(tokens) < len(spelled):
            raise ValueError("two merges make the same token")
        edge = np.array([*edges], np.int64)
        self.trie = Table()
        self.trie.put(edge, np.arange(1, len(edge) + 1))
        self.token = np.full(len(edge) + 1, _NONE, np.int64)
        self.token[[*tokens]] = [*tokens.values()]
        self.goes_on = np.zeros(len(edge) + 1, bool)
        self.goes_on[edge >> 8] = True
        self._forget()

    def _forget(self) -> None:
        """Keeps only the first state, in which no byte has been read.  A state
        is a run of open places: the trie node of the bytes since then, the token
        before and the number of tokens up to there, counted from now."""
        self.states, self.moves = Table(), Table()
        self.n_states, self.n_open = 1, 1
        self.first, self.open = np.array([0, 1]), np.array([[0], [_NONE], [0]])

    def _stays_cut(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border between tokens a and b.

        Goes back in time from the finished tokens: at each moment one token
        touches the border on either side.  A merge of these two would have come
        first if it ranks before those that used them up."""
        cut = np.ones(len(a), bool)
        rows, a_used, b_used = np.arange(len(a)), np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(rows):
            made = self.pairs.get(a << 32 | b)
            crossed = (made >= 0) & (made < a_used) & (made <= b_used)
            cut[rows[crossed]] = False
            more = ~crossed & (np.maximum(a, b) >= 256)
            rows, a, b, a_used, b_used = (x[more] for x in (rows, a, b, a_used, b_used))
            undo = a > b
            a_used, b_used = np.where(undo, a, a_used), np.where(undo, b_used, b)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
        return cut

    def _compile(self, moves: np.ndarray) -> None:
        """Adds different new transitions, each a state and a byte."""
        state, every = moves >> 8, np.arange(len(moves))
        n = self.first[state + 1] - self.first[state]
        row = np.repeat(every, n)
        node, before, count = self.open[:, spread(self.first[state], n)]
        node = self.trie.get(node << 8 | (moves & 255)[row])
        row, node, before, count = (x[node >= 0] for x in (row, node, before, count))
        # Exactly one of the tokens that could end here follows its predecessor.
        ends = np.flatnonzero(self.token[node] >= 0)
        fits = before[ends] == _NONE
        fits[~fits] = self._stays_cut(before[ends[~fits]], self.token[node[ends[~fits]]])
        ends = ends[fits]
        last, change = np.zeros((2, len(moves)), np.int64)
        last[row[ends]], change[row[ends]] = self.token[node[ends]], count[ends] + 1
        on = self.goes_on[node]
        row, node, before, count = row[on], node[on], before[on], count[on] - change[row[on]]
        order = np.argsort(np.append(row, every), kind="stable")
        row = np.append(row, every)[order]
        opened = np.stack([np.append(node, 0 * every), np.append(before, last), np.append(count, 0 * every)])[:, order]
        self.moves.put(moves, self._numbers(row, opened) << 16 | change + (1 << 15))

    def _numbers(self, row: np.ndarray, opened: np.ndarray) -> np.ndarray:
        """The numbers of the states with these open places, new ones added."""
        codes = mix(mix(mix(opened[0].astype(np.uint64)) + opened[1].astype(np.uint64)) + opened[2].astype(np.uint64))
        starts = np.flatnonzero(runs(row))
        keys = (np.add.reduceat(codes, starts) >> np.uint64(1)).view(np.int64)
        new, sample = np.unique(keys, return_index=True)
        unknown = self.states.get(new) == _NONE
        new, sample = new[unknown], sample[unknown]
        self.states.put(new, self.n_states + np.arange(len(new)))
        n = np.diff(np.append(starts, len(row)))[sample]
        self.first = _extended(self.first, self.n_states + 1, self.n_open + np.cumsum(n))
        self.open = _extended(self.open, self.n_open, opened[:, spread(starts[sample], n)])
        self.n_states, self.n_open = self.n_states + len(new), self.n_open + int(n.sum())
        return self.states.get(keys)

    def _read(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state after each piece, and how many tokens it adds."""
        order = np.argsort(starts - ends, kind="stable")
        at, left, state, count = starts[order], (ends - starts)[order], state[order], np.zeros(len(starts), np.int64)
        for k in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -k, "left"))
            moves = state[:n] << 8 | data[at[:n] + k]
            found = self.moves.get(moves)
            if (found == _NONE).any():
                self._compile(np.unique(moves[found == _NONE]))
                found = self.moves.get(moves)
            state[:n] = found >> 16
            count[:n] += (found & 0xFFFF) - (1 << 15)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back], count[back]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece."""
        if self.n_states > self.most_states:
            self._forget()
        count = self._read(data, starts, np.where(ends - starts > _PART, starts, ends), 0 * starts)[1]
        for i in np.flatnonzero(ends - starts > _PART):
            count[i] = self._count_long(data, starts[i], ends[i])
        return count

    def _count_long(self, data: np.ndarray, start: int, end: int) -> int:
        """Reads all parts of a piece side by side, first from the first state,
        then from the states that this gives for the part before.  As the machine
        soon forgets where it began, these are nearly always the true ones."""
        starts = np.arange(start, end, _PART)
        ends = np.minimum(starts + _PART, end)
        content = [data[a:b].tobytes() for a, b in zip(starts, ends)]
        known, state = {}, 0 * starts
        for _ in range(2):
            after, count = self._read(data, starts, ends, state)
            known |= zip(zip(content, state.tolist()), zip(after.tolist(), count.tolist()))
            state = np.append(0, after[:-1])
        now = total = 0
        for i, part in enumerate(content):
            if (part, now) not in known:
                after, count = self._read(data, starts[i : i + 1], ends[i : i + 1], np.array([now]))
                known[part, now] = int(after[0]), int(count[0])
            now, more = known[part, now]
            total += more
        return total


def _extended(array: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """The array with ``more`` behind its first ``used`` columns, and spare room."""
    need = used + more.shape[-1]
    if need > array.shape[-1]:
        array = np.concatenate([array[..., :used], np.zeros((*array.shape[:-1], need), array.dtype)], axis=-1)
    array[..., used:need] = more
    return array
