"""Byte-pair encoding read from left to right.

Write E(p) for the encoding of a prefix p of a word. All of E(p) but its last token is again
the encoding of a prefix, so one link for each position, to where the last token begins,
describes E(p). The last token is the only one that ends there and that merging leaves apart
from the token before it. Links reach back no further than the longest token: that is the
merge list's sufficient lookahead, on which both machines below rest.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import regex

NO_RULE = (1 << 62, -1)
#: Bits that hold a token or symbol where it shares a number with a state.
TOKEN_BITS = 24
TOKEN_MASK = (1 << TOKEN_BITS) - 1


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Merges:
    """A merge list over integer tokens, with the pairs of tokens it leaves apart."""

    def __init__(self, description: str):
        whole = json.loads(description)
        model = whole["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in whole["added_tokens"]}
        self.suffix: str = model.get("end_of_word_suffix") or ""
        number = self.vocabulary
        self.rank: dict[tuple[int, int], tuple[int, int]] = {}
        for k, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[number[a], number[b]] = (k, number[a + b])
        letters = byte_letters()
        self.inner = [number[x] for x in letters]
        self.final = [number[x + self.suffix] for x in letters]
        self.symbols: dict[int, tuple[int, ...]] = {x: (x,) for x in {*self.inner, *self.final}}
        for (a, b), (_, new) in self.rank.items():
            self.symbols.setdefault(new, self.symbols[a] + self.symbols[b])
        self.lookahead = max(map(len, self.symbols.values()))
        self._apart: dict[tuple[int, int], bool] = {}
        #: Trie of the tokens that encode to themselves: (node, symbol) -> node, node -> token.
        self.child: dict[tuple[int, int], int] = {}
        self.token: dict[int, int] = {}
        self.inside = {0}
        for token, symbols in self.symbols.items():
            if self.merge(list(symbols)) == [token]:
                node = 0
                for symbol in symbols:
                    self.inside.add(node)
                    node = self.child.setdefault((node, symbol), len(self.child) + 1)
                self.token[node] = token

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply the merge list: always the earliest rule that fits, leftmost first."""
        rule = self.rank.get
        rules = [rule(pair, NO_RULE) for pair in zip(tokens, tokens[1:])]
        while rules and (first := min(rules)) is not NO_RULE:
            at = rules.index(first)
            tokens[at : at + 2] = [first[1]]
            del rules[at]
            if at:
                rules[at - 1] = rule((tokens[at - 1], tokens[at]), NO_RULE)
            if at < len(rules):
                rules[at] = rule((tokens[at], tokens[at + 1]), NO_RULE)
        return tokens

    def apart(self, left: int, right: int) -> bool:
        """Whether merging the symbols of two tokens in a row gives these two tokens."""
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) > 500_000:
                self._apart.clear()
            known = self.merge([*self.symbols[left], *self.symbols[right]]) == [left, right]
            self._apart[left, right] = known
        return known

    def word(self, word: bytes) -> list[int]:
        """The symbols of a word; its last one carries the end-of-word suffix, if there is one."""
        return [*(self.inner[b] for b in word[:-1]), self.final[word[-1]]]


class _Steps(dict):
    """State and symbol, as one number, to the next state and last token; found when first asked for."""

    def __init__(self, find: Callable[[int, int], tuple[int, int]]):
        self.find = find

    def __missing__(self, key: int) -> int:
        state, token = self.find(key >> TOKEN_BITS, key & TOKEN_MASK)
        self[key] = move = state << TOKEN_BITS | token
        return move


class Encoder:
    """Emits a word's tokens while its symbols arrive, in memory that its length does not change.

    What later symbols can depend on is a state: the positions where a token may have begun, each as
    (trie node since then, last token before it). States and the steps between them are found when a
    word first needs them and shared by all words. A step tells the last token of the encoding so far.
    A token is emitted once every position that a later link can reach leads back through it,
    which is looked up every few lookaheads, and at the end of the word.
    """

    #: States that are kept before they are forgotten.
    KEPT = 250_000

    def __init__(self, merges: Merges):
        self.merges = merges
        self.size = np.zeros(max(merges.symbols) + 1, np.int64)
        for token, symbols in merges.symbols.items():
            self.size[token] = len(symbols)
        self.inner, self.final = np.array(merges.inner), np.array(merges.final)
        self.often = 4 * merges.lookahead
        self.depth = {0: 0}
        for (parent, _), node in merges.child.items():
            self.depth[node] = self.depth[parent] + 1
        self._reset()

    def _reset(self) -> None:
        self.states = [((0, -1),)]
        self.number = {self.states[0]: 0}
        self.steps = _Steps(self._step)

    def _step(self, state: int, symbol: int) -> tuple[int, int]:
        merges, moved, last = self.merges, [], None
        for node, before in self.states[state]:
            if (node := merges.child.get((node, symbol))) is None:
                continue
            token = merges.token.get(node)
            if last is None and token is not None and (before < 0 or merges.apart(before, token)):
                last = token
            if node in merges.inside:
                moved.append((node, before))
        after = (*moved, (0, last))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        return self.number[after], last

    def encode(self, symbols: list[int]) -> list[int]:
        return list(self.stream(iter(symbols)))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word as little-endian 32-bit integers.

        All words take their first step together, then their second, and so on. Those that are
        longer than the machine looks back at a time are streamed one by one.
        """
        if len(self.states) > self.KEPT:
            self._reset()
        out = [b""] * len(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        for k in np.flatnonzero(size > self.often).tolist():
            out[k] = np.fromiter(self.stream(iter(self.merges.word(words[k]))), "<u4").tobytes()
        order = np.argsort(-size, kind="stable")
        order = order[(size[order] > 0) & (size[order] <= self.often)]
        size = size[order]
        begin = np.cumsum(size) - size
        data = np.frombuffer(b"".join(words[k] for k in order.tolist()), np.uint8)
        symbols = self.inner[data]
        symbols[begin + size - 1] = self.final[data[begin + size - 1]]
        last, state = np.zeros(len(data), np.int64), np.zeros(len(order), np.int64)
        for k in range(int(size.max(initial=0))):
            going = int(np.searchsorted(-size, -k))
            at = begin[:going] + k
            moves = map(self.steps.__getitem__, (state[:going] << TOKEN_BITS | symbols[at]).tolist())
            moves = np.fromiter(moves, np.int64, going)
            state, last[at] = moves >> TOKEN_BITS, moves & TOKEN_MASK
        kept, at, start = np.zeros(len(data), dtype=bool), begin + size, begin
        while len(at):
            kept[at - 1] = True
            at = at - self.size[last[at - 1]]
            at, start = at[at > start], start[at > start]
        tokens, ends = last[kept].astype("<u4").tobytes(), np.concatenate([[0], np.cumsum(kept)])
        for k, low, high in zip(order.tolist(), (4 * ends[begin]).tolist(), (4 * ends[begin + size]).tolist()):
            out[k] = tokens[low:high]
        return out

    def stream(self, symbols: Iterator[int]) -> Iterator[int]:
        if len(self.states) > self.KEPT:
            self._reset()
        last: list[int] = []  # the last token at each position since what was emitted
        state = 0
        for symbol in symbols:
            move = self.steps[state << TOKEN_BITS | symbol]
            state = move >> TOKEN_BITS
            last.append(move & TOKEN_MASK)
            if len(last) > self.often:
                ends = {len(last) - self.depth[node] for node, _ in self.states[state]}  # all paths pass one of these
                while len(ends) > 1:
                    far = max(ends)
                    ends = (ends - {far}) | {max(0, far - int(self.size[last[far - 1]]))}
                stable = max(0, ends.pop())
                yield from self._back(last, stable)
                del last[:stable]
        yield from self._back(last, len(last))

    def _back(self, last: list[int], at: int) -> list[int]:
        tokens = []
        while at > 0:
            tokens.append(last[at - 1])
            at -= int(self.size[tokens[-1]])
        return tokens[::-1]


class Counter:
    """The merge list as a deterministic transducer that emits numbers of tokens.

    A state is what later symbols can depend on: the positions where a token may have begun,
    each as (trie node since then, last token before it, tokens up to it less those up to
    now). A transition on a symbol is annotated with the change of the number of tokens.
    States are compiled when a text first leads to them, and shared by all words.
    """

    #: States that are kept before compilation starts afresh.
    KEPT = 250_000

    def __init__(self, merges: Merges):
        self.merges = merges
        self._reset()

    def _reset(self) -> None:
        self.start = ((0, -1, 0),)
        self.number, self.states = {self.start: 0}, [self.start]
        self.step: dict[tuple[int, int], tuple[int, int]] = {}

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        merges, moved, last, tokens = self.merges, [], None, 0
        for node, before, count in self.states[state]:
            if (node := merges.child.get((node, symbol))) is None:
                continue
            token = merges.token.get(node)
            if last is None and token is not None and (before < 0 or merges.apart(before, token)):
                last, tokens = token, count + 1
            if node in merges.inside:
                moved.append((node, before, count))
        state_ = (*((node, before, count - tokens) for node, before, count in moved), (0, last, 0))
        if state_ not in self.number:
            self.number[state_] = len(self.states)
            self.states.append(state_)
        return self.number[state_], tokens

    def count(self, symbols: list[int]) -> int:
        """Tokens of a word: the sum of what its transitions emit."""
        if len(self.states) > self.KEPT:
            self._reset()
        state = total = 0
        step = self.step
        for symbol in symbols:
            arc = step.get((state, symbol))
            if arc is None:
                arc = step[state, symbol] = self._compile(state, symbol)
            state = arc[0]
            total += arc[1]
        return total


def split_special(special: dict[str, int]) -> regex.Pattern:
    """Pattern whose ``split`` leaves the strings of special tokens between ordinary text."""
    return regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")" if special else r"($.)")
