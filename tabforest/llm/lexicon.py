"""A weighted lexicon of toxic terms that is matched despite misspellings.

Scoring tasks load this module alone, without the libraries that learning needs.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from math import exp, log

WORD = re.compile(r"\w+")
# Lengths of word beginnings that may become lexicon entries of their own.
STEM_LETTERS = range(4, 8)
# Shorter words are only matched exactly, as too many words are one edit away.
MISSPELT_LETTERS = 5
# Quotations lie within one line; how long they are does not matter.
QUOTATION = re.compile('"[^"\\n]*"|“[^“”\\n]*”|„[^„“”\\n]*[“”]|«[^«»\\n]*»|‘[^‘’\\n]*’')
FEATURES = ("exact", "misspelt", "quoted", "different")
# Words without a hit that a task remembers.
REMEMBERED = 50_000


class Automaton:
    """A Levenshtein automaton of distance one run along a trie of terms.

    States are sets of (trie node, edits so far); they and their transitions
    are made when a word first needs them, so a word costs one dictionary
    look-up per letter until no term is within reach.  A term ending in ``*``
    matches every word that begins with it, without edits.
    """

    DEAD = 0

    def __init__(self, terms: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.stems: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            (self.stems if term.endswith("*") else self.ends)[node] = term
        self.states: dict[tuple, int] = {(): self.DEAD}
        self.sets: list[tuple] = [()]
        self.next: list[dict[str, int]] = [{}]
        self.accepts: list[tuple[str, int] | None] = [None]
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        for node in [n for n, edits in reached.items() if not edits]:
            if node in self.stems:
                reached = {-node: 0}  # a matched stem: whatever follows is accepted
                break
            for child in self.children[node].values():  # a letter of the term is missing
                reached.setdefault(child, 1)
        key = tuple(sorted(reached.items()))
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.next.append({})
            ends = [(edits, self.stems[-node] if node < 0 else self.ends[node]) for node, edits in key
                    if node < 0 or node in self.ends]
            ends = [(edits, term) for edits, term in ends if not edits or len(term) >= MISSPELT_LETTERS]
            self.accepts.append(min(ends)[::-1] if ends else None)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.sets[state]:
            if node < 0:
                reached[node] = 0
                continue
            if letter in self.children[node]:
                child = self.children[node][letter]
                reached[child] = min(edits, reached.get(child, 1))
            if not edits:
                for other in (node, *self.children[node].values()):  # a letter too many, or another letter
                    reached.setdefault(other, 1)
        self.next[state][letter] = found = self._state(reached)
        return found

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term within reach of the word, and its distance."""
        state = self.start
        for letter in word:
            state = self.next[state].get(letter, -1) if letter in self.next[state] else self._step(state, letter)
            if state == self.DEAD:
                return None
        return self.accepts[state]


@dataclass
class ToxicityModel:
    """A weighted lexicon, misspellings that are ordinary words, and the weights of the features."""

    lexicon: dict[str, float]
    ordinary: frozenset[str] = frozenset()
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    base: float = 0.0
    automaton: Automaton = field(init=False)

    def __post_init__(self) -> None:
        self.automaton = Automaton(self.lexicon)
        self.clean: set[str] = set()
        self.known: dict[str, tuple[str, int]] = {}

    def __reduce__(self) -> tuple:
        return ToxicityModel, (self.lexicon, self.ordinary, self.weights, self.base)

    def hits(self, text: str | None) -> dict[str, tuple[str, int]]:
        """The text's words within one edit of the lexicon, with term and distance."""
        words = set(WORD.findall((text or "").lower())) - self.clean
        found = {}
        for word in words:
            hit = self.known.get(word) or self.automaton.match(word)
            if hit and not (hit[1] and word in self.ordinary):
                found[word] = self.known[word] = hit
            else:
                self.clean.add(word)
        if len(self.clean) > REMEMBERED:
            self.clean.clear()
        return found

    def features(self, text: str | None) -> list[float]:
        """Lexicon weight of exact, misspelt and quoted hits, and the number of different terms hit exactly."""
        hits = self.hits(text)
        if not hits:
            return [0.0] * len(FEATURES)
        lowered, use = text.lower(), {}
        quotations = [match.span() for match in QUOTATION.finditer(lowered)]
        for match in WORD.finditer(lowered):
            if (word := match[0]) in hits and use.get(word, "quoted") == "quoted":
                before = bisect(quotations, match.span())
                quoted = before > 0 and match.end() < quotations[before - 1][1]
                use[word] = "quoted" if quoted else "misspelt" if hits[word][1] else "exact"
        sums = Counter()
        for word, kind in use.items():
            sums[kind] += self.lexicon[hits[word][0]]
        sums["different"] = len({hits[word][0] for word, kind in use.items() if kind == "exact"})
        return [log(1 + sums[name]) for name in FEATURES]

    def score(self, text: str | None) -> float:
        total = self.base + sum(w * x for w, x in zip(self.weights, self.features(text), strict=True))
        return 1 / (1 + exp(-max(-500.0, min(500.0, total))))


def terms_of_text(text: str) -> set[str]:
    """The words of a text that may enter a lexicon, and their beginnings marked with ``*``."""
    words = {w for w in WORD.findall(text.lower()) if len(w) > 2 and not w.isdigit()}
    return words | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n}
