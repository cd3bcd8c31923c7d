"""Probabilistic automata learnt from example strings by state merging.

The examples form a prefix tree with counts.  Two states are compatible if the
shares of each next character, and of ending, differ by no more than sampling
noise explains (a Hoeffding bound), there and in all states below them.
Compatible states merge, so a tree of thousands of nodes becomes a small
automaton that knows a format's prefix, alphabet and typical length.
"""

from __future__ import annotations

import math


class Automaton:
    """Transitions and log-probabilities for each state; ``unseen`` smooths characters without examples."""

    def __init__(self, examples: list[str], alpha: float = 0.01, alphabet: int = 96):
        self.count: list[int] = [0]
        self.end: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.alphabet = alphabet
        for text in examples:
            self._add(text)
        self._merge_all()

    def _add(self, text: str) -> None:
        state = 0
        for c in text:
            self.count[state] += 1
            self.seen[state][c] = self.seen[state].get(c, 0) + 1
            if c not in self.next[state]:
                self.next[state][c] = len(self.count)
                self.count.append(0)
                self.end.append(0)
                self.next.append({})
                self.seen.append({})
            state = self.next[state][c]
        self.count[state] += 1
        self.end[state] += 1

    def _differ(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        return abs(f1 / n1 - f2 / n2) > self.bound * (1 / math.sqrt(n1) + 1 / math.sqrt(n2))

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n1, n2 = self.count[a], self.count[b]
            if not n1 or not n2:
                continue
            if self._differ(self.end[a], n1, self.end[b], n2):
                return False
            for c in self.seen[a].keys() | self.seen[b].keys():
                if self._differ(self.seen[a].get(c, 0), n1, self.seen[b].get(c, 0), n2):
                    return False
            todo += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the subtree at ``tree`` to the automaton from state ``into`` on."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.count[a] += self.count[b]
            self.end[a] += self.end[b]
            for c, n in self.seen[b].items():
                self.seen[a][c] = self.seen[a].get(c, 0) + n
            for c, child in self.next[b].items():
                if c in self.next[a]:
                    todo.append((self.next[a][c], child))
                else:
                    self.next[a][c] = child

    def _merge_all(self) -> None:
        red, looked = [0], 0
        blue = [(0, c) for c in sorted(self.next[0])]
        while looked < len(blue):
            source, c = blue[looked]
            looked += 1
            state = self.next[source][c]
            if state in red:
                continue
            for known in red:
                if self._compatible(known, state):
                    self.next[source][c] = known
                    self._fold(known, state)
                    blue += [(known, x) for x in sorted(self.next[known]) if self.next[known][x] not in red]
                    break
            else:
                red.append(state)
                blue += [(state, x) for x in sorted(self.next[state])]

    def score(self, text: str) -> float:
        """Log-probability of ``text`` for each of its characters, its end included."""
        state, total = 0, 0.0
        for c in text:
            if state is None:
                total -= math.log(self.alphabet)
                continue
            n = self.count[state] + 1
            total += math.log((self.seen[state].get(c, 0) + 1 / self.alphabet) / n)
            state = self.next[state].get(c)
        if state is not None:
            total += math.log((self.end[state] + 1 / self.alphabet) / (self.count[state] + 1))
        return total / (len(text) + 1)
