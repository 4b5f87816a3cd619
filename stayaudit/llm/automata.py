"""Probabilistic automata inferred from example strings by merging prefix-tree states.

The examples form a prefix tree whose nodes count how many strings pass, end
or go on with each symbol. Going from the root outwards, a node is merged with
an accepted state when no frequency of the two, nor of what follows them,
differs by more than chance allows (Hoeffding's bound); otherwise it becomes a
state itself. The result gives every string a likelihood.
"""

from __future__ import annotations

from math import log, log2, sqrt

#: Classes of characters that automata read: hex letters, other small letters, capitals, digits, the rest.
_CLASSES = {**dict.fromkeys("abcdef", 0), **dict.fromkeys("ghijklmnopqrstuvwxyz", 1), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), **dict.fromkeys("0123456789", 3)}
_SIZES = (6, 20, 26, 10, 6)


class _Node:
    def __init__(self):
        self.passed, self.ended, self.arcs = 0, 0, {}  # symbol: [node, count]


class Automaton:
    """States with the log likelihood of ending and of each next symbol."""

    def __init__(self, words: list[str], alpha: float = 0.05, least: int = 8):
        self.bound, self.least = sqrt(0.5 * log(2 / alpha)), least
        root = _Node()
        for word in words:
            node = root
            node.passed += 1
            for c in word:
                arc = node.arcs.setdefault(_CLASSES.get(c, 4), [None, 0])
                arc[0] = arc[0] or _Node()
                arc[1] += 1
                node = arc[0]
                node.passed += 1
            node.ended += 1
        accepted = [root]
        while blue := [(arc[1], i, s) for i, node in enumerate(accepted) for s, arc in node.arcs.items() if arc[0] not in accepted]:
            _, i, symbol = max(blue)
            arc = accepted[i].arcs[symbol]
            same = next((state for state in accepted if self._alike(state, arc[0])), None)
            if same is None:
                accepted.append(arc[0])
            else:
                node, arc[0] = arc[0], same
                self._fold(same, node)
        number = {id(node): i for i, node in enumerate(accepted)}
        self.steps = [{s: (number[id(a)], log2(n / (node.passed + 1) / _SIZES[s])) for s, (a, n) in node.arcs.items()} for node in accepted]
        self.ends = [log2((node.ended + 0.01) / (node.passed + 1)) for node in accepted]
        self.unseen = [log2(1 / (node.passed + 1) / sum(_SIZES)) for node in accepted]

    def _alike(self, a: _Node, b: _Node) -> bool:
        """Whether two nodes and all that follows them could be one state."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            if a is b or min(a.passed, b.passed) < self.least:
                continue
            room = self.bound * (1 / sqrt(a.passed) + 1 / sqrt(b.passed))
            if abs(a.ended / a.passed - b.ended / b.passed) > room:
                return False
            for s in a.arcs.keys() | b.arcs.keys():
                x, y = a.arcs.get(s, (None, 0)), b.arcs.get(s, (None, 0))
                if abs(x[1] / a.passed - y[1] / b.passed) > room:
                    return False
                if x[0] and y[0]:
                    stack.append((x[0], y[0]))
        return True

    def _fold(self, into: _Node, tree: _Node) -> None:
        """Add the counts of a subtree to the states that take its place."""
        stack = [(into, tree)]
        while stack:
            into, tree = stack.pop()
            into.passed += tree.passed
            into.ended += tree.ended
            for s, (node, count) in tree.arcs.items():
                if s in into.arcs:
                    into.arcs[s][1] += count
                    stack.append((into.arcs[s][0], node))
                else:
                    into.arcs[s] = [node, count]

    def likelihood(self, word: str) -> float:
        """Mean log2 likelihood of a character of ``word``, its end included."""
        state, total = 0, 0.0
        for c in word:
            step = self.steps[state].get(_CLASSES.get(c, 4))
            if step is None:
                total += self.unseen[state]
            else:
                state, total = step[0], total + step[1]
        return (total + self.ends[state]) / (len(word) + 1)
