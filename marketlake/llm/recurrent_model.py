"""A small gated recurrent network that predicts the next word, trained and run with numpy.

Words are numbered: first the frequent ones, in classes of equal size, then kinds of
other words. The network predicts the class or kind first and then, within a class, the
word. Texts stand one after another in lanes; all lanes advance together, a window of
steps at a time, and each lane's state goes on from window to window until its text ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Shape:
    """Sizes of a network: word classes, words in each, kinds of other words, and the width of the state.

    Word 0 is the end of a text.
    """

    classes: int = 16
    members: int = 64
    kinds: int = 16
    width: int = 16

    @property
    def words(self) -> int:
        return self.classes * self.members

    def arrays(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of the parameters in one flat array."""
        h = self.width
        shapes = {"embed": (self.words + self.kinds, h), "inner": (h, 3 * h), "inner_bias": (3 * h,), "state": (h, 3 * h),
                  "outer": (h, self.classes + self.kinds), "outer_bias": (self.classes + self.kinds,),
                  "member": (self.classes, h, self.members), "member_bias": (self.classes, self.members)}
        views, at = {}, 0
        for name, shape in shapes.items():
            views[name] = flat[at:at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        return views

    @property
    def size(self) -> int:
        h = self.width
        return (self.words + self.kinds) * h + 3 * h * (2 * h + 1) + (h + 1) * (self.classes + self.kinds) + (h + 1) * self.words

    def start(self, counts: np.ndarray, seed: int = 7) -> np.ndarray:
        """First parameters: whatever came before, each word is as likely as its count says."""
        flat = np.random.default_rng(seed).normal(0, 0.1, self.size).astype(np.float32)
        own = self.arrays(flat)
        own["inner_bias"][:] = 0
        shares = np.log((counts + 0.5) / (counts.sum() + 0.5 * len(counts)))
        words = shares[:self.words].reshape(self.classes, self.members)
        whole = np.log(np.exp(words).sum(axis=1))
        own["member_bias"][:] = words - whole[:, None]
        own["outer_bias"][:] = np.concatenate([whole, shares[self.words:]])
        own["outer"][:] *= 0.1
        own["member"][:] *= 0.1
        return flat


def lanes(lengths: np.ndarray, count: int) -> list[list[int]]:
    """Deals texts to at most ``count`` lanes of nearly equal length, the longest lane first."""
    heap = [(0, i) for i in range(min(count, len(lengths)))]
    dealt: list[list[int]] = [[] for _ in heap]
    for text in np.argsort(-lengths, kind="stable").tolist():
        total, lane = heap[0]
        dealt[lane].append(text)
        heapq.heapreplace(heap, (total + int(lengths[text]), lane))
    return [dealt[lane] for _, lane in sorted(heap, reverse=True)]


def even_lanes(words: int, count: int) -> np.ndarray:
    """Lengths of ``count`` lanes, at most one word apart; texts may go on from one lane to the next."""
    return words // count + (np.arange(count) < words % count)


def _windows(lengths: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words that each window covers, by step and lane, and which of them exist; lanes get shorter."""
    starts = np.cumsum(lengths) - lengths
    for first in range(0, int(lengths[0]), steps):
        active = int(np.searchsorted(-lengths, -first, side="left"))
        step = first + np.arange(min(steps, int(lengths[0]) - first))[:, None]
        there = step < lengths[:active]
        yield np.where(there, starts[:active] + step, 0), there


class Network:
    """The network with given parameters. Arrays have lanes last, so that gates are whole rows."""

    def __init__(self, shape: Shape, flat: np.ndarray):
        self.shape, self.flat = shape, flat
        self.own = shape.arrays(flat)

    def _advance(self, before: np.ndarray, state: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each word in ``before`` (steps by lanes); a text's end clears the state first."""
        h, own = self.shape.width, self.own
        inputs = np.take((own["embed"] @ own["inner"] + own["inner_bias"]).T, before, axis=1)
        going, turned = (before != 0).astype(np.float32), np.ascontiguousarray(own["state"].T)
        states = np.empty((h, *before.shape), np.float32)
        for t in range(len(before)):
            state = state * going[t]
            recurrent = turned @ state
            gates = inputs[:2 * h, t] + recurrent[:2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset, candidate = gates[:h], gates[h:], recurrent[2 * h:]
            fresh = reset * candidate
            fresh += inputs[2 * h:, t]
            np.tanh(fresh, out=fresh)
            if kept is not None:
                kept.append((state, update, reset, fresh, candidate))
            state = state + update * (fresh - state)
            states[:, t] = state
        return states

    def _predict(self, states: np.ndarray, words: np.ndarray, grads: dict | None = None, scale: float = 1.0):
        """Log probability of each word after each state; with ``grads``, also how the states should change."""
        shape, own = self.shape, self.own
        classes = np.where(words < shape.words, words // shape.members, words - shape.words + shape.classes).astype(np.uint16)
        order = np.argsort(classes, kind="stable")
        classes, words, states = classes[order], words[order], states[:, order]

        def softmax(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
            """Log probability of the row ``right`` in each column; leaves the gradient in ``logits``."""
            columns = np.arange(len(right))
            picked = logits[right, columns]
            np.exp(logits, out=logits)
            sums = logits.sum(axis=0)
            if grads is not None:
                logits *= scale / sums
                logits[right, columns] -= scale
            return picked - np.log(sums)

        logits = own["outer"].T @ states + own["outer_bias"][:, None]
        found = softmax(logits, classes)
        change = None
        if grads is not None:
            grads["outer"] += states @ logits.T
            grads["outer_bias"] += logits.sum(axis=1)
            change = own["outer"] @ logits
        ends = np.searchsorted(classes, np.arange(shape.classes + 1))
        for k, (i, j) in enumerate(zip(ends, ends[1:])):
            if i < j:
                logits = own["member"][k].T @ states[:, i:j] + own["member_bias"][k][:, None]
                found[i:j] += softmax(logits, words[i:j] % shape.members)
                if grads is not None:
                    grads["member"][k] += states[:, i:j] @ logits.T
                    grads["member_bias"][k] += logits.sum(axis=1)
                    change[:, i:j] += own["member"][k] @ logits
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return found[back], None if change is None else change[:, back]

    def score(self, words: np.ndarray, lengths: np.ndarray, steps: int = 32) -> np.ndarray:
        """Natural log probability of every word of the lanes in ``words``, which stand one after another."""
        found = np.zeros(len(words), np.float32)
        state = np.zeros((self.shape.width, len(lengths)), np.float32)
        for at, there in _windows(lengths, steps):
            states = self._advance(_before(words, at), state[:, :at.shape[1]])
            found[at[there]] = self._predict(states[:, there], words[at[there]])[0]
            state = states[:, -1]
        return found

    def train(self, words: np.ndarray, lengths: np.ndarray, optimiser: Adam, steps: int = 16) -> None:
        """One pass over the lanes; gradients reach back to the start of a window, states come from before it."""
        h, own = self.shape.width, self.own
        # States lie between -1 and 1, so that no exponential in a softmax can overflow.
        limit = 60 / h
        state = np.zeros((h, len(lengths)), np.float32)
        flat = np.zeros_like(self.flat)
        grads = self.shape.arrays(flat)
        for at, there in _windows(lengths, steps):
            flat[:] = 0
            kept: list = []
            before = _before(words, at)
            states = self._advance(before, state[:, :at.shape[1]], kept)
            changes = np.zeros_like(states)
            # Windows with fewer words move the parameters less.
            changes[:, there] = self._predict(states[:, there], words[at[there]], grads, 1 / (steps * len(lengths)))[1]
            inward, recurrent = np.empty((2, 3 * h, *before.shape), np.float32)
            later = np.zeros_like(states[:, 0])
            for t in range(len(before) - 1, -1, -1):
                old, update, reset, fresh, candidate = kept[t]
                later = later + changes[:, t]
                moved = later * update
                later -= moved
                to_fresh = moved * (1 - fresh * fresh)
                recurrent[:h, t] = moved * (fresh - old) * (1 - update)
                recurrent[2 * h:, t] = to_fresh * reset
                recurrent[h:2 * h, t] = recurrent[2 * h:, t] * candidate * (1 - reset)
                inward[2 * h:, t] = to_fresh
                later += own["state"] @ recurrent[:, t]
                later *= before[t] != 0
            inward[:2 * h] = recurrent[:2 * h]
            inward, before = inward.reshape(3 * h, -1), before.ravel()
            grads["state"] += np.stack([k[0] for k in kept], axis=1).reshape(h, -1) @ recurrent.reshape(3 * h, -1).T
            grads["inner_bias"] += inward.sum(axis=1)
            # What each word's row adds to the gates is summed per word first.
            order = np.argsort(before.astype(np.uint16), kind="stable")
            firsts = np.flatnonzero(np.diff(before[order], prepend=-1))
            met, summed = before[order[firsts]], np.add.reduceat(inward[:, order], firsts, axis=1)
            grads["inner"] += own["embed"][met].T @ summed.T
            grads["embed"][met] += summed.T @ own["inner"].T
            optimiser.move(self.flat, flat)
            for name in "outer", "member":
                np.clip(own[name], -limit, limit, out=own[name])
            state = states[:, -1]


def _before(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The word before each place; what stands before a lane is the end of a text."""
    return np.where(at > 0, words[at - 1], 0)


class Adam:
    """Steps against the gradient, scaled by its running mean and size."""

    def __init__(self, size: int, rate: float):
        self.rate, self.steps = rate, 0
        self.mean, self.square = np.zeros((2, size), np.float32)

    def move(self, flat: np.ndarray, grads: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (grads - self.mean)
        self.square += 0.01 * (grads * grads - self.square)
        size = np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-8
        flat -= (self.rate / (1 - 0.9 ** self.steps)) * self.mean / size
