"""A hierarchical Pitman-Yor model of the next byte, given up to five bytes before it.

Every context is a restaurant: its customers are the bytes seen after it, and each table that
serves a byte is one customer of the restaurant of the shorter context.  Contexts that end alike so
share what they know.  How many tables serve a byte is sampled: restaurants are seated anew, one
level after the other, given the seating of the others, and the probabilities of several
rounds are averaged.

Longer contexts that end in the same bytes need nothing from other contexts but the chances of the
shorter ones.  They can therefore be seated apart from each other, on different machines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from riskframe.llm.texts import BASE, mix

ORDER = 5
DISCOUNT, STRENGTH = 0.5, 1.0
#: Rounds of seating: first those that are thrown away, then those that are averaged.
BURN_IN, SAMPLES = 4, 4
#: Customers of a byte that are seated one by one; after them only the arrivals that open a table are drawn.
ONE_BY_ONE = 32
#: Tables of a byte that are opened singly after those; then the tables that a whole group of arrivals opens are drawn.
SINGLE_TABLES = 5000
#: Arrivals in such a group, as a share of those that sit already.
GROUP_SHARE = 1 / 8


def shorten(keys: np.ndarray, length: int) -> np.ndarray:
    """The keys (context and next byte in one number) with ``length`` bytes of context."""
    return keys & np.uint64((1 << (8 * (length + 1))) - 1)


def uniform(keys: np.ndarray) -> np.ndarray:
    """The chances of bytes of which nothing is known."""
    return np.full(len(keys), 1 / 256)


def seat(customers: np.ndarray, rate: np.ndarray, draw: Callable[[np.ndarray, int], np.ndarray]) -> np.ndarray:
    """Sample how many tables serve each dish.

    ``rate``: weight of a new table for the dish.  ``draw`` gives numbers from 0 to 1 for some dishes and a step.
    """
    tables = (customers > 0).astype(np.int64)
    for seated in range(1, ONE_BY_ONE):
        more = np.flatnonzero(customers > seated)
        if not len(more):
            return tables
        chance = rate[more] / (seated - DISCOUNT * tables[more] + rate[more])
        tables[more] += draw(more, seated) < chance
    active, step = np.flatnonzero(customers > ONE_BY_ONE), ONE_BY_ONE
    seated = np.full(len(active), float(ONE_BY_ONE))
    while len(active) and step < ONE_BY_ONE + SINGLE_TABLES:
        weight = seated - DISCOUNT * tables[active]
        with np.errstate(over="ignore", divide="ignore"):
            seated = seated + 1 + np.floor(weight * (draw(active, step) ** (-1 / rate[active]) - 1))
        inside = seated <= customers[active]
        active, seated, step = active[inside], seated[inside], step + 1
        tables[active] += 1
    while len(active):
        weight = seated - DISCOUNT * tables[active]
        group = np.minimum(np.ceil(GROUP_SHARE * weight), customers[active] - seated)
        # The chance that an arrival opens a table falls as the group sits down; that of its middle one stands for all.
        middle = weight + group / 2 * (1 + DISCOUNT * np.expm1(-rate[active] / weight))
        chance = -np.expm1(-rate[active] / middle)
        normal = np.sqrt(-2 * np.log1p(-draw(active, step))) * np.cos(2 * np.pi * draw(active, step + 1))
        opened = np.rint(group * chance + normal * np.sqrt(group * chance * (1 - chance)))
        tables[active] += np.clip(opened, 0, group).astype(np.int64)
        seated += group
        left = seated < customers[active]
        active, seated, step = active[left], seated[left], step + 2
    return tables


def _draws(keys: np.ndarray, turn: int) -> Callable[[np.ndarray, int], np.ndarray]:
    """Random numbers that only key, round and step decide, so it doesn't matter which keys are seated together."""

    def draw(at: np.ndarray, step: int) -> np.ndarray:
        salt = np.uint64(((turn << 40) + step) * BASE & (2**64 - 1))
        return (mix(keys[at] * np.uint64(BASE) + salt) >> np.uint64(11)) * 2.0**-53

    return draw


@dataclass
class Level:
    """One length of context.  ``keys`` and ``contexts`` are sorted."""

    length: int
    keys: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray  # what each context leaves to the shorter one


@dataclass
class ByteModel:
    """Contexts of some lengths; ``below`` gives the chances after shorter ones."""

    levels: list[Level]
    below: Callable[[np.ndarray], np.ndarray] = uniform

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Chance of the last byte of each key after the bytes before it."""
        chance = self.below(keys)
        for level in self.levels:
            if not len(level.keys):
                continue
            key = shorten(keys, level.length)
            at = np.minimum(np.searchsorted(level.contexts, key >> np.uint64(8)), len(level.contexts) - 1)
            chance = np.where(level.contexts[at] == key >> np.uint64(8), level.rest[at], 1.0) * chance
            at = np.minimum(np.searchsorted(level.keys, key), len(level.keys) - 1)
            chance = np.where(level.keys[at] == key, level.chance[at], chance)
        return chance


def fit(
    keys: np.ndarray,
    customers: np.ndarray,
    lengths: range,
    below: Callable[[np.ndarray], np.ndarray] = uniform,
    samples: int = SAMPLES,
) -> tuple[ByteModel, np.ndarray, np.ndarray]:
    """Fit contexts of the given lengths to the customers of the longest ones.

    ``keys``: sorted, of the longest length.  All keys that end in the same ``lengths[0]`` bytes of context and
    next byte must be there.  Returns the model, and the keys of the shortest length with their tables, which
    are the customers of still shorter contexts.  Without ``samples`` the model has no chances, only tables.
    """
    all_keys = [keys]
    for length in lengths[:0:-1]:
        all_keys.insert(0, np.unique(shorten(all_keys[0], length - 1)))
    parent = [np.searchsorted(a, shorten(b, n)) for a, b, n in zip(all_keys, all_keys[1:], lengths, strict=False)]
    contexts, context = zip(*(np.unique(k >> np.uint64(8), return_inverse=True) for k in all_keys), strict=True)
    tables = [np.ones(len(k), dtype=np.int64) for k in all_keys]
    chances = [np.zeros(len(k)) for k in all_keys]
    rests = [np.zeros(len(own)) for own in contexts]
    start = below(all_keys[0])
    for turn in range(BURN_IN + samples):
        seen = [np.bincount(p, t, len(k)).astype(np.int64) for p, t, k in zip(parent, tables[1:], all_keys, strict=False)]
        seen.append(customers)
        chance = start
        for level, own in enumerate(all_keys):
            base = chance[parent[level - 1]] if level else start
            n_tables = np.bincount(context[level], tables[level], len(contexts[level]))
            rate = (STRENGTH + DISCOUNT * n_tables)[context[level]] * base
            tables[level] = seat(seen[level], rate, _draws(own, turn << 3 | lengths[level]))
            n_tables = np.bincount(context[level], tables[level], len(contexts[level]))
            total = STRENGTH + np.bincount(context[level], seen[level], len(contexts[level]))
            rest = (STRENGTH + DISCOUNT * n_tables) / total
            chance = (seen[level] - DISCOUNT * tables[level]) / total[context[level]] + rest[context[level]] * base
            if turn >= BURN_IN:
                chances[level] += chance / samples
                rests[level] += rest / samples
    levels = [Level(*x) for x in zip(lengths, all_keys, chances, contexts, rests, strict=True)]
    return ByteModel(levels, below), all_keys[0], tables[0]
