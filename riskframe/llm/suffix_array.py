"""Suffix arrays of byte strings with numpy, and the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of ``data`` ordered by their first ``depth`` bytes at least.

    Larsson and Sadakane's refinement: groups of suffixes that agree on h bytes are sorted by the group of
    the suffix h bytes further on, which makes it 2h; suffixes that stand alone are not touched again.
    Returns the order, each suffix's place in it, and which suffixes agree with the one before them in the
    order on as many bytes as the last refinement but one had sorted (half of ``depth`` or more).
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    padded, key = np.concatenate([data, np.zeros(8, np.uint8)]), np.zeros(n, dtype=np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    opens = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    place = np.arange(n)
    rank = np.zeros(n + 1, dtype=np.int64)  # 1 + first place of the group; 0 past the end
    rank[order] = np.maximum.accumulate(np.where(opens, place, 0)) + 1
    size, agrees = 8, ~opens
    while size < depth:
        agrees = ~opens
        open_ = np.flatnonzero(agrees | np.concatenate([agrees[1:], [False]]))
        if not len(open_):
            break
        suffix = order[open_]
        key = (rank[suffix] << 32) | rank[np.minimum(suffix + size, n)]
        by = np.argsort(key, kind="stable")
        order[open_], key = suffix[by], key[by]
        opens[open_] = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order] = np.maximum.accumulate(np.where(opens, place, 0)) + 1
        size *= 2
    where = np.empty(n, dtype=np.int64)
    where[order] = place
    return order, where, agrees


def common_prefixes(data: np.ndarray, order: np.ndarray, where: np.ndarray, wanted: np.ndarray, most: int) -> np.ndarray:
    """For each place in the order: bytes, up to ``most``, that its suffix shares with the one before it.

    Kasai's walk through the text: a suffix shares at most one byte less than the suffix one byte before it
    did, so each comparison goes on where the last one ended.  Only suffixes at the places ``wanted`` are
    compared; the others get 0.
    """
    text, out = data.tobytes(), np.zeros(len(order), dtype=np.int64)
    suffixes = np.sort(order[wanted])
    places = where[suffixes]
    found, shared, last, n = [], 0, -2, len(text)
    for suffix, other in zip(suffixes.tolist(), order[places - 1].tolist(), strict=True):
        shared = shared - 1 if suffix == last + 1 and shared else 0
        end = min(most, n - max(suffix, other))
        if shared < end and text[suffix + shared : suffix + end] == text[other + shared : other + end]:
            shared = end
        while shared < end and text[suffix + shared] == text[other + shared]:
            shared += 1
        found.append(shared)
        last = suffix
    out[places] = found
    return out


def repeated_windows(data: np.ndarray, width: int) -> np.ndarray:
    """True at each byte where ``width`` bytes start that also start anywhere else in ``data``."""
    order, where, agrees = sort_suffixes(data, width)
    shared = common_prefixes(data, order, where, np.flatnonzero(agrees), width) >= width
    out = np.zeros(len(data), dtype=bool)
    out[order] = shared | np.concatenate([shared[1:], [False]])[: len(shared)]
    return out
