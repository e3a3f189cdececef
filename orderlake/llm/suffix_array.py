"""Suffix arrays by two-stage sorting, in whole-array steps.

Only the suffixes that are smaller than their successor are sorted directly.
All others follow from them: walking the array from the smallest suffix on, the
suffix one byte longer goes to the next free place of its first byte's bucket.
"""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray, reach: int) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number, zeros
    past the end, for positions up to ``reach`` past the end."""
    padded = np.concatenate([data, np.zeros(reach + 8, np.uint8)]).astype(np.uint64)
    two = padded[:-1] << np.uint64(8) | padded[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return four[:-4] << np.uint64(32) | four[4:]


def sort_directly(suffixes: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``suffixes`` ordered by their first ``depth`` bytes, eight at a time;
    each step touches only those that are still tied."""
    order = suffixes[np.argsort(words[suffixes], kind="stable")]
    tied, group = np.arange(len(order)), np.zeros(len(order), np.int64)
    for at in range(8, depth + 8, 8):
        value = words[order[tied] + at - 8]
        new = np.ones(len(tied), bool)
        new[1:] = (value[1:] != value[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        tied, group = tied[~alone], group[~alone]
        if not len(tied) or at >= depth:
            break
        order[tied] = order[tied][np.lexsort((words[order[tied] + at], group))]
    return order


def suffix_array(data: np.ndarray, depth: int, words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``data`` (uint8), ordered by at least
    their first ``depth`` bytes. ``words`` is ``words_at(data, depth + 8)``."""
    n = len(data)
    # The first following byte that differs decides whether a suffix is smaller.
    run_end = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    rises = np.append(data[run_end[:-1]] < data[run_end[1:]], False)
    smaller = np.repeat(rises, np.diff(run_end, prepend=-1))

    direct = sort_directly(np.flatnonzero(smaller), words, depth)
    cuts = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    result = []
    for byte in np.flatnonzero(np.bincount(data, minlength=256)).tolist():
        found = induced[byte]
        last = np.concatenate(found) if found else np.empty(0, np.int64)
        bucket = [last]
        while len(last):  # runs of one byte feed their own bucket
            last = last[last > 0] - 1
            last = last[(data[last] == byte) & ~smaller[last]]
            bucket.append(last)
        bucket.append(direct[cuts[byte] : cuts[byte + 1]])
        full = np.concatenate(bucket)
        result.append(full)
        before = full[full > 0] - 1
        before = before[(data[before] > byte) & ~smaller[before]]
        before = before[np.argsort(data[before], kind="stable")]
        first = data[before]
        starts = np.flatnonzero(np.append(True, first[1:] != first[:-1])) if len(first) else []
        for start, part in zip(starts, np.split(before, starts[1:]) if len(first) else []):
            induced[first[start]].append(part)
    return np.concatenate(result)


def share_prefix(left: np.ndarray, right: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether the common prefix of each pair of suffixes has ``length`` bytes."""
    same = np.arange(len(left))
    for at in [*range(0, length - 7, 8), length - 8]:
        same = same[words[left[same] + at] == words[right[same] + at]]
    result = np.zeros(len(left), bool)
    result[same] = True
    return result
