"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in `left` of a longest common subsequence with `right`."""
    common_values = set(left).intersection(right)
    left_indices = [index for index, value in enumerate(left) if value in common_values]
    right_values = [value for value in right if value in common_values]
    return [
        left_indices[i]
        for i in _align([left[index] for index in left_indices], right_values)
    ]


def _align(left: list[int], right: list[int]) -> list[int]:
    prefix = _common_prefix_length(left, right)
    suffix = _common_prefix_length(left[prefix:][::-1], right[prefix:][::-1])
    middle = _split_and_align(
        left[prefix : len(left) - suffix], right[prefix : len(right) - suffix]
    )
    return [
        *range(prefix),
        *(prefix + i for i in middle),
        *range(len(left) - suffix, len(left)),
    ]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _split_and_align(left: list[int], right: list[int]) -> list[int]:
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    return _align(left[:mid], right[:split]) + [
        mid + i for i in _align(left[mid:], right[split:])
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    right_values = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_values == value))
        )
    return row
