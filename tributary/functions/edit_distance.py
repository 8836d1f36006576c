"""Edit distances for fuzzy term matching."""

from __future__ import annotations


def fuzzy_allowance(term: str) -> int:
    """Edits allowed for a query term: 0 up to 2 characters, 1 for 3 to 5, 2 beyond."""
    n = len(term)
    if n <= 2:
        return 0
    if n <= 5:
        return 1
    return 2


def osa_distance(a: str, b: str) -> int:
    """Damerau-Levenshtein distance in its optimal-string-alignment form: insertions,
    deletions, substitutions and swaps of adjacent characters each cost one, and no
    substring is edited twice."""
    if a is None or b is None:
        return None
    la, lb = len(a), len(b)
    prev2 = None
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        for j in range(1, lb + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                cur[j] = min(cur[j], prev2[j - 2] + 1)
        prev2, prev = prev, cur
    return prev[lb]
