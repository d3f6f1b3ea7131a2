"""The largest eigenvalues of a symmetric matrix and their vectors, each certified by counting.

The numbers of positive and negative pivots of an LDL' factorisation are those of the matrix's
eigenvalues. Factorising the matrix less a shift therefore counts the eigenvalues above the shift.
"""

from __future__ import annotations

import numpy as np

PIVOT = (1 + 17 ** 0.5) / 8  # keeps the growth of the remaining entries smallest
EPSILON = np.finfo(float).eps


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``, by the signs of symmetric pivots of one or two rows."""
    left = matrix - shift * np.eye(len(matrix))
    above = 0

    def swap(i: int, j: int) -> None:
        left[[i, j]] = left[[j, i]]
        left[:, [i, j]] = left[:, [j, i]]

    while len(left):
        column = np.abs(left[1:, 0])
        top = column.max(initial=0.0)
        size = 1
        if abs(left[0, 0]) < PIVOT * top:
            row = 1 + int(column.argmax())
            others = np.abs(left[row])
            others[row] = 0
            if abs(left[0, 0]) * others.max() < PIVOT * top ** 2:
                if abs(left[row, row]) >= PIVOT * others.max():
                    swap(0, row)
                else:
                    swap(1, row)
                    size = 2
        pivot, below = left[:size, :size], left[size:, :size]
        above += 1 if size == 2 else int(pivot[0, 0] > 0)  # a pivot of two rows has one eigenvalue of each sign
        left = left[size:, size:] - below @ np.linalg.solve(pivot, below.T) if top else left[size:, size:]
    return above


def largest_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues, falling, and unit eigenvectors as columns; those that are zero are left out.

    Counts narrow an interval until it holds one eigenvalue, or several too close to tell apart.
    Rayleigh quotient iteration then finds the vector, at right angles to those before it, and
    two more counts prove the eigenvalue's number.
    """
    n = len(matrix)
    norm = float(np.abs(matrix).sum(1).max(initial=0.0))
    error = 8 * n * EPSILON * norm
    counts = {2 * norm: 0, -2 * norm: n}
    values, vectors = np.empty(0), np.empty((n, 0))
    random = np.random.default_rng(0)

    def bracket(number: int) -> tuple[float, float]:
        return max(s for s, c in counts.items() if c >= number), min(s for s, c in counts.items() if c < number)

    for number in range(1, min(k, n) + 1 if norm else 1):
        low, high = bracket(number)
        closest = 1.0
        while True:
            middle = (low + high) / 2
            if high - low > closest * norm or (counts[low] - counts[high] > 1 and high - low > error):
                counts[middle] = count_above(matrix, middle)
                low, high = bracket(number)
                continue
            value, vector = refine(matrix, low, high, vectors, random.standard_normal(n), error)
            for shift in (value - error, value + error):
                counts[shift] = count_above(matrix, shift)
            if counts[value + error] < number <= counts[value - error]:
                break
            low, high = bracket(number)
            closest = (high - low) / norm / 2
            if high - low <= error:
                raise ArithmeticError(f"eigenvalue {number} could not be certified")
        if value <= error:
            break
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def refine(matrix: np.ndarray, low: float, high: float, known: np.ndarray, vector: np.ndarray, error: float) -> tuple[float, np.ndarray]:
    """The eigenvalue between ``low`` and ``high`` and its vector, at right angles to ``known``."""
    shift, best = (low + high) / 2, (np.inf, 0.0, vector)
    for _ in range(60):
        shifted = matrix - shift * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(shifted + error * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - known @ (known.T @ vector)
        vector = vector / np.linalg.norm(vector)
        product = matrix @ vector
        value = float(vector @ product)
        rest = float(np.linalg.norm(product - value * vector))
        inside = low - error <= value <= high + error
        if inside and rest < best[0]:
            best = (rest, value, vector)
        elif inside and best[0] <= error:
            break  # no longer getting better
        shift = value if inside else (low + high) / 2
    return best[1], best[2]
