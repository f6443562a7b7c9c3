"""Compute the leading eigenpairs of a symmetric matrix by spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorization of a shifted matrix equals the
number of eigenvalues above the shift. Bisection on that count isolates each target eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two more counts verify its position in the spectrum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.errors import ModelError

_EPSILON = np.finfo(float).eps
# An eigenvalue is isolated once no other eigenvalue lies within this many bracket widths.
_SEPARATION_FACTOR = 32
_MAX_ITERATIONS = 60


@dataclass(frozen=True)
class EigenvalueCounter:
    """Counts eigenvalues using a similar tridiagonal matrix, whose LDL^T factorization needs no pivoting."""

    diagonal: list[float]
    squared_couplings: list[float]

    @classmethod
    def of(cls, matrix: np.ndarray) -> EigenvalueCounter:
        """Tridiagonalize a symmetric matrix with Householder reflections, which preserve its eigenvalues."""
        submatrix = np.array(matrix, float)
        diagonal = []
        squared_couplings = [0.0]
        while len(submatrix):
            diagonal.append(float(submatrix[0, 0]))
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            squared_couplings.append(float(reflector @ reflector))
            if squared_couplings[-1] > _EPSILON**4:
                reflector[0] += np.copysign(squared_couplings[-1] ** 0.5, reflector[0])
                reflector /= np.linalg.norm(reflector)
                matvec = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, matvec - (reflector @ matvec) * reflector
                )
                submatrix -= update + update.T
        return cls(diagonal, squared_couplings[:-1])

    def count_above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        count, pivot = 0, 1.0
        for diagonal_entry, squared_coupling in zip(
            self.diagonal, self.squared_couplings, strict=True
        ):
            pivot = diagonal_entry - float(shift) - squared_coupling / pivot or -(
                _EPSILON**2
            )
            count += pivot > 0
        return count


def leading_eigenpairs(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_components`` largest eigenvalues of a covariance matrix and their unit eigenvectors as rows.

    Eigenvalues are in descending order, and those that are numerically zero are omitted. Repeated eigenvalues get
    orthogonal eigenvectors. Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    scale = np.linalg.norm(matrix)
    eigenvalues = []
    eigenvectors = np.empty((0, len(matrix)))
    if not scale:
        return np.array(eigenvalues), eigenvectors
    matrix = matrix / scale
    counter = EigenvalueCounter.of(matrix)
    tolerance = 8 * len(matrix) * _EPSILON
    for number in range(1, min(n_components, counter.count_above(64 * tolerance)) + 1):
        eigenvalue, eigenvector = _rayleigh_quotient_iteration(
            matrix, _EigenvalueBracket(counter, number, tolerance), eigenvectors
        )
        if (
            not counter.count_above(eigenvalue + 4 * tolerance)
            < number
            <= counter.count_above(eigenvalue - 4 * tolerance)
        ):
            raise ModelError(
                f"eigenvalue number {number} of the covariance could not be certified"
            )
        eigenvalues.append(min([eigenvalue, *eigenvalues]))
        eigenvectors = np.vstack(
            [
                eigenvectors,
                eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()]),
            ]
        )
    return scale * np.array(eigenvalues), eigenvectors


class _EigenvalueBracket:
    """An interval isolating the ``number``-th largest eigenvalue of a unit-norm matrix from all unequal eigenvalues."""

    def __init__(self, counter: EigenvalueCounter, number: int, resolution: float):
        self._inertia = counter
        self._number = number
        self.resolution = resolution
        self.middle, self._width = 0.75, 1.5
        while (
            self._width > resolution
            and self._count_within(_SEPARATION_FACTOR * self._width) > 1
        ):
            self.halve()

    def __contains__(self, value: float) -> bool:
        return abs(value - self.middle) <= self._width + self.resolution

    def halve(self) -> None:
        in_upper_half = self._inertia.count_above(self.middle) >= self._number
        self._width /= 2
        self.middle += self._width / 2 if in_upper_half else -self._width / 2

    def _count_within(self, distance: float) -> int:
        return self._inertia.count_above(
            self.middle - distance
        ) - self._inertia.count_above(self.middle + distance)


def _rayleigh_quotient_iteration(
    matrix: np.ndarray, bracket: _EigenvalueBracket, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Find an eigenpair orthogonal to ``prev_vectors``, bisecting the bracket whenever the quotient falls outside it."""
    vector = np.random.default_rng(len(prev_vectors)).normal(size=len(matrix))
    shift = bracket.middle
    for _ in range(_MAX_ITERATIONS):
        try:
            vector = np.linalg.solve(
                matrix - shift * np.eye(len(matrix)),
                _orthogonalize(vector, prev_vectors),
            )
        except np.linalg.LinAlgError:
            shift += bracket.resolution
            continue
        vector = _orthogonalize(vector, prev_vectors)
        quotient = float(vector @ matrix @ vector)
        if quotient not in bracket:
            bracket.halve()
            shift = bracket.middle
        elif (
            np.linalg.norm(matrix @ vector - quotient * vector)
            <= (1 + len(prev_vectors)) * bracket.resolution
        ):
            return quotient, vector
        else:
            # A shift exactly at a repeated eigenvalue would amplify the previous eigenvector, and its error, over the new one.
            shift = quotient + bracket.resolution * (
                abs(quotient - shift) < bracket.resolution / 2
            )
    raise ModelError(
        f"eigenvector number {len(prev_vectors) + 1} of the covariance did not converge"
    )


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
        vector /= np.linalg.norm(vector)
    return vector
