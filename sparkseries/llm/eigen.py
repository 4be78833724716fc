"""Leading eigenvectors of a large symmetric matrix that is known only by its products.

Jacobi-Davidson: the search space grows by approximate solutions of projected
correction equations.  Each call of ``product`` may be a pass over a whole
table, so all open equations advance together, with one product for each inner step.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

INNER_STEPS = 2
SPARE = 2
PRECISION = 2.0**-46
MOST_ROUNDS = 1000

Product = Callable[[np.ndarray], np.ndarray]


def solve_corrections(product: Product, wanted: np.ndarray, shifts: np.ndarray, rhs: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for ``P (A - shift) P t = rhs`` in every column; ``P`` projects the ``wanted`` vectors out."""

    def project(x):
        return x - wanted @ (wanted.T @ x)

    start = project(rhs)
    norm = np.linalg.norm(start, axis=0)
    basis = [start / np.where(norm > 0, norm, 1)]
    bands = np.zeros((rhs.shape[1], steps + 1, steps))
    for j in range(steps):
        new = project(product(basis[j]) - basis[j] * shifts)
        for i, old in enumerate(basis):
            bands[:, i, j] = (old * new).sum(axis=0)
            new = new - old * bands[:, i, j]
        size = np.linalg.norm(new, axis=0)
        bands[:, j + 1, j] = size
        basis.append(new / np.where(size > 0, size, 1))
    target = np.eye(steps + 1)[0]
    weights = np.array([np.linalg.lstsq(b, target, rcond=None)[0] for b in bands]).T
    return sum(w * x for w, x in zip(weights, basis))


def largest_eigenpairs(product: Product, size: int, count: int, inner_steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a ``size`` x ``size`` matrix, falling, and their unit eigenvectors as columns.

    A pair is locked while its residual is within rounding of the largest
    eigenvalue (``PRECISION``); the search goes on for the others.
    """
    count = min(count, size)
    most = 8 * (count + SPARE)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, count + SPARE))))[0]
    image = product(basis)
    for _ in range(MOST_ROUNDS):
        values, inner = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, inner = values[::-1], inner[:, ::-1]
        ritz, moved = basis @ inner, image @ inner
        wanted, residual = ritz[:, :count], moved[:, :count] - ritz[:, :count] * values[:count]
        active = np.flatnonzero(np.linalg.norm(residual, axis=0) > PRECISION * np.sqrt(size) * abs(values[0]))
        if not len(active) or basis.shape[1] == size:
            return values[:count], wanted
        if basis.shape[1] + len(active) > most:
            basis, image = ritz[:, : count + SPARE], moved[:, : count + SPARE]
        new = solve_corrections(product, wanted, values[active], -residual[:, active], inner_steps)
        for _ in range(2):
            new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
            new = np.linalg.qr(new - basis @ (basis.T @ new))[0]
        new = new[:, : size - basis.shape[1]]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError("the eigenvectors did not settle")
