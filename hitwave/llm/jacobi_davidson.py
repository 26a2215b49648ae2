"""Largest eigenpairs of a symmetric matrix that is only known by its products.

A block Jacobi-Davidson method.  The basis is kept on the caller's side, with as many rows
as the matrix has; every product with the matrix is one call, which may be a Spark job.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Products that one round of correction equations may cost, and vectors beyond the wanted
#: ones that the basis starts with.
INNER_STEPS = 3
GUARDS = 4
MAX_ROUNDS = 200
#: Residual, relative to the largest eigenvalue, at which a pair is as good as doubles allow.
PRECISION = 32 * np.finfo(float).eps
#: Relative residual below which rounding in the products may be what stops progress.
ROUNDING = 1e-10

Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal directions that `new` adds to an orthonormal basis."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10 * max(1.0, size.max(initial=0.0))] if size.max(initial=0.0) > 1e-12 else left[:, :0]
    return new


def corrections(multiply: Product, ritz: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """Solve the projected correction equations of several pairs at once by MINRES.

    Column i solves (I - UU')(A - value_i)(I - UU') t = -residual_i, with all Ritz vectors U;
    one product serves all columns.
    """

    def project(x: np.ndarray) -> np.ndarray:
        return x - ritz @ (ritz.T @ x)

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x, 1.0)

    now = project(-residuals)
    beta = np.linalg.norm(now, axis=0)
    now, before = now / safe(beta), np.zeros_like(now)
    solution, direction, older = np.zeros_like(now), np.zeros_like(now), np.zeros_like(now)
    rest, off = beta.copy(), np.zeros_like(beta)
    cosine, sine, old_cosine, old_sine = (np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta))
    for _ in range(steps):
        image = project(multiply(now) - now * values) - before * off
        diagonal = np.sum(now * image, axis=0)
        image -= now * diagonal
        following = np.linalg.norm(image, axis=0)
        # Two earlier Givens rotations act on the new column of the tridiagonal matrix.
        far, near = old_sine * off, old_cosine * off
        upper, pivot = cosine * near + sine * diagonal, cosine * diagonal - sine * near
        length = np.hypot(pivot, following)
        old_cosine, old_sine = cosine, sine
        cosine, sine = np.where(length > 0, pivot / safe(length), 1.0), following / safe(length)
        older, direction = direction, (now - direction * upper - older * far) / safe(length)
        solution += direction * (cosine * rest)
        rest = -sine * rest
        before, now, off = now, image / safe(following), following
    return project(solution)


def largest_eigenpairs(multiply: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and their unit eigenvectors as columns.

    A pair whose residual has reached double precision is locked: it stays in the basis but
    gets no further corrections.  The method ends when all pairs are locked, when rounding
    stops their progress, or when the basis spans the whole space.
    """
    wanted = min(wanted, size)
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    limit = min(size, max(6 * (wanted + GUARDS), 48))
    basis = orthonormal(np.random.default_rng(5).normal(size=(size, min(size, wanted + GUARDS))), np.zeros((size, 0)))
    image = multiply(basis)
    least, stalled = np.inf, 0
    for _ in range(MAX_ROUNDS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz = basis @ turn[:, :wanted]
        residuals = image @ turn[:, :wanted] - ritz * values[:wanted]
        error = np.linalg.norm(residuals, axis=0)
        still_open = error > PRECISION * abs(values[0])
        stalled = stalled + 1 if least / 2 <= error.max() < ROUNDING * abs(values[0]) else 0
        least = min(least, error.max())
        if not still_open.any() or stalled > 3 or basis.shape[1] == size:
            break
        if basis.shape[1] + still_open.sum() > limit < size:
            basis, image = basis @ turn[:, : 2 * wanted], image @ turn[:, : 2 * wanted]
        new = orthonormal(corrections(multiply, ritz, values[:wanted][still_open], residuals[:, still_open]), basis)
        if not new.shape[1]:
            break
        basis, image = np.hstack([basis, new]), np.hstack([image, multiply(new)])
    return values[:wanted], ritz
