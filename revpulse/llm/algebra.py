"""Dense linear algebra for solving small systems of normal equations after distributed aggregation."""

import numpy as np


def whitening_matrix(matrix: np.ndarray, tolerance: float = 0.0) -> np.ndarray:
    """Return ``W`` such that ``W @ W.T`` is the pseudoinverse of a symmetric positive semi-definite matrix.

    Components with an eigenvalue at most ``tolerance`` times the largest are dropped. Prefer this to ``inv`` and
    ``solve``: multithreaded LU in some OpenBLAS builds deadlocks after a fork, and starting Spark forks the process.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    above_tolerance = eigenvalues > tolerance * eigenvalues.max()
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Return the inverse of ``gram + ridge * I``."""
    whitening = whitening_matrix(gram + ridge * np.eye(len(gram)))
    return whitening @ whitening.T
