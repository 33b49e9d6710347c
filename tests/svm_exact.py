"""An exact soft-margin SVM solver in numpy, used as a yardstick in tests.

Sequential minimal optimisation with maximal-violating-pair selection on the
dual  min 1/2 a'Qa - sum(a),  0 <= a <= C,  sum(y a) = 0,  Q = yy' * K.
"""

from __future__ import annotations

import numpy as np


def smo(K: np.ndarray, y: np.ndarray, C: float = 1.0, tol: float = 1e-8, max_iter: int = 200_000):
    """Dual coefficients a and bias b for kernel matrix K and labels y in {-1, +1}."""
    n = len(y)
    a = np.zeros(n)
    G = -np.ones(n)
    for _ in range(max_iter):
        up = ((y > 0) & (a < C)) | ((y < 0) & (a > 0))
        low = ((y > 0) & (a > 0)) | ((y < 0) & (a < C))
        v = -y * G
        if not up.any() or not low.any():
            break
        i = np.where(up)[0][np.argmax(v[up])]
        j = np.where(low)[0][np.argmin(v[low])]
        gap = v[i] - v[j]
        if gap < tol:
            break
        curv = max(K[i, i] + K[j, j] - 2 * K[i, j], 1e-12)
        room_i = C - a[i] if y[i] > 0 else a[i]
        room_j = a[j] if y[j] > 0 else C - a[j]
        t = min(gap / curv, room_i, room_j)
        a[i] += y[i] * t
        a[j] -= y[j] * t
        G += t * y * (K[:, i] - K[:, j])
    f = (a * y) @ K
    free = (a > 1e-9) & (a < C - 1e-9)
    if free.any():
        b = float(np.mean(y[free] - f[free]))
    else:
        v = -y * G
        up = ((y > 0) & (a < C)) | ((y < 0) & (a > 0))
        low = ((y > 0) & (a > 0)) | ((y < 0) & (a < C))
        b = float((v[up].max() + v[low].min()) / 2) if up.any() and low.any() else 0.0
    return a, b


def best_bias(margins: np.ndarray, y: np.ndarray) -> float:
    """The bias minimising the summed hinge loss for fixed scores w.x (a convex, piecewise-linear search)."""
    candidates = np.concatenate([y - margins, [0.0]])
    losses = [np.maximum(0.0, 1 - y * (margins + c)).sum() for c in candidates]
    return float(candidates[int(np.argmin(losses))])


def primal_objective(X: np.ndarray, y: np.ndarray, w: np.ndarray, b: float, C: float = 1.0) -> float:
    """(1/n) sum hinge + 1/(2nC) |w|^2."""
    n = len(y)
    return float(np.maximum(0.0, 1 - y * (X @ w + b)).sum() / n + (w @ w) / (2 * n * C))
