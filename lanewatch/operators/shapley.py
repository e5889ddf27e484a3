"""Exact Shapley values of tree-ensemble raw scores (path-dependent TreeSHAP).

For one tree, the value of a feature subset S is the expected output when features in S
follow the row and the others split by training cover. The polynomial-time recursion
(Lundberg, Erion and Lee, "Consistent individualized feature attribution for tree
ensembles", 2018) gives every feature's exact Shapley value for that value function.

The recursion's shape depends only on the tree; a row only decides, at each split,
which child is "hot". So the recursion runs once per tree for a whole batch of rows,
with the per-row one-fractions and path weights held as numpy vectors.
"""

from __future__ import annotations

import numpy as np


class _Path:
    __slots__ = ("d", "z", "o", "w")

    def __init__(self, d, z, o, w):
        self.d, self.z, self.o, self.w = d, z, o, w


def _extend(path, pz, po, pi, n):
    path = [_Path(p.d, p.z, p.o, p.w.copy()) for p in path]
    depth = len(path)
    path.append(_Path(pi, pz, po, np.ones(n) if depth == 0 else np.zeros(n)))
    for i in range(depth - 1, -1, -1):
        path[i + 1].w = path[i + 1].w + po * path[i].w * (i + 1) / (depth + 1)
        path[i].w = pz * path[i].w * (depth - i) / (depth + 1)
    return path


def _unwind(path, i):
    path = [_Path(p.d, p.z, p.o, p.w.copy()) for p in path]
    last = len(path) - 1
    o, z = path[i].o, path[i].z
    nxt = path[last].w
    hot = o != 0
    o_safe = np.where(hot, o, 1.0)
    for j in range(last - 1, -1, -1):
        t = path[j].w
        w_hot = nxt * (last + 1) / ((j + 1) * o_safe)
        nxt_hot = t - w_hot * z * (last - j) / (last + 1)
        w_cold = (t * (last + 1)) / (z * (last - j)) if z != 0 else np.zeros_like(t)
        path[j].w = np.where(hot, w_hot, w_cold)
        nxt = np.where(hot, nxt_hot, nxt)
    for j in range(i, last):
        path[j].d, path[j].z, path[j].o = path[j + 1].d, path[j + 1].z, path[j + 1].o
    path.pop()
    return path


def tree_shap(tree, X: np.ndarray, phi: np.ndarray) -> None:
    """Adds one tree's Shapley values of rows ``X`` (raw features) into ``phi`` (n x F)."""
    n = X.shape[0]

    def recurse(j, path, pz, po, pi):
        path = _extend(path, pz, po, pi, n)
        f = tree.feature[j]
        if f < 0:
            v = tree.value[j]
            for i in range(1, len(path)):
                w = sum(p.w for p in _unwind(path, i))
                phi[:, path[i].d] += w * (path[i].o - path[i].z) * v
            return
        left, right = 2 * j + 1, 2 * j + 2
        goes_left = (X[:, f] <= tree.threshold[j]).astype(float)
        iz, io = 1.0, np.ones(n)
        k = next((i for i in range(1, len(path)) if path[i].d == f), None)
        if k is not None:
            iz, io = path[k].z, path[k].o
            path = _unwind(path, k)
        cover = tree.cover[j]
        recurse(left, path, iz * tree.cover[left] / cover, io * goes_left, f)
        recurse(right, path, iz * tree.cover[right] / cover, io * (1.0 - goes_left), f)

    recurse(0, [], 1.0, np.ones(n), -1)


def expected_value(tree) -> float:
    """Cover-weighted mean output of the tree (the value of the empty feature set)."""
    def walk(j):
        if tree.feature[j] < 0:
            return tree.value[j]
        left, right = 2 * j + 1, 2 * j + 2
        c = tree.cover[j]
        return (tree.cover[left] * walk(left) + tree.cover[right] * walk(right)) / c
    return float(walk(0))


def ensemble_shap(trees_by_class, X: np.ndarray, n_classes: int):
    """Per class: (phi n x F, base value, margins n) summed over the booster's rounds."""
    out = []
    for k in range(n_classes):
        phi = np.zeros(X.shape)
        base = 0.0
        margin = np.zeros(X.shape[0])
        for per_class in trees_by_class:
            t = per_class[k]
            tree_shap(t, X, phi)
            base += expected_value(t)
            margin += t.leaf_values(X, False)
        out.append((phi, base, margin))
    return out
