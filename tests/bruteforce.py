"""Small brute-force models used to check the distributed operators."""

from __future__ import annotations

import numpy as np


def dbscan_labels(xy: np.ndarray, names: list, eps: float, min_samples: int):
    """Core flags and cluster names by the textbook definition (O(n^2))."""
    n = len(xy)
    if n == 0:
        return [], []
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    adj = d <= eps
    core = adj.sum(1) >= min_samples
    comp = [-1] * n
    cid = 0
    for i in range(n):
        if not core[i] or comp[i] >= 0:
            continue
        stack = [i]
        comp[i] = cid
        while stack:
            u = stack.pop()
            for v in np.nonzero(adj[u] & core)[0]:
                if comp[v] < 0:
                    comp[v] = cid
                    stack.append(v)
        cid += 1
    comp_name = {}
    for i in range(n):
        if core[i]:
            c = comp[i]
            comp_name[c] = min(comp_name.get(c, names[i]), names[i])
    labels = []
    for i in range(n):
        if core[i]:
            labels.append(comp_name[comp[i]])
        else:
            cands = [comp_name[comp[j]] for j in np.nonzero(adj[i] & core)[0]]
            labels.append(min(cands) if cands else None)
    return list(core), labels


def nearest(xy: np.ndarray):
    n = len(xy)
    if n < 2:
        return [None] * n
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    return list(d.min(1))
