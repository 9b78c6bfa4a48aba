"""Minimum spanning forests over a single task's edges, represented as parent links."""

from __future__ import annotations

from array import array

import numpy as np

from pointshoal.kernels.arrays import min_per_key


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping. A root is its own parent."""
    while not np.array_equal(ancestor := parent[parent], parent):
        parent = ancestor
    return parent


def boruvka_step(
    root: np.ndarray, src: np.ndarray, dst: np.ndarray, waiting: np.ndarray
):
    """Run one Boruvka step over edges between the roots ``src`` and ``dst``, sorted by ascending weight.

    Every root that is not ``waiting`` selects its minimum-weight edge. Returns the new root of every node
    and, for the roots that became children, their indices, their new parents and their selected edges.
    """
    rank = np.arange(len(src))
    min_edge = min_per_key(
        np.append(src, dst), np.append(rank, rank), len(root), len(src)
    )
    min_edge[waiting] = len(src)
    node = np.flatnonzero(min_edge < len(src))
    edge = min_edge[node]
    neighbor = src[edge] + dst[edge] - node
    becomes_child = (min_edge[neighbor] != edge) | (node > neighbor)
    node = node[becomes_child]
    neighbor = neighbor[becomes_child]
    edge = edge[becomes_child]
    root = root.copy()
    root[node] = neighbor
    return find_roots(root), node, neighbor, edge


def build_spanning_forest(
    num_nodes: int, src: np.ndarray, dst: np.ndarray, anchored: np.ndarray | None = None
):
    """Build the minimum spanning forest from edges sorted by ascending weight.

    Returns each node's parent and the index of the edge that the link represents (-1 for a root). A link may
    join nodes connected to its edge's endpoints by lighter edges instead of the endpoints themselves, so the
    links below any weight form the same components as the edges below it. Anchored nodes remain roots.
    """
    anchored = np.zeros(num_nodes, dtype=bool) if anchored is None else anchored
    parent = np.arange(num_nodes)
    root = np.arange(num_nodes)
    parent_edge = np.full(num_nodes, -1)
    edge_ids = np.arange(len(src))
    while True:
        src, dst = root[src], root[dst]
        candidates = np.flatnonzero((src != dst) & ~(anchored[src] & anchored[dst]))
        if not len(candidates):
            return parent, parent_edge
        edge_ids = edge_ids[candidates]
        src = src[candidates]
        dst = dst[candidates]
        root, node, new_parent, edge = boruvka_step(root, src, dst, anchored)
        parent[node], parent_edge[node] = new_parent, edge_ids[edge]


def merge_links_in_order(parent: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Merge the cluster of each node in ``order`` into its parent's cluster using union-find.

    Returns, for each link, the parent cluster's root, followed by the minimum node index and the size of
    the child cluster and of the parent cluster.
    """
    uf_parent = list(range(len(parent)))
    min_node = list(range(len(parent)))
    size = [1] * len(parent)
    merges = array("q")
    for node, root in zip(order.tolist(), parent[order].tolist()):
        while (ancestor := uf_parent[root]) != root:
            uf_parent[root] = uf_parent[ancestor]
            root = uf_parent[ancestor]
        merges.extend((root, min_node[node], size[node], min_node[root], size[root]))
        uf_parent[node], min_node[root], size[root] = (
            root,
            min(min_node[root], min_node[node]),
            size[root] + size[node],
        )
    return np.array(merges, dtype=np.int64).reshape(-1, 5).T
