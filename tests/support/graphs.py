"""Brute-force reference implementations for validating the distributed graph algorithms."""

from collections import Counter

import numpy as np


def find_connected_components(edges) -> list[tuple]:
    """Return sorted (node, smallest node in its component, component size) tuples."""
    components = {}
    for source, target, *_ in edges:
        merged = components.get(source, {source}) | components.get(target, {target})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def compute_exact_pagerank(edges, damping: float = 0.85) -> dict:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: position for position, node in enumerate(nodes)}
    num_nodes = len(nodes)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(num_nodes, (1 - damping) / num_nodes)
            ),
        )
    )


def compute_node_strengths(edges) -> Counter:
    strengths = Counter()
    for source, target, weight in edges:
        strengths.update({source: weight, target: weight})
    return strengths


def compute_modularity(edges, membership: dict) -> float:
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = sum(
        weight
        for source, target, weight in edges
        if membership[source] == membership[target]
    )
    community_strengths = Counter()
    for node, strength in compute_node_strengths(edges).items():
        community_strengths[membership[node]] += strength
    return internal_weight / total_weight - sum(
        (strength / (2 * total_weight)) ** 2
        for strength in community_strengths.values()
    )


def summarize_communities(edges, membership: dict) -> list[tuple]:
    """Split communities into connected components and return sorted (node, smallest member, size, node strength) tuples."""
    internal_edges = [
        edge for edge in edges if membership[edge[0]] == membership[edge[1]]
    ]
    strengths = compute_node_strengths(edges)
    return [
        (*member, strengths[member[0]])
        for member in find_connected_components(
            internal_edges + [(node, node) for node in strengths]
        )
    ]
