"""Brute-force reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for row, char_a in enumerate(a, start=1):
        current = [row]
        for column, char_b in enumerate(b):
            current.append(
                min(
                    previous[column + 1] + 1,
                    current[column] + 1,
                    previous[column] + (char_a != char_b),
                )
            )
        previous = current
    return previous[-1]


def reference_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
