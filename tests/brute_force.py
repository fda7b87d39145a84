"""Brute-force reference implementations of the distributed algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def build_adjacency(edges: Iterable[tuple]) -> dict[Hashable, set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return neighbours


def components(edges: Iterable[tuple]) -> set[frozenset]:
    neighbours, result = build_adjacency(edges), set()
    unvisited = set(neighbours)
    while unvisited:
        members, frontier = set(), {unvisited.pop()}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
        unvisited -= members
        result.add(frozenset(members))
    return result


def pagerank(edges: Iterable[tuple], iterations: int) -> dict:
    neighbours = build_adjacency(edges)
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[neighbour] / len(neighbours[neighbour]) for neighbour in adjacent
            )
            for node, adjacent in neighbours.items()
        }
    return scores
