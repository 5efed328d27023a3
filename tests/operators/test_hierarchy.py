import random

from siftmill.operators.hierarchy import find_roots
from tests.comparing import rows


def walk_to_root(parents: dict, node: int) -> tuple:
    visited = [node]
    while (parent := parents[visited[-1]]) is not None:
        if parent in visited:
            return node, None, None
        visited.append(parent)
    return node, visited[-1], len(visited) - 1


def test_find_roots_matches_reference_on_long_chains_and_cycles(frame):
    rng = random.Random(3)
    chain = {node: node - 1 if node else None for node in range(130)}
    cycles = {
        200: 200,
        201: 202,
        202: 201,
        **{300 + n: 300 + (n + 1) % 8 for n in range(8)},
    }
    parents = {**chain, **cycles}
    for node in range(400, 500):
        parents[node] = rng.choice([*cycles, *list(parents)[-20:], 0, 129, None])
    roots_df = find_roots(frame("node INT, parent INT", parents.items()))
    assert rows(roots_df) == [walk_to_root(parents, node) for node in sorted(parents)]
