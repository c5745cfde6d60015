"""Invariants that any two-phase mining result must satisfy, regardless of sharding."""

from collections import Counter
from itertools import combinations

from tests.support.brute_force import WILDCARD, group_by_key, build_template


def _matches_template(tokens, template) -> bool:
    return all(
        expected in (WILDCARD, token) for token, expected in zip(tokens, template)
    )


def _has_feasible_assignment(candidates: list[list[int]], quotas: list[int]) -> bool:
    """Return whether assigning each line to one of its candidates can meet every quota exactly."""
    assigned = [[] for _ in quotas]

    def try_assign(choices: tuple, visited: set) -> bool:
        unvisited = [index for index in choices if index not in visited]
        visited.update(unvisited)
        for index in sorted(
            unvisited, key=lambda index: len(assigned[index]) >= quotas[index]
        ):
            if len(assigned[index]) >= quotas[index]:
                reassigned = next(
                    (
                        other
                        for other in set(assigned[index])
                        if try_assign(other, visited)
                    ),
                    None,
                )
                if reassigned is None:
                    continue
                assigned[index].remove(reassigned)
            assigned[index].append(choices)
            return True
        return False

    return len(candidates) == sum(quotas) and all(
        try_assign(tuple(c), set()) for c in sorted(candidates, key=len)
    )


def assert_valid_mining(
    rows: list[tuple], lines: list, dissimilar: bool = True
) -> None:
    """Assert that ``rows`` of (log type, template, line count) are a valid result for ``lines``.

    ``dissimilar`` also requires pairwise template similarity below 0.5, which holds when the
    templates were merged at that threshold.
    """
    assert max(Counter(row[:2] for row in rows).values(), default=1) == 1
    rows_by_key = group_by_key(rows, lambda row: (row[0], len(row[1].split(" "))))
    lines_by_key = group_by_key(lines, lambda line: (line.log_type, len(line.tokens)))
    assert rows_by_key.keys() == lines_by_key.keys()
    for key, entries in rows_by_key.items():
        templates = [template.split(" ") for _, template, _ in entries]
        token_lists = [line.tokens for line in lines_by_key[key]]
        candidates = [
            [i for i, t in enumerate(templates) if _matches_template(tokens, t)]
            for tokens in token_lists
        ]
        assert _has_feasible_assignment(candidates, [count for *_, count in entries])
        for template in templates:
            assert (
                build_template(
                    [
                        tokens
                        for tokens in token_lists
                        if _matches_template(tokens, template)
                    ]
                )
                == template
            )
            assert set(template) != {WILDCARD} or template in token_lists
        for left, right in combinations(templates, 2) if dissimilar else ():
            assert 2 * sum(a == b != WILDCARD for a, b in zip(left, right)) < len(left)
