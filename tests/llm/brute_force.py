"""Brute-force reference implementations for small inputs."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable

from tests.llm.corpus import split_words


def shingles(text: str | None) -> set[tuple]:
    """Return the distinct five-word shingles; a shorter, non-blank text is a single shingle."""
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            changed |= roots[src] != roots[dst]
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def find_near_duplicates(rows: list[tuple]) -> list[tuple]:
    """Compare all pairs and return (doc_id, shingle count, component, kept) per document."""
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in itertools.combinations(sets.items(), 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]
    return [
        (n, len(sets[n]), root, n == root)
        for n, root in components(sets, edges).items()
    ]


def _is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        doubled = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return (
            16 <= len(digits) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
        )
    return kind == "email" or 8 <= len(digits) <= 15


def seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each valid match of the PII seed patterns."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_match(kind, match[0])
    ]


def mix_targets(sizes: dict, weights: dict, total: float, max_epochs: int) -> dict:
    """Allocate words by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    targets, budget = {}, total * sum(sizes.values())
    while uncapped := {
        name: weight for name, weight in weights.items() if name not in targets
    }:
        scale = (budget - sum(targets.values())) / sum(uncapped.values())
        shares = {name: weight * scale for name, weight in uncapped.items()}
        caps = {name: max_epochs * sizes[name] for name in uncapped}
        targets |= {
            name: cap for name, cap in caps.items() if shares[name] > cap
        } or shares
    return targets
