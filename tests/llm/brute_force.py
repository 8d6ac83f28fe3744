"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np

# Maps each base rule to a simple regex and the minimum length of its last capture group.
REFERENCE_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def brute_force_remove_repeats(rows, min_length):
    """Remove repeated substrings, returning (ID, size, removed spans, kept bytes) per document."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[offset : offset + min_length]
        for t in texts
        for offset in range(len(t) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - min_length + 1):
            if counts[text[offset : offset + min_length]] > 1:
                removal_mask[offset : offset + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes)
        )
    return sorted(results, key=repr)


def brute_force_text_components(texts, shingle_size=5, threshold_percent=75):
    """Cluster texts by Jaccard similarity, returning (index, shingle count, component ID) tuples."""
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    components = find_connected_components(list(range(len(texts))), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in components.items()
    ]


def brute_force_vector_components(vectors, labels):
    """Return (index, neighbor count, component ID, keep flag) for each vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (
        labels == labels[:, np.newaxis]
    )
    components = find_connected_components(
        list(range(len(unit_vectors))), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, component_id, i == component_id)
        for i, component_id in components.items()
    ]


def find_secrets_by_regex(text):
    """Return (kind, start, end) for each secret matched by the base rules."""
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match.groups()[-1]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def find_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}
