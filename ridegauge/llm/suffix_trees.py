"""Constant-time longest common extension queries, using lowest common ancestors in suffix trees."""

from collections.abc import Iterable, Sequence

import numpy as np

from ridegauge.llm.common import arrays

# Sentinel that ends every text. Words are never empty, so it is unique and sorts first.
TERMINATOR = b""


def build_suffix_tree(text: Sequence[bytes]) -> tuple[list[dict | None], list[int]]:
    """Build a suffix tree online (Ukkonen, 1995) and return each node's children and string depth.

    The text must end with ``TERMINATOR``. Node ``i`` is the leaf of suffix ``i``, and the root
    follows the leaves. Edge labels are read from the text via any suffix that traverses the edge.
    """
    root = len(text)
    children = [None] * root + [{}]
    depths = [root] * root + [0]
    suffix_starts = list(range(root + 1))
    suffix_links = [root] * (root + 1)
    # ``suffix`` is the first suffix without a leaf, and ``node`` is the active node on its path.
    node, suffix = root, 0
    root_edges = children[root]
    for position, word in enumerate(text):
        if suffix == position:
            # Fast path: most words are handled at the root, where they add a leaf or start a match.
            suffix += root_edges.setdefault(word, position) == position
            continue
        # The last split node still needs a suffix link. Leaf 0 never does, so 0 means no split.
        last_split = 0
        while suffix <= position:
            edges = children[node]
            first_word = text[suffix + depths[node]]
            child = edges.get(first_word)
            if child is None:
                edges[first_word], suffix_links[last_split], last_split = (
                    suffix,
                    node,
                    0,
                )
            elif depths[child] <= (match_length := position - suffix):
                node = child
                continue
            elif (edge_word := text[suffix_starts[child] + match_length]) == word:
                suffix_links[last_split] = node
                break
            else:
                edges[first_word] = suffix_links[last_split] = last_split = len(depths)
                children.append({edge_word: child, word: suffix})
                depths.append(match_length)
                suffix_starts.append(suffix)
                suffix_links.append(root)
            node, suffix = suffix_links[node], suffix + 1
    return children, depths


def euler_tour(children: list[dict | None], root: int, ordered: bool) -> np.ndarray:
    """Return an Euler tour of the tree: the parent and child of each edge, in depth-first order.

    If ``ordered``, edges are sorted by their first word, so leaves appear in sorted suffix order.
    """

    def get_sorted_children(edges: dict) -> Iterable[int]:
        return map(edges.get, sorted(edges))

    get_children = get_sorted_children if ordered else dict.values
    tour = []
    stack = [(root, iter(get_children(children[root])))]
    while stack:
        node, unvisited = stack[-1]
        for child in unvisited:
            tour.append(node)
            tour.append(child)
            if child > root:
                stack.append((child, iter(get_children(children[child]))))
                break
        else:
            stack.pop()
    return np.fromiter(tour, np.int64, len(tour))


class RangeMinimumQuery:
    """Sparse table that finds the minimum of a range of up to ``max_span`` values in two lookups."""

    def __init__(self, values: np.ndarray, max_span: int):
        self._table = np.tile(values.astype(np.int32), (max_span.bit_length(), 1))
        for level, (row, next_row) in enumerate(zip(self._table, self._table[1:])):
            half = 1 << level
            next_row[-half:] = row[-half:]
            np.minimum(row[:-half], row[half:], out=next_row[:-half])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each half-open range. Ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, ends - (1 << levels)]
        )

    def next_smaller(self) -> np.ndarray:
        """Return the index of each next smaller value, or else an index over ``max_span`` away."""
        values = self._table[0]
        indices = np.arange(1, len(values) + 1)
        for level in reversed(range(len(self._table))):
            indices += (self._table[level].take(indices, mode="clip") >= values) * (
                1 << level
            )
        return indices


class LongestCommonExtensionIndex:
    """Index built from one suffix tree per text, with positions numbered globally across texts.

    The lowest common ancestor of two leaves is the shallowest node between them in the Euler tour.
    ``ranks`` holds the leaf order, which is also the sorted suffix order if ``ordered`` is set.
    """

    def __init__(self, texts: Sequence[Sequence[bytes]], ordered: bool = True):
        offsets = arrays.sizes_to_offsets([len(text) for text in texts])
        self.ranks = np.empty(offsets[-1], np.int64)
        lca_depths = np.empty(offsets[-1], np.int32)
        for text, start in zip(texts, offsets.tolist()):
            children, depths = build_suffix_tree(text)
            tour = euler_tour(children, len(text), ordered)
            leaf_visits = np.flatnonzero(tour < len(text))
            end = start + len(text)
            self.ranks[start + tour[leaf_visits]] = np.arange(start, end)
            # Only leaves are queried, so the minimum depth between consecutive leaves is enough.
            lca_depths[start:end] = np.minimum.reduceat(
                np.fromiter(depths, np.int32)[tour], leaf_visits
            )
        self._dips = RangeMinimumQuery(lca_depths, max(map(len, texts)))

    def common(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the common prefix length in words for pairs of distinct positions in one text."""
        first = self.ranks[first]
        second = self.ranks[second]
        return self._dips.of(np.minimum(first, second), np.maximum(first, second))
