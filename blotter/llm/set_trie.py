"""Similar sets by walking a prefix tree."""

from __future__ import annotations

import numpy as np

#: Long branches are cut into nodes of this many elements, so that they can be left early.
NODE_ELEMENTS = 16


class SetTrie:
    """A prefix tree over non-empty sets of numbers, each in ascending order.

    A node stands for neighbours in the sorted list of sets that begin with the
    same elements. Nodes are kept in arrays, level by level, so that a whole
    level is tested at once.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        ordered = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in ordered])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.elements = np.unique(np.concatenate(ordered), return_inverse=True)[1]
        shared = np.zeros(len(sets), np.int64)  # elements in common with the set before
        for i in range(1, len(sets)):
            n = min(self.sizes[i - 1], self.sizes[i])
            differ = np.flatnonzero(ordered[i - 1][:n] != ordered[i][:n])
            shared[i] = differ[0] if len(differ) else n
        # Start and stop in the list, depth before and after, smallest and largest set, first child, children.
        nodes, at = [[0, len(sets), 0, 0, 0, 0, 0, 0]], 0
        while at < len(nodes):
            start, stop, depth = nodes[at][:3]
            edges: list[int] = []
            if stop - start == 1:
                end = int(self.sizes[start])
            else:
                inner = shared[start + 1:stop]
                end = int(inner.min())
                edges = [start, *(np.flatnonzero(inner == end) + start + 1).tolist(), stop]
            if end - depth > NODE_ELEMENTS:
                end, edges = depth + NODE_ELEMENTS, [start, stop]
            sizes = self.sizes[start:stop]
            nodes[at][3:] = [end, sizes.min(), sizes.max(), len(nodes), max(len(edges) - 1, 0)]
            nodes += [[a, b, end, 0, 0, 0, 0, 0] for a, b in zip(edges, edges[1:])]
            at += 1
        self.nodes = np.array(nodes, np.int64).T

    def links(self, percent: int, compared: np.ndarray | None = None,
              component: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Pairs of sets that join all sets connected by a Jaccard similarity of ``percent`` or more.

        Only sets marked in ``compared`` are held against all others; by default
        every one is. Sets with equal ``component`` count as connected already.
        A subtree is left out when all its sets are already connected to the one
        at hand, and when even its best continuation could not reach the
        similarity."""
        start, stop, depth, end, smallest, largest, child, children = self.nodes
        group, found = (np.arange(len(self.sizes)) if component is None else component[self.order]), []
        asking = np.ones(len(group), bool) if compared is None else compared[self.order]
        each_once = asking.all()
        present = np.zeros(self.elements.max() + 1, np.int64)
        for i in np.flatnonzero(asking).tolist():
            size, begin = int(self.sizes[i]), i + 1 if each_once else 0
            apart = np.append(0, np.cumsum(group != group[i]))
            if apart[-1] == apart[begin]:
                continue
            own = self.elements[self.first[i]:self.first[i] + size]
            present[own] = 1
            level, overlap = np.zeros(1, np.int64), np.zeros(1, np.int64)
            while len(level):
                inside = apart[stop[level]] > apart[np.clip(start[level], begin, stop[level])]
                level, overlap = level[inside], overlap[inside]
                length = end[level] - depth[level]
                base = self.first[start[level]]
                ends = np.cumsum(length)
                hits = np.append(0, np.cumsum(present[self.elements[
                    np.repeat(base + depth[level] - ends + length, length) + np.arange(length.sum())]]))
                overlap = overlap + hits[ends] - hits[ends - length]
                used = np.where(end[level] > 0, np.searchsorted(
                    own, self.elements[np.maximum(base + end[level] - 1, 0)], "right"), 0)
                best = overlap + np.minimum(size - used, largest[level] - end[level])
                able = (100 + percent) * best >= percent * (size + smallest[level])
                level, overlap = level[able], overlap[able]
                leaf = children[level] == 0
                for j in start[level[leaf]].tolist():
                    if group[j] != group[i]:
                        found.append((self.order[i], self.order[j]))
                        group[group == group[j]] = group[i]
                level, overlap = level[~leaf], overlap[~leaf]
                count = children[level]
                overlap = np.repeat(overlap, count)
                level = np.repeat(child[level] - np.cumsum(count) + count, count) + np.arange(count.sum())
            present[own] = 0
        return found
