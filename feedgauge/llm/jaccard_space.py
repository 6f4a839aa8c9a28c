"""In-memory Jaccard distance, partitioning and similarity join routines for the sets within a single task."""

from fractions import Fraction

import numpy as np

from feedgauge.llm.ragged import Ragged

NUM_PIVOTS = 16
# A split must cut a region's comparisons to at most this fraction to be worth the replication it causes.
MAX_SPLIT_COST_RATIO = 0.8
# Maximum distance at which a set is assigned to a pivot. Without this limit, the many sets that are equidistant from
# all pivots would lie on every boundary.
_PIVOT_DISTANCE_THRESHOLD = 0.5
_EPSILON = 1e-9
_MIN_SPLIT_SIZE = 16
_MAX_MATRIX_CELLS = 1 << 22


def intersection_sizes(left: Ragged, right: Ragged | None = None) -> np.ndarray:
    """Return the pairwise intersection sizes of `left` and `right`, or between different `left` sets if it is omitted."""
    if right is None:
        elements, frequencies = np.unique(left.values, return_counts=True)
        vocabulary, sides = elements[frequencies > 1], [left]
    else:
        vocabulary, sides = np.unique(right.values), [left, right]
    counts = np.zeros((len(left), len(sides[-1])), np.int32)
    if not len(vocabulary):
        return counts
    coordinates = [_incidence_coordinates(side, vocabulary) for side in sides]
    block_width = min(len(vocabulary), max(_MAX_MATRIX_CELLS // len(left), 1024))
    for start in range(0, len(vocabulary), block_width):
        blocks = [np.zeros((len(side), block_width), np.float32) for side in sides]
        for block, (rows, columns) in zip(blocks, coordinates):
            block_slice = slice(*np.searchsorted(columns, [start, start + block_width]))
            block[rows[block_slice], columns[block_slice] - start] = 1
        counts += (blocks[0] @ blocks[-1].T).astype(np.int32)
    return counts


def jaccard_distances(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the pairwise Jaccard distances between `left` and `right`. All sets must be non-empty."""
    intersections = intersection_sizes(left, right)
    return 1 - intersections / (left.lengths[:, None] + right.lengths - intersections)


def voronoi_partition(
    sets: Ragged, candidates: Ragged, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's primary region and a set-by-region membership matrix that includes replicas.

    Pivots are selected greedily as the candidates far from all earlier pivots, and the last region holds the sets that
    are not near any pivot. By the triangle inequality, a set with a neighbour within `radius` in another region is at
    most twice the radius farther from that region's pivot than from its nearest one. It is replicated there if that
    region precedes its own, so every such pair is colocated in the earlier of its two primary regions.
    """
    is_far = jaccard_distances(candidates, candidates) > _PIVOT_DISTANCE_THRESHOLD
    pivot_indices = []
    for candidate in range(len(candidates)):
        if is_far[candidate, pivot_indices].all():
            pivot_indices.append(candidate)
    distances = jaccard_distances(sets, candidates.take(np.array(pivot_indices)))
    min_distances = distances.min(axis=1)
    primary_regions = np.where(
        min_distances <= _PIVOT_DISTANCE_THRESHOLD,
        distances.argmin(axis=1),
        len(pivot_indices),
    )
    replica_cutoff = (
        np.minimum(min_distances + 2 * radius, _PIVOT_DISTANCE_THRESHOLD + radius)
        + _EPSILON
    )
    regions = np.arange(len(pivot_indices) + 1)
    membership = regions == primary_regions[:, None]
    membership[:, :-1] |= (distances <= replica_cutoff[:, None]) & (
        regions[:-1] < primary_regions[:, None]
    )
    return primary_regions, membership


def core(sets: Ragged, sample: Ragged, radius: float) -> tuple[Ragged, np.ndarray]:
    """Return a centre made of the sample's majority elements, and a mask of the sets within half of `radius` of it.

    By the triangle inequality, any two of these sets are within `radius` of each other.
    """
    elements, frequencies = np.unique(sample.values, return_counts=True)
    majority_elements = elements[2 * frequencies > len(sample)]
    centre = Ragged(majority_elements, np.array([len(majority_elements)]))
    return centre, jaccard_distances(sets, centre)[:, 0] <= radius / 2 - _EPSILON


def links(sets: Ragged, threshold: Fraction) -> np.ndarray:
    """Return the adjacency matrix of sets whose Jaccard similarity is at least `threshold`.

    The sets are partitioned recursively as long as that saves enough comparisons.
    """
    if len(sets) >= _MIN_SPLIT_SIZE:
        candidates = sets.take(np.arange(NUM_PIVOTS) * len(sets) // NUM_PIVOTS)
        _, membership = voronoi_partition(sets, candidates, float(1 - threshold))
        if (membership.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(sets) ** 2:
            adjacency = np.zeros((len(sets), len(sets)), bool)
            for members in map(np.flatnonzero, membership.T):
                adjacency[np.ix_(members, members)] |= links(
                    sets.take(members), threshold
                )
            return adjacency
    # Evaluate intersection / (size_a + size_b - intersection) >= threshold in integer arithmetic.
    overlap_ratio = threshold / (1 + threshold)
    scaled_sizes = sets.lengths * overlap_ratio.numerator
    adjacency = (
        intersection_sizes(sets) * np.int64(overlap_ratio.denominator) - scaled_sizes
        >= scaled_sizes[:, None]
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _incidence_coordinates(
    sets: Ragged, elements: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero rows and columns of the incidence matrix of `sets` by sorted `elements`, ordered by column."""
    columns = np.minimum(np.searchsorted(elements, sets.values), len(elements) - 1)
    matches = np.flatnonzero(elements[columns] == sets.values)
    matches = matches[np.argsort(columns[matches])]
    return sets.rows[matches], columns[matches]
