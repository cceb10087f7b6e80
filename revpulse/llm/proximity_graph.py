"""A robust-pruned directed graph over one shard of vectors, and beam search on it (Subramanya et al., 2019).

Searches run in batches, so that each step is a few vectorized array operations.
"""

from dataclasses import dataclass

import numpy as np

NO_EDGE = -1

# Searches start from the first points of the shard. Multiple entry points avoid getting stuck in one dense cluster.
ENTRY_POINTS = 32

_SEARCHES_PER_BATCH = 256
_SHORT_EDGE = 0.3


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    ``degree`` is the maximum out-degree after pruning, and ``beam`` is the beam width of the candidate search.
    An edge is pruned if a selected neighbour is ``alpha`` times closer to its target than the source point is.
    """

    degree: int = 32
    beam: int = 48
    alpha: float = 1.2


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build the adjacency lists, one row per point, padded with ``NO_EDGE``.

    Points must be distinct and in random order. They are inserted in batches of increasing size. The last column
    links them into a ring, so that every point is reachable.
    """
    edges = np.full((len(points), settings.degree + settings.degree // 2), NO_EDGE)
    n_inserted = 1
    while n_inserted < len(points):
        batch = np.arange(
            n_inserted,
            min(2 * n_inserted, n_inserted + _SEARCHES_PER_BATCH, len(points)),
        )
        _, visited = _greedy_search(
            points[:n_inserted], edges, points[batch], settings.beam
        )
        neighbours = robust_prune(points, batch, visited, settings)
        edges[batch, : settings.degree] = neighbours
        _add_reverse_edges(points, edges, batch, neighbours, settings)
        n_inserted += len(batch)
    overflow_nodes = np.flatnonzero(
        (edges[:, settings.degree :] != NO_EDGE).any(axis=1)
    )
    edges[overflow_nodes, : settings.degree] = robust_prune(
        points, overflow_nodes, edges[overflow_nodes], settings
    )
    return np.column_stack(
        [edges[:, : settings.degree], np.roll(np.arange(len(points)), -1)]
    )


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` nearest points found for each query, nearest first, padded with ``NO_EDGE``.

    A dense cluster on the search path would fill the beam with nearly equidistant points. To avoid this, a coarse pass
    skips edges that are short relative to the distance to the query, and a second pass refines its result on all edges.
    """
    sq_lengths = np.column_stack(
        [np.square(points[column] - points).sum(axis=1) for column in edges.T]
    )
    beams = []
    for query_batch in np.split(
        queries, range(_SEARCHES_PER_BATCH, len(queries), _SEARCHES_PER_BATCH)
    ):
        coarse_beams, _ = _greedy_search(
            points, edges, query_batch, beam_width, reach=sq_lengths / _SHORT_EDGE**2
        )
        beams.append(
            _greedy_search(
                points, edges, query_batch, beam_width, entries=coarse_beams
            )[0]
        )
    return np.vstack(beams)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its row of distinct candidates.

    Candidates are selected nearest first unless occluded by a selected neighbour: first strictly, then relaxed by
    ``alpha``. The strict pass runs first so that the few long edges out of a cluster are not displaced by short ones.
    """
    neighbours = np.full((len(nodes), settings.degree), NO_EDGE)
    batch_size = max(
        (1 << 20) // candidates.shape[1] // max(candidates.shape[1], points.shape[1]), 1
    )
    for start in range(0, len(nodes), batch_size):
        rows = slice(start, start + batch_size)
        selected = _prune(points, nodes[rows], candidates[rows], settings)
        neighbours[rows, : selected.shape[1]] = selected
    return neighbours


def _prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    offsets = points[candidates] - points[nodes, None]
    gram = offsets @ offsets.transpose(0, 2, 1)
    sq_norms = np.einsum("ijj->ij", gram)
    sq_dists = np.where(candidates == NO_EDGE, np.inf, sq_norms)
    rows = np.arange(len(nodes))
    degrees = np.zeros(len(nodes), int)
    selected = np.full((len(nodes), settings.degree), NO_EDGE)
    sq_dists_to_selected = np.full(candidates.shape, np.inf)
    for alpha in (1, settings.alpha):
        active = rows
        while len(active := active[degrees[active] < settings.degree]):
            eligible = np.where(
                alpha**2 * sq_dists_to_selected[active] > sq_dists[active],
                sq_dists[active],
                np.inf,
            )
            nearest = eligible.argmin(axis=1)
            has_eligible = np.isfinite(eligible).any(axis=1)
            active = active[has_eligible]
            nearest = nearest[has_eligible]
            selected[active, degrees[active]] = candidates[active, nearest]
            degrees[active] += 1
            sq_dists[active, nearest] = np.inf
            sq_dists_to_nearest = (
                sq_norms[active]
                + sq_norms[active, nearest, None]
                - 2 * gram[active, nearest]
            )
            sq_dists_to_selected[active] = np.minimum(
                sq_dists_to_selected[active], sq_dists_to_nearest
            )
    return selected


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    batch: np.ndarray,
    neighbours: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add an edge from each neighbour back to the new point, and prune adjacency lists that exceed capacity."""
    row, column = np.nonzero(neighbours != NO_EDGE)
    order = np.argsort(neighbours[row, column], kind="stable")
    targets, group_starts, counts = np.unique(
        neighbours[row, column][order], return_index=True, return_counts=True
    )
    degrees = (edges[targets] != NO_EDGE).sum(axis=1)
    capacity = edges.shape[1]
    padded = np.pad(
        edges[targets], ((0, 0), (0, counts.max())), constant_values=NO_EDGE
    )
    slots = np.arange(len(order)) + np.repeat(degrees - group_starts, counts)
    padded[np.repeat(np.arange(len(targets)), counts), slots] = batch[row[order]]
    new_degrees = degrees + counts
    # Prune the few high-degree hubs separately, so that the other rows are not padded to their width.
    for overflow in (
        new_degrees > 2 * capacity,
        (new_degrees > capacity) & (new_degrees <= 2 * capacity),
    ):
        if overflow.any():
            pruned = robust_prune(
                points,
                targets[overflow],
                padded[overflow, : new_degrees[overflow].max()],
                settings,
            )
            padded[overflow] = NO_EDGE
            padded[overflow, : settings.degree] = pruned
    edges[targets] = padded[:, :capacity]


def _greedy_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    entries: np.ndarray | None = None,
    reach: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the nearest unexpanded point in each query's beam until none remain.

    Returns the beams and the expanded points. ``entries`` overrides the default entry points. If ``reach`` is given,
    an edge is followed only when the squared distance from its source to the query is at most that edge's ``reach``.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    query_sq_norms = np.square(queries).sum(axis=1, keepdims=True)
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_EDGE] = True
    beams = np.full((len(queries), beam_width), NO_EDGE)
    sq_dists = np.full(beams.shape, np.inf)
    unexpanded = np.zeros(beams.shape, bool)
    active, expanded = np.arange(len(queries)), []
    frontier = (
        np.tile(np.arange(min(ENTRY_POINTS, len(points))), (len(queries), 1))
        if entries is None
        else entries
    )
    while len(active):
        unseen = ~seen[active[:, None], frontier]
        unseen[:, -1] &= (frontier[:, :-1] != frontier[:, -1:]).all(
            axis=1
        )  # The ring edge may duplicate another edge
        seen[active[:, None], frontier] = True
        partial_dists = (
            sq_norms[frontier]
            - 2 * (points.take(frontier, axis=0) @ queries[active, :, None])[:, :, 0]
        )
        merged = np.hstack(
            [
                sq_dists[active],
                np.where(unseen, partial_dists + query_sq_norms[active], np.inf),
            ]
        )
        order = (
            np.argsort(merged, axis=1, kind="stable")[:, :beam_width]
            + np.arange(len(active))[:, None] * merged.shape[1]
        )
        sq_dists[active] = merged.take(order)
        beams[active] = np.hstack([beams[active], frontier]).take(order)
        unexpanded[active] = np.hstack([unexpanded[active], unseen]).take(order)

        active = active[unexpanded[active].any(axis=1)]
        slots = unexpanded[active].argmax(axis=1)
        unexpanded[active, slots] = False
        expanded.append(np.full(len(queries), NO_EDGE))
        expanded[-1][active] = beams[active, slots]
        frontier = edges[beams[active, slots]]
        if reach is not None:
            frontier = np.where(
                reach[beams[active, slots]] >= sq_dists[active, slots, None],
                frontier,
                NO_EDGE,
            )
    return beams, np.column_stack(expanded)
