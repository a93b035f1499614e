"""Minimum-cost flow for the transportation problem, using successive shortest paths."""

from __future__ import annotations

import numpy as np

_INFINITE_COST = 1 << 60


def solve_min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the cheapest `[source, sink]` flows for all `supplies`, given integer unit `costs`."""
    supplies = np.array(supplies, np.int64)
    capacities = np.array(capacities, np.int64)
    if supplies.sum() > capacities.sum():
        raise ValueError(
            f"There is room for {capacities.sum()} of {supplies.sum()} bytes."
        )
    flows = np.zeros(costs.shape, np.int64)
    # Minimum-cost edges are already shortest paths, so they need no search.
    for source, sink in np.argwhere(costs == costs.min(initial=_INFINITE_COST)):
        _augment_flow([source], [sink], supplies, capacities, flows)
    while supplies.any():
        _augment_flow(
            *_find_augmenting_path(supplies, capacities, costs, flows),
            supplies,
            capacities,
            flows,
        )
    return flows


def _augment_flow(
    sources: list[int],
    sinks: list[int],
    supplies: np.ndarray,
    capacities: np.ndarray,
    flows: np.ndarray,
) -> None:
    """Push the bottleneck amount along an augmenting path, cancelling flow on its reverse edges."""
    reverse_edges = sources[1:], sinks[:-1]
    bottleneck = min(supplies[sources[0]], capacities[sinks[-1]], *flows[reverse_edges])
    flows[sources, sinks] += bottleneck
    flows[reverse_edges] -= bottleneck
    supplies[sources[0]] -= bottleneck
    capacities[sinks[-1]] -= bottleneck


def _find_augmenting_path(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray, flows: np.ndarray
) -> tuple[list[int], list[int]]:
    """Run Bellman-Ford on the residual graph, from sources with supply to a sink with capacity."""
    source_dist = np.where(supplies > 0, 0, _INFINITE_COST)
    sink_dist = np.full(len(capacities), _INFINITE_COST)
    prev_sink = np.full(len(supplies), -1)
    prev_source = np.full(len(capacities), -1)
    updated_sources = np.flatnonzero(supplies)
    while updated_sources.size:
        forward_dist = source_dist[updated_sources, None] + costs[updated_sources]
        updated_sinks = np.flatnonzero(forward_dist.min(axis=0) < sink_dist)
        if not updated_sinks.size:
            break
        sink_dist[updated_sinks] = forward_dist[:, updated_sinks].min(axis=0)
        prev_source[updated_sinks] = updated_sources[
            forward_dist[:, updated_sinks].argmin(axis=0)
        ]
        reverse_dist = np.where(
            flows[:, updated_sinks] > 0,
            sink_dist[updated_sinks] - costs[:, updated_sinks],
            _INFINITE_COST,
        )
        updated_sources = np.flatnonzero(reverse_dist.min(axis=1) < source_dist)
        source_dist[updated_sources] = reverse_dist[updated_sources].min(axis=1)
        prev_sink[updated_sources] = updated_sinks[
            reverse_dist[updated_sources].argmin(axis=1)
        ]

    sources, sinks = [], []
    sink = np.where(capacities > 0, sink_dist, _INFINITE_COST).argmin()
    while sink >= 0:
        sinks.insert(0, sink)
        sources.insert(0, prev_source[sink])
        sink = prev_sink[sources[0]]
    return sources, sinks
