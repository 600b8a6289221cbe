"""Distributed union-find for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from trailgauge.llm.support.steps import temporary_step
from trailgauge.llm.support.tasks import Batches, Columns, map_tasks
from trailgauge.operators.graph.components import connected_components

LINK_SCHEMA = "node long, root long"


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that links each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[children], nodes[parent[children]]


def find_roots(links: DataFrame, links_per_task: int = 2**19) -> DataFrame:
    """Map each non-root ``node`` in ``links`` (``LINK_SCHEMA``) to its ``root``, the smallest node in its component.

    Each task runs union-find on about ``links_per_task`` links in memory. Trees that span tasks are then merged by star
    contraction, which never collects a whole component in one place.
    """

    def merge_links(batches: Batches) -> Iterator[Columns]:
        buffer, size = [], 0
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            )
            size += batch.num_rows
            if size >= links_per_task:
                yield spanning_links(*np.hstack(buffer))
                buffer, size = [], 0
        if buffer:
            yield spanning_links(*np.hstack(buffer))

    with temporary_step(links) as materialized:
        num_tasks = materialized.count() // links_per_task + 1
        return connected_components(
            map_tasks(materialized.coalesce(num_tasks), merge_links, LINK_SCHEMA)
        )
