"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.llm.frames import materialize
from tickboard.operators.joins import salted_join


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Find each node's component root, given ``edges`` from a ``node`` to a smaller ``parent``.

    Returns ``node`` and ``root``, the smallest node in its component. Roots get no row of their own.
    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star. The iteration count is logarithmic in chain length, and each iteration starts from a
    materialized table.
    """
    edges = materialize(edges.select("node", "parent").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges.withColumnRenamed("parent", "root")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each ``left``/``right`` pair in place within a task; ``roots`` holds set minimums."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each child node has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        (F.max("is_child") * F.count("*")).alias("n_links")
    )
    return degrees.filter("n_links > 1").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, min_grandparents, ["parent"])
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = salted_join(edges, _min_parents(edges), ["node"])
    endpoint = F.explode(F.array("node", "parent")).alias("node")
    return (
        joined.select(endpoint, F.col("least").alias("parent"))
        .filter("node > parent")
        .distinct()
    )
