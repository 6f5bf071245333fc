"""Absorb link and block-year fixed effects in a single, non-iterative pass.

Each link belongs to one block, such as its product or exporter, and is stored as one row of arrays indexed by
year. Demeaning those arrays removes the link effect. This leaves one linear system per block, with one unknown
per year, whose matrix is a sum over links. Each task pre-aggregates its own links, so a block can be of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, sequence, transform, xxhash64

from tradegrain.operators.grouping import keyed_schema, task_count
from tradegrain.scratch import checkpoint, materialize_with_metrics

_LINKS_PER_TASK = 500_000


def array_per_year(years: range, value_fn: Callable[[Column], Column]) -> Column:
    """Build an array column by applying ``value_fn`` to each year."""
    return transform(sequence(lit(years[0]), lit(years[-1])), value_fn)


def column_to_matrix(links: pd.DataFrame, column: str) -> np.ndarray:
    """Stack an array column into a matrix with one row per link."""
    return np.stack(links[column].to_numpy())


def partition_by_block(
    links: DataFrame, block_cols: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Range-partition and checkpoint links so each task reads few blocks, salting so large blocks span many tasks."""
    links, metrics = materialize_with_metrics(links, rows=count("*"))
    num_partitions = task_count(links.sparkSession, metrics["rows"], _LINKS_PER_TASK)
    return checkpoint(
        links.repartitionByRange(
            num_partitions, *block_cols, xxhash64(*salt_cols)
        ).sortWithinPartitions(*block_cols)
    )


def reduce_blocks(
    links: DataFrame,
    block_cols: Sequence[str],
    summarise: Callable[[pd.DataFrame], np.ndarray],
    finish: Callable[[np.ndarray], dict],
    result_schema: str,
    combine: np.ufunc = np.add,
) -> DataFrame:
    """Aggregate to one row per block: ``summarise`` links into arrays, ``combine`` the arrays, then apply ``finish``.

    Each task emits one partial aggregate per block, so the shuffle size does not grow with the number of links.
    """

    def aggregate_partition(
        batches: Iterator[pd.DataFrame], agg_fn: Callable, to_row: Callable
    ) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for key, group in batch.groupby(list(block_cols), sort=False):
                summary = agg_fn(group)
                totals[key] = (
                    combine(totals[key], summary) if key in totals else summary
                )
        if totals:
            yield pd.DataFrame(
                [
                    dict(zip(block_cols, key)) | to_row(total)
                    for key, total in totals.items()
                ]
            )

    def merge_partials(group: pd.DataFrame) -> np.ndarray:
        return combine.reduce(column_to_matrix(group, "cells")).reshape(
            group["axes"].iloc[0]
        )

    pre_aggregate = partial(
        aggregate_partition,
        agg_fn=summarise,
        to_row=lambda total: {"cells": total.ravel(), "axes": total.shape},
    )
    return (
        links.mapInPandas(
            pre_aggregate,
            keyed_schema(links, block_cols, "cells array<double>, axes array<int>"),
        )
        .repartition(task_count(links.sparkSession), *block_cols)
        .mapInPandas(
            partial(aggregate_partition, agg_fn=merge_partials, to_row=finish),
            keyed_schema(links, block_cols, result_schema),
        )
    )


def demean_by_link(weights: np.ndarray, variables: np.ndarray) -> np.ndarray:
    """Subtract each link's weighted mean. Axes are (link, year, variable); missing years have zero weight."""
    normalised_weights = weights / weights.sum(axis=1, keepdims=True)
    return (
        variables - np.einsum("lt,ltk->lk", normalised_weights, variables)[:, None, :]
    )


def cross_products(weights: np.ndarray, variables: np.ndarray) -> np.ndarray:
    """Return the weighted cross-product matrix of the demeaned year dummies followed by the demeaned variables."""
    demeaned = demean_by_link(weights, variables)
    weighted = weights[:, :, None] * demeaned
    year_overlap = weights.T @ (weights / weights.sum(axis=1, keepdims=True))
    np.fill_diagonal(year_overlap, 0.0)
    year_gram = np.diag(year_overlap.sum(axis=1)) - year_overlap
    cross_terms = weighted.sum(axis=0)
    return np.block(
        [
            [year_gram, cross_terms],
            [cross_terms.T, np.einsum("ltk,ltj->kj", weighted, demeaned)],
        ]
    )


def absorb_year_effects(
    products: np.ndarray, num_variables: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the year effects, one row per variable, and the cross-products of the residualised variables."""
    year_gram = products[:-num_variables, :-num_variables]
    cross_terms = products[:-num_variables, -num_variables:]
    scale = np.sqrt(np.where(np.diag(year_gram) > 0, np.diag(year_gram), np.inf))[
        :, None
    ]
    effects = (
        np.linalg.pinv(year_gram / scale / scale.T, rcond=1e-13, hermitian=True)
        @ (cross_terms / scale)
        / scale
    )
    return (
        effects.T,
        products[-num_variables:, -num_variables:] - cross_terms.T @ effects,
    )
