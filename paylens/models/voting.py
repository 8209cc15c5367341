"""k-nearest-neighbour classification by majority vote."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, get, least, lit, size, try_divide

from paylens.models.blocks import to_list_array
from paylens.models.neighbours import NeighbourIndex, SearchConfig

VOTE_LEADERS_SCHEMA = "array<struct<label: string, votes: bigint>>"


def _running_vote_leaders(ballots: pa.Array) -> pa.Array:
    """Return the most frequent label and its count for every prefix of each label list. The lowest label wins ties."""
    labels = ballots.flatten()
    lengths = ballots.value_lengths().to_numpy()
    classes = labels.unique().sort("descending")
    mask = np.arange(lengths.max()) < lengths[:, None]
    codes = np.zeros(mask.shape, np.int32)
    codes[mask] = pc.index_in(labels, classes).to_numpy()

    running_counts = np.ones(mask.shape, np.int64)
    for lag in range(1, mask.shape[1]):
        running_counts[:, lag:] += codes[:, lag:] == codes[:, :-lag]
    votes, leader = np.divmod(
        np.maximum.accumulate(running_counts * len(classes) + codes, axis=1)[mask],
        len(classes),
    )
    return to_list_array(
        pa.StructArray.from_arrays([classes.take(leader), votes], ["label", "votes"]),
        lengths,
    )


def majority_vote(neighbours: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Return a row per query and ``k`` with the ``predicted`` label of the k nearest neighbours and its ``vote_share``.

    A single search for the largest of ``k_values`` is reused for all smaller ones.
    """
    with_leaders = neighbours.withColumn(
        "leaders",
        arrow_udf(_running_vote_leaders, VOTE_LEADERS_SCHEMA)("neighbours.label"),
    ).drop("neighbours")
    effective_k = least("k", size("leaders"))
    winner = get("leaders", effective_k - 1)
    return (
        with_leaders.withColumn("k", explode(lit(list(k_values))))
        .withColumns(
            {
                "predicted": winner.label,
                "vote_share": try_divide(winner.votes, effective_k),
            }
        )
        .drop("leaders")
    )


def classify(
    train: DataFrame, queries: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Classify each query by ``majority_vote`` of its nearest training rows, using Euclidean distance."""
    return majority_vote(
        NeighbourIndex.build(train, SearchConfig(max(k_values))).nearest(queries),
        k_values,
    )
