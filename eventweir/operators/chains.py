"""Compute expected visits in an absorbing Markov chain using block elimination.

States are hash-partitioned into blocks, which splits the transition matrix into tiles. Each pass
pivots on one block and updates every tile in a separate task. The result is exact after one pass
per block, whereas an iterative solver would need about as many steps as the longest session has.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions.frames import spread
from eventweir.sources.scratch import checkpoint_to_scratch, scratch_tables
from eventweir.sources.shipping import ship_package

# Approximate number of states per block. A tile of this size takes 8 MB.
BLOCK_STATES = 1000

_TILE_SCHEMA = "row int, column int, cells binary"


def _deserialize_tile(data: bytes) -> np.ndarray:
    values = np.frombuffer(data)
    return values.reshape(math.isqrt(len(values)), -1)


def _build_tiles(edges: DataFrame, tile_size: int) -> DataFrame:
    def build_tile(key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        tile = np.zeros((tile_size, tile_size))
        tile[pdf["row_place"], pdf["column_place"]] = pdf["chance"]
        return pd.DataFrame([(*key, tile.tobytes())])

    return edges.groupBy("row", "column").applyInPandas(build_tile, _TILE_SCHEMA)


def _apply_pivot_block(tiles: DataFrame, pivot: int, num_blocks: int) -> DataFrame:
    """Add to each tile the contribution of paths through block `pivot`, including loops in it."""

    def update_tile(key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        row, column = key
        tile_map = {
            (tile.row, tile.column): _deserialize_tile(tile.cells)
            for tile in pdf.itertuples()
        }
        if (row, pivot) in tile_map and (pivot, column) in tile_map:
            coefficients = np.eye(len(tile_map[row, pivot])) - tile_map.get(
                (pivot, pivot), 0
            )
            update = tile_map[row, pivot] @ np.linalg.solve(
                coefficients, tile_map[pivot, column]
            )
            tile_map[key] = tile_map.get(key, 0) + update
        return pd.DataFrame(
            [(*key, tile_map[key].tobytes())] if key in tile_map else []
        )

    def fan_out(axis: str) -> Column:
        all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1))
        return F.explode(
            F.when(F.col(axis) == pivot, all_blocks).otherwise(F.array(axis))
        )

    replicas = tiles.withColumn("to_row", fan_out("row")).withColumn(
        "to_column", fan_out("column")
    )
    grouped = spread(replicas, "to_row", "to_column").groupBy("to_row", "to_column")
    return grouped.applyInPandas(update_tile, _TILE_SCHEMA)


def _extract_visit_cells(
    start: Sequence, goal: Sequence, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the `start` row, `goal` column and diagonal, keyed by each state's block and offset."""
    for batch in batches:
        for row, column, tile in batch.itertuples(index=False):
            tile = _deserialize_tile(tile)
            slices = [
                (row == start[0], "from_start", column, tile[start[1]]),
                (column == goal[0], "to_goal", row, tile[:, goal[1]]),
                (row == column, "returns", row, tile.diagonal()),
            ]
            for is_in_tile, measure, block, visits in slices:
                if is_in_tile:
                    positions = {"block": block, "place": range(len(visits))}
                    yield pd.DataFrame(
                        {**positions, "measure": measure, "visits": visits}
                    )


def expected_visits(
    transitions: DataFrame, start: str, goal: str, block_states: int = BLOCK_STATES
) -> DataFrame:
    """Return expected visit counts per `state`, given transitions `(source, target, chance)`.

    `from_start` counts visits to the state from `start`, `to_goal` counts visits to `goal` from the
    state, and `returns` counts return visits to the state itself.
    """
    ship_package(transitions.sparkSession)
    with scratch_tables(transitions.sparkSession) as materialize:
        transitions = materialize(transitions)
        names = transitions.select(
            F.explode(F.array("source", "target")).alias("state")
        ).distinct()
        num_blocks = max(1, math.ceil(names.count() / block_states))
        states = materialize(
            names.withColumn(
                "block", F.pmod(F.hash("state"), F.lit(num_blocks))
            ).withColumn(
                "place",
                F.row_number().over(Window.partitionBy("block").orderBy("state")) - 1,
            )
        )

        def locate(name: str) -> Column:
            return F.max(F.when(F.col("state") == name, F.array("block", "place")))

        max_offset, *endpoints = states.agg(
            F.max("place"), locate(start), locate(goal)
        ).first()
        edges = transitions.join(states.toDF("source", "row", "row_place"), "source")
        edges = edges.join(states.toDF("target", "column", "column_place"), "target")
        tiles = _build_tiles(edges, (max_offset or 0) + 1)
        for pivot in range(num_blocks):
            tiles = checkpoint_to_scratch(_apply_pivot_block(tiles, pivot, num_blocks))

        extract = partial(
            _extract_visit_cells, *(endpoint or (None, 0) for endpoint in endpoints)
        )
        cells = tiles.mapInPandas(
            extract, "block int, place int, measure string, visits double"
        )
        measures = ["from_start", "to_goal", "returns"]
        visits = (
            cells.groupBy("block", "place").pivot("measure", measures).sum("visits")
        )
        state_visits = states.join(visits, ["block", "place"], "left").fillna(0.0)
        return checkpoint_to_scratch(state_visits.select("state", *measures))
