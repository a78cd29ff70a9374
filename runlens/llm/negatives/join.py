"""Top-k search within score windows using threshold joins.

Rows and windows are hash-partitioned into blocks by id, so hot labels and duplicate vectors cannot skew block sizes.
Each pair of a window block and a row block forms a *tile*, which emits only the top rows for each window. No data is
broadcast or collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import exact, coalesce_array
from runlens.llm.negatives.index import PrefixIndex, exact_scores
from runlens.plans.materialize import Stages
from runlens.plans.ordered import descending, top_n_per_group

# Each pass searches the top 1/n of a window's remaining score range: a ninth, then a quarter, then all of it.
_PARTS = (9, 4, 1)
_WINDOW_KEY = ["anchor_id", "window_id"]
_HIT_COLUMNS = (*_WINDOW_KEY, "id", "score")


@dataclass(frozen=True)
class VectorTable:
    """Materialized ``id, label, vector`` rows with unique ids, and the number of rows per block."""

    rows: DataFrame
    count: int
    dimensions: int
    block_rows: int


def search_windows(
    windows: DataFrame,
    vectors: VectorTable,
    same_label: bool,
    size: int,
    stages: Stages,
) -> DataFrame:
    """Add ``hits``: the ``id`` and ``score`` of each window's top ``size`` rows, with ties broken by ascending id.

    Each window has ``anchor_id, window_id, label, vector`` and an inclusive score range from ``low`` to ``high``.
    Candidates share the anchor's label if ``same_label`` is true, and have a different label otherwise. The anchor
    itself is excluded.
    """
    is_active = (F.size("hits") < size) & (F.col("low") <= F.col("high"))
    windows = windows.withColumn(
        "hits", F.array().cast("array<struct<row_no:long,id:long,score:long>>")
    )
    for divisor in _PARTS:
        windows, n_active = stages.save_and_measure(windows, F.count_if(is_active))
        if n_active == 0:
            break
        threshold = exact(F.col("high")) - F.floor(
            (exact(F.col("high")) - F.col("low")) / divisor
        )
        windows = windows.withColumn(
            "threshold", F.when(is_active, threshold.cast("long"))
        )
        active_windows = windows.filter(is_active).select(
            *_WINDOW_KEY, "label", "vector", "threshold", "high"
        )
        matches = _threshold_join(active_windows, n_active, vectors, same_label, size)
        top_hits = top_n_per_group(
            matches, _WINDOW_KEY, [descending("score"), "id"], size
        ).groupBy(*_WINDOW_KEY)
        top_hits = top_hits.agg(
            F.sort_array(F.collect_list(F.struct("row_no", "id", "score"))).alias(
                "found"
            )
        )
        hits = F.slice(F.concat("hits", coalesce_array("found")), 1, size)
        windows = (
            windows.join(top_hits.hint("merge"), _WINDOW_KEY, "left")
            .withColumns(
                {"hits": hits, "high": F.coalesce(F.col("threshold") - 1, "high")}
            )
            .drop("found", "threshold")
        )
    return windows


def _threshold_join(
    windows: DataFrame,
    n_windows: int,
    vectors: VectorTable,
    same_label: bool,
    size: int,
) -> DataFrame:
    dimensions = vectors.dimensions

    def search(rows: pa.Table, tile_windows: pa.Table) -> pa.Table:
        hits = (
            _search_tile(rows, tile_windows, dimensions, same_label, size)
            if rows and tile_windows
            else ()
        )
        return pa.table(
            list(np.hstack([np.empty((len(_HIT_COLUMNS), 0), np.int64), *hits])),
            _HIT_COLUMNS,
        )

    def hash_to_block(key: str, n_blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_blocks)).cast("int")

    def replicate_to_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    n_row_blocks, n_window_blocks = (
        ceil(count / vectors.block_rows) for count in (vectors.count, n_windows)
    )
    rows = vectors.rows.withColumns(
        {
            "row_block": hash_to_block("id", n_row_blocks),
            "window_block": replicate_to_blocks(n_window_blocks),
        }
    )
    windows = windows.withColumns(
        {
            "row_block": replicate_to_blocks(n_row_blocks),
            "window_block": hash_to_block("anchor_id", n_window_blocks),
        }
    )
    tiles = rows.groupBy("row_block", "window_block").cogroup(
        windows.groupBy("row_block", "window_block")
    )
    return tiles.applyInArrow(
        search, ", ".join(f"{column} long" for column in _HIT_COLUMNS)
    )


def _search_tile(
    rows: pa.Table, windows: pa.Table, dimensions: int, same_label: bool, size: int
) -> Iterator[np.ndarray]:
    """Yield the top hits for each window in a tile. Windows with the same anchor share a single index scan."""
    ids = rows["id"].to_numpy()
    labels = rows["label"].to_numpy()
    vectors = _to_padded_matrix(rows["vector"], dimensions)
    windows = windows.sort_by("anchor_id")
    anchor_ids, window_ids, anchor_labels, min_scores, max_scores = (
        windows[column].to_numpy()
        for column in (*_WINDOW_KEY, "label", "threshold", "high")
    )
    _, offsets, counts = np.unique(anchor_ids, return_index=True, return_counts=True)
    anchors = _to_padded_matrix(windows["vector"].take(offsets), dimensions)
    index = PrefixIndex(vectors, anchors, np.minimum.reduceat(min_scores, offsets))
    candidates = index.candidates(np.maximum.reduceat(max_scores, offsets))

    for offset, count, anchor, indices in zip(
        offsets, counts, anchors, candidates, strict=True
    ):
        indices = indices[
            ((labels[indices] == anchor_labels[offset]) == same_label)
            & (ids[indices] != anchor_ids[offset])
        ]
        scores = exact_scores(vectors[indices], anchor)
        ranked = np.stack([ids[indices], scores])[
            :, np.lexsort((ids[indices], -scores))
        ]
        for window in range(offset, offset + count):
            top_hits = ranked[
                :,
                np.flatnonzero(
                    (min_scores[window] <= ranked[1])
                    & (ranked[1] <= max_scores[window])
                )[:size],
            ]
            yield np.stack(
                np.broadcast_arrays(anchor_ids[window], window_ids[window], *top_hits)
            )


def _to_padded_matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one vector per row, zero-padded to ``dimensions``."""
    vectors = column.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
