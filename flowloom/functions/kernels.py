"""NumPy steps that run inside tasks, each on one bounded piece of a table.

This module imports nothing from the package and travels with the tasks by value, so executors
need NumPy and PyArrow but no copy of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# The members of a shard are halved into cells until there are no more than this in each.
_CELL_ROWS = 384

# Rows that are turned into a dense matrix at a time, which bounds the memory that a task needs.
_BLOCK_ROWS = 512

# Candidates are screened in single precision. Bounds are loosened by this much for each dimension,
# so that its error excludes nothing.
_SIMILARITY_TOLERANCE = 2.5e-7

# A length or a gain in similarity below this is floating-point error.
_EPSILON = 1e-12


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def local_roots(batches: Batches) -> Batches:
    """For each ``node`` of a partition's links, the smallest node that these links join it to."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    nodes = pc.unique(pa.chunked_array(links["a"].chunks + links["b"].chunks)).sort()
    a, b = (pc.index_in(links[end], nodes).to_numpy() for end in "ab")
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _iter_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


def _build_profile_matrix(block: pa.RecordBatch, width: int) -> np.ndarray:
    """The square roots of each row's sparse ``cells`` of counts, as shares of its ``total``."""
    cells = pc.list_flatten(block["cells"])
    rows = np.repeat(np.arange(len(block)), pc.list_value_length(block["cells"]))
    counts = np.zeros((len(block), width))
    counts[rows, cells.field("column").to_numpy()] = cells.field("count").to_numpy()
    return np.sqrt(counts / block["total"].to_numpy()[:, None])


def profile_products(width: int, batches: Batches) -> Batches:
    """A partition's share of the lower triangle of the inner products of the profiles' columns."""
    products = np.zeros((width, width))
    for block in _iter_blocks(batches):
        profiles = _build_profile_matrix(block, width)
        products += profiles.T @ profiles
    entries = np.flatnonzero(np.tril(products))
    yield pa.record_batch({"entry": entries, "value": products.flat[entries]})


def project_profiles(directions: np.ndarray, batches: Batches) -> Batches:
    """Each profile along the given directions, then its ``sketch``, as a unit ``embedding``."""
    for block in _iter_blocks(batches):
        principal = _build_profile_matrix(block, len(directions)) @ directions
        vectors = np.hstack([principal, to_matrix(block["sketch"])])
        dimensions = vectors.shape[1]
        vectors[np.linalg.norm(vectors, axis=1) < _EPSILON] = np.eye(dimensions)[-1]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        embedding = _to_list_array(vectors.ravel(), np.full(len(block), dimensions))
        yield block.select(["ip", "occurrences"]).append_column("embedding", embedding)


def _split_row_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    ]


def _find_split_threshold(values: np.ndarray) -> float:
    """Where 2-means parts values that are not all equal. Some, but not all, lie above the cut."""
    limits = values.min(), np.nextafter(values.max(), -np.inf)
    cut = values.mean().clip(*limits)
    for _ in range(3):
        upper = values > cut
        cut = ((values[upper].mean() + values[~upper].mean()) / 2).clip(*limits)
    return cut


class KDTree:
    """A k-d tree: space halved into numbered cells until none has over ``most`` of the vectors.

    Cell 0 is the whole space. The halves of a cell have higher numbers than the cell itself.
    """

    def __init__(self, vectors: np.ndarray, most: int) -> None:
        self.cuts: dict[int, tuple[int, float]] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        unsplit = [(0, np.arange(len(vectors)))]
        while unsplit:
            cell, rows = unsplit.pop()
            if len(rows) <= most:
                continue
            some = vectors[rows[:: 1 + len(rows) // _BLOCK_ROWS]]
            axis = (some - some[0]).var(axis=0).argmax()
            if np.ptp(along := vectors[rows, axis]) > 0:
                self.cuts[cell] = axis, (cut := _find_split_threshold(along))
                self.halves[cell] = 2 * len(self.cuts) - 1, 2 * len(self.cuts)
                unsplit += zip(
                    self.halves[cell], (rows[along <= cut], rows[along > cut])
                )
        shape = 2 * len(self.cuts) + 1, vectors.shape[1]
        self.low, self.high = (
            np.full(shape, end, np.float32) for end in (-np.inf, np.inf)
        )
        self.slack = _SIMILARITY_TOLERANCE * vectors.shape[1]

    def enclose(self, contents: Mapping[int, np.ndarray]) -> None:
        """Draw every cell's box tightly around the vectors given for the innermost cells."""
        for cell, vectors in contents.items():
            self.low[cell], self.high[cell] = vectors.min(axis=0), vectors.max(axis=0)
        for cell in sorted(self.halves, reverse=True):
            halves = list(self.halves[cell])
            self.low[cell] = self.low[halves].min(axis=0)
            self.high[cell] = self.high[halves].max(axis=0)

    def place(self, vectors: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
        """Which of these rows of ``vectors`` lie in each cell, for the cells that have any."""
        placed, ahead = {}, [(0, rows)]
        while ahead:
            cell, rows = ahead.pop()
            if len(rows):
                placed[cell] = rows
            if len(rows) and cell in self.halves:
                axis, cut = self.cuts[cell]
                upper = vectors[rows, axis] > cut
                ahead += zip(self.halves[cell], (rows[~upper], rows[upper]))
        return placed

    def innermost(self, vectors: np.ndarray) -> dict[int, np.ndarray]:
        """The rows of ``vectors`` in each cell that is not halved."""
        placed = self.place(vectors, np.arange(len(vectors)))
        return {cell: rows for cell, rows in placed.items() if cell not in self.halves}

    def promising(
        self,
        vectors: np.ndarray,
        to_beat: np.ndarray,
        rows: np.ndarray,
        within: int = 0,
        stretch: float = 1.0,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Innermost cells, with the rows whose ``to_beat`` a unit vector in the box could beat.

        The caller may raise ``to_beat`` in place between cells, which rules out more of the rest.
        """

        def squared_gaps(cell: int, block: np.ndarray) -> np.ndarray:
            gaps = vectors.take(block, axis=0)
            gaps -= np.minimum(np.maximum(gaps, self.low[cell]), self.high[cell])
            return np.einsum("ij,ij->i", gaps, gaps)

        ahead = [(within, rows)] if len(rows) else []
        while ahead:
            cell, rows = ahead.pop()
            squares = np.concatenate(
                [squared_gaps(cell, block) for block in _split_row_blocks(rows)]
            )
            least = np.maximum(np.sqrt(squares, dtype=float) - self.slack, 0)
            rows = rows[1 - (stretch * least) ** 2 / 2 > to_beat[rows] + _EPSILON]
            if len(rows) and cell in self.halves:
                ahead += [(half, rows) for half in self.halves[cell]]
            elif len(rows):
                yield cell, rows


def assign_districts(districts: KDTree, batches: Batches) -> Batches:
    """Add the number of the innermost cell in which each ``embedding`` lies, its ``district``."""
    for batch in filter(len, batches):
        numbers = np.empty(len(batch), np.int64)
        for district, rows in districts.innermost(
            to_matrix(batch["embedding"])
        ).items():
            numbers[rows] = district
        yield batch.append_column("district", pa.array(numbers))


def find_top_k_matches(k: int, seekers: pa.Table, members: pa.Table) -> pa.Table:
    """Each seeker's ``matches``: up to k other members above its ``to_beat``, best first.

    The members, those of one shard, are sorted into nested cells. Seekers search the cells that
    could still beat their k-th match, and one without a score to beat works outwards from its own
    cell. Of members with equal vectors, the first by name are taken. ``compared`` counts the
    members that each seeker saw.
    """
    members = members.select(["ip", "embedding"]).sort_by("ip")
    wanted = to_matrix(seekers["embedding"])
    offered = to_matrix(members["embedding"])
    itself = pc.index_in(seekers["ip"], members["ip"]).fill_null(-1).to_numpy()
    to_beat = seekers["to_beat"].to_numpy().copy()
    scores = np.repeat(to_beat[:, None], k, axis=1)
    matches = np.full(scores.shape, -1)
    compared = np.zeros(len(wanted), np.int64)
    cells = KDTree(offered, _CELL_ROWS)
    residents = cells.innermost(offered)
    contents = {
        cell: offered[rows].astype(np.float32) for cell, rows in residents.items()
    }
    cells.enclose(contents)
    rough = wanted.astype(np.float32)

    def merge(rows: np.ndarray, candidates: np.ndarray) -> None:
        similarity = wanted[rows] @ offered[candidates].T
        similarity[candidates == itself[rows, None]] = -np.inf
        similarity = np.hstack([scores[rows], similarity])
        best = _top_k_indices(similarity, k)
        earlier = np.take_along_axis(matches[rows], np.minimum(best, k - 1), axis=1)
        matches[rows] = np.where(best < k, earlier, candidates[np.maximum(best - k, 0)])
        scores[rows] = np.take_along_axis(similarity, best, axis=1)
        to_beat[rows] = scores[rows, -1]

    def search(seeking: np.ndarray, within: int) -> None:
        for cell, hopeful in cells.promising(rough, to_beat, seeking, within):
            compared[hopeful] += len(residents[cell])
            for rows in _split_row_blocks(hopeful):
                closest = (contents[cell] @ rough.take(rows, axis=0).T).max(axis=0)
                if len(gaining := rows[closest > to_beat[rows] - cells.slack]):
                    merge(gaining, residents[cell])

    unscored = to_beat == -np.inf
    homes = cells.place(wanted, np.flatnonzero(unscored))
    for cell in homes.keys() & residents.keys():
        search(homes[cell], cell)
    for lower, upper in sorted(cells.halves.values(), reverse=True):
        for home, other in ((lower, upper), (upper, lower)):
            if home in homes:
                search(homes[home], other)
    search(np.flatnonzero(~unscored), 0)
    lists = _build_match_lists(members["ip"], matches, scores)
    return pa.table({"ip": seekers["ip"], "matches": lists, "compared": compared})


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """The columns of each row's k highest values, the lowest last. Ties go to earlier columns."""
    last = np.partition(values, -k, axis=1)[:, [-k]]
    standing = (values <= last + _EPSILON).astype(np.int8) + (values < last - _EPSILON)
    return np.argsort(standing, axis=1, kind="stable")[:, :k]


def _build_match_lists(
    names: pa.ChunkedArray, matches: np.ndarray, scores: np.ndarray
) -> pa.Array:
    order = np.argsort(-scores, axis=1)
    matches, scores = (
        np.take_along_axis(values, order, axis=1) for values in (matches, scores)
    )
    found = (matches >= 0) & (scores > -np.inf)
    pairs = pa.StructArray.from_arrays(
        [
            names.combine_chunks().take(matches[found]),
            pa.array(scores[found].clip(-1, 1)),
        ],
        ["neighbour", "similarity"],
    )
    return _to_list_array(pairs, found.sum(axis=1))


def plan_visits(
    stretch: float, districts: KDTree, shards: Mapping[int, range], batches: Batches
) -> Batches:
    """A copy of each row for every other ``shard`` that may beat the row's ``to_beat``.

    ``shards`` holds the numbers of each district's shards.
    """
    for batch in filter(len, batches):
        vectors = to_matrix(batch["embedding"])
        to_beat = batch["to_beat"].to_numpy()
        homes = batch["shard"].to_numpy()
        everyone = np.arange(len(batch))
        for district, rows in districts.promising(
            vectors, to_beat, everyone, stretch=stretch
        ):
            for shard in shards[district]:
                if len(away := rows[homes[rows] != shard]):
                    visitors = batch.drop_columns("shard").take(away)
                    yield visitors.append_column(
                        "shard", pa.array(np.full(len(away), shard))
                    )
