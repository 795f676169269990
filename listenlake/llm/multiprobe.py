"""A single shard of a p-stable LSH index with multiprobe search.

The hash functions follow Datar et al. (2004), and the probe order follows Lv et al. (2007).
Vectors are scaled into the unit ball and embedded on the unit sphere using one extra coordinate.
For a unit query, maximising the inner product is then the same as minimising Euclidean distance.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

_MIN_DISTANCE = 0.05
_GRID = np.linspace(-8, 8, 2049)
_NORMAL_TAIL = np.array([math.erfc(x / math.sqrt(2)) / 2 for x in _GRID])


@dataclass(frozen=True)
class LshConfig:
    """LSH index and search parameters.

    Each of the `tables` hashes a vector with `projections` Gaussian projections, quantised into
    slots. The slot width is `width` times the typical distance to the k-th neighbour, estimated
    from `sample_rows` rows of the shard. A search stops once the query's k-th neighbour would have
    been found with probability `recall`. If `probes` buckets per table are not enough, it falls
    back to scanning the rest of the shard.
    """

    tables: int = 32
    projections: int = 10
    width: float = 2.7
    sample_rows: int = 16
    probes: int = 64
    recall: float = 0.95
    seed: int = 0


class ShardIndex:
    """An in-memory LSH index. Score ties are broken by the lower row index."""

    def __init__(self, vectors: np.ndarray, k: int, config: LshConfig):
        self._vectors = vectors
        self._k = k
        self._hashing = config
        self._lifted = _embed_on_unit_sphere(vectors)
        self._width = config.width * self._usual_distance()
        rng = np.random.default_rng(config.seed)
        hash_shape = (config.tables, config.projections)
        self._directions = (
            rng.normal(size=(*hash_shape, vectors.shape[1] + 1)) / self._width
        )
        self._shifts = rng.uniform(size=hash_shape)
        # Bucket keys are random linear combinations of slots, so an adjacent key takes one addition.
        self._strides = rng.integers(1, 1 << 48, hash_shape)
        self._origins = rng.integers(1 << 60, size=config.tables)

        tables = zip(
            self._directions, self._shifts, self._strides, self._origins, strict=True
        )
        keys = np.concatenate(
            [
                np.floor(self._lifted @ directions.T + shifts).astype(np.int64)
                @ strides
                + origin
                for directions, shifts, strides, origin in tables
            ]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = order % len(vectors)

    def search(
        self, query: np.ndarray, skip: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top k rows found outside `skip`, their inner products and the number scored."""
        keys, probe_order, gaps = self._probe_sequence(query)
        seen = np.zeros(len(self._vectors), bool)
        seen[skip] = True
        rows, scores = np.empty(0, np.intp), np.empty(0)
        num_probed = 0
        while not seen.all():
            next_seen = seen.copy()
            if num_probed < len(probe_order):
                step = max(self._hashing.tables, num_probed // 3)
                next_seen[
                    self._members(keys[probe_order[num_probed : num_probed + step]])
                ] = True
                num_probed += step
            else:
                next_seen[:] = True
            rows, scores = self._rerank(
                query, rows, scores, np.flatnonzero(next_seen & ~seen)
            )
            seen = next_seen
            if len(rows) == self._k:
                distance = self._distance(query, rows[-1])
                if (
                    self._chance(gaps, probe_order[:num_probed], distance)
                    >= self._hashing.recall
                ):
                    break
        return rows, scores, int(seen.sum()) - len(skip)

    def _usual_distance(self) -> float:
        """Estimate the typical distance to the k-th neighbour from a sample of rows.

        The result has a lower bound, as the zero distance between duplicates is not representative
        of other queries.
        """
        indices = np.linspace(
            0, len(self._vectors) - 1, self._hashing.sample_rows, dtype=int
        )
        scores = (
            np.array([_l2_normalise(vector) for vector in self._vectors[indices]])
            @ self._lifted[:, :-1].T
        )
        kth_scores = np.sort(scores, axis=1)[:, -min(self._k + 1, len(self._vectors))]
        return math.sqrt(max(2 - 2 * np.quantile(kth_scores, 0.25), _MIN_DISTANCE**2))

    def _probe_sequence(
        self, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return nearby bucket keys, their probe order and the query's gaps to slot boundaries.

        A neighbour's projections are normally distributed around the query's, so buckets with a
        smaller sum of squared gaps to the crossed boundaries are more likely to contain it.
        """
        projected = self._directions[..., :-1] @ _l2_normalise(query) + self._shifts
        slots = np.floor(projected)
        lower_gaps = projected - slots
        near_gaps = np.minimum(lower_gaps, 1 - lower_gaps)
        gap_order = np.argsort(near_gaps, axis=1)
        near_gaps = np.take_along_axis(near_gaps, gap_order, axis=1)
        key_deltas = np.take_along_axis(
            np.where(lower_gaps < 0.5, -1, 1) * self._strides, gap_order, axis=1
        )
        gaps = np.hstack([near_gaps, 1 - near_gaps])
        perturbations = _generate_perturbation_sets(
            self._hashing.projections, self._hashing.probes
        )
        base_keys = (slots.astype(np.int64) * self._strides).sum(axis=1) + self._origins
        keys = base_keys[:, None] + np.hstack([key_deltas, -key_deltas]) @ perturbations
        return keys.ravel(), np.argsort((gaps**2 @ perturbations).ravel()), gaps

    def _members(self, keys: np.ndarray) -> np.ndarray:
        starts = self._keys.searchsorted(keys)
        sizes = self._keys.searchsorted(keys, "right") - starts
        ends = np.cumsum(sizes)
        return self._rows[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]

    def _rerank(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        new_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike matmul, einsum rounds every row the same way, so identical vectors tie exactly.
        new_scores = np.einsum("ij,j->i", self._vectors.take(new_rows, axis=0), query)
        rows = np.concatenate([rows, new_rows])
        scores = np.concatenate([scores, new_scores])
        if len(rows) > self._k:
            candidate_mask = ~(scores < np.partition(scores, -self._k)[-self._k])
            rows = rows[candidate_mask]
            scores = scores[candidate_mask]
        top_k = np.lexsort((rows, -scores))[: self._k]
        return rows[top_k], scores[top_k]

    def _distance(self, query: np.ndarray, row: int) -> float:
        return math.sqrt(
            max(2 - 2 * self._lifted[row, :-1] @ _l2_normalise(query), 1e-12)
        )

    def _chance(self, gaps: np.ndarray, probed: np.ndarray, distance: float) -> float:
        """Return the probability that a point at `distance` falls in one of the probed buckets."""
        sigma = distance / self._width
        tail, far_tail = np.interp(
            [gaps / sigma, (gaps + 1) / sigma], _GRID, _NORMAL_TAIL
        )
        log_same_slot = np.log(1 - np.add(*np.hsplit(tail, 2)))
        log_ratios = np.log(tail - far_tail + 1e-300) - np.hstack(
            [log_same_slot, log_same_slot]
        )
        perturbations = _generate_perturbation_sets(
            self._hashing.projections, self._hashing.probes
        )
        log_probs = (
            log_same_slot.sum(axis=1, keepdims=True) + log_ratios @ perturbations
        ).ravel()
        table_probs = np.bincount(
            probed // perturbations.shape[1], np.exp(log_probs[probed])
        )
        return 1 - np.prod(1 - np.minimum(table_probs, 1))


def _l2_normalise(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / math.sqrt(scaled @ scaled)


def _embed_on_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.einsum("ij,ij->i", scaled, scaled)
    max_sq_norm = sq_norms.max()
    return np.column_stack(
        [scaled / math.sqrt(max_sq_norm), np.sqrt(1 - sq_norms / max_sq_norm)]
    )


@cache
def _generate_perturbation_sets(projections: int, probes: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected scores, one set per column.

    Rows are the projections' near boundaries, closest first, followed by their far boundaries. The
    near gaps are order statistics of a uniform sample, which gives their expected squares.
    """
    rank = np.arange(1, projections + 1)
    near_costs = rank * (rank + 1) / (4 * (projections + 1) * (projections + 2))
    far_costs = 1 - rank / (projections + 1) + near_costs
    best: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for edge in range(projections):
        options = (
            (0.0, ()),
            (near_costs[edge], (edge,)),
            (far_costs[edge], (projections + edge,)),
        )
        expanded = (
            (score + cost, edges + added)
            for score, edges in best
            for cost, added in options
        )
        best = sorted(expanded)[:probes]
    return np.array(
        [[edge in edges for _, edges in best] for edge in range(2 * projections)], int
    )
