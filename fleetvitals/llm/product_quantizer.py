"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors (Jégou et al., TPAMI 2011)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_SUBSPACE_WIDTH = 8
_NUM_CODEWORDS = 256
_KMEANS_ITERATIONS = 6
_POINTS_PER_CENTROID = 32
_CALIBRATION_POINTS = 4096
_SCORES_PER_BATCH = 2**21
# Added to every bound to allow for float32 rounding error.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantizer that assigns each vector to an inverted list and encodes its residual.

    Attributes:
        directions: Unit-length coarse centroids. A vector is assigned to the list of the nearest one.
        centres: Mean of each list, from which residuals are computed.
        codebooks: Codewords for each subspace.
        margin: A neighbour search probes the lists whose boundary with the query's list is within this distance of the
            query.
    """

    directions: np.ndarray
    centres: np.ndarray
    codebooks: np.ndarray
    margin: float

    @property
    def width(self) -> int:
        return self.directions.shape[1]

    @property
    def rows_at_once(self) -> int:
        return max(1, _SCORES_PER_BATCH // max(self.directions.shape))

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's list ID and its distance to the boundary between that list and every other list."""
        scores = points @ self.directions.T
        list_ids = scores.argmax(axis=1)
        centroid_dists = (
            np.sqrt(
                np.maximum(2 - 2 * self.directions[list_ids] @ self.directions.T, 0)
            )
            + _TOLERANCE
        )
        return list_ids, (scores.max(axis=1, keepdims=True) - scores) / centroid_dists

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code (one byte per subspace of its residual) and L2 reconstruction error."""
        subvectors = _split_subspaces(points - self.centres[list_ids])
        codes = np.array(
            [
                _find_nearest_centroids(sub, codebook)
                for sub, codebook in zip(subvectors, self.codebooks)
            ]
        )
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[..., None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def squared_distances(
        self, queries: np.ndarray, list_no: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's encoded vectors (rows) to unquantised queries (columns).

        Uses asymmetric distance computation (ADC), with one table lookup per subspace.
        """
        residuals = queries - self.centres[list_no]
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for sub, codebook, sub_codes in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ sub.T
            distances += lookup_table.take(sub_codes, axis=0)
        return distances

    def may_be_within(
        self,
        radius: float,
        queries: np.ndarray,
        list_no: int,
        codes: np.ndarray,
        errors: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of candidate pairs. By the triangle inequality, it includes every pair within ``radius``."""
        return (
            self.squared_distances(queries, list_no, codes)
            <= (radius + errors[:, None]) ** 2 + _TOLERANCE
        )


def padded_width(width: int) -> int:
    """Round ``width`` up to a positive multiple of the subspace width."""
    return max(1, -(-width // _SUBSPACE_WIDTH)) * _SUBSPACE_WIDTH


def fit_quantizer(
    sample: np.ndarray, lists: int, radius: float, recall: float, seed: int = 0
) -> Quantizer:
    """Fit a quantizer with up to ``lists`` inverted lists and calibrate its probe margin for ``radius``.

    ``sample`` must contain unit vectors padded to `padded_width`. If two neighbours are in different lists, one is
    within half the radius of the boundary between them, so that is the margin for a ``recall`` of 1. In high dimensions
    this probes many lists. For a lower ``recall``, the margin is the smallest that finds that fraction of synthetic
    neighbours, which are generated at the full radius along directions in which the sample varies.
    """
    rng = np.random.default_rng(seed)
    sample = rng.permutation(sample)
    lists = max(1, min(lists, len(sample) // 8))
    directions = _fit_kmeans(
        sample[: lists * _POINTS_PER_CENTROID], lists, on_sphere=True
    )
    list_ids = _find_nearest_centroids(sample, directions)
    centroids = _compute_centroids(sample, list_ids, directions)
    residuals = (sample - centroids[list_ids])[: _NUM_CODEWORDS * _POINTS_PER_CENTROID]
    codebooks = np.array(
        [_fit_kmeans(sub, _NUM_CODEWORDS) for sub in _split_subspaces(residuals)]
    )
    quantizer = Quantizer(directions, centroids, codebooks, radius / 2 + _TOLERANCE)
    if recall >= 1:
        return quantizer
    margins = _estimate_probe_margins(
        quantizer, sample[rng.integers(len(sample), size=_CALIBRATION_POINTS)], radius
    )
    return replace(
        quantizer,
        margin=float(np.quantile(margins, recall, method="higher")) + _TOLERANCE,
    )


def _estimate_probe_margins(
    quantizer: Quantizer, points: np.ndarray, radius: float
) -> np.ndarray:
    """Return the probe margin needed to find each of a set of synthetic neighbour pairs.

    Each point is moved by ``radius`` towards its nearest neighbour and, separately, towards an arbitrary point. A
    pair's margin is the smaller of its two distances to the boundary between their lists.
    """
    cosine, margins = 1 - radius**2 / 2, []
    batch_size = min(quantizer.rows_at_once, _SCORES_PER_BATCH // len(points))
    for start in range(0, len(points), batch_size):
        origins = points[start : start + batch_size]
        similarity, (origin_lists, origin_dists) = origins @ points.T, quantizer.assign(
            origins
        )
        nearest = np.where(similarity < 1 - _TOLERANCE, similarity, -2).argmax(axis=1)
        for targets in (points[nearest], points[::-1][start : start + batch_size]):
            tangents = _l2_normalize(
                targets - (targets * origins).sum(axis=1, keepdims=True) * origins
            )
            neighbour_lists, neighbour_dists = quantizer.assign(
                cosine * origins + (1 - cosine**2) ** 0.5 * tangents
            )
            row_idx = np.arange(len(origins))
            margins.append(
                np.minimum(
                    origin_dists[row_idx, neighbour_lists],
                    neighbour_dists[row_idx, origin_lists],
                )
            )
    return np.concatenate(margins)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, on_sphere: bool = False
) -> np.ndarray:
    """Fit k-means centroids with Lloyd's algorithm, initialised from the first ``num_clusters`` points."""
    centroids = points[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _compute_centroids(
            points, _find_nearest_centroids(points, centroids), centroids
        )
        centroids = _l2_normalize(centroids) if on_sphere else centroids
    return centroids


def _compute_centroids(
    points: np.ndarray, labels: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    sums = np.column_stack(
        [np.bincount(labels, column, len(defaults)) for column in points.T]
    )
    counts = np.bincount(labels, minlength=len(defaults))[:, None]
    return np.where(counts > 0, sums / np.maximum(counts, 1), defaults).astype(
        np.float32
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batch_size = max(1, _SCORES_PER_BATCH // len(centroids))
    batches = (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    )
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    """Scale each point to unit length. Near-zero vectors fall back to the first basis vector."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return np.where(
        norms > 1e-12,
        points / np.maximum(norms, 1e-12),
        np.eye(1, points.shape[1], dtype=np.float32),
    )


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, _SUBSPACE_WIDTH).swapaxes(0, 1)
    )
