"""Multiprobe cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance".

Each hash function rotates a unit vector with three rounds of random sign flips and Hadamard transforms, then returns
the nearest signed axis. A table's bucket key combines several such hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log2, prod, sqrt

import numpy as np

from tallyhouse.llm.arrays import ranges

ROTATION_ROUNDS = 3
VALUES_PER_BATCH = 1 << 18


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    result = np.ascontiguousarray(values * len(values) ** -0.5)
    stride = 1
    while stride < len(values):
        pairs = result.reshape(len(values) // (2 * stride), 2, -1)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytope:
    """The hash functions of all LSH tables for a fixed vector dimension. Bucket ``key`` is in table ``key % tables``.

    ``axes`` holds the number of axes used by each hash function in a table; only the last may use a subset of them.
    """

    axes: tuple[int, ...]
    tables: int
    seed: int

    @classmethod
    def for_rows(
        cls, dim: int, num_rows: int, rows_per_bucket: int, tables: int, seed: int
    ) -> "CrossPolytope":
        """Choose enough hashes (at least one) to split ``num_rows`` rows into buckets of about ``rows_per_bucket``."""
        bits_per_hash = (dim - 1).bit_length() + 1
        num_full_hashes, extra_bits = divmod(
            max(bits_per_hash, round(log2(num_rows / rows_per_bucket))), bits_per_hash
        )
        return cls(
            (1 << bits_per_hash - 1,) * num_full_hashes
            + ((1 << extra_bits - 1,) if extra_bits else ()),
            tables,
            seed,
        )

    @property
    def bucket_count(self) -> int:
        """The total number of buckets across all tables."""
        return self.tables * prod(2 * num_axes for num_axes in self.axes)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        key_batches = []
        for batch in _iter_batches(unit_vectors, self.axes[0] * self.tables):
            keys = 0
            for similarity in self._nearness(batch):
                keys = keys * similarity.shape[2] + similarity.argmax(axis=2)
            key_batches.append(keys * self.tables + np.arange(self.tables))
        return np.concatenate(key_batches)

    def probes(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's top ``num_probes`` bucket keys across all tables, highest score first.

        A bucket's score is the best score in its table minus a penalty for each hash, so pruning to the top candidates
        after each hash is lossless. Extending the i-th best candidate with the j-th nearest vertex scores no better
        than i * j combinations, so it can often be skipped.
        """
        num_probes = min(num_probes, self.bucket_count)
        key_batches = []
        for batch in _iter_batches(
            unit_vectors,
            2 * self.axes[0] * self.tables
            + num_probes * (2 * self.axes[0]).bit_length(),
        ):
            rows = np.arange(len(batch))[:, None]
            tables = np.tile(np.arange(self.tables), (len(batch), 1))
            # Weight by vertex count: the more vertices a hash has, the closer a vector must be to the one it hashes to.
            weighted_similarities = [
                sqrt(log(similarity.shape[2])) * similarity
                for similarity in self._nearness(batch)
            ]
            keys = np.zeros_like(tables)
            scores = sum(similarity.max(axis=2) for similarity in weighted_similarities)
            for penalties in (
                similarity.max(axis=2, keepdims=True) - similarity
                for similarity in weighted_similarities
            ):
                num_vertices = penalties.shape[2]
                # Only buckets in the same table share penalties, so rank the candidates within each table.
                ranks = np.cumsum(tables[:, :, None] == np.arange(self.tables), axis=1)
                min_ranks = np.take_along_axis(ranks, tables[:, :, None], axis=2).min(
                    axis=(0, 2)
                )
                num_children = np.minimum(num_vertices, num_probes // min_ranks)
                parents = np.repeat(np.arange(len(num_children)), num_children)
                vertex_ranks = ranges(np.zeros_like(num_children), num_children)
                vertex_ids = np.argsort(penalties, kind="stable")[
                    rows, tables[:, parents], vertex_ranks
                ]
                candidate_scores = (
                    scores[:, parents] - penalties[rows, tables[:, parents], vertex_ids]
                )
                top_idx = np.argsort(-candidate_scores, axis=1, kind="stable")[
                    :, :num_probes
                ]
                keys = (
                    keys[rows, parents[top_idx]] * num_vertices
                    + vertex_ids[rows, top_idx]
                )
                tables = tables[rows, parents[top_idx]]
                scores = candidate_scores[rows, top_idx]
            key_batches.append(keys * self.tables + tables)
        return np.concatenate(key_batches)

    def _nearness(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each hash, yield the cosine similarity of each rotated vector to every signed axis of every table."""
        rng = np.random.default_rng(self.seed)
        padded = np.zeros((self.axes[0], 1, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1], 0] = unit_vectors.T
        for num_axes in self.axes:
            rotated = padded
            for signs in rng.choice(
                np.float32([-1, 1]), (ROTATION_ROUNDS, len(padded), self.tables, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            yield np.concatenate((rotated[:num_axes], -rotated[:num_axes])).T


def _iter_batches(
    unit_vectors: np.ndarray, values_per_row: int
) -> Iterator[np.ndarray]:
    batch_size = max(1, VALUES_PER_BATCH // values_per_row)
    return (
        unit_vectors[start : start + batch_size]
        for start in range(0, len(unit_vectors), batch_size)
    )
