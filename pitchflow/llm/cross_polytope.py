"""Cross-polytope LSH (Andoni et al., 2015): randomly rotate a unit vector and hash it to the nearest signed axis."""

from dataclasses import dataclass

import numpy as np

_NUM_ROTATION_ROUNDS = 3


@dataclass(frozen=True, eq=False)
class CrossPolytopeHash:
    """A set of hash tables with `2 ** bits` buckets each. Bucket IDs are unique across tables.

    Input vectors need not be normalised. They are centred, scaled and mapped onto a unit sphere with one extra
    dimension by inverse stereographic projection, which keeps Euclidean neighbours close.

    Attributes:
        centre: The point subtracted from each vector to centre it.
        radius: The distance from `centre` that maps to the sphere's equator.
        bits: Hash bits per table. Each table concatenates enough polytope hashes to reach this length;
            the last polytope may use only some of its axes.
        signs: Random sign flips, indexed by table, polytope, rotation round and coordinate.
    """

    centre: np.ndarray
    radius: float
    bits: int
    signs: np.ndarray

    @classmethod
    def draw(
        cls, sample: np.ndarray, tables: int, bits: int, seed: int
    ) -> "CrossPolytopeHash":
        """Create random hash functions, estimating the centre and radius from `sample`."""
        centre = sample.mean(axis=0)
        radius = float(np.median(np.linalg.norm(sample - centre, axis=1))) or 1.0
        padded_dim = 1 << sample.shape[1].bit_length()
        shape = (
            tables,
            -(-bits // padded_dim.bit_length()),
            _NUM_ROTATION_ROUNDS,
            padded_dim,
            1,
        )
        return cls(
            centre,
            radius,
            bits,
            np.random.default_rng(seed).choice(np.float32([-1, 1]), shape),
        )

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return len(self.signs)

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the top `probes` bucket IDs for each vector and table, starting with the vector's own bucket.

        Buckets are ranked by the sum of the rotated vector's projections onto their axes.
        """
        unit_vectors = self._lift(vectors)
        return np.stack(
            [self._probe(unit_vectors, table, probes) for table in range(self.tables)],
            axis=1,
        )

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the unit sphere and return them as columns, zero-padded to a power of two."""
        scaled = (vectors - self.centre) / self.radius
        scale_factor = 2 / (1 + np.square(scaled).sum(axis=1))
        projected = np.zeros((self.signs.shape[-2], len(vectors)), np.float32)
        projected[: len(self.centre)], projected[len(self.centre)] = (
            scaled.T * scale_factor,
            1 - scale_factor,
        )
        return projected

    def _probe(self, unit_vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        n_vectors = unit_vectors.shape[1]
        remaining_bits = self.bits
        buckets = np.full((n_vectors, 1), table)
        scores = np.zeros((n_vectors, 1), np.float32)
        for signs in self.signs[table]:
            bits = min(remaining_bits, len(unit_vectors).bit_length())
            remaining_bits -= bits
            rotated = rotate(unit_vectors, signs)[: 1 << (bits - 1)].T
            projections, axes = _top_k(np.hstack([rotated, -rotated]), probes)
            scores, top_indices = _top_k(
                (scores[:, :, None] + projections[:, None]).reshape(n_vectors, -1),
                probes,
            )
            candidates = (buckets[:, :, None] << bits | axes[:, None]).reshape(
                n_vectors, -1
            )
            buckets = np.take_along_axis(candidates, top_indices, axis=1)
        return buckets


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply a pseudo-random rotation in O(d log d) using rounds of sign flips and fast Hadamard transforms."""
    dim = len(columns)
    for flips in signs:
        columns = columns * (flips / np.float32(dim**0.5))
        for level in range(dim.bit_length() - 1):
            upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
            difference = upper - lower
            upper += lower
            lower[:] = difference
    return columns


def _top_k(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest values of each row in descending order, and their indices."""
    indices = (
        values.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-values, axis=1, kind="stable")[:, :k]
    )
    return np.take_along_axis(values, indices, axis=1), indices
