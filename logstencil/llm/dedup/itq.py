"""Binary codes for unit vectors by iterative quantisation, and hash tables over their substrings.

Iterative quantisation (Gong and Lazebnik, 2011) rotates the principal components until the data
lies near the vertices of a hypercube, which balances the bits. Similar vectors get similar codes,
so they match on some substring (Norouzi, Punjani and Fleet, "Multi-Index Hashing", 2012).
"""

from dataclasses import dataclass
from math import ceil, log2, sqrt

import numpy as np

CODE_BITS = 512
SKETCH_BITS = 128
MAX_TABLES = 256
_MAX_COMPONENTS = 128
_ITERATIONS = 30
_TYPICAL_BUCKET_ROWS = 32
_NUM_CALIBRATION_PAIRS = 4_000
_SKETCH_RECALL = 0.999


@dataclass(frozen=True)
class CodeIndex:
    """Encoding parameters, the key bits of each hash table, and the Hamming radius for sketches."""

    mean: np.ndarray
    projection: np.ndarray
    tables: np.ndarray
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bucket per table and its sketch (leading bits as two int64s)."""
        bits = (unit_vectors - self.mean) @ self.projection > 0
        bit_weights = MAX_TABLES << np.arange(self.tables.shape[1])
        buckets = [
            bits[:, table] @ bit_weights + table_id
            for table_id, table in enumerate(self.tables)
        ]
        return np.column_stack(buckets), np.packbits(
            bits[:, :SKETCH_BITS], axis=1
        ).view(np.int64)


def fit_index(
    sample: np.ndarray, n_rows: int, min_cosine: float, recall: float
) -> CodeIndex:
    """Train codes on half of a sample of unit vectors and calibrate the tables on the other half.

    Keys get enough bits to keep buckets small for ``n_rows`` vectors. Tables are added until
    calibration pairs at exactly ``min_cosine`` collide in at least one table with probability
    ``recall``. Keys are shortened if that would require more than ``MAX_TABLES``.
    """
    rng = np.random.default_rng(0)
    training = sample[: ceil(len(sample) / 2)]
    held_out = sample[len(sample) // 2 :]
    mean = training.mean(axis=0)
    centred = training - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_COMPONENTS:]
    n_rotations = ceil(CODE_BITS / components.shape[1])
    rotations = [learn_rotation(centred @ components, rng) for _ in range(n_rotations)]
    projection = (components @ np.hstack(rotations))[:, :CODE_BITS]

    anchors, neighbours = _sample_calibration_pairs(held_out, min_cosine, rng)
    bit_flips = ((anchors - mean) @ projection > 0) != (
        (neighbours - mean) @ projection > 0
    )
    radius = ceil(np.quantile(bit_flips[:, :SKETCH_BITS].sum(axis=1), _SKETCH_RECALL))
    for key_bits in range(ceil(log2(n_rows / _TYPICAL_BUCKET_ROWS)), 0, -1):
        tables = _sample_key_bits(key_bits, rng)
        has_collided = np.logical_or.accumulate(
            [~bit_flips[:, table].any(axis=1) for table in tables]
        )
        if len(valid_cutoffs := np.flatnonzero(has_collided.mean(axis=1) >= recall)):
            return CodeIndex(mean, projection, tables[: valid_cutoffs[0] + 1], radius)
    return CodeIndex(mean, projection, np.empty((1, 0), int), radius)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # Regularising towards the previous rotation keeps it random in zero-variance directions.
        u, _, vh = np.linalg.svd(points.T @ codes + 1e-6 * rotation)
        rotation = u @ vh
    return rotation


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision without overflow. Zero rows stay zero."""
    tiny = np.finfo(float).smallest_subnormal
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True).astype(float), tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def _sample_key_bits(key_bits: int, rng: np.random.Generator) -> np.ndarray:
    """Return the bit positions of ``MAX_TABLES`` hash keys.

    Keys are disjoint substrings of the code, followed by those of random permutations of it.
    """
    keys_per_code = CODE_BITS // key_bits
    permutations = [np.arange(CODE_BITS)]
    permutations += [
        rng.permutation(CODE_BITS) for _ in range(MAX_TABLES // keys_per_code)
    ]
    return np.array(permutations)[:, : keys_per_code * key_bits].reshape(-1, key_bits)[
        :MAX_TABLES
    ]


def _sample_calibration_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample anchor vectors and generate a neighbour for each at the given cosine similarity.

    Neighbours are offset along directions in which the data varies.
    """
    anchors = rng.choice(unit_vectors, _NUM_CALIBRATION_PAIRS)
    directions = rng.choice(
        unit_vectors, _NUM_CALIBRATION_PAIRS
    ) + 1e-3 * rng.standard_normal(anchors.shape)
    directions = normalize_rows(
        directions - (directions * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + sqrt(1 - cosine**2) * directions
