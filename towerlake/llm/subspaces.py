"""Task-local vector operations for the subspace pigeonhole similarity join.

Unit vectors with cosine similarity at least t have squared distance at most 2 - 2t. Vectors are rotated to spread
differences across all coordinates, then split into equal blocks, each with an equal share of that distance budget. No
matching pair can exceed the budget in every block. With the blocks in a ring, there is also a starting block from which
every prefix stays within its cumulative budget (Qin and Xiao, 2018). A range join on one block can therefore also
filter on the next two, which together with it form its *chain*.
"""

from collections.abc import Iterator

import numpy as np

BLOCK_DIMS = 8
CHAIN_LENGTH = 3
_LEAF_SIZE = 128
# Chains are quantized to 16 bits for the shuffle. Search radii include a margin that covers the rounding error.
_QUANTIZATION_SCALE = 32_767
_QUANTIZATION_MARGIN = 2 * np.sqrt(CHAIN_LENGTH * BLOCK_DIMS) / _QUANTIZATION_SCALE


def rotate_into_blocks(unit_vectors: np.ndarray) -> np.ndarray:
    """Pad the vectors, apply a fixed random rotation, and reshape to (vector, block, coordinate).

    The rotation is two rounds of random sign flips followed by the Hartley transform, which is orthogonal.
    """
    unit_vectors = np.pad(
        unit_vectors, [(0, 0), (0, -unit_vectors.shape[1] % BLOCK_DIMS)]
    )
    for signs in np.random.default_rng(0).choice(
        [-1.0, 1.0], (2, unit_vectors.shape[1])
    ):
        spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
        unit_vectors = spectrum.real - spectrum.imag
    return unit_vectors.reshape(len(unit_vectors), -1, BLOCK_DIMS)


def build_quantized_chains(blocks: np.ndarray, start_block: int) -> np.ndarray:
    """Concatenate a block with its successors in the ring and quantize the coordinates to 16 bits."""
    block_indices = (
        start_block + np.arange(min(CHAIN_LENGTH, blocks.shape[1]))
    ) % blocks.shape[1]
    return np.rint(
        blocks[:, block_indices].reshape(len(blocks), -1) * _QUANTIZATION_SCALE
    ).astype("<i2")


def squared_distance_bound(
    threshold: float, n_blocks: int, prefix_length: int = 1
) -> float:
    """Return the maximum squared distance allowed over ``prefix_length`` consecutive blocks."""
    return (
        np.sqrt(max(2 - 2 * threshold, 0) * prefix_length / n_blocks)
        + _QUANTIZATION_MARGIN
    ) ** 2 + 1e-6


def assign_cells(
    plane_offsets: np.ndarray, squared_radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each replica's row index, cell and home-cell flag, given signed distances to the splitting planes.

    A vector is replicated only to cells within the radius that precede its home cell, so no pair is compared twice.
    """
    bit_masks = 1 << np.arange(plane_offsets.shape[1])
    crossed_planes = np.arange(1 << len(bit_masks))[:, None] & bit_masks > 0
    rows, flip_masks = np.nonzero(plane_offsets**2 @ crossed_planes.T <= squared_radius)
    home_cells = ((plane_offsets > 0) @ bit_masks)[rows]
    is_needed = home_cells ^ flip_masks <= home_cells
    return (
        rows[is_needed],
        (home_cells ^ flip_masks)[is_needed],
        flip_masks[is_needed] == 0,
    )


def range_join(
    chains: np.ndarray,
    home_rows: np.ndarray,
    partner_rows: np.ndarray,
    squared_radius: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that are within the radius in the first block of their chains.

    Home rows are split as in a k-d tree, pruning partner rows that are too far from each node's bounding box.
    """
    points = chains[:, :BLOCK_DIMS].astype(np.float32) / _QUANTIZATION_SCALE
    half_squared_norms = (points**2).sum(axis=1) / 2
    stack = [(home_rows, partner_rows)] if len(home_rows) else []
    while stack:
        home_rows, partner_rows = stack.pop()
        home_points = points[home_rows]
        partner_points = points[partner_rows]
        box_min = home_points.min(axis=0)
        box_max = home_points.max(axis=0)
        deltas = partner_points - np.clip(partner_points, box_min, box_max)
        partner_rows = partner_rows[
            np.einsum("ij,ij->i", deltas, deltas) <= squared_radius
        ]
        if len(home_rows) > _LEAF_SIZE:
            sorted_rows = home_rows[
                np.argsort(home_points[:, home_points.std(axis=0).argmax()])
            ]
            stack.extend(
                (half, partner_rows) for half in np.array_split(sorted_rows, 2)
            )
        elif len(partner_rows):
            lower_bounds = half_squared_norms[home_rows, None] - np.float32(
                squared_radius / 2
            )
            within_radius = (
                home_points @ points[partner_rows].T - half_squared_norms[partner_rows]
                >= lower_bounds
            )
            row, column = np.divmod(np.flatnonzero(within_radius), len(partner_rows))
            yield home_rows[row], partner_rows[column]


def within_distance_bounds(
    chains: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    threshold: float,
    n_blocks: int,
) -> np.ndarray:
    """Return a mask of the pairs that satisfy the distance bound for every prefix of the chain."""
    chain_length = chains.shape[1] // BLOCK_DIMS
    deltas = (
        (chains[left_rows].astype(np.float32) - chains[right_rows])
        / _QUANTIZATION_SCALE
    ).reshape(len(left_rows), chain_length, BLOCK_DIMS)
    prefix_squared_distances = np.einsum("ijk,ijk->ij", deltas, deltas).cumsum(axis=1)
    return (
        prefix_squared_distances
        <= [
            squared_distance_bound(threshold, n_blocks, i + 1)
            for i in range(chain_length)
        ]
    ).all(axis=1)
