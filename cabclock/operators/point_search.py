"""In-memory nearest-neighbour search over the pickups and places of a single task.

This module is pickled by value and sent to the executors, so it imports nothing from the package.
"""

import numpy as np

_DISTANCE_BATCH_SIZE = 16_000


def find_nearest_sites(points: np.ndarray, sites: np.ndarray, tolerance: float):
    """Return index pairs of each point and its nearest site, including ties within ``tolerance``.

    The points are repeatedly split in half along their widest axis. Each half prunes its sites by
    the triangle inequality until few enough remain to compute all pairwise distances.
    """
    matches = []
    stack = [(np.arange(len(points)), np.arange(len(sites)))]
    while stack:
        point_idx, site_idx = stack.pop()
        coords = np.ascontiguousarray(points[point_idx].T)
        low, high = coords.min(axis=1), coords.max(axis=1)
        centre_dist = np.linalg.norm(sites[site_idx] - (low + high) / 2, axis=1)
        site_idx = site_idx[
            centre_dist <= centre_dist.min() + np.linalg.norm(high - low) + tolerance
        ]
        if len(point_idx) > 1 and len(point_idx) * len(site_idx) > _DISTANCE_BATCH_SIZE:
            sorted_idx = point_idx[coords[(high - low).argmax()].argsort()]
            stack += [(half, site_idx) for half in np.array_split(sorted_idx, 2)]
        else:
            deltas = (
                np.subtract.outer(*axis) for axis in zip(sites[site_idx].T, coords)
            )
            distances = np.sqrt(sum(delta * delta for delta in deltas))
            site_pos, point_pos = np.nonzero(
                distances <= distances.min(axis=0) + tolerance
            )
            matches.append(np.stack([point_idx[point_pos], site_idx[site_pos]]))
    pairs = np.hstack(matches)
    return pairs[:, pairs[0].argsort()]
