"""Split a task's rows into size-bounded chunks for processing one at a time."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split ``sizes`` into slices that each total under ``max_size``, ignoring their first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // max_size)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )
