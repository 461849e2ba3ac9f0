"""Measures the peak memory allocated by Python and NumPy during a call."""

import tracemalloc
from collections.abc import Callable
from typing import Any


def measure_peak_memory(func: Callable[[], Any]) -> tuple[Any, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
