"""A shared driver memory budget for MLlib fits.

An MLlib optimizer keeps dozens of copies of its model on the driver, and hyperparameter searches run many fits
concurrently from nested thread pools. Each fit therefore reserves its memory first, blocking until enough is free.
"""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from lexmill.plans.lookups import get_driver_heap_bytes

MODEL_BYTES_SETTING = "spark.lexmill.modelBytes"

# L-BFGS keeps 20 history vectors. The rest covers its current and previous state, the line search, the feature
# statistics, the broadcast coefficients and the gradients returned by tasks.
_OPTIMIZER_MEMORY_FACTOR = 40


class _MemoryReservations:
    """Tracks bytes reserved by threads. New requests queue behind a waiting thread, so large fits do not starve."""

    def __init__(self):
        self._turn = threading.Lock()
        self._changed = threading.Condition()
        self._taken = 0

    @contextmanager
    def hold(self, num_bytes: int, budget: int) -> Iterator[None]:
        with self._turn, self._changed:
            self._changed.wait_for(lambda: self._taken + num_bytes <= budget)
            self._taken += num_bytes
        try:
            yield
        finally:
            with self._changed:
                self._taken -= num_bytes
                self._changed.notify_all()


_reservations = _MemoryReservations()


def get_memory_budget(spark: SparkSession) -> int:
    """Return the configured byte budget shared by all running fits, defaulting to half of the driver heap."""
    return int(
        spark.conf.get(MODEL_BYTES_SETTING, str(get_driver_heap_bytes(spark) // 2))
    )


def estimate_optimizer_bytes(num_coefficients: int) -> int:
    """Estimate the driver memory MLlib needs to fit the given number of coefficients."""
    return 8 * _OPTIMIZER_MEMORY_FACTOR * num_coefficients


def reserve_memory(
    spark: SparkSession, num_bytes: int, description: str
) -> AbstractContextManager[None]:
    """Reserve ``num_bytes`` for a ``with`` block, waiting until they are free. Raise if they exceed the whole budget.

    Wrap a single fit only. Wrapping code that also reserves memory can deadlock.
    """
    budget = get_memory_budget(spark)
    if num_bytes > budget:
        raise ValueError(
            f"Fitting {description} takes {num_bytes} bytes on the driver, and {MODEL_BYTES_SETTING} allows {budget}. "
            "Raise it together with the driver's memory, or choose a smaller model."
        )
    return _reservations.hold(num_bytes, budget)
