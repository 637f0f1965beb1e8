"""State management for iterative jobs, with storage use that does not grow with the number of iterations."""

from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from lexmill.plans.staging import get_shared_folder
from lexmill.sources.folders import remove_checkpoint

STEPS_PER_CHECKPOINT = 12


class Steps:
    """Persists the latest ``state`` on the executors and periodically checkpoints it to shared storage.

    Losing an executor means recomputing the steps since the last checkpoint. Spark cleans up old shuffle files and
    checkpoints only when the driver runs garbage collection, so each new checkpoint removes them explicitly. With
    ``keep_checkpoints``, checkpoints are retained so that any earlier state can be recomputed.
    """

    def __init__(self, spark: SparkSession, state: RDD, keep_checkpoints: bool = False):
        get_shared_folder(spark)
        self.state = state
        self._spark = spark
        self._keep_checkpoints = keep_checkpoints
        self._trials, self._saved = [], None

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_) -> None:
        self.state.unpersist()
        self._clear()

    def attempt(self, candidate: RDD) -> RDD:
        """Persist a candidate for the next state. Materialize it with an action before calling ``accept``."""
        if self._trials and self._trials[-1] is not self.state:
            self._trials[-1].unpersist()
        self._trials.append(candidate.persist(StorageLevel.MEMORY_AND_DISK))
        return candidate

    def accept(self) -> None:
        """Promote the latest candidate to the current state."""
        previous_state, self.state = self.state, self._trials[-1]
        if len(self._trials) >= STEPS_PER_CHECKPOINT:
            # Derive a new RDD, because Spark only checkpoints RDDs that no job has computed yet.
            self.state = self.state.mapPartitions(iter, True).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            self.state.checkpoint()
            self.state.count()
            self._clear()
            self._saved = self.state
        previous_state.unpersist()

    def _clear(self) -> None:
        # Persist again to bound the cleanup: Spark walks every lineage path until it reaches an RDD marked as
        # persisted, and each step doubles the number of paths.
        for candidate in self._trials:
            candidate.persist(StorageLevel.MEMORY_AND_DISK).cleanShuffleDependencies(
                blocking=True
            )
        for candidate in self._trials:
            candidate.unpersist()
        if self._saved and not self._keep_checkpoints:
            remove_checkpoint(self._spark, self._saved)
        self._trials, self._saved = [], None
