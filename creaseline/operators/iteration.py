"""Fixed-point style loops over DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from creaseline.operators.partitioning import fits_broadcast
from creaseline.session import materialize_checkpoint

CHECKPOINT_INTERVAL = 5


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times. It should join its input once and add no keys.

    Checkpoints truncate lineage and limit recomputation when an executor is lost. A small state
    is broadcast and checkpointed at every step, so all steps reuse the same generated code. For a
    large state, several steps run as one plan and reuse the shuffle of the other side of the join.
    """
    can_broadcast = fits_broadcast(state)
    for iteration in range(1, iterations + 1):
        state = step(broadcast(state) if can_broadcast else state)
        if (
            can_broadcast
            or iteration % CHECKPOINT_INTERVAL == 0
            or iteration == iterations
        ):
            state = materialize_checkpoint(state)
    return state
