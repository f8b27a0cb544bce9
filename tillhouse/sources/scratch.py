"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.storage import Folder, escape_glob

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("early_removal", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared checkpoint directory, kept by default until the application exits.

    The checkpoint directory may be unset only in local mode, which falls back to the local temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    parent = Folder(spark, checkpoint_dir or f"file:{tempfile.gettempdir()}")
    return parent.create_temporary(f"tillhouse-{purpose}", _cleanup_stack.get())


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so long-running streams do not accumulate them."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize(
    df: DataFrame, max_inline_rows: int = 20_000, max_input_bytes: int = 128 << 20
) -> DataFrame:
    """Materialize ``df`` like ``checkpoint_to_scratch``, but skip the write for small results such as file lists.

    Results of up to ``max_inline_rows`` rows are inlined in the query plan. This is attempted only if the input is
    small enough to reread when the result exceeds that limit. Neither path adds a broadcast hint: the optimizer
    knows the result's actual size and broadcasts it only if it is within the session's threshold.
    """
    if _estimate_input_bytes(df) <= max_input_bytes:
        head = df.limit(max_inline_rows + 1).toArrow()
        if head.num_rows <= max_inline_rows:
            return df.sparkSession.createDataFrame(head, df.schema)
    return checkpoint_to_scratch(df)


def _estimate_input_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
