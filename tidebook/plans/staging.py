"""Materialization of intermediate results in the shared checkpoint directory, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidebook.files import HadoopDirectory

_staging_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tidebook-"))
    return context.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tidebook/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to Parquet and read it back, to avoid computing it more than once.

    This truncates the lineage like a checkpoint. Using Parquet also enables column pruning and gives the optimizer
    the actual data size.
    """
    return _write(df, _new_scoped_path(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete any intermediate results that it materialized."""
    location = _new_scoped_path(spark)
    with staging_scope():
        return _write(build_df(), location)


def _new_scoped_path(spark: SparkSession) -> str:
    location = new_staging_path(spark, "stage")
    if scope := _staging_scope.get():
        parent, _, name = location.rpartition("/")
        scope.callback(HadoopDirectory(spark, parent).remove, name)
    return location


def _write(df: DataFrame, location: str) -> DataFrame:
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete everything that `materialize` wrote inside the block. Results must be consumed before then."""
    with ExitStack() as scope:
        scope.callback(_staging_scope.reset, _staging_scope.set(scope))
        yield
