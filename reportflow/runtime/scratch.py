"""Working space in the folder that all machines share, named by ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reportflow.runtime.location import Location, escape_glob_path
from reportflow.runtime.session import temporary_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[str, str] = {}
_temporary_scratch_root: ContextVar[str | None] = ContextVar(
    "passing_root", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="reportflow-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique output path under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the application or enclosing ``passing_scratch`` block exits."""
    return f"{_temporary_scratch_root.get() or _get_scratch_root(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    The files last until the application or enclosing ``passing_scratch`` block exits. Lineage is
    truncated, so losing an executor does not repeat the computation or its side effects.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob_path(path))


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect ``aggregates`` as observed metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope scratch storage to this block and delete it on exit.

    Yields a ``materialize`` function for results that must outlive the block.
    """
    root = f"{_get_scratch_root(spark)}/{uuid.uuid4().hex}"
    outer_context = copy_context()
    with Location(spark, root).as_passing_folder():
        token = _temporary_scratch_root.set(root)
        try:
            yield lambda rows: outer_context.run(materialize, rows)
        finally:
            _temporary_scratch_root.reset(token)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each step's shuffle files once its result is written.

    Peak disk usage of a multi-step job is then that of its largest step, rather than the sum of all steps.
    """
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _get_scratch_root(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _scratch_roots:
        root = f"{shared_folder}/scratch-{uuid.uuid4().hex}"
        Location(spark, root).create_temporary_folder()
        _scratch_roots[shared_folder] = root
    return _scratch_roots[shared_folder]
