"""Adding computed columns to a DataFrame batch by batch, in Python workers that know this package."""

import re
import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import types as T

from candlekit.session import fresh_workspace


def ship_package(spark):
    """Send this package to the executors, once per application.

    Workers then import it like an installed one, so what a module keeps between tasks (word
    caches, automata) is kept. Call it before building a step that runs the package's functions.
    """
    _ship(spark.sparkContext.applicationId, spark.sparkContext)


@lru_cache(maxsize=None)
def _ship(_application, context):
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
    context.addPyFile(archive)


def working_folder(spark, label):
    """A new folder for one run's tables, below the shared checkpoint folder the session names.

    Where none is named, a run in a single process gets a temporary one; on a cluster that is an error.
    """
    try:
        return fresh_workspace(spark, label)
    except RuntimeError:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())
        return fresh_workspace(spark, label)


def giving_back(step):
    """The same Arrow step, after which a worker gives back the memory that Arrow and the C library keep for later use.

    Workers serve one step after another, so what each of them kept would add up.
    """

    def run(batches):
        yield from step(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def add_columns(docs, fields, compute, rows=2000):
    """Append columns that ``compute`` derives from each Arrow record batch.

    ``fields`` is a DDL string such as ``"score double"``; ``compute(batch)`` returns one Arrow
    array per field. Columns of the input with an output's name are replaced; all others, and
    the number of rows, stay as they are. ``rows`` bounds what is worked on at a time.
    """
    ship_package(docs.sparkSession)
    added = T.StructType.fromDDL(fields)
    kept = [c for c in docs.columns if c not in added.names]
    schema = T.StructType([*docs.select(*(docs[c] for c in kept)).schema, *added])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *compute(part)], [*kept, *added.names])

    return docs.mapInArrow(giving_back(run), schema)
