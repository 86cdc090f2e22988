"""Arrow IPC (Feather v2) files written and read by Spark tasks.

Spark has no built-in Arrow IPC data source.  Writing: every task streams its
Arrow record batches into one file of the target folder; a table beside them lists
the files of the tasks that finished.  Reading: the listed files are spread
over tasks, and only the requested columns are read from them.  The folder must be on storage every executor can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.ipc as ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.common import store
from ..shipping import ship_by_value

ship_by_value(__name__)

_LISTING = "_files"


def to_pyarrow_path(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a Spark-style location (``file:/x``, ``/x``, ``s3a://b/x`` ...)."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """A file listing with a task for each file; so few bytes would else end up in one task."""
    return files.repartition(max(1, files.count()))


def write_arrow_ipc(df: DataFrame, folder: str) -> str:
    """Write every row of ``df`` as Arrow IPC files below ``folder`` (one per non-empty task)."""
    fs, base = to_pyarrow_path(folder)
    fs.create_dir(base, recursive=True)
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyspark
        task_fs, task_base = to_pyarrow_path(folder)
        part = pyspark.TaskContext.get().partitionId()
        writer = None
        rows = 0
        # A name for each attempt: two speculative ones never write to the same file.
        name = f"{task_base}/part-{part:05d}-{uuid.uuid4().hex[:8]}.arrow"
        for batch in batches:
            if writer is None:
                sink = task_fs.open_output_stream(name)
                writer = ipc.new_file(sink, batch.schema)
            writer.write_batch(batch)
            rows += batch.num_rows
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "rows": [rows]})

    store(df.mapInArrow(write, "file string, rows bigint"), f"{folder}/{_LISTING}")
    return folder


def read_arrow_ipc(spark: SparkSession, folder: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read only ``columns`` (typed as in ``schema``) from the Arrow IPC files of ``folder``."""
    files = spark.read.parquet(f"{folder}/{_LISTING}").select("file")
    wanted = T.StructType([schema[c] for c in columns])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listing in batches:
            for path in listing.column("file").to_pylist():
                task_fs, p = to_pyarrow_path(path)
                with task_fs.open_input_file(p) as handle:
                    names = ipc.open_file(handle).schema.names
                    chosen = ipc.IpcReadOptions(included_fields=[names.index(c) for c in columns])
                    reader = ipc.open_file(handle, options=chosen)
                    for i in range(reader.num_record_batches):
                        yield reader.get_batch(i).select(columns)

    return one_task_each(files).mapInArrow(read, wanted)
