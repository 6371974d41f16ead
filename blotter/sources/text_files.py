"""Write one text file per source, scaling to a large number of sources."""

import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from blotter.sources import filesystem

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that Spark escapes in partition folder names.
_RESERVED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def write_file_per_source(lines: DataFrame, folder: str, order_by: str) -> None:
    """Overwrite ``folder`` with one file of ``record`` values per ``source=<source>`` subfolder.

    All ``lines`` for a source must be in the same partition. Each file is written atomically, and
    the output is complete once ``_SUCCESS`` exists.

    On a local or mounted disk, Hadoop without its native library spawns three processes per file
    just to set permissions. To avoid that, tasks write such files directly, and Spark's writer
    only replaces the folder before they start and adds the success marker after they finish.
    """
    spark = lines.sparkSession
    filesystem.ensure_safe_overwrite(spark, folder)
    lines = lines.sortWithinPartitions("source", order_by).select("source", "record")
    scheme, path = filesystem.qualify_path(spark, folder).split(":", 1)
    if scheme == "file":
        lines = lines.mapInArrow(
            lambda batches: _write_files(batches, path), lines.schema
        )
    writer = lines.write.options(
        maxRecordsPerFile=0, lineSep="\n", partitionOverwriteMode="static"
    )
    writer.save(folder, "text", "overwrite", partitionBy="source")


def _write_files(
    batches: Iterable[pa.RecordBatch], path: str
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temporary path and rename it, so task retries are idempotent."""
    fs = LocalFileSystem()
    for source, chunks in groupby(_concat_records_by_source(batches), itemgetter(0)):
        folder = f"{path}/source={_RESERVED_CHARS_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', source)}"
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as stream:
            for _, text in chunks:
                stream.write(text.as_buffer())
                stream.write(b"\n")
        fs.move(temp_path, f"{folder}/part-00000.txt")
    return iter(())


def _concat_records_by_source(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Scalar]]:
    """Yield each source and its newline-joined records, batch by batch."""
    for batch in filter(len, batches):
        sources = pc.run_end_encode(batch["source"])
        records = batch["record"]
        by_source = pa.ListArray.from_arrays(
            [0, *sources.run_ends.to_pylist()], records
        )
        texts = pc.binary_join(by_source, pa.scalar("\n", records.type))
        yield from zip(sources.values.to_pylist(), texts)
