"""Restore delivered CSV files from the archive table."""

import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from blotter.sources import filesystem


def restore_files(archive: DataFrame, folder: str) -> str:
    """Write each ``csv_text`` to ``<folder>/<file_no>.csv``, byte for byte, and return the folder.

    Spark's writers cannot set file names, so tasks write through Arrow's filesystem API. Each file
    is written to a hidden temporary path and then renamed, so readers never see partial files and
    task retries are idempotent.
    """
    location = filesystem.qualify_path(archive.sparkSession, folder)
    uri = quote(location, safe=":/@").replace("s3a://", "s3://", 1)

    def write_files(batches):
        fs, path = FileSystem.from_uri(uri)
        for batch in batches:
            for file_no, text in zip(batch["file_no"].to_pylist(), batch["csv_text"]):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{path}/{file_no}.csv")
            yield batch.select(["file_no"])

    filesystem.make_folder(archive.sparkSession, folder)
    written_files = archive.select("file_no", "csv_text").mapInArrow(
        write_files, "file_no BIGINT"
    )
    written_files.write.save(format="noop", mode="append")
    return folder
