"""Path utilities backed by the same Hadoop FileSystem that Spark uses for each path."""

import re
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from blotter.errors import InputError

_WILDCARD_PATTERN = r"[\\*?\[\]{}]"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark and ``matching`` treat the path literally."""
    return re.sub(_WILDCARD_PATTERN, r"\\\g<0>", path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def decode_uri_sql(uri: str) -> str:
    """Build SQL to decode percent-encoded characters, such as ``%20``, in a file URI."""
    return f"url_decode(replace({uri}, '+', '%2B'))"


def list_input_files(df: DataFrame) -> DataFrame:
    """Return each input ``file`` of ``df`` as a ``_metadata``-style URI, including empty files.

    The list stays in the JVM, which already holds Spark's own file listing.
    """
    spark = df.sparkSession
    input_files = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toSeq()
    )
    file_uris = DataFrame(
        spark._jsparkSession.createDataset(input_files, _get_string_encoder(spark)),
        spark,
    )
    return file_uris.selectExpr(r"regexp_replace(value, r'^(\w+):///', '$1:/') AS file")


def list_underscore_paths(spark: SparkSession, path: str) -> list[str]:
    """List underscore-prefixed files and folders at or below ``path``, which Spark ignores."""
    hidden_paths = matching(
        spark, path if re.search("(^|/)_[^/]*$", path) else f"{path}/_*"
    )
    while exists(spark, f"{path}/[^._]*/*"):
        path = f"{path}/[^._]*"
        hidden_paths += matching(spark, f"{path}/_*")
    return hidden_paths


def load_files(reader: DataFrameReader, file_uris: DataFrame) -> DataFrame:
    """Read the files listed in ``file_uris``, a single column of ``_metadata.file_path`` values.

    The path list is passed from the query to the reader without leaving the JVM.
    """
    spark = file_uris.sparkSession
    escaped_path = (
        rf"regexp_replace({decode_uri_sql('file')}, r'{_WILDCARD_PATTERN}', r'\\$0')"
    )
    paths = file_uris.toDF("file").distinct().selectExpr(escaped_path)
    java_paths = getattr(paths._jdf, "as")(_get_string_encoder(spark)).collectAsList()
    return DataFrame(
        reader._jreader.load(spark._jvm.PythonUtils.toSeq(java_paths)), spark
    )


def _get_string_encoder(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def ensure_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Ensure that overwriting ``folder`` can only replace this library's own output.

    A new folder gets a sibling marker file. An existing folder without one raises ``InputError``.
    """
    fs, hadoop_path = _resolve_path(spark, folder)
    parent, name = fs.makeQualified(hadoop_path).toString().rsplit("/", 1)
    _, marker = _resolve_path(spark, f"{parent}/_{name}.blotter")
    if fs.exists(marker):
        return
    if fs.exists(hadoop_path):
        raise InputError(
            f"{folder} exists and is not earlier output; it is left as it is."
        )
    fs.createNewFile(marker)


class TemporaryFolder:
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._system, self._location = _resolve_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.path = self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Recursively delete the temporary folder."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
