"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

OBJECT_STORE_SCHEMES_KEY = "spark.forecourt.objectStoreSchemes"
# URI schemes of Hadoop's object store connectors. The setting above overrides this list.
_DEFAULT_OBJECT_STORE_SCHEMES = "s3,s3a,s3n,gs,wasb,wasbs,abfs,abfss,oss,cosn,obs"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names, sorted, except those Spark treats as hidden. Empty if the folder doesn't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def signature(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a short fingerprint of the files' full paths, sizes and modification times."""
    if not paths:
        return "0 files"
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    count, digest = (
        spark.read.load(list(paths), "binaryFile").agg(F.count("*"), digest).first()
    )
    return f"{count} files, digest {digest}"


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder and its subfolders."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Read column names from a Parquet footer without a Spark job. Return None unless the path has exactly one file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = file_system.listStatusIterator(hadoop_path)
    visible = []
    while len(visible) < 2 and entries.hasNext():
        entry = entries.next()
        if not entry.getPath().getName().startswith(("_", ".")):
            visible.append(entry)
    if len(visible) != 1 or not visible[0].isFile():
        return None
    parquet = spark._jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromStatus(visible[0], file_system.getConf())
    )
    try:
        schema = reader.getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]
    finally:
        reader.close()


def is_on_object_store(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on an object store, where renames copy and new files appear atomically on close."""
    schemes = spark.conf.get(OBJECT_STORE_SCHEMES_KEY, _DEFAULT_OBJECT_STORE_SCHEMES)
    return _get_filesystem_and_path(spark, path)[
        0
    ].getUri().getScheme() in schemes.split(",")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, target_path = _get_filesystem_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def make_staging_path(path: str) -> str:
    """Return a unique, hidden sibling of ``path`` for staging its content."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    return f"{folder}{separator}_draft-{name}-{uuid.uuid4().hex}"


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    if exists(spark, path):
        raise FileExistsError(path)
    write_path = path if is_on_object_store(spark, path) else make_staging_path(path)
    file_system, hadoop_path = _get_filesystem_and_path(spark, write_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if write_path != path:
        rename(spark, write_path, path)


class ManagedFolder:
    """A new, uniquely named folder inside ``parent``. All file deletion goes through this class."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = f"{prefix}{uuid.uuid4()}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._located = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._located)

    def close(self) -> None:
        self._file_system.delete(self._located, True)
        self._file_system.cancelDeleteOnExit(self._located)


class TemporaryFolder(ManagedFolder):
    """A folder that is deleted on close or when the session ends."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._file_system.deleteOnExit(self._located)
