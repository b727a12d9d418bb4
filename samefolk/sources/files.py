"""Driver-side file operations. These use the Hadoop FileSystem API, as Spark's readers do."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names in ``directory`` matching the glob ``pattern``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new UTF-8 file using ``create_file``."""
    create_file(spark, path, text.encode("utf-8"))


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved against Spark's default file system and working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
