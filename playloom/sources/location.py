"""Path operations and small JSON document I/O for any file system that Spark supports."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

# These options round-trip any string, including leading/trailing whitespace and line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def validate_folder_name(name: str) -> str:
    """Validate a caller-supplied directory name to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} must consist of letters, digits, '_', '.' and '-'")
    return name


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved with the session's Hadoop configuration just as Spark's readers do."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    def hadoop_path(self):
        """Return the JVM ``FileSystem`` and ``Path`` for this location."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        file_system, path = self.hadoop_path()
        return file_system.makeQualified(path).toString()

    @property
    def real_uri(self) -> str:
        """The physical URI of an existing path, resolved through any mount table that tasks can't access."""
        file_system, path = self.hadoop_path()
        return file_system.resolvePath(path).toString()

    def exists(self) -> bool:
        file_system, path = self.hadoop_path()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory doesn't exist."""
        file_system, path = self.hadoop_path()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> str:
        """Create the directory and return its physical URI."""
        file_system, path = self.hadoop_path()
        file_system.mkdirs(path)
        return self.real_uri

    def move_to(self, target: Location) -> None:
        file_system, path = self.hadoop_path()
        if not file_system.rename(path, target.hadoop_path()[1]):
            raise OSError(f"could not move {self} to {target}")

    def write_json(self, document: dict[str, Any]) -> None:
        content = json.dumps(document, indent=2).encode()
        file_system, path = self.hadoop_path()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> dict[str, Any] | None:
        """Return the parsed JSON document, or ``None`` if it is missing or partially written."""
        file_system, path = self.hadoop_path()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        finally:
            stream.close()

    def write(
        self,
        rows: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options,
    ) -> int:
        """Write a table to this location, overwriting any previous output, and return the row count.

        Raises ``FileExistsError`` without modifying the directory if it contains anything other than table output.
        """
        output_prefixes = ("part-", *(f"{column}=" for column in partition_by))
        if unexpected_names := [
            name for name in self.names() if not name.startswith(output_prefixes)
        ]:
            raise FileExistsError(
                f"{self} holds {unexpected_names[0]!r}, which is not part of an output table"
            )
        observation = Observation()
        writer = (
            rows.observe(observation, count("*").alias("rows"))
            .write.mode("overwrite")
            .format(file_format)
        )
        writer = writer.options(
            partitionOverwriteMode="static",
            **_with_format_defaults(file_format, options),
        )
        writer.save(self.path, partitionBy=list(partition_by))
        return observation.get["rows"]

    def read(
        self, schema: StructType | str, file_format: str = "parquet", **options
    ) -> DataFrame:
        """Read the table at this location with an explicit schema."""
        reader = self.spark.read.schema(schema).format(file_format)
        return reader.options(**_with_format_defaults(file_format, options)).load(
            self.path
        )


def _with_format_defaults(file_format: str, options: dict[str, Any]) -> dict[str, Any]:
    return {**CSV_OPTIONS, **options} if file_format == "csv" else options
