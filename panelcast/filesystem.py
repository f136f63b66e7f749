"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from collections.abc import Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by a local path or a URI such as ``hdfs://`` or ``s3a://``."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, using Spark's default scheme if the path has none."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.getFileStatus(path).isDirectory()

    def is_empty(self) -> bool:
        """Return whether this is an empty directory."""
        fs, path = self._resolve()
        return len(fs.listStatus(path)) == 0

    def children(self, folders_only: bool = False) -> list["Location"]:
        """List this directory's entries sorted by name, or return ``[]`` if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        matching = (
            entry for entry in entries if not folders_only or entry.isDirectory()
        )
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in matching)
        ]

    def read_text(self) -> str:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self) -> str:
        """Read the first non-empty line of a plain or compressed text file, stripping any BOM."""
        fs, path = self._resolve()
        jvm = self.spark._jvm
        codec_factory = getattr(
            jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(fs.getConf()).getCodec(path)
        stream = codec.createInputStream(fs.open(path)) if codec else fs.open(path)
        with closing(
            getattr(jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        ) as reader:
            lines = iter(getattr(jvm, "java.io.BufferedReader")(reader).readLine, None)
            return next(
                filter(None, (line.removeprefix("\ufeff") for line in lines)), ""
            )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def create(self, start: str | bytes = "", parts: Iterable["Location"] = ()) -> None:
        """Write ``start`` and then the contents of ``parts`` to this file, which must not exist."""
        fs, path = self._resolve()
        copy_bytes = self.spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(fs.create(path, False)) as target:
            target.write(start.encode() if isinstance(start, str) else start)
            for part in parts:
                part_fs, part_path = part._resolve()
                with closing(part_fs.open(part_path)) as source:
                    copy_bytes(source, target, _COPY_BUFFER_BYTES)

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does."""
        fs, path = self._resolve()
        return fs.hasPathCapability(path, "fs.capability.paths.concat")

    def concatenate(self, parts: Sequence["Location"]) -> None:
        """Natively concatenate ``parts`` into this new file, removing the source files.

        The parts must be non-empty and in the same directory.
        """
        fs, path = self._resolve()
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        sources = self.spark.sparkContext._gateway.new_array(path_class, len(parts))
        for i, part in enumerate(parts):
            sources[i] = fs.makeQualified(path_class(part.path))
        # HDFS concat requires the sources and the target to be in the same directory.
        temp_path = sources[0].suffix(".joined")
        fs.create(temp_path, False).close()
        fs.concat(temp_path, sources)
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise OSError(f"Cannot create {self.path}.")

    def create_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
