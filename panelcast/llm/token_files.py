"""Write a corpus as seekable token files and read back all or selected documents.

Tasks write directly to shared storage, using file names unique to each task attempt. A file is
visible only if it is listed in the manifest, which Spark commits from successful attempts, and the
manifest is visible only once its version is complete. A lost executor therefore leaves at most an
orphaned file that is never read.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.filesystem import Location
from panelcast.llm.batches import utf8_bytes
from panelcast.llm.seekable import TokenFileReader, TokenFileWriter
from panelcast.llm.tokens import Encoding
from panelcast.llm.workers import prepare_workers
from panelcast.runtime import materialize, create_local_df
from panelcast.sources.versions import get_current_version, new_version

TOKENS_PER_FILE = 1 << 26
DOCUMENTS_PER_FILE = 1 << 17

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "part": pa.int32(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()}
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI, mapping Hadoop's ``s3a`` to ``s3``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass(frozen=True)
class TokenFiles:
    """Token files stored under ``folder``, which must be accessible to both Spark and Arrow."""

    folder: Location

    def write(
        self, docs_df: DataFrame, encoding: Encoding, file_tokens: int = TOKENS_PER_FILE
    ) -> None:
        """Tokenize all documents and publish them as a new version, sorted by ascending ``doc_id``.

        Null ids sort first, and ties are broken by text hash. An empty text is encoded as just the
        end id. Files roll over once they reach ``file_tokens`` tokens; documents are never split.
        """
        spark = docs_df.sparkSession
        prepare_workers(spark)
        id_bytes = 2 if encoding.largest_id() < 1 << 16 else 4
        sorted_df = docs_df.select(
            F.col("doc_id").cast("bigint"), utf8_bytes().alias("text")
        ).orderBy("doc_id", F.xxhash64("text"))
        with new_version(self.folder) as version:
            write_partition = partial(
                _write_files, (version / "files").uri, encoding, id_bytes, file_tokens
            )
            files_df = materialize(
                sorted_df.mapInArrow(
                    write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
                )
            )

            # Each partition's global offset is the token count of all preceding partitions.
            token_counts = dict(
                sorted(files_df.groupBy("part").sum("n_tokens").collect())
            )
            offsets = zip(
                token_counts, accumulate(token_counts.values(), initial=0), strict=False
            )
            offsets_df = create_local_df(spark, offsets, "part int, shift bigint")
            manifest_df = files_df.join(F.broadcast(offsets_df), "part").select(
                "file",
                (F.col("start") + F.col("shift")).alias("start"),
                "n_tokens",
                "doc_ids",
            )
            manifest_df.write.parquet((version / "manifest").path)

    def read(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Read the ``doc_id``, ``start`` and binary ``token_ids`` of each document.

        ``start`` is the document's global token offset. If ``doc_ids_df`` is given, only the frames
        matching its ``doc_id`` column are fetched and decompressed, and unknown ids are ignored.
        Reading a corrupt frame fails the job.
        """
        version = get_current_version(self.folder)
        prepare_workers(version.spark)
        manifest_df = version.spark.read.parquet((version / "manifest").path)
        if doc_ids_df is None:
            frames = F.lit(None).cast("array<int>")
            requests_df = manifest_df.select("file", "start", frames.alias("frames"))
        else:
            requests_df = (
                manifest_df.select(
                    "file", "start", F.posexplode("doc_ids").alias("frame", "doc_id")
                )
                .join(doc_ids_df.select("doc_id"), "doc_id", "left_semi")
                .groupBy("file", "start")
                .agg(F.sort_array(F.collect_list("frame")).alias("frames"))
            )
        read_partition = partial(_read_files, (version / "files").uri)
        partitioned_df = requests_df.repartitionByRange(
            max(1, manifest_df.count()), "start"
        )
        return partitioned_df.mapInArrow(
            read_partition, from_arrow_schema(_DOCUMENTS_SCHEMA)
        )


def _write_files(
    uri: str,
    encoding: Encoding,
    id_bytes: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition and yield a manifest row for each output file."""
    fs, directory = _resolve_filesystem(uri)
    fs.create_dir(directory)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    token_offset = 0
    documents = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), encoding.encode(batch["text"]), strict=True)
        for batch in batches
    )
    for file_index, first_doc in enumerate(documents):
        file_name = f"{partition_id:06d}-{file_index:04d}-{attempt_id}.tokens.zst"
        with fs.open_output_stream(
            f"{directory}/{file_name}", None, buffer_size=1 << 20
        ) as stream:
            writer = TokenFileWriter(stream, id_bytes)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(doc_id, np.frombuffer(token_ids, "<u4"))
                if (
                    writer.tokens >= file_tokens
                    or len(writer.doc_ids) >= DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        manifest_row = (
            file_name,
            partition_id,
            token_offset,
            writer.tokens,
            writer.doc_ids,
        )
        yield pa.record_batch(
            [[value] for value in manifest_row], schema=_MANIFEST_SCHEMA
        )
        token_offset += writer.tokens


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_filesystem(uri)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{directory}/{request['file']}") as file:
            reader = TokenFileReader(file)
            frames = np.array(request["frames"] or range(len(reader.doc_ids)))
            for frame_indices, documents in reader.read(frames):
                token_offsets = request["start"] + reader.starts[frame_indices]
                token_ids = [ids.astype("<u4").tobytes() for ids in documents]
                columns = [reader.doc_ids.take(frame_indices), token_offsets, token_ids]
                yield pa.record_batch(columns, schema=_DOCUMENTS_SCHEMA)
