"""Write and read a corpus as bit-packed token files.

Tasks write files in parallel. File names and contents depend only on the corpus, and each file is renamed into place
only once it is complete, so task retries are idempotent. The manifest, which lists the files, is written last.
"""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from spendloom.llm.arrays import to_binary_array
from spendloom.llm.slices import MAX_SLICES, Block, map_blocks, with_total_before
from spendloom.llm.token_format import TokenFile, required_bit_width, write_token_file
from spendloom.llm.tokenizing import TokenEncoder, read_vocabulary
from spendloom.primitives.folders import Folder
from spendloom.primitives.scratch import SUCCESS_MARKER, stage

MANIFEST = "manifest"

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = 8 << 20,
) -> DataFrame:
    """Write the documents' token ids to a new directory in `doc_id` order, one file per `file_bytes` of text.

    Returns the manifest: one row per `file` with its doc id range, document and token counts, and `start`, its token
    offset in the corpus.

    `output_dir` must be on storage shared by all executors. Each document ends with `end_id`, so empty or null text is
    encoded as that id alone. Null doc ids sort first, ties on `doc_id` are broken by a hash of the text, and duplicate
    rows are kept.
    """
    folder = Folder(docs.sparkSession, output_dir)
    if any(folder.names()):
        raise FileExistsError(f"{output_dir} is not empty")
    folder.create()
    uri = folder.uri()
    vocabulary = read_vocabulary(tokenizer_file)
    bit_width = required_bit_width(
        max(end_id, *Tokenizer.from_str(vocabulary).get_vocab().values()) + 1
    )

    def write_blocks(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(vocabulary, end_id)
        fs, path = _resolve_filesystem(uri)
        for block_id, batch in blocks:
            name = f"tokens-{block_id:012d}.bin"
            doc_ids = batch["doc_id"]
            ids, offsets = encoder.encode(batch["text"])
            temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as sink:
                write_token_file(sink, doc_ids, ids, offsets, bit_width)
            fs.move(temp_path, f"{path}/{name}")
            doc_id_range = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
            yield pa.record_batch(
                {
                    "file": [name],
                    **doc_id_range,
                    "n_documents": [len(batch)],
                    "n_tokens": [len(ids)],
                }
            )

    files = map_blocks(docs, write_blocks, _MANIFEST_SCHEMA, file_bytes)
    return stage(
        with_total_before(files, "file", "n_tokens", "start"), folder / MANIFEST
    )


def read_token_files(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the corpus, `n_tokens`, and `ids` as little-endian uint32."""
    folder = Folder(spark, token_dir)
    if not (folder / MANIFEST).is_marked(SUCCESS_MARKER):
        raise FileNotFoundError(f"{token_dir} holds no finished token files")
    uri = folder.uri()
    manifest = spark.read.parquet((folder / MANIFEST).path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                token_file = TokenFile(source)
                starts, ends = token_file.offsets[:-1], token_file.offsets[1:]
                ids = to_binary_array(token_file.ids(0, ends[-1]), token_file.offsets)
            yield pa.record_batch(
                {
                    "doc_id": token_file.doc_ids,
                    "start": entry["start"] + starts,
                    "n_tokens": ends - starts,
                    "ids": ids,
                }
            )

    n_partitions = min(max(manifest.count(), 1), MAX_SLICES)
    return manifest.repartitionByRange(n_partitions, "file").mapInArrow(
        read_files, _DOCUMENT_SCHEMA
    )
