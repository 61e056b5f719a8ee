"""Read and write token ids as checksummed records, with an offset index for random access.

A dataset directory contains ``records/part-NNNNN.tfrecord`` and a Parquet table ``index``. Each
record (see :mod:`ridegauge.llm.record_format`) stores one document's token ids as little-endian
uint16 if the vocabulary fits, otherwise as uint32.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridegauge.llm import record_format
from ridegauge.llm.common import arrays, tasks
from ridegauge.llm.common.scratch import Scratch
from ridegauge.llm.common.segments import SegmentEncoder
from ridegauge.sources import files

# ``record`` and ``start`` are a document's record number and token offset across all files.
INDEX_SCHEMA = "record long, doc_id long, start long, n_tokens long, part int, offset long, length long"

BYTES_PER_READ_TASK = 32 * 1024 * 1024

_WORD_SEPARATOR = "~"
_WORD_PROBE = "Two  words,\tand 12 more:\nl'été isn't over. "


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode the words as one delimited string, which is much cheaper than tracking offsets."""
    text = f" {_WORD_SEPARATOR} ".join([*words, ""])
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    ids = np.array(encoding.ids, np.int32)
    separators = np.flatnonzero(ids == ids[-1])
    if len(separators) != len(words):
        return _encode_full_texts(tokenizer, pa.array(words))
    return arrays.to_list_array(
        np.delete(ids, separators), np.append(0, separators - np.arange(len(words)))
    )


def _encode_by_word(encoder: SegmentEncoder, texts: pa.Array) -> pa.ListArray:
    words = pc.ascii_split_whitespace(texts)
    return encoder.encode(words.values, words.offsets.to_numpy())


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _make_encoder(
    tokenizer: Tokenizer, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    if not by_word:
        return partial(_encode_full_texts, tokenizer)
    encode = partial(_encode_by_word, SegmentEncoder(partial(_encode_words, tokenizer)))
    probe = pa.array([_WORD_PROBE])
    if not encode(probe).equals(_encode_full_texts(tokenizer, probe)):
        raise ValueError("by_word needs a tokenizer that drops white space")
    return encode


def _resolve_records_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified records URI, so that tasks use the same file system as Spark."""
    fs, records_path = files.locate(spark, f"{path}/records")
    return fs.makeQualified(records_path).toUri().toASCIIString()


def _part_file_name(part: int) -> str:
    return f"part-{part:05}.tfrecord"


@contextmanager
def _atomic_part_writer(uri: str, part: int) -> Iterator[pa.NativeFile]:
    """Write to a unique temporary file, then rename it on success or delete it on failure."""
    fs, directory = FileSystem.from_uri(uri)
    fs.create_dir(directory)
    temp_path = f"{directory}/.{uuid.uuid4().hex}"
    try:
        with fs.open_output_stream(temp_path) as stream:
            yield stream
        fs.move(temp_path, f"{directory}/{_part_file_name(part)}")
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def write_token_records(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write the records in ``doc_id`` order.

    ``tokenizer_file`` is a definition for the tokenizers library; no special tokens are added. If
    the tokenizer drops whitespace and encodes words independently, ``by_word`` produces the same
    token ids several times faster by encoding each distinct word once.

    Each task streams one ``doc_id`` range to one file and renames it only when complete, so task
    retries are safe. The index is written last; an existing index raises ``FileExistsError``.

    Each row becomes one record, and other columns are ignored. Null or empty text is encoded as
    just ``eos_id``. Null ids sort first, and duplicate ids are ordered by text hash.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{path}/index"):
        raise FileExistsError(f"{path} already holds records")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    id_dtype = "<u2" if max(eos_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    eos_bytes = np.array([eos_id], id_dtype).tobytes()
    shared_encoder = tasks.share(spark, _make_encoder(tokenizer, by_word))
    uri = _resolve_records_uri(spark, path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        record_numbers = token_offsets = byte_offsets = [0]
        with _atomic_part_writer(uri, part) as stream:
            for batch in tasks.slices(batches, size=4 * tasks.SLICE_SIZE):
                encoded = shared_encoder.value(batch["text"]).to_numpy(
                    zero_copy_only=False
                )
                payloads = [
                    ids.astype(id_dtype).tobytes() + eos_bytes for ids in encoded
                ]
                records = record_format.encode_records(payloads)
                stream.write(b"".join(records))
                record_numbers = record_numbers[-1] + np.arange(len(batch) + 1)
                token_offsets = token_offsets[-1] + arrays.sizes_to_offsets(
                    [len(ids) + 1 for ids in encoded]
                )
                byte_offsets = byte_offsets[-1] + arrays.sizes_to_offsets(
                    [len(record) for record in records]
                )
                yield pa.record_batch(
                    {
                        "record": record_numbers[:-1],
                        "doc_id": batch["doc_id"],
                        "start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                        "part": np.full(len(batch), part, np.int32),
                        "offset": byte_offsets[:-1],
                        "length": np.diff(byte_offsets),
                    }
                )

    text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), text).toDF("doc_id", "text")
    sort_keys = "doc_id", F.xxhash64("text")
    # Duplicate rows produce identical records, so split them by source partition to reduce skew.
    partitioned_df = texts.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*sort_keys, "origin")
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)
    with Scratch(spark) as scratch:
        local_index = scratch.save(sorted_df.mapInArrow(write_partition, INDEX_SCHEMA))
        _to_global_offsets(local_index).write.parquet(f"{path}/index")


def _to_global_offsets(local_index: DataFrame) -> DataFrame:
    """Convert per-file record numbers and token offsets to global ones, using per-file totals."""
    sizes = local_index.groupBy("part").agg(
        F.count("*").alias("n"), F.sum("n_tokens").alias("ids")
    )
    cumulative_window = Window.orderBy("part")
    part_offsets = sizes.select(
        "part",
        *(
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(name)
            for name in ("n", "ids")
        ),
    )
    global_offsets = {
        "record": F.col("record") + F.col("n"),
        "start": F.col("start") + F.col("ids"),
    }
    return (
        local_index.join(F.broadcast(part_offsets), "part")
        .withColumns(global_offsets)
        .select(*local_index.columns)
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``record``, ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every stored document.

    Rows are returned in stored order, or shuffled deterministically by ``shuffle_seed``. Only the
    index is sorted; tasks fetch records by offset and fail on a length or checksum mismatch. With
    ``packed``, ``ids`` is one binary value of little-endian 32-bit integers instead of an array.
    """
    index = read_index(spark, path)
    uri = _resolve_records_uri(spark, path)

    def read_batch(entries: pa.RecordBatch) -> list:
        payloads = record_format.decode_records(list(_fetch_records(uri, entries)))
        if None in payloads:
            raise OSError(
                f"record {entries['record'][payloads.index(None)]} in {uri} is corrupt"
            )
        bytes_per_id = len(payloads[0]) // entries["n_tokens"][0].as_py()
        ids = np.frombuffer(b"".join(payloads), f"<u{bytes_per_id}").astype("<i4")
        offsets = arrays.sizes_to_offsets(
            [len(payload) // bytes_per_id for payload in payloads]
        )
        ids_column = (
            arrays.split_bytes(ids, 4 * offsets)
            if packed
            else arrays.to_list_array(ids, offsets)
        )
        return [
            entries["record"],
            entries["doc_id"],
            entries["start"],
            np.diff(offsets),
            ids_column,
        ]

    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / BYTES_PER_READ_TASK),
        spark.sparkContext.defaultParallelism,
    )
    sort_key = (
        "record" if shuffle_seed is None else F.xxhash64(F.lit(shuffle_seed), "record")
    )
    entries = index.repartitionByRange(n_partitions, sort_key).sortWithinPartitions(
        sort_key
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"record long, doc_id long, start long, n_tokens long, ids {ids_type}"
    return tasks.map_slices(entries, read_batch, schema, by="length")


def _fetch_records(uri: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the bytes of each indexed record, fetching contiguous records in a single read."""
    fs, directory = FileSystem.from_uri(uri)
    parts, offsets, lengths = (
        entries[name].to_numpy() for name in ("part", "offset", "length")
    )
    starts_new_read = (parts[1:] != parts[:-1]) | (
        offsets[1:] != (offsets + lengths)[:-1]
    )
    for first, end in pairwise(
        [0, *(np.flatnonzero(starts_new_read) + 1), len(entries)]
    ):
        bounds = arrays.sizes_to_offsets(lengths[first:end]).tolist()
        with fs.open_input_file(f"{directory}/{_part_file_name(parts[first])}") as file:
            data = file.read_at(bounds[-1], offsets[first])
        yield from (data[start:stop] for start, stop in pairwise(bounds))
