import random
import struct

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridegauge.llm import jobs, record_format
from ridegauge.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table


def plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def test_crc32c_matches_test_vectors_and_bitwise_reference():
    checksums = record_format.crc32c([b"123456789", bytes(32), b"\xff" * 32, b""])
    assert checksums.tolist() == [0xE3069283, 0x8A9136AA, 0x62A8AB43, 0]
    messages = [
        random.Random(size).randbytes(size) for size in (1, 123, 124, 125, 252, 3000)
    ]
    assert record_format.crc32c(messages).tolist() == list(map(plain_crc32c, messages))


def test_record_framing_matches_spec_and_detects_corruption():
    def pack_masked_crc(data: bytes) -> bytes:
        crc = plain_crc32c(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    length = struct.pack("<Q", 3)
    (record,) = record_format.encode_records([b"abc"])
    assert record == length + pack_masked_crc(length) + b"abc" + pack_masked_crc(b"abc")
    # Deliberately corrupt the record by flipping one bit in each byte in turn.
    corrupted = [
        record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :] for i in range(19)
    ]
    assert (
        record_format.decode_records([record, record[:-1], *corrupted])
        == [b"abc"] + [None] * 20
    )


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [(jobs.WORD_TOKENIZER, True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_rows_round_trip_in_order_or_shuffled(
    spark, tmp_path, name, by_word, end_id
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> 'S ~ a~",
        generate_text(60_000, "long"),
    ]
    texts += [generate_text(10, seed) for seed in range(30)]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    docs_df = table(session, rows[::-1]).withColumns(
        {"start": F.lit("x"), "part": F.lit("x")}
    )
    write_token_records(
        docs_df, str(tmp_path), jobs.tokenizer_file(name), end_id, by_word
    )

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(name))
    start = 0
    expected = []
    for record_index, (doc_id, text) in enumerate(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((record_index, doc_id, start, len(ids), ids))
        start += len(ids)
    assert read_token_records(session, str(tmp_path)).collect() == expected
    shuffled = read_token_records(session, str(tmp_path), shuffle_seed=1).collect()
    assert shuffled != expected == sorted(shuffled)

    file_sizes = [path.stat().st_size for path in (tmp_path / "records").iterdir()]
    indexed_bytes = read_index(session, str(tmp_path)).agg(F.sum("length")).first()[0]
    assert len(file_sizes) > 1 and sum(file_sizes) == indexed_bytes


def test_many_duplicate_rows_are_written_by_multiple_tasks(
    spark, tmp_path, word_tokenizer
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(0, 400, 1, 4).selectExpr("7 AS doc_id", "'the same' AS text")
    write_token_records(df, str(tmp_path), word_tokenizer, 2)
    index = read_index(session, str(tmp_path)).collect()
    assert sorted((row.record, row.start) for row in index) == [
        (n, 3 * n) for n in range(400)
    ]
    assert len({row.part for row in index}) == 4


def test_empty_input_writes_no_records_and_existing_output_is_rejected(
    spark, tmp_path, word_tokenizer
):
    write_token_records(table(spark, []), str(tmp_path), word_tokenizer, 2)
    assert read_token_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_records(table(spark, []), str(tmp_path), word_tokenizer, 2)


def test_reading_truncated_file_raises(spark, tmp_path, word_tokenizer):
    write_token_records(
        table(spark, [(1, "some words")]), str(tmp_path), word_tokenizer, 2
    )
    path = max((tmp_path / "records").iterdir(), key=lambda path: path.stat().st_size)
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="record 0 .* is corrupt"):
        read_token_records(spark, str(tmp_path)).collect()


def test_encoding_by_word_rejects_whitespace_sensitive_tokenizer(spark, tmp_path):
    tokenizer_path = jobs.tokenizer_file("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        write_token_records(
            table(spark, []), str(tmp_path), tokenizer_path, 2, by_word=True
        )
