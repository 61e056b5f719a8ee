"""Validate job output on sample documents against SQL, plain Python, tokenizers and labels."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ridegauge.llm import jobs, pseudonyms, statements
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id
from tests.llm.plain_pseudonyms import ReferencePseudonymizer


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    """Write the sample tables plus edge-case documents (three copies each) and benchmark items."""
    folder = tmp_path_factory.mktemp("corpus")
    extra_rows = {
        "documents": [
            {"doc_id": -n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 3, 1)
        ],
        "benchmark": [
            {"item_id": n % 3 or None, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    }
    for name, rows in extra_rows.items():
        sample = pq.read_table(f"{data_dir}/{name}.parquet")
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents(folder) -> dict[int, dict]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize(
    "job",
    [
        jobs.common_line_removals,
        jobs.benchmark_overlap,
        jobs.near_duplicate_groups,
        jobs.quality_verdicts,
    ],
)
def test_job_matches_sql_reference(spark, folder, job):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").to_view(name)
        expected = conn.sql(
            getattr(statements, f"{job.__name__.upper()}_SQL")
        ).to_arrow_table()
    assert_same_table(job(spark, folder).toArrow(), expected)


def test_record_digests_match_full_text_tokenization(
    spark, folder, documents, word_tokenizer
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    offset = 0
    expected = {}
    texts = [row["text"] or "" for row in documents.values()]
    for doc_id, encoding in zip(
        documents, tokenizer.encode_batch(texts, add_special_tokens=False)
    ):
        ids = [*encoding.ids, 2]
        checksum = zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        expected[doc_id], offset = (doc_id, offset, len(ids), checksum), offset + len(
            ids
        )
    assert collect_by_doc_id(jobs.token_record_digests(spark, folder)) == expected


def test_piece_ids_match_sentencepiece(spark, folder, documents, piece_model):
    processor = SentencePieceProcessor(model_file=piece_model)
    actual = collect_by_doc_id(jobs.piece_ids(spark, folder))
    assert {doc_id: row.ids for doc_id, row in actual.items()} == {
        doc_id: processor.encode(row["text"] or "") for doc_id, row in documents.items()
    }
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in actual.values()
    )


def test_pseudonyms_match_python_reference_and_are_reversible(spark, folder, documents):
    pseudonymized_df = jobs.pseudonymized_texts(
        spark, folder, key="made up for the test"
    ).cache()
    actual = collect_by_doc_id(pseudonymized_df)
    reference = ReferencePseudonymizer("made up for the test")
    assert sum(row.n_replaced for row in actual.values()) > 50
    for doc_id, row in actual.items():
        assert (row.text != documents[doc_id]["text"]) == (row.n_replaced > 0)
        assert (row.text or "", row.pii_kinds) == reference.text(
            documents[doc_id]["text"] or ""
        )
    restored = collect_by_doc_id(
        pseudonyms.pseudonymize(pseudonymized_df, "made up for the test", restore=True)
    )
    pseudonymized_df.unpersist()
    assert all(
        restored[doc_id].text == row["text"] for doc_id, row in documents.items()
    )


def test_warns_when_using_public_default_key(spark, folder):
    with pytest.warns(UserWarning, match=jobs.PSEUDONYM_KEY_SETTING):
        jobs.pseudonymized_texts(spark, folder)


def test_shards_are_balanced_with_contiguous_slots(spark, folder, documents):
    actual = collect_by_doc_id(jobs.shard_places(spark, folder))
    sizes = Counter(row.shard for row in actual.values())
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    expected_slots = {
        (shard, slot) for shard, size in sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in actual.values()} == expected_slots
    for doc_id, row in documents.items():
        data = (row["text"] or "").encode()
        assert actual[doc_id][1:4] == (len(data) + 8, zlib.crc32(data), "rows")


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, folder, documents
):
    actual = collect_by_doc_id(jobs.language_predictions(spark, folder))
    held_out = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {doc_id for doc_id, row in actual.items() if row.held_out} == held_out
    labelled = [doc_id for doc_id in held_out if documents[doc_id]["lang"]]
    is_correct = [
        actual[doc_id].lang_pred == documents[doc_id]["lang"] for doc_id in labelled
    ]
    assert len(is_correct) > 300 and sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in actual.values())


def encoded(documents: dict) -> dict[int, bytes]:
    return {doc_id: (row["text"] or "").encode() for doc_id, row in documents.items()}


def test_line_removals_match_python_reference(spark, folder, documents):
    doc_ids_by_line = defaultdict(set)
    actual = collect_by_doc_id(jobs.common_line_removals(spark, folder))
    for doc_id, text in encoded(documents).items():
        for line in text.split(b"\n"):
            doc_ids_by_line[line.strip().lower()].add(doc_id)

    def should_keep(line: bytes, doc_id: int) -> bool:
        ids = doc_ids_by_line[key := line.strip().lower()]
        return len(key.decode()) < 20 or len(ids) < 3 or doc_id == max(ids)

    for doc_id, text in encoded(documents).items():
        lines = text.split(b"\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        digest = hashlib.sha256(b"\n".join(retained_lines)).hexdigest()
        assert actual[doc_id][1:] == (
            len(lines),
            len(lines) - len(retained_lines),
            digest,
        )


def test_benchmark_overlap_matches_python_reference(spark, folder, documents):
    def tokenize(text: bytes) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()))

    ngrams, actual = set(), collect_by_doc_id(jobs.benchmark_overlap(spark, folder))
    for text in (
        pq.read_table(f"{folder}/benchmark.parquet")["text"].drop_null().to_pylist()
    ):
        if words := tokenize(text.encode()):
            ngrams |= {words[i : i + 13] for i in range(max(len(words) - 12, 1))}
    widths = set(map(len, ngrams))
    for doc_id, words in (
        (key, tokenize(text)) for key, text in encoded(documents).items()
    ):
        spans = (
            (i, i + width) for width in widths for i in range(len(words) - width + 1)
        )
        n_hit = len(
            {
                i
                for start, end in spans
                if words[start:end] in ngrams
                for i in range(start, end)
            }
        )
        assert actual[doc_id][1:3] == (len(words), n_hit)
        assert actual[doc_id].contaminated == (n_hit > 0 and 20 * n_hit >= len(words))


def test_quality_metrics_match_python_reference(spark, folder, documents):
    actual = collect_by_doc_id(jobs.quality_verdicts(spark, folder))
    for doc_id, text in encoded(documents).items():
        words, lines = text.split(), [
            line for line in text.split(b"\n") if line.split()
        ]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        n_repeated_words = len(
            {start + offset for start in starts for offset in range(5)}
        )
        assert actual[doc_id][1:7] == (
            len(words),
            len(b"".join(words).decode()),
            sum(map(text.count, b"#*$%&|<>")),
            len(lines) - len(set(lines)),
            n_repeated_words,
            len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
        )
