"""Test every operator and stage on empty input, edge-case rows and conflicting column names."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridegauge.llm import (
    decontamination,
    jobs,
    language_id,
    line_dedup,
    near_dedup,
    passage_dedup,
    periodic_runs,
    pieces,
    pseudonyms,
    quality,
    sharding,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

SHARED_TEXT = generate_text(60, "shared")
LONG_TEXT = "\n".join(generate_text(20, line) for line in range(5_000))
ROWS = [
    *((doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[
        (20, SHARED_TEXT),
        (21, SHARED_TEXT),
        (21, SHARED_TEXT),
        (22, SHARED_TEXT),
        (22, generate_text(30, "another text")),
    ],
    *[(None, SHARED_TEXT), (None, SHARED_TEXT), (None, None, None, None)],
    *[(2**63 - 1, LONG_TEXT), (-(2**63), generate_text(12, "lowest id"))],
]

# Names that collide with the operators' intermediate or output columns, or that need quoting.
CONFLICTING_COLUMNS = "item band key line number count _0 text_hash Kept n_words score ids shard a.b".split()

OPERATORS = {
    "pieces": lambda df: pieces.encode_pieces(
        df, jobs.tokenizer_file(jobs.PIECE_MODEL)
    ),
    "pseudonyms": partial(pseudonyms.pseudonymize, key="made up for the test"),
    "shards": partial(sharding.assign_shards, shards=5),
    "languages": lambda df: language_id.identify_languages(
        df, language_id.fit_languages(df)
    ),
    "lines": line_dedup.dedup_lines,
    "passages": passage_dedup.dedup_passages,
    "contamination": lambda df: decontamination.find_contamination(
        df, df.filter("doc_id = 20").withColumn("item_id", F.lit(1))
    ),
    "near duplicates": near_dedup.find_near_duplicates,
    "quality": quality.apply_quality_rules,
    "runs": periodic_runs.collapse_runs,
}


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_edge_case_rows_and_passthrough_columns(spark, name):
    empty_df = OPERATORS[name](table(spark, []))
    assert empty_df.collect() == []

    result_df = OPERATORS[name](with_conflicting_columns(table(spark, ROWS)))
    actual = result_df.collect()
    assert Counter((row.doc_id, row.n_chars) for row in actual) == Counter(
        (row[0], len(row[1] or "")) for row in ROWS
    )
    passthrough_cols = [
        column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in empty_df.columns
    ]
    assert sorted(result_df.columns) == sorted([*empty_df.columns, *passthrough_cols])
    assert set(empty_df.dtypes) <= set(result_df.dtypes)
    assert {row[column] for row in actual for column in passthrough_cols} == {"mine"}
    assert Counter(row.text for row in actual if row.doc_id is None) == {
        SHARED_TEXT: 2,
        None: 1,
    }
    texts = {row.doc_id: row.text for row in actual}
    assert [texts[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert texts[2**63 - 1] == LONG_TEXT


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", [0, 1, 2, 3, 5, 8, 10, None]),
        ("line_dedup", []),
        ("near_dedup", [21, 21, 22, 22, None]),
        ("decontamination", []),
        ("sentencepiece", []),
    ],
)
def test_stages_drop_only_expected_edge_case_rows(spark, data_dir, name, gone):
    stage = dict(corpus_pipeline.STAGES)[name]
    empty_df = stage(spark, table(spark, []), data_dir)
    assert empty_df.collect() == []

    result_df = stage(spark, with_conflicting_columns(table(spark, ROWS)), data_dir)
    assert (
        result_df.dtypes
        == (empty_df if name == "sentencepiece" else table(spark, [])).dtypes
    )
    retained_counts = Counter(row.doc_id for row in result_df.collect())
    assert retained_counts + Counter(gone) == Counter(row[0] for row in ROWS)
