import numpy as np
import pyarrow as pa
import pytest

from ridegauge.llm.common.words import TokenizedTexts
from ridegauge.llm.decontamination import (
    SEPARATORS,
    WindowSet,
    find_contamination,
    remove_hit_spans,
)
from tests.llm.corpus import collect_by_doc_id, generate_text, table


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_hits_are_independent_of_block_count(request, session):
    spark = request.getfixturevalue(session)
    words = generate_text(30, "item").split()
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[:14])),
        (7, "Two? Plus-two!"),
        (8, None),
    ]
    window = ", ".join(words[1:14]).upper()
    texts = {
        1: f"before ({window}) after",
        2: " ".join(words[:12]),
        3: " ".join(words[12:24]),
        4: f"{generate_text(247, 4)} {window}",
        5: f"{generate_text(248, 5)} {window}",
        6: "two plus two plus two is not two plus",
    }
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    actual = collect_by_doc_id(
        remove_hit_spans(find_contamination(table(spark, texts.items()), benchmark_df))
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in map(actual.get, texts)
    ] == [
        (15, 13, ["10", "9"], True),
        (12, 0, [], False),
        (12, 0, [], False),
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
        (9, 5, ["7"], True),
    ]
    cleaned_texts = [actual[doc_id].text for doc_id in (1, 2, 6)]
    assert cleaned_texts == ["before () after", texts[2], " is not two plus"]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        lambda _, starts, widths: np.zeros(len(starts), np.uint64),
    )
    windows = WindowSet(pa.table({"window": [b"b c"], "item_id": ["1"]}))
    words = TokenizedTexts(pa.array(["a b c d"]), SEPARATORS)
    assert list(windows.occurrences(words)) == [(1, 2, b"b c")]
