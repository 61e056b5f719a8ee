import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ridegauge.llm import language_id
from ridegauge.llm.language_id import GRAMS_PER_BLOCK, fit_languages, identify_languages
from tests.llm.corpus import collect_by_doc_id, generate_text, table

ALPHABETS = {"aa": "aeilmn", "bb": "aekrstü"}
TRAINING = [
    (doc_id, generate_text(30, doc_id, letters), lang)
    for lang, letters in ALPHABETS.items()
    for doc_id in range(10)
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits using textbook byte-level prediction by partial matching."""

    def get_ngrams(text: str):
        data = b"\xff" * order + text.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training_texts for ngram in get_ngrams(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    def compute_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return -sum(math.log2(compute_probability(*ngram)) for ngram in get_ngrams(text))


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference(spark, monkeypatch, order):
    model = fit_languages(table(spark, TRAINING), order)
    monkeypatch.setattr(language_id, "_BYTES_PER_STEP", 50)
    texts = [
        TRAINING[0][1],
        "",
        generate_text(40, "new", "aeiklmnü"),
        "unseen 日本\0",
        "a",
    ]
    expected = [
        [
            reference_code_length(
                [row[1] for row in TRAINING if row[2] == lang], text, order
            )
            for lang in ALPHABETS
        ]
        for text in texts
    ]
    assert model.forest("aa", "bb").code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


def test_sampled_model_is_normalized_and_predicts_correctly(spark):
    model = fit_languages(table(spark, TRAINING), sample_size=6)
    for context in (b"\xff" * 4, b"ae a", b"zzzz"):
        ngrams = int.from_bytes(b"\1" + context + b"\0", "big") + np.arange(256)
        for tree in model.forest("aa", "bb").trees.values():
            assert np.exp2(-tree.code_lengths(ngrams, 4)).sum() == pytest.approx(1)

    texts = [generate_text(20, "test", letters) for letters in ALPHABETS.values()] + [
        None,
        "",
        "1 + 2",
    ]
    mislabelled = [(doc_id, text, "bb") for doc_id, text in enumerate(texts)]
    actual = collect_by_doc_id(identify_languages(table(spark, mislabelled), model))
    assert [actual[doc_id].lang_pred for doc_id in range(5)] == [
        "aa",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [actual[doc_id].score for doc_id in range(5)] == pytest.approx(
        [1, 1, 0, 0, 0]
    )


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    same_text_df = table(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    row = identify_languages(same_text_df, fit_languages(same_text_df)).first()
    assert (row.lang_pred, row.score) == ("xx", 0.5)
    empty_model = fit_languages(
        table(spark, [(1, "text", None), (2, None, "xx"), (3, "", "yy")])
    )
    assert identify_languages(same_text_df, empty_model).first()[-3:] == (
        "und",
        0,
        None,
    )


def test_training_ignores_null_and_empty_texts(spark):
    label_expr = "if(id < 2000, concat('junk', id), 'aa')"
    empty_text_df = spark.range(50_000).selectExpr(
        "id", "if(id % 2 = 0, '', NULL)", label_expr, "''", "0"
    )
    expected, actual = (
        sorted(fit_languages(df, sample_size=10).counts.collect())
        for df in (table(spark, TRAINING), table(spark, TRAINING).union(empty_text_df))
    )
    assert expected == actual


@pytest.mark.parametrize(("grams_per_block", "blocks"), [(10**7, 1), (400_000, 3)])
def test_scores_for_many_languages_match_reference_across_block_sizes(
    spark, grams_per_block, blocks
):
    session = spark.newSession()
    session.conf.set(GRAMS_PER_BLOCK.setting, grams_per_block)
    samples = {f"l{i:04}": generate_text(3, i % 1000, "abc") for i in range(1100)}
    model = fit_languages(
        table(session, [(0, text, lang) for lang, text in samples.items()])
    )
    texts = [samples["l0007"], samples["l0900"], "cab", "cab", "12", None]
    actual = collect_by_doc_id(
        identify_languages(table(session, enumerate(texts)), model)
    )
    assert len(model.blocks()) == blocks
    for doc_id, text in enumerate(texts[:4]):
        bits = {
            lang: reference_code_length([sample], text, 4)
            for lang, sample in samples.items()
        }
        min_bits = min(bits.values())
        score = 1 / sum(2 ** (min_bits - length) for length in bits.values())
        assert bits[actual[doc_id].lang_pred] == pytest.approx(min_bits)
        assert actual[doc_id][-2:] == pytest.approx((score, min_bits / len(text)))
    assert actual[0].lang_pred == "l0007" and actual[4][-3:] == actual[5][-3:] == (
        "und",
        0,
        None,
    )
