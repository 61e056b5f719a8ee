import random
from itertools import permutations, product
from os.path import commonprefix

import numpy as np
import pytest

from ridegauge.llm.periodic_runs import collapse_runs, find_runs, summarize_runs
from ridegauge.llm.suffix_trees import (
    TERMINATOR,
    LongestCommonExtensionIndex,
    build_suffix_tree,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text, table
from tests.llm.plain_runs import brute_force_runs, reference_summary


def fibonacci_word(length: int) -> list[bytes]:
    """Return a Fibonacci word prefix, which has a near-maximal number of overlapping runs."""
    previous, current = [b"b"], [b"a"]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def repetitive(seed: int) -> list[bytes]:
    rng = random.Random(seed)
    words = []
    vocab = "a b A é".encode().split()[: 2 + seed % 3]
    while len(words) < seed % 150:
        unit = rng.choices(vocab, k=rng.randint(1, 7))
        words += (unit * 9)[: rng.randint(1, 30)] + words[-rng.randint(1, 25) :]
    return words


def test_suffix_ranks_and_common_prefixes_match_brute_force():
    samples = [], [b"a"] * 40, fibonacci_word(55), *map(repetitive, range(40))
    texts = [[*words, TERMINATOR] for words in samples]
    lce_index = LongestCommonExtensionIndex(texts)
    offset = 0
    for text in texts:
        positions = range(len(text))
        assert len(build_suffix_tree(text)[0]) <= 2 * len(text)
        suffix_array = np.argsort(lce_index.ranks[offset : offset + len(text)])
        assert suffix_array.tolist() == sorted(positions, key=lambda pos: text[pos:])
        pairs = np.array(list(permutations(positions, 2)), int).reshape(-1, 2)
        expected = [len(commonprefix([text[a:], text[b:]])) for a, b in pairs]
        assert lce_index.common(*(pairs + offset).T).tolist() == expected
        offset += len(text)


@pytest.mark.parametrize("min_words", [2, 12])
def test_runs_match_brute_force(min_words):
    texts = [
        list(words)
        for size in range(11)
        for words in product([b"a", b"b"], repeat=size)
    ]
    texts += [fibonacci_word(987), *map(repetitive, range(300))]
    assert find_runs(texts, min_words).tolist() == [
        [text_index, start, period, length]
        for text_index, words in enumerate(texts)
        for start, length, period in brute_force_runs(words, min_words)
    ]


def test_collapse_keeps_first_period_and_preserves_surrounding_whitespace(spark):
    sentence = generate_text(7, "sentence")
    texts = {
        1: " Before\n\n" + "so  on " * 6 + "so\tafter \n",
        2: "no " * 11 + "No",
        3: f"{sentence}\n{sentence}",
        4: f"{sentence} {sentence.rpartition(' ')[0]}",
    }
    actual = collect_by_doc_id(collapse_runs(table(spark, texts.items())))
    assert {
        doc_id: (row.text, row.n_dropped, row.runs) for doc_id, row in actual.items()
    } == {
        1: (" Before\n\nso  on\tafter \n", 11, [(1, 13, 2)]),
        2: (texts[2], 0, []),
        3: (sentence, 7, [(0, 14, 7)]),
        4: (texts[4], 0, []),
    }


def test_summaries_match_python_reference(spark):
    tied_runs = f"{'a b ' * 6} between {'c ' * 12}"
    texts = [*EDGE_CASE_TEXTS, tied_runs, "\v\f x \t\x1c "]
    texts += [b"\n".join(repetitive(seed)).decode() for seed in range(80)]
    actual = collect_by_doc_id(
        summarize_runs(collapse_runs(table(spark, enumerate(texts))))
    )
    assert [actual[doc_id][1:8] for doc_id in range(len(texts))] == [
        reference_summary((text or "").encode().split()) for text in texts
    ]


def test_long_texts_and_long_periods_are_not_truncated(spark):
    half = generate_text(40_000, "half")
    actual = collect_by_doc_id(
        collapse_runs(table(spark, [(1, "la " * 150_000), (2, f"x {half} {half} y")]))
    )
    assert (actual[1].runs, actual[1].text) == ([(0, 150_000, 1)], "la ")
    assert (actual[2].runs, actual[2].text) == ([(1, 80_000, 40_000)], f"x {half} y")
