import numpy as np
import pytest

from ridegauge.llm.common import arrays, similarity
from ridegauge.llm.common.words import HashSets
from ridegauge.llm.near_dedup import fast_sketches, find_near_duplicates
from tests.llm.corpus import (
    brute_force_components,
    collect_by_doc_id,
    mutate_text,
    generate_text,
    get_shingles,
    table,
    words_of,
)


def compute_sketches(*sets: np.ndarray, seed: int = 1) -> np.ndarray:
    hash_sets = HashSets(
        np.concatenate(sets),
        arrays.sizes_to_offsets([len(members) for members in sets]),
    )
    return fast_sketches(hash_sets, 180, seed)


def test_sketches_fill_all_bins_and_are_independent_of_batch():
    elements = arrays.random_keys(0, 5000)
    sketches = compute_sketches(elements[:1], elements, elements[:7])
    assert (sketches >> np.uint64(40) < 2 * 180).all()
    assert (
        sketches[0] >> np.uint64(40) >= 180
    ).any(), "one element needs the final rounds"
    assert (sketches[2] == compute_sketches(elements[:7])[0]).all()


@pytest.mark.parametrize("union", [20, 200, 4000])
def test_sketches_estimate_similarity_no_worse_than_minhash(union):
    elements = arrays.random_keys(0, union)
    n_exclusive = union // 10
    pairs = (
        compute_sketches(elements[n_exclusive:], elements[:-n_exclusive], seed=seed)
        for seed in range(200)
    )
    estimates = [np.mean(first == second) for first, second in pairs]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 1.1 * (0.8 * 0.2 / 180) ** 0.5


@pytest.mark.parametrize("session", ["spark", "tight_spark"])
def test_components_match_brute_force(request, session):
    """Variants fall on both sides of the threshold, so many edges exclude their bucket's min ID."""
    base = generate_text(150, "base")
    chain = [generate_text(120, "chain")]
    for step in range(25):
        chain.append(mutate_text(chain[-1], 1, step))
    variants = [mutate_text(base, 1 + i % 4, i) for i in range(60)]
    mutated_variants = [mutate_text(text, 1, "cousin") for text in variants[::3]]
    unrelated_texts = [generate_text(40, i) for i in range(10)]
    duplicates = [*[base.upper()] * 50, "Too short", "too\tSHORT"]
    texts = [*variants, *mutated_variants, *chain, *unrelated_texts, *duplicates]
    texts = {i * 37 % 211: text for i, text in enumerate(texts)}

    shingles = {doc_id: get_shingles(words_of(text)) for doc_id, text in texts.items()}
    expected = brute_force_components(shingles, 85)
    assert 20 < len(set(expected.values())) < 60
    actual = collect_by_doc_id(
        find_near_duplicates(table(request.getfixturevalue(session), texts.items()))
    )
    assert {doc_id: row[-3:] for doc_id, row in actual.items()} == {
        doc_id: (len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in expected.items()
    }


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_text(104, "at").split()
    below_threshold = generate_text(104, "below").split()
    texts = [at_threshold, at_threshold[:89], below_threshold, below_threshold[:88]]
    actual = collect_by_doc_id(
        find_near_duplicates(table(spark, enumerate(map(" ".join, texts))))
    )
    assert [actual[doc_id][-3:-1] for doc_id in range(4)] == [
        (100, 0),
        (85, 0),
        (100, 2),
        (84, 3),
    ]


def test_texts_sharing_only_a_passage_skip_blockwise_comparison(
    tight_spark, monkeypatch
):
    item_counts = []
    original_verify = similarity._verify

    def verify_spy(blocks, *args, **kwargs):
        item_counts.append(blocks.select("item").distinct().count())
        return original_verify(blocks, *args, **kwargs)

    monkeypatch.setattr(similarity, "_verify", verify_spy)
    texts = [
        f"{generate_text(25, i)} {generate_text(100, 'passage')}" for i in range(100)
    ]
    result_df = find_near_duplicates(
        table(tight_spark, enumerate(texts)), distinct=True
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )
    assert result_df.filter("kept").count() == 100 and item_counts == [100, 0]


def test_comparison_cost_scales_linearly_for_templated_texts(spark, monkeypatch):
    row_counts, original_tiles = [], similarity._tiles

    def tiles_spy(*args):
        row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    def count_tile_rows(n_docs: int) -> int:
        row_counts.clear()
        texts = (
            mutate_text(generate_text(200, "template"), 4, i) for i in range(n_docs)
        )
        assert find_near_duplicates(table(spark, enumerate(texts))).count() == n_docs
        return sum(row_counts)

    monkeypatch.setattr(similarity, "_tiles", tiles_spy)
    assert count_tile_rows(4000) < 2.4 * count_tile_rows(2000)


def test_components_match_brute_force_for_variable_length_templated_texts(tight_spark):
    words = generate_text(130, "template").split()
    texts = [
        mutate_text(" ".join(words[i % 7 : 100 + i % 31]), 1 + i % 3, i)
        for i in range(300)
    ]
    expected = brute_force_components(
        dict(enumerate(get_shingles(words_of(text)) for text in texts)), 85
    )
    actual = collect_by_doc_id(
        find_near_duplicates(table(tight_spark, enumerate(texts)))
    )
    assert 150 < len(set(expected.values())) < 280
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
