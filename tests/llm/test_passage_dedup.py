from collections import defaultdict

import pyarrow.parquet as pq

from ridegauge.llm.passage_dedup import dedup_passages
from tests.llm.corpus import (
    brute_force_components,
    collect_by_doc_id,
    mutate_text,
    generate_text,
    get_shingles,
    table,
    words_of,
)


def brute_force_removals(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return the word positions to remove by comparing all paragraph pairs and word windows."""
    paragraphs = {}
    for doc_id, text in texts.items():
        start = 0
        for words in map(words_of, text.split("\n")):
            if len(words) >= 50:
                paragraphs[doc_id, start, start + len(words)] = get_shingles(words)
            start += len(words)
    removed = {doc_id: set() for doc_id in texts}
    for (doc_id, start, end), canonical in brute_force_components(
        paragraphs, 80
    ).items():
        if canonical[0] < doc_id:
            removed[doc_id].update(range(start, end))

    occurrences_by_window = defaultdict(list)
    for doc_id, words in ((doc_id, words_of(text)) for doc_id, text in texts.items()):
        for start in range(len(words) - 49):
            occurrences_by_window[tuple(words[start : start + 50])].append(
                (doc_id, start)
            )
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences:
            if doc_id > min(occurrences)[0]:
                removed[doc_id].update(range(start, start + 50))
    return removed


def test_keeps_duplicate_paragraphs_and_passages_only_in_first_document(spark):
    paragraph = generate_text(120, "paragraph")
    passage = generate_text(50, "passage")
    too_short = generate_text(49, "short")
    reformatted = passage.upper().replace(" ", "\n", 3)
    texts = {
        1: f"Früh\n{paragraph}\nlate {passage} on {too_short}",
        2: f"Très tôt\n{mutate_text(paragraph, 2, 'close')}\nend",
        3: f"{generate_text(90, 3)} {reformatted} {generate_text(90, 33)}",
        4: f"{generate_text(60, 4)} {too_short} {generate_text(60, 44)}",
        5: f"{generate_text(60, 5)}\n{generate_text(60, 5)}",
    }
    actual = collect_by_doc_id(dedup_passages(table(spark, texts.items())))
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | {
        2: "Très tôt\n\nend",
        3: f"{generate_text(90, 3)}  {generate_text(90, 33)}",
    }
    assert [actual[doc_id].n_repeated for doc_id in texts] == [170, 120, 50, 0, 0]
    spans = [actual[doc_id].removed_spans for doc_id in texts]
    assert spans == [[], [(2, 122)], [(90, 140)], [], []]


def test_removals_match_brute_force(tight_spark, data_root):
    sample = pq.read_table(data_root / "sf0.001/documents.parquet")
    texts = dict(zip(sample["doc_id"].to_pylist(), sample["text"].to_pylist()))
    base = generate_text(100, "base")
    passage = generate_text(80, "passage").split()
    for i in range(40):
        excerpt = " ".join(passage[i % 20 :][: 45 + i])
        texts[1000 + i] = (
            f"{mutate_text(base, i % 5, i)}\n{generate_text(30, i)} {excerpt}"
        )

    expected = brute_force_removals(texts)
    actual = collect_by_doc_id(dedup_passages(table(tight_spark, texts.items())))
    assert sum(map(bool, expected.values())) > 50
    for doc_id, row in actual.items():
        assert {pos for span in row.removed_spans for pos in range(*span)} == expected[
            doc_id
        ]
        words = enumerate(words_of(texts[doc_id]))
        assert words_of(row.text) == [
            word for pos, word in words if pos not in expected[doc_id]
        ]
        assert row.n_removed == len(expected[doc_id])
