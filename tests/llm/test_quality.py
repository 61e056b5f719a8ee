from ridegauge.llm.quality import apply_quality_rules, with_text_metrics
from tests.llm.corpus import collect_by_doc_id, generate_text, table


def test_text_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "é🙂 #*\n \né🙂 #*\n \né🙂 #* ": (6, 12, 6, 1, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        "a b c d e f x a b c d e f y A b c d e": (19, 19, 0, 0, 12, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
    }
    actual = with_text_metrics(table(spark, enumerate(expected))).collect()
    assert {row.text: row[5:] for row in actual} == expected


def test_allows_up_to_20_percent_repeated_words(spark):
    texts = [f"a b c d e {generate_text(size, size)} a b c d e" for size in (40, 39)]
    actual = collect_by_doc_id(with_text_metrics(table(spark, enumerate(texts))))
    assert [actual[doc_id].base_failed for doc_id in (0, 1)] == [False, True]


def test_counts_boilerplate_per_host_and_flags_mostly_boilerplate_documents(
    tight_spark,
):
    menu = generate_text(30, "menu")
    body = generate_text(40, "body")
    rows = [
        (1, f"Page 1 {menu}\n\n{body}", "en", None),
        (2, f"{generate_text(9, 2)}\n page  22\t{menu.upper()}\r", "en", None),
        (3, f"{generate_text(12, 3)}\nPage 333 {menu}", "en", None),
        (4, f"Page 4 {menu}", "en", "other"),
        (4, f"Page 4 {menu}", "en", "other"),
        (5, f"Page 5 {menu}", "en", "other"),
    ]
    result_df = apply_quality_rules(table(tight_spark, rows), max_documents=2)
    actual = collect_by_doc_id(result_df)
    assert [actual[doc_id].text for doc_id in (1, 2, 4)] == [
        f"\n{body}",
        generate_text(9, 2),
        rows[3][1],
    ]
    assert [actual[doc_id][-4:] for doc_id in range(1, 6)] == [
        (1, 32, False, True),
        (1, 32, True, False),
        (1, 32, True, False),
        (0, 0, False, True),
        (0, 0, False, True),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
