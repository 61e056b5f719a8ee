import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ridegauge.llm import language_id, pipeline
from tests.llm.corpus import collect_by_doc_id, mutate_text, generate_text, table


def test_each_stage_processes_previous_stage_output(spark, tmp_path, piece_model):
    footer = generate_text(40, "footer")
    article = generate_text(200, "article")
    question = generate_text(30, "question")
    texts = {
        1: f"{article}\n{footer}",
        2: mutate_text(article, 1, "a near copy only once the footer is gone"),
        3: f"{generate_text(80, 3)}\n{footer}",
        4: f"{generate_text(80, 4)} {question}",
        5: f"{generate_text(80, 5)}\n{footer}",
        6: f"{generate_text(700, 6)} {question}",
        7: "12345 67890",
    }
    foreign_doc = 8, f"{generate_text(300, 8, 'абвгдежзиклмн')}\n{footer}", None
    table(spark, [*texts.items(), foreign_doc]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, question)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    actual = collect_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)))
    processor = SentencePieceProcessor(model_file=piece_model)
    decoded = {doc_id: processor.decode(row.ids) for doc_id, row in actual.items()}
    assert decoded == {1: article, 3: generate_text(80, 3), 5: texts[5], 6: texts[6]}
    assert all(row.n_chars == len(decoded[doc_id]) for doc_id, row in actual.items())


def test_unlabelled_corpus_is_kept_with_warning_or_filtered_by_given_model(spark):
    docs_df = table(
        spark,
        [
            (1, generate_text(50, 1), None),
            (2, generate_text(50, 2, "абвгд"), None),
            (3, "1", None),
        ],
    )
    with pytest.warns(UserWarning, match="no text has a language label"):
        assert collect_by_doc_id(
            pipeline.keep_known_languages(spark, docs_df, "")
        ).keys() == {1, 2}
    model = language_id.fit_languages(table(spark, [(9, generate_text(500, 9))]))
    assert collect_by_doc_id(
        pipeline.keep_known_languages(spark, docs_df, "", model)
    ).keys() == {1}


def test_documents_with_all_lines_removed_are_flagged_blank(spark):
    docs_df = table(
        spark,
        [
            (doc_id, f"{generate_text(9, 1)}\n\n{generate_text(9, 2)}")
            for doc_id in range(3)
        ],
    )
    encoded_df = pipeline.encode_texts(
        spark, pipeline.drop_common_lines(spark, docs_df, ""), ""
    )
    assert [
        row.is_blank for _, row in sorted(collect_by_doc_id(encoded_df).items())
    ] == [True, True, False]
