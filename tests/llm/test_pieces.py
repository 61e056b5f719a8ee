import math
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ridegauge.llm.common.segments import SegmentEncoder
from ridegauge.llm.piece_transducer import compile_model
from ridegauge.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, table


def variant(
    model_file: str, output_dir: Path, lowest_score: float = -math.inf, **overrides
) -> str:
    """Write a copy of a model with the same pieces and overridden settings, and return its path."""
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.MergeFrom(ModelProto(**overrides))
    for piece in model.pieces:
        piece.score = max(piece.score, lowest_score)
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return str(output_dir / "variant.model")


def generate_edge_case_texts(processor: SentencePieceProcessor) -> list[str]:
    """Generate edge cases, concatenating random pieces to exercise merges across their boundaries."""
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id) for piece_id in range(processor.vocab_size())
    ]
    pieces += [" ", "  ", "\n", "\t", "▁", "𝔘", "ß", "=", "a"] * 1000
    random_texts = [
        "".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    runs = [symbol * size for symbol in " =a" for size in range(1, 70)]
    return [text or "" for text in EDGE_CASE_TEXTS] + random_texts + runs


def encode(model_file: str, texts: list[str]) -> list[list[int]]:
    transducer = compile_model(model_file)
    segments = transducer.segments(pa.array(texts))
    return SegmentEncoder(transducer.shortest_paths).encode(*segments).to_pylist()


@pytest.mark.parametrize(
    "normalizer", [{}, {"add_dummy_prefix": False}, {"remove_extra_whitespaces": True}]
)
def test_shortest_paths_match_bpe_segmentation(piece_model, tmp_path, normalizer):
    model_file = variant(piece_model, tmp_path, normalizer_spec=normalizer)
    processor = SentencePieceProcessor(model_file=model_file)
    texts = generate_edge_case_texts(processor)
    assert encode(model_file, texts) == processor.encode(texts)


def test_shortest_paths_match_unigram_segmentation_likelihood(piece_model, tmp_path):
    """SentencePiece sums scores in single precision, so clamp them to keep the sums exact."""
    unigram_spec = {"model_type": TrainerSpec.UNIGRAM}
    model_file = variant(
        piece_model, tmp_path, lowest_score=-40_000, trainer_spec=unigram_spec
    )
    processor = SentencePieceProcessor(model_file=model_file)
    texts = generate_edge_case_texts(processor)
    for actual, expected in zip(encode(model_file, texts), processor.encode(texts)):
        assert processor.decode(actual) == processor.decode(expected)
        assert sum(map(processor.get_score, actual)) == sum(
            map(processor.get_score, expected)
        )


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, piece_model
):
    processor = SentencePieceProcessor(model_file=piece_model)
    word = processor.encode("word")
    space_byte = 3 + 0x20
    lead_byte = 3 + 0xC3
    valid = [
        [],
        [1, *word, *word, 2],
        [0, *word],
        [space_byte, *word],
        [*word, lead_byte, *word],
    ]
    invalid = [None, [*word, None], [32_000], [-1]]
    df = spark.createDataFrame(
        enumerate(valid + invalid), "doc_id long, ids array<int>"
    )
    actual = [
        row.decoded
        for row in decode_pieces(df, piece_model).orderBy("doc_id").collect()
    ]
    assert actual == [*map(processor.decode, valid), None, None, None, None]


def test_literal_space_marker_is_reported_as_lossy(spark, piece_model):
    actual = collect_by_doc_id(
        encode_pieces(table(spark, enumerate(["a b", "a▁b", None])), piece_model)
    )
    assert [actual[doc_id][-2:] for doc_id in range(3)] == [
        (2, True),
        (2, False),
        (0, True),
    ]


def test_rejects_model_without_byte_fallback(piece_model, tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        compile_model(
            variant(piece_model, tmp_path, trainer_spec={"byte_fallback": False})
        )
