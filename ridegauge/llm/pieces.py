"""SentencePiece encoding and decoding of DataFrames using a broadcast transducer."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridegauge.llm.common import tasks
from ridegauge.llm.common.segments import SegmentEncoder
from ridegauge.llm.piece_transducer import compile_model


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each text in full, adding ``ids``, ``n_tokens`` and a ``round_trip`` flag.

    The ids match those of the sentencepiece library, without BOS or EOS tokens. They are decoded
    immediately and compared with the input. This round-trip check fails only where the model is
    lossy, such as on a literal U+2581, its space marker.

    Rows are encoded independently, regardless of id, with no shuffle. A null text is treated as
    empty and produces no ids.
    """
    spark = documents.sparkSession
    compiled = compile_model(model_file)
    broadcast = tasks.share(spark, (compiled, SegmentEncoder(compiled.shortest_paths)))

    def encode(texts: pa.Array) -> list:
        (transducer, encoder), texts = broadcast.value, texts.fill_null("")
        ids = encoder.encode(*transducer.segments(texts))
        return [ids, tasks.get_sizes(ids), pc.equal(transducer.decode(ids), texts)]

    result_schema = "ids array<int>, n_tokens long, round_trip boolean"
    return tasks.annotate(documents, ["text"], encode, result_schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    Control tokens are skipped, and invalid UTF-8 bytes are replaced with U+FFFD. The result is null
    if the array is null or contains a null or out-of-vocabulary id.
    """
    broadcast = tasks.share(encoded.sparkSession, compile_model(model_file))

    def decode(ids: pa.ListArray) -> list:
        return [broadcast.value.decode(ids)]

    return tasks.annotate(encoded, ["ids"], decode, "decoded string")
