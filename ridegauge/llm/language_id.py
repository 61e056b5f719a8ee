"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Spark counts the byte n-grams of each language. The counts are used to build a static context tree
per language, and each text is assigned the language whose tree encodes it in the fewest bits.

Each n-gram is packed into one integer: a leading 1 bit followed by its bytes, most recent last.
Its context is therefore ``gram >> 8``, and the empty context is 1.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.common import arrays, frames, tasks
from ridegauge.llm.common.scratch import Scratch
from ridegauge.operators.joins import join_lookup
from ridegauge.runtime import SessionLimit, checkpoint

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_ORDER = 6
GRAMS_PER_BLOCK = SessionLimit("spark.ridegauge.llm.gramsPerBlock", 3_000_000)

# Each language counts as at least this many n-grams, which also caps the trees per block.
_LEAST_GRAMS = 1000

# Prepended to each text as context for its first bytes. This byte never occurs in UTF-8.
_PADDING = b"\xff"
_BYTES_PER_STEP = 512 * 1024
_VERDICT = "struct<bits:double,lang:string,odds:double>"


def _suffix(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Truncate each packed n-gram to its last ``length`` bytes."""
    marker = np.int64(1) << 8 * length
    return ngrams & (marker - 1) | marker


def _iter_longest_ngrams(texts: pa.Array, order: int):
    """Yield the text index and highest-order n-gram of every byte, one chunk at a time."""
    data, offsets = arrays.join_bytes(texts, _PADDING * order)
    byte_windows = np.ndarray(len(data), ">i8", bytes(7) + data, strides=1)
    for start in range(0, len(data), _BYTES_PER_STEP):
        chunk = start, start + _BYTES_PER_STEP
        starts = np.clip(offsets[:-1] + order, *chunk)
        ends = np.clip(offsets[1:], *chunk)
        ngrams = byte_windows[arrays.concat_ranges(starts, ends - starts)].astype(
            np.int64
        )
        yield np.repeat(np.arange(len(texts)), ends - starts), _suffix(
            ngrams, order + 1
        )


class ContextTree:
    """Static PPM model for one language, using escape method C with full exclusion.

    A context with ``n`` observed bytes, ``d`` of them distinct, assigns a byte the probability
    ``count / (n + d)`` and escapes to the next shorter context with probability ``d / (n + d)``.
    Bytes already ruled out are excluded from that context's ``n``. After an escape from the empty
    context, all remaining bytes are equally likely. The input must include every suffix of each
    n-gram, so that exclusion depends only on the context escaped from and can be precomputed as
    part of the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._grams = pd.Index(ngrams)
        node, contexts = pd.factorize(ngrams >> 8)
        self._contexts = pd.Index(contexts)
        n_distinct = np.bincount(node)
        mass = np.bincount(node, counts) + n_distinct
        self._byte_bits = np.log2(mass[node] / counts)

        depth = np.searchsorted(
            256 ** np.arange(1, MAX_ORDER + 1), contexts, side="right"
        )
        parent_mass = mass[
            self._contexts.get_indexer(_suffix(contexts, np.maximum(depth - 1, 0)))
        ]
        excluded = np.bincount(
            node, counts[self._grams.get_indexer(_suffix(ngrams, depth[node]))]
        )
        unseen_fraction = np.maximum(256 - n_distinct, 1) / 256
        remaining = np.where(depth > 0, 1 - excluded / parent_mass, unseen_fraction)
        self._escape_bits = np.append(np.log2(mass / n_distinct * remaining), 0.0)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte given ``order`` prior bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = _suffix(ngrams[pending], length)
            indices = self._grams.get_indexer(suffixes)
            seen = indices >= 0
            bits[pending[seen]] += self._byte_bits[indices[seen]]
            pending = pending[~seen]
            # Unknown contexts map to index -1, which holds an escape cost of zero.
            bits[pending] += self._escape_bits[
                self._contexts.get_indexer(suffixes[~seen] >> 8)
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class ContextForest:
    """Context trees for a group of languages, ordered by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for text_indices, ngrams in _iter_longest_ngrams(texts, self.order):
            codes, unique_ngrams = pd.factorize(ngrams)
            starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            for lang_index, tree in enumerate(self.trees.values()):
                byte_bits = tree.code_lengths(unique_ngrams, self.order)[codes]
                bits[text_indices[starts], lang_index] += np.add.reduceat(
                    byte_bits, starts
                )
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model backed by a ``counts`` table with columns ``lang``, ``gram`` and ``n``.

    Save the table to reuse the model. It is distributed to tasks in blocks of whole languages.
    """

    order: int
    counts: DataFrame

    def blocks(self) -> list[tuple[str, str]]:
        """Return each block's first and last language.

        Blocks are sized by ``spark.ridegauge.llm.gramsPerBlock``.
        """
        limit = GRAMS_PER_BLOCK.value(self.counts.sparkSession)
        blocks = []
        block_size = 0
        for lang, size in (
            self.counts.groupBy("lang").count().orderBy("lang").toLocalIterator()
        ):
            block_size += (size := max(size, _LEAST_GRAMS))
            if blocks and block_size <= limit:
                blocks[-1] = blocks[-1][0], lang
            else:
                blocks.append((lang, lang))
                block_size = size
        return blocks

    def forest(self, first: str, last: str) -> ContextForest:
        """Build the context trees for languages from ``first`` to ``last``, inclusive."""
        counts = (
            self.counts.where(F.col("lang").between(first, last)).toArrow().to_pandas()
        )
        trees = {
            lang: ContextTree(group["gram"].to_numpy(), group["n"].to_numpy())
            for lang, group in counts.sort_values("gram").groupby("lang")
        }
        return ContextForest(self.order, trees)


def fit_languages(
    train_df: DataFrame, order: int = 4, sample_size: int = 20_000
) -> LanguageModel:
    """Fit a model on rows with a ``lang`` and a ``text``, without deduplicating them.

    Contexts are up to ``order`` bytes long. Languages with more than ``sample_size`` texts are
    downsampled by text hash to roughly that size. All n-grams of the sampled texts are kept, and
    the number of languages is unlimited. Rows with null or empty text are ignored. If there is no
    labelled text, the model is empty.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    texts = train_df.select(F.col("lang").cast("string"), "text").toDF("lang", "text")
    texts = texts.where(F.col("lang").isNotNull() & (F.col("text") != ""))
    with_counts = join_lookup(texts, texts.groupBy("lang").count(), ["lang"])
    sample = with_counts.where(F.pmod(F.xxhash64("text"), "count") < sample_size).drop(
        "count"
    )
    return LanguageModel(order, checkpoint(_count_ngrams(sample, order)))


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return ``(lang, gram, n)`` counts for every n-gram length.

    Tasks count only the longest n-grams. Shorter ones are derived by summing those by suffix.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        parts = [([], np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for lang in batch["lang"].unique():
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, ngrams in _iter_longest_ngrams(lang_texts, order):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                parts.append(
                    (pa.repeat(lang, len(unique_ngrams)), unique_ngrams, counts)
                )
        langs, ngrams, counts = zip(*parts)
        labels = pa.chunked_array(langs, batch["lang"].type).combine_chunks()
        return [labels, np.concatenate(ngrams), np.concatenate(counts)]

    def sum_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))

    schema = "lang string, gram long, n long"
    longest_ngrams = sum_counts(tasks.map_slices(texts, count_batch, schema))
    markers = [256**length for length in range(1, order + 2)]
    suffixes = F.array(*(F.col("gram") % marker + marker for marker in markers))
    return sum_counts(longest_ngrams.withColumn("gram", F.explode(suffixes)))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, scoring each full text independently.

    The score is the predicted language's posterior probability under a uniform prior. Ties go to
    the first language by name. Null texts and texts without letters get ``und``, a score of 0 and
    null ``bits_per_byte``, as do all texts if the model is empty. Long texts are scored in chunks.

    A model with one block of languages needs no shuffle. With multiple blocks, the texts are
    scanned once per block, and only the per-block scores are materialised and joined back.
    """
    blocks = model.blocks() or [("", "")]
    scores_col = frames.temp_column_name()
    if len(blocks) == 1:
        scored = _score_with_forest(documents, model.forest(*blocks[0]), scores_col)
        scored = scored.withColumn(scores_col, F.array(scores_col))
    else:
        scored = _score_with_forests(
            documents, (model.forest(*block) for block in blocks), scores_col
        )

    def add_odds(acc: Column, block_score: Column) -> Column:
        return acc + block_score["odds"] * F.pow(
            2.0, best["bits"] - block_score["bits"]
        )

    best = F.array_min(scores_col)
    prediction_cols = {
        "lang_pred": F.coalesce(best["lang"], F.lit(UNDETERMINED)),
        "score": F.coalesce(
            1 / F.aggregate(scores_col, F.lit(0.0), add_odds), F.lit(0.0)
        ),
        "bits_per_byte": best["bits"] / F.octet_length("text"),
    }
    masked = scored.withColumn(
        scores_col, F.when(F.col("text").rlike(LETTER), F.col(scores_col))
    )
    return masked.withColumns(prediction_cols).drop(scores_col)


def _score_with_forest(rows: DataFrame, forest: ContextForest, name: str) -> DataFrame:
    """Add a struct column ``name`` describing each text's best match in the forest.

    It holds the minimum code length (``bits``), the corresponding ``lang``, and the summed ``odds``
    of all the forest's languages relative to that one.
    """
    shared_forest = tasks.share(rows.sparkSession, forest)
    langs = pa.array(list(forest.trees))

    def score_texts(texts: pa.Array) -> list:
        if not len(langs):
            return [[None] * len(texts)]
        bits = shared_forest.value.code_lengths(texts)
        min_bits = bits.min(axis=1)
        fields = (
            min_bits,
            langs.take(bits.argmin(axis=1)),
            np.exp2(min_bits[:, None] - bits).sum(axis=1),
        )
        return [pa.StructArray.from_arrays(fields, ["bits", "lang", "odds"])]

    return tasks.annotate(rows, ["text"], score_texts, f"{name} {_VERDICT}")


def _score_with_forests(
    documents: DataFrame, forests: Iterable[ContextForest], name: str
) -> DataFrame:
    join_key = frames.temp_column_name()
    keyed = documents.withColumn(join_key, F.unhex(F.sha2("text", 256)))
    with Scratch(documents.sparkSession) as scratch:
        scores_path = scratch.new_path()
        for forest in forests:
            scored = _score_with_forest(
                keyed.select(join_key, "text"), forest, name
            ).drop("text")
            scored.dropDuplicates([join_key]).write.parquet(scores_path, mode="append")
        grouped = documents.sparkSession.read.parquet(scores_path).groupBy(join_key)
        scores = scratch.keep(
            grouped.agg(F.sort_array(F.collect_list(name)).alias(name))
        )
    return keyed.join(scores, join_key, "left").drop(join_key)
