"""Builders for small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "x",
    "12 34 !?",
    "Two  words\n",
    "nul\0inside and no-break separator",
    "ÀÉ ΟΔΥΣΣΕΥΣ İstanbul é ́ 日本語のテキスト 🙂🙂",
    "a" * 3000,
    " " * 70 + "indented",
]


def generate_text(
    num_words: int, seed: object, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def mutate_text(text: str, num_changes: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = generate_text(1, (seed, i))
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    filled_rows = [
        (*row, *("en", "site")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return spark.createDataFrame(filled_rows, SCHEMA).coalesce(3)


def collect_by_doc_id(rows: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in rows.collect()}


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"\S+", (text or "").encode().lower())


def get_shingles(words: list) -> set[tuple]:
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_components(sets: dict, threshold_pct: int) -> dict:
    """Map each key to the smallest key in its component, using all-pairs Jaccard similarity."""
    labels = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * len(sets[a] | sets[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels
