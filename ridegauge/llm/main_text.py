"""Extract the main text of web pages using a per-host consensus on the content container.

Scoring a page in isolation is unreliable: a long discussion or legal notice can outscore a short
article. Pages from the same host share a few templates, so each page votes for the DOM path of its
best container, and the consensus paths are used to extract text from all of them. The same vote
finds nested sections (insets) of a consensus container whose text is identical on most pages. These
are treated as boilerplate notices regardless of their class or id. Only paths and digests are
shuffled.
"""

from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.common import frames, tasks
from ridegauge.llm.page_outline import Outline
from ridegauge.operators.joins import join_lookup, union_all
from ridegauge.runtime import checkpoint

# Keep up to CHOICES candidates per page in case the top ones turn out to be boilerplate. To count
# as boilerplate, the same text must appear on at least MIN_REPEATS distinct pages.
CHOICES, MIN_REPEATS = 4, 3

_CANDIDATES_SCHEMA = "host string, choices array<struct<path:array<string>,digest:binary,insets:array<long>>>"
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_RESULT_SCHEMA = "text string, n_chars long, path string, by_consensus boolean"


def extract_host(url: Column) -> Column:
    """Return the lowercased host without ``www.``, user info or port, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def _rank_candidate_containers(pages: DataFrame) -> DataFrame:
    """Return the top containers, with ``rank`` and digests, for each distinct page of a host."""

    def get_top_candidates(page: Outline) -> list[tuple]:
        top_nodes = islice(page.candidates(), CHOICES)
        return [
            (node.path(), page.digest_of(node), list(page.insets(node)))
            for node in top_nodes
        ]

    def rank_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["host"],
            [get_top_candidates(Outline(html)) for html in batch["html"].to_pylist()],
        ]

    valid_pages = (
        pages.select(extract_host(F.col("url")), "html").toDF("host", "html").dropna()
    )
    candidates = tasks.map_slices(
        valid_pages, rank_batch, _CANDIDATES_SCHEMA, by="html"
    ).distinct()
    choices = F.posexplode("choices").alias("rank", "choice")
    exploded = candidates.select("host", F.xxhash64("choices").alias("page"), choices)
    return checkpoint(exploded.select("host", "page", "rank", "choice.*"))


def _count_votes(candidates: DataFrame) -> DataFrame:
    """Count one vote per page for its best container, ranking boilerplate last.

    A container is boilerplate if most of the host's pages share its text. Rows with a null
    ``inset`` hold a path's total ``votes``; its other rows count the voting pages with each inset.
    """
    totals = (
        candidates.filter(F.col("rank") == 0)
        .groupBy("host")
        .agg(F.count("*").alias("pages"))
    )
    duplicates = (
        candidates.groupBy("host", "digest")
        .count()
        .filter(F.col("count") >= MIN_REPEATS)
    )
    boilerplate = duplicates.join(totals, "host").filter(
        2 * F.col("count") > F.col("pages")
    )
    boilerplate_by_host = boilerplate.groupBy("host").agg(
        F.collect_list("digest").alias("fixed")
    )
    is_boilerplate = F.array_contains("fixed", F.col("digest")).eqNullSafe(True)
    null_inset = F.lit(None).cast("long")
    return checkpoint(
        join_lookup(candidates, boilerplate_by_host, ["host"])
        .groupBy("host", "page")
        .agg(
            F.min_by(
                F.struct("path", "insets"), F.struct(is_boilerplate, "rank")
            ).alias("vote")
        )
        .select(
            "host",
            "vote.path",
            F.explode(F.array_append("vote.insets", null_inset)).alias("inset"),
        )
        .groupBy("host", "path", "inset")
        .agg(F.count("*").alias("votes"))
        .filter(F.col("inset").isNull() | (F.col("votes") >= MIN_REPEATS))
    )


def select_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_percent: int = 10
) -> DataFrame:
    """Return the consensus ``paths`` per ``host``, sorted by descending votes and then by path.

    Each page with a host and some main text gets one vote; duplicate pages count once. A path needs
    at least ``min_votes`` votes and ``min_percent`` of its host's total, which bounds the number of
    paths per host. ``notices`` are the insets found on a majority of the pages that voted for a
    consensus path, and on at least three. A path has at most twice as many notices as its average
    page has insets.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("need 0 < min_percent <= 100")
    vote_counts = _count_votes(_rank_candidate_containers(pages))
    votes = F.col("votes")
    is_path = F.col("inset").isNull()
    consensus = frames.with_group_aggregates(
        vote_counts.filter(is_path), ["host"], cast=F.sum(votes)
    ).filter((votes >= min_votes) & (100 * votes >= min_percent * F.col("cast")))
    path_totals = consensus.select("host", "path", votes.alias("voters"))
    insets = join_lookup(vote_counts.filter(~is_path), path_totals, ["host", "path"])
    ranked = F.sort_array(F.collect_list(F.when(is_path, F.struct(-votes, "path"))))
    notices = F.sort_array(F.collect_set("inset"))
    return (
        union_all([consensus, insets.filter(2 * votes > F.col("voters"))])
        .groupBy("host")
        .agg(ranked["path"].alias("paths"), notices.alias("notices"))
    )


def extract_main_text(
    pages: DataFrame, consensus: DataFrame | None = None
) -> DataFrame:
    """Add the main ``text`` of each row's ``html``, its length ``n_chars``, and its DOM ``path``.

    Text is extracted from the first matching consensus path for the ``url``'s host, in which case
    ``by_consensus`` is true. Other pages, such as those without a host, fall back to their own best
    container. ``consensus`` is the output of :func:`select_consensus_paths`, and is computed from
    ``pages`` by default.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and
    reader comments are excluded. Character references are decoded, whitespace within a block is
    collapsed, and blocks are separated by a blank line. The host's ``notices`` are also removed,
    unless they make up at least half of the text, which indicates near-duplicate pages rather than
    a shared template.

    Null, empty or boilerplate-only HTML produces an empty text and a null path. No rows are
    dropped. Each page is parsed in full by one task, in time and memory linear in its length.
    """
    host_col = frames.temp_column_name()
    paths_col = frames.temp_column_name()
    consensus = select_consensus_paths(pages) if consensus is None else consensus
    consensus = consensus.select("host", F.struct("paths", "notices"))
    with_host = pages.withColumn(host_col, extract_host(F.col("url")))
    joined = join_lookup(with_host, consensus.toDF(host_col, paths_col), [host_col])

    def extract_batch(markup: pa.Array, elected: pa.Array) -> list:
        return list(zip(*map(_extract, markup.to_pylist(), elected.to_pylist())))

    # Pass the consensus in the "path" column, which is then overwritten with the selected path.
    joined = joined.withColumn("path", F.col(paths_col)).drop(host_col, paths_col)
    return tasks.annotate(joined, ["html", "path"], extract_batch, _RESULT_SCHEMA)


def _extract(html: str | None, elected: dict[str, list] | None) -> tuple:
    page = Outline(html or "")
    for path in elected["paths"] if elected else ():
        if containers := page.at(path):
            return _build_result(
                page.text_of(containers, set(elected["notices"])), path, True
            )
    if best := next(page.candidates(), None):
        return _build_result(page.text_of(page.at(best.path())), best.path(), False)
    return "", 0, None, False


def _build_result(text: str, path: list[str], by_consensus: bool) -> tuple:
    return text, len(text), " > ".join(["body", *path]), by_consensus
