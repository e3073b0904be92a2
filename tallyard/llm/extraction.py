"""Extract the main text of web pages by comparing each page with its nearest neighbour on the same host.

Pages with adjacent URL paths in sort order tend to share a template. Lines that a page shares with
such a neighbour, in the same order, are treated as template lines and removed. The nearest neighbour
is the one with the most leading path directories in common; on a tie, a line must match in both.
Runs of near-duplicates at adjacent paths are skipped, so each is compared with the pages around the run.

Markup resolves the cases that comparison cannot. Adverts and reader comments differ between pages, so
lines marked up as boilerplate are also removed. Two articles may quote the same paragraph, so lines
marked up as article prose are always kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    lower,
    regexp_extract,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from tallyard.llm.alignment import find_lcs_indices
from tallyard.llm.frames import (
    iter_values,
    with_global_rank,
    apply_text_udf,
    materialize_and_free_shuffle,
)
from tallyard.llm.html_lines import FURNITURE, UNMARKED, extract_text_lines
from tallyard.operators.joins import skew_aware_join
from tallyard.sources.storage import stash

# Group 1 captures the host; group 2 captures the path and query string.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"


def extract_main_text(pages: DataFrame, copy_share: float = 0.9) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html``, one row per input row.

    Two pages that share at least ``copy_share`` of each other's candidate content are near-duplicates
    and are not used to infer each other's template. A page with no other neighbour, or with a null or
    hostless URL, is filtered by markup alone. Null HTML yields empty text. Pages with the same URL are
    never compared, and the one with the smallest ID represents them as a neighbour. IDs may be null
    or duplicated. Other columns are ignored, and empty input yields empty output.
    """
    keyed = pages.select(
        "page_id", "url", "html", xxhash64("url", "html").alias("page_hash")
    )
    template_flags = materialize_and_free_shuffle(
        flag_template_lines(keyed, copy_share)
    )
    parsed = keyed.withColumn(
        "lines", apply_text_udf(_extract_candidate_content, "array<string>", "html")
    ).drop("html")
    flagged = skew_aware_join(
        parsed, template_flags, ["page_id", "page_hash"], nulls_match=True
    )
    content_lines = F.filter(
        "lines", lambda _, i: ~coalesce(get("is_template", i), lit(False))
    )
    return flagged.select(
        "page_id", "url", array_join(content_lines, "\n").alias("text")
    )


def flag_template_lines(pages: DataFrame, copy_share: float) -> DataFrame:
    """Return per-line ``is_template`` flags for pages with template lines. Shuffles line hashes instead of text."""
    outlines = stash(
        pages.select(
            "page_id",
            "page_hash",
            lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
            regexp_extract("url", _URL_PATTERN, 2).alias("path"),
            apply_text_udf(
                _build_outline,
                "hashes array<bigint>, sizes array<int>, roles array<tinyint>",
                "html",
            ).alias("outline"),
        ).where(col("host") != "")
    )

    def compute_flags(pairs: pa.Array) -> pa.Array:
        flags = [
            _template_flags(**pair, copy_share=copy_share)
            for pair in iter_values(pairs)
        ]
        return pa.array(flags, pa.list_(pa.bool_()))

    paired = skew_aware_join(
        outlines.distinct(),
        _find_neighbour_pages(outlines, copy_share),
        ["host", "path"],
        "inner",
    )
    flags = arrow_udf(compute_flags, "array<boolean>")(
        struct("path", "outline", "neighbours")
    ).alias("is_template")
    return stash(paired.select("page_id", "page_hash", flags)).where(
        array_contains("is_template", True)
    )


def _find_neighbour_pages(outlines: DataFrame, copy_share: float) -> DataFrame:
    """For each host and path, return the line hashes of the pages just before and after its near-duplicate run.

    Uses a global sort across all hosts, so even the largest host is spread across partitions.
    """
    size = aggregate(
        "first.sizes", lit(0), lambda acc, line_size: acc + line_size
    ).alias("size")
    first = F.min(
        struct(col("page_id").isNull(), "page_id", "outline.hashes", "outline.sizes")
    ).alias("first")
    page = struct("path", "first.hashes", size).alias("page")
    paths = (
        outlines.groupBy("host", "path")
        .agg(first)
        .select("host", "path", "first.sizes", page)
    )
    ranked = with_global_rank(paths, "host", "path").withColumnRenamed("rank", "place")
    runs = _assign_duplicate_runs(ranked, copy_share)
    bounds = runs.groupBy("run").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    adjacent = bounds.select(
        stack(lit(2), "first", col("run") - 1, "last", col("run") + 1).alias(
            "place", "run"
        )
    )
    candidates = ranked.join(adjacent, "place")
    neighbours = candidates.groupBy("host", "run").agg(
        sort_array(collect_list("page")).alias("neighbours")
    )
    return skew_aware_join(runs, neighbours, ["host", "run"], "inner").select(
        "host", "path", "neighbours"
    )


def _assign_duplicate_runs(ranked: DataFrame, copy_share: float) -> DataFrame:
    """Assign each path a ``run`` ID that increments whenever a page is not a near-duplicate of the previous one."""

    def flag_duplicates(pairs: pa.Array) -> pa.Array:
        def matches_previous(
            hashes: list[int], sizes: list[int], before: dict | None
        ) -> bool:
            return bool(before) and _is_near_duplicate(
                sizes,
                find_lcs_indices(hashes, before["hashes"]),
                before["size"],
                copy_share,
            )

        return pa.array(
            [matches_previous(**pair) for pair in iter_values(pairs)], pa.bool_()
        )

    previous = ranked.select(
        "host", (col("place") + 1).alias("place"), col("page").alias("before")
    )
    is_duplicate = arrow_udf(flag_duplicates, "boolean")(
        struct("page.hashes", "sizes", "before")
    ).alias("follows")
    flagged = stash(
        ranked.join(previous, ["host", "place"], "left").select(
            "host", "path", "place", is_duplicate
        )
    )
    # Run starts sort first, so their rank is their run ID. A duplicate's rank gives the running count of duplicates.
    duplicate_count = col("rank") - flagged.where(~col("follows")).count() + 1
    run_id = when(col("follows"), col("place") - duplicate_count).otherwise(col("rank"))
    return with_global_rank(flagged, "follows", "place").select(
        "host", "path", "place", run_id.alias("run")
    )


def _is_near_duplicate(
    sizes: list[int], shared_indices: Iterable[int], other_size: int, copy_share: float
) -> bool:
    return sum(sizes[i] for i in shared_indices) >= copy_share * max(
        sum(sizes), other_size
    )


def _template_flags(
    path: str, outline: dict, neighbours: list[dict], copy_share: float
) -> list[bool]:
    sizes, templates_by_depth = outline["sizes"], {}
    for neighbour in neighbours:
        shared_indices = set(find_lcs_indices(outline["hashes"], neighbour["hashes"]))
        if not _is_near_duplicate(sizes, shared_indices, neighbour["size"], copy_share):
            common_depth = os.path.commonprefix([path, neighbour["path"]]).count("/")
            templates_by_depth[common_depth] = shared_indices & templates_by_depth.get(
                common_depth, shared_indices
            )
    template_indices = (
        templates_by_depth[max(templates_by_depth)] if templates_by_depth else ()
    )
    return [
        role == UNMARKED and i in template_indices
        for i, role in enumerate(outline["roles"])
    ]


def _build_outline(page: bytes) -> tuple[list[int], list[int], list[int]]:
    """Return the hash, candidate content length (0 for boilerplate) and role of each line."""
    lines = extract_text_lines(page.decode(errors="replace"))
    hashes = [xxhash.xxh64_intdigest(line.text.encode()) >> 1 for line in lines]
    return (
        hashes,
        [len(text) * (role != FURNITURE) for text, role in lines],
        [line.role for line in lines],
    )


def _extract_candidate_content(page: bytes) -> list[str | None]:
    return [
        None if role == FURNITURE else text
        for text, role in extract_text_lines(page.decode(errors="replace"))
    ]
