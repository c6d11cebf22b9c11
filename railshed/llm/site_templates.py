"""Main text extraction from web pages by site template detection and boilerplate removal.

Each element's subtree is hashed, Spark counts the hashes per host, and subtrees that recur across
a host's pages are removed. Frequency counts miss non-recurring boilerplate, such as reader comments,
rotating adverts, or anything on a single-page host, so markup heuristics are applied as well.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from railshed.llm.dataflow import salted_left_join, store, unwrap_row, wrap_row
from railshed.llm.html_outline import BLOCK_TAGS, PROSE_TAGS, Outline
from railshed.llm.html_story import extract_content_blocks
from railshed.operators.joins import has_at_most_n_rows

MAX_BROADCAST_SUBTREES = 200_000

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
_KEYS = pa.list_(pa.int64())
_SUBTREES = pa.struct({"story": pa.int64(), "frames": _KEYS, "passages": _KEYS})


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum number and fraction of a host's pages that must contain a subtree for it to count as template.

    A *frame* is a container element outside any ``<article>``. A *passage* is a prose element such as a
    paragraph, or any block inside an article. Articles can legitimately share sentences, so passages have
    much higher thresholds.
    """

    frame_pages: int = 3
    frame_share: float = 0.005
    passage_pages: int = 5
    passage_share: float = 0.8


def subtrees(html: str | None) -> dict:
    """Hash a page's frames and passages. Duplicate articles share a ``story`` fingerprint and are counted once."""
    outline = Outline(html)
    longest_block = max(
        ("".join(text for _, text in block).strip() for block in outline.blocks),
        key=len,
    )
    frames, passages = set(), set()
    for element in outline.elements:
        if element.key is not None and element.tag in BLOCK_TAGS:
            (
                passages if element.tag in PROSE_TAGS or element.in_article else frames
            ).add(element.key)
    fingerprint = xxh3_64_intdigest(outline.title + longest_block) >> 1
    return {"story": fingerprint, "frames": list(frames), "passages": list(passages)}


def page_main_text(
    html: str | None,
    template: Collection[int],
    use_markup: bool = True,
    separator: str = " ",
) -> str:
    """Extract a page's text, excluding subtrees whose hashes are in ``template``."""
    return separator.join(extract_content_blocks(Outline(html), template, use_markup))


def _page_key() -> Column:
    return F.xxhash64("page_id", "url", "html").alias("page_key")


def _host_name() -> Column:
    return F.lower(F.regexp_extract("url", _HOST, 1))


def _host_hash() -> Column:
    return F.xxhash64(_host_name()).alias("host")


def subtree_occurrences(pages: DataFrame) -> DataFrame:
    """Return one row per page and subtree, with ``page_key``, ``host``, ``story``, ``key`` and ``is_frame``."""

    @F.arrow_udf("story long, frames array<long>, passages array<long>")
    def hash_subtrees(html: pa.Array) -> pa.Array:
        return pa.array([subtrees(page.as_py()) for page in html], _SUBTREES)

    hashed = store(
        pages.filter(_host_name() != "")
        .select(
            _page_key(),
            _host_hash(),
            hash_subtrees(F.make_valid_utf8("html")).alias("found"),
        )
        .select("page_key", "host", "found.*")
    )
    return hashed.select(
        "*", F.posexplode(F.concat("frames", "passages")).alias("place", "key")
    ).select(
        "page_key",
        "host",
        "story",
        "key",
        (F.col("place") < F.size("frames")).alias("is_frame"),
    )


def find_host_templates(
    occurrences: DataFrame, rules: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Count subtrees per host and return the ``host`` and ``key`` of those that meet the template thresholds."""

    def threshold(for_frames: float, for_passages: float) -> Column:
        return F.when(F.col("is_frame"), for_frames).otherwise(for_passages)

    page_count = F.count_distinct("story")
    subtree_counts = occurrences.groupBy("host", "key", "is_frame").agg(
        page_count.alias("pages")
    )
    recurring = store(
        subtree_counts.filter(
            F.col("pages") >= threshold(rules.frame_pages, rules.passage_pages)
        )
    )
    return store(
        salted_left_join(
            recurring,
            occurrences.groupBy("host").agg(page_count.alias("host_pages")),
            "host",
            "key",
        )
        .filter(
            F.col("pages")
            >= F.col("host_pages") * threshold(rules.frame_share, rules.passage_share)
        )
        .select("host", "key")
    )


def _templates_by_page(occurrences: DataFrame, templates: DataFrame) -> DataFrame:
    join_key = F.xxhash64("host", "key").alias("subtree")
    page_subtrees = occurrences.select("page_key", join_key)
    template_subtrees = templates.select(join_key, "key")
    matched = salted_left_join(
        page_subtrees, template_subtrees, "subtree", "page_key"
    ).dropna(subset="key")
    return matched.groupBy("page_key").agg(F.collect_set("key").alias("template"))


def extract_main_text(
    pages: DataFrame,
    rules: TemplateThresholds = TemplateThresholds(),
    use_markup: bool = True,
    separator: str = " ",
) -> DataFrame:
    """Add or replace a ``text`` column with the main text of each page (``page_id``, ``url``, ``html``).

    The host's template, scripts, styles and markup are removed. Character references are decoded, whitespace
    within a block is collapsed, and blocks are joined with ``separator``. With ``use_markup``, elements marked
    up as a menu, header, footer, sidebar, notice, advert, form or comment are also removed, as is everything
    outside the ``<article>`` or ``<main>`` containing the main content. The main content is always preserved.

    Pages are parsed in full, and null HTML yields empty text. A page whose URL has no host has no template.
    Duplicate rows are all returned but count once towards template detection. Empty input returns no rows.
    Templates are broadcast up to ``MAX_BROADCAST_SUBTREES`` subtrees; above that, a shuffle join is used.
    """
    occurrences = subtree_occurrences(pages)
    templates = find_host_templates(occurrences, rules)
    if has_at_most_n_rows(templates, MAX_BROADCAST_SUBTREES):
        by_host = {
            host: set(keys)
            for host, keys in templates.groupBy("host")
            .agg(F.collect_list("key"))
            .collect()
        }
        with_templates = pages.select(
            wrap_row(), _host_hash(), F.lit(None).cast("array<long>").alias("template")
        )
    else:
        by_host = {}
        keyed = pages.select(wrap_row(), _host_hash(), _page_key())
        with_templates = keyed.join(
            store(_templates_by_page(occurrences, templates)), "page_key", "left"
        )
    templates_bc = pages.sparkSession.sparkContext.broadcast(by_host)

    @F.arrow_udf("string")
    def remove_template(
        html: pa.Array, hosts: pa.Array, page_templates: pa.Array
    ) -> pa.Array:
        texts = (
            page_main_text(
                page.as_py(),
                set(keys) if keys else templates_bc.value.get(host, ()),
                use_markup,
                separator,
            )
            for page, host, keys in zip(
                html, hosts.to_pylist(), page_templates.to_pylist()
            )
        )
        return pa.array(texts, pa.string(), size=len(html))

    text = remove_template(F.make_valid_utf8("row.html"), "host", "template")
    return unwrap_row(with_templates.withColumn("text", text), "text")
