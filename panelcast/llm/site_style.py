"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

All pages of a host are merged into one tree. A node's importance measures how much it varies across pages, based on
the entropy of its child sequences (presentation) and of its text blocks (content). Subtrees with the same structure
and text on every page are the site's template and are removed from each page.

The merged tree is a table of nodes built by partial aggregation, so even a large host is spread across all tasks.
Subtrees are scored once per *layout* (the node list of a page), which limits each group to the size of a page.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.blocks import map_rows, materialize
from panelcast.llm.dom import ARTICLE, BOILERPLATE, PLAIN, UNMARKED, Page, fingerprint
from panelcast.operators.skew import join_lookup

# Maximum importance that a subtree with repeated text can gain from varied presentation alone.
PRESENTATION_WEIGHT = 0.25

# Weight of repeated text when selecting a page's main node. Nonzero because a site may consist of near-duplicates.
_REPEATED_TEXT_WEIGHT = 0.25

# Main node weight for an article nested in boilerplate. This is usually a comment, but a form may wrap a whole page.
_WRAPPED_ARTICLE_WEIGHT = 0.05

_OUTLINE_SCHEMA = (
    "content BIGINT, layout BIGINT, nodes ARRAY<STRUCT<node_id BIGINT, parent INT, kind STRING>>, "
    "features ARRAY<STRUCT<node_id BIGINT, feature BIGINT, n_chars BIGINT, link_chars BIGINT>>"
)
_BLOCK_SCHEMA = "page_id BIGINT, url STRING, layout BIGINT, blocks ARRAY<STRUCT<position INT, text STRING>>"


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Return (page_id, url, text, n_chars) for each (page_id, url, html) row; other columns are ignored.

    The text contains the page's blocks in document order, one per line, with character references decoded and
    whitespace collapsed. Subtrees with importance below ``min_importance`` are pruned. The subtree with the most
    page-specific text is always kept.

    Entropy alone cannot detect the template of a single-page host or distinguish reader comments from an article.
    With ``trust_markup``, a subtree is also pruned if it is marked up as boilerplate (menu, advert, comment, etc.)
    or is outside the declared article. Plain paragraphs within that article are always kept.

    Null, empty or textless HTML produces an empty string. A page without a host is treated as its own site.
    Duplicate pages are counted once in the tree, but each gets an output row. Empty input gives empty output.
    """
    pages = pages.select("page_id", "url", "html")
    outlines = materialize(
        map_rows(
            pages.drop("page_id"), _extract_outlines, _OUTLINE_SCHEMA
        ).dropDuplicates(["content"])
    )
    layouts = outlines.select(
        "layout", F.posexplode("nodes").alias("position", "node")
    ).distinct()
    node_metrics = F.struct(
        "position", "parent", "kind", "n_chars", "presentation", "content"
    )
    scored_layouts = (
        join_lookup(
            layouts.select("layout", "position", "node.*"),
            _build_style_tree(outlines),
            ["node_id"],
        )
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list(node_metrics)).alias("nodes"))
    )

    def build_masks(rows):
        return (
            (
                row["layout"],
                _build_content_mask(row["nodes"], min_importance, trust_markup),
            )
            for row in rows
        )

    content_masks = materialize(
        map_rows(scored_layouts, build_masks, "layout BIGINT, kept ARRAY<BOOLEAN>")
    )
    text = F.array_join(
        F.filter("blocks", lambda block: F.col("kept")[block["position"]])["text"], "\n"
    )
    page_blocks = map_rows(pages, _extract_blocks, _BLOCK_SCHEMA).join(
        content_masks, "layout"
    )
    return page_blocks.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _extract_outlines(rows: Iterator[dict]) -> Iterator[tuple]:
    """Yield each page's nodes and features. A node has one style feature (``n_chars`` 0) and one per distinct text."""
    for row in rows:
        page = Page(row["url"], row["html"])
        features = [(node.node_id, page.style(node), 0, 0) for node in page.nodes]
        distinct_blocks = {
            (position, text): link_chars for position, text, link_chars in page.blocks
        }
        for (position, text), link_chars in distinct_blocks.items():
            features.append(
                (page.nodes[position].node_id, fingerprint(text), len(text), link_chars)
            )
        nodes = [(node.node_id, node.parent, node.kind) for node in page.nodes]
        yield fingerprint(repr(features)), page.layout, nodes, features


def _extract_blocks(rows: Iterator[dict]) -> Iterator[tuple]:
    for row in rows:
        page = Page(row["url"], row["html"])
        yield row["page_id"], row["url"], page.layout, [
            block[:2] for block in page.blocks
        ]


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute each node's mean direct text length per page and its presentation and content importance.

    A feature that occurs on c of a node's m pages has entropy log(c) / log(m). Importance is 1 minus the mean
    entropy: 1 if nothing repeats and 0 if all pages are identical. Link text counts as navigation and scores 0.
    """
    feature_stats = (
        outlines.select(F.inline("features"))
        .groupBy("node_id", "feature", (F.col("n_chars") == 0).alias("is_style"))
        .agg(
            F.count("*").alias("n_pages"),
            F.sum("n_chars").alias("n_chars"),
            F.sum("link_chars").alias("link_chars"),
        )
    )
    node_stats = feature_stats.groupBy("node_id").agg(
        F.expr("sum(n_pages) FILTER (WHERE is_style) AS n_pages"),
        F.expr("sum(n_pages * ln(n_pages)) FILTER (WHERE is_style) AS style_spread"),
        F.expr("sum(n_chars) AS n_chars"),
        F.expr("sum(n_chars - link_chars) AS plain_chars"),
        F.expr("sum((n_chars - link_chars) * ln(n_pages)) AS text_spread"),
    )

    def compute_importance(count_col: str, spread_col: str, total_col: str) -> Column:
        weighted_entropy = F.zeroifnull(F.try_divide(spread_col, F.log("n_pages")))
        return F.zeroifnull(
            F.try_divide(F.col(count_col) - weighted_entropy, total_col)
        )

    return node_stats.select(
        "node_id",
        (F.col("n_chars") / F.col("n_pages")).alias("n_chars"),
        compute_importance("n_pages", "style_spread", "n_pages").alias("presentation"),
        compute_importance("plain_chars", "text_spread", "n_chars").alias("content"),
    )


def _compute_composite_importance(nodes: Sequence[dict]) -> list[float]:
    """Compute each subtree's importance: the length-weighted mean over its text, boosted by varied presentation."""
    n_chars = defaultdict(float)
    weighted_sums = defaultdict(float)
    importance = [0.0] * len(nodes)
    for node in reversed(nodes):
        position = node["position"]
        total_chars = n_chars[position] + node["n_chars"]
        content = (
            (weighted_sums[position] + node["n_chars"] * node["content"]) / total_chars
            if total_chars
            else 0.0
        )
        importance[position] = (
            content + (1 - content) * PRESENTATION_WEIGHT * node["presentation"]
        )
        n_chars[node["parent"]] += total_chars
        weighted_sums[node["parent"]] += total_chars * importance[position]
    return importance


def _build_content_mask(
    nodes: Sequence[dict], min_importance: float, trust_markup: bool
) -> list[bool]:
    """Return one boolean per layout node indicating whether to keep its text."""
    kinds = [node["kind"] if trust_markup else UNMARKED for node in nodes]
    effective_kinds = {-1: UNMARKED}
    in_boilerplate = {-1: False}
    for position, (node, kind) in enumerate(zip(nodes, kinds)):
        effective_kinds[position] = (
            kind if kind in (ARTICLE, BOILERPLATE) else effective_kinds[node["parent"]]
        )
        in_boilerplate[position] = in_boilerplate[node["parent"]] or kind == BOILERPLATE
    in_article = {
        position: kind == ARTICLE for position, kind in effective_kinds.items()
    }

    def score_main_candidate(position: int) -> tuple[bool, float]:
        node = nodes[position]
        score = node["n_chars"] * (node["content"] + _REPEATED_TEXT_WEIGHT)
        if in_boilerplate[position]:
            return False, score * _WRAPPED_ARTICLE_WEIGHT * in_article[position]
        return in_article[position] and score > 0, score

    main_position = position = max(range(len(nodes)), key=score_main_candidate)
    main_path = set()
    while position >= 0:
        main_path.add(position)
        position = nodes[position]["parent"]

    is_reachable = {-1: True}
    for position, importance in enumerate(_compute_composite_importance(nodes)):
        is_protected = position in main_path or (
            kinds[position] == PLAIN and in_article[position]
        )
        is_important = importance >= min_importance and kinds[position] != BOILERPLATE
        is_reachable[position] = is_reachable[nodes[position]["parent"]] and (
            is_protected or is_important
        )

    def should_keep_text(position: int) -> bool:
        if in_article[main_position]:
            return in_article[position]
        # Ancestors of the main node are never pruned, but their direct text must still meet the importance threshold.
        return (
            position == main_position
            or position not in main_path
            or nodes[position]["content"] >= min_importance
        )

    return [
        is_reachable[position] and should_keep_text(position)
        for position in range(len(nodes))
    ]
