"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The page layouts of each host are merged into one tree, stored as rows keyed by `host` and `path`. Boilerplate is
detected by its low variation across pages, using two entropy scores whose log base is the node's page count:

- presentation importance: the entropy of the styles in which the node's children are arranged;
- content importance: one minus the mean entropy of its text blocks' distributions over pages.

A subtree's importance combines its presentation importance with the importance of its children. Low-importance
subtrees are pruned from every page. So are subtrees that the markup identifies as boilerplate, since entropy cannot
detect reader comments or the menu of a single-page host. The tree is built with aggregations only, so it tolerates
skew by host.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablewarden.functions.columns import column_at
from tablewarden.llm.columns import url_host, utf8
from tablewarden.llm.html_blocks import parse_page, signed_hash
from tablewarden.llm.pruning import Node, select_content_nodes
from tablewarden.llm.workers import make_arrow_udf, make_text_udf
from tablewarden.operators.joins import skew_join
from tablewarden.scratch import materialize

_NODE = pa.struct(
    {
        "path": pa.int64(),
        "parent": pa.int32(),
        "style": pa.int64(),
        "is_apart": pa.bool_(),
    }
)
_BLOCK = pa.struct(
    {
        "node": pa.int32(),
        "text": pa.string(),
        "feature": pa.int64(),
        "characters": pa.int32(),
    }
)
_PAGE = pa.struct(
    {"layout": pa.int64(), "nodes": pa.list_(_NODE), "blocks": pa.list_(_BLOCK)}
)
_DIGITS = re.compile("[0-9]+")

# Smoothing term added to a node's page count, so text shared by only two or three pages isn't treated as boilerplate.
_PRIOR_PAGES = 8


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    url: str = "url",
    threshold: float = 0.5,
    trust_markup: bool = True,
) -> DataFrame:
    """Replace the HTML column of `pages` with a `text` column containing the main text.

    Character references are decoded, whitespace and line breaks within a block are collapsed to one space, and
    blocks are joined in page order with a blank line. Subtrees with importance below `threshold` are pruned. If
    `trust_markup` is false, the only other content removed is scripts, styles and other non-rendered text.

    Null or empty HTML yields empty text. A page without a host is treated as its own site. Duplicate pages all
    retain their main text, and malformed markup is parsed on a best-effort basis.
    """
    spark = pages.sparkSession
    parse_udf = make_text_udf(
        spark, _parse_pages, from_arrow_type(_PAGE).simpleString()
    )
    host = F.coalesce(
        F.nullif(url_host(url), F.lit("")),
        F.concat(F.lit("/"), F.hex(F.xxhash64(html_col))),
    )
    row = F.struct(
        *map(column_at, pages.drop(html_col, "text").columns), F.lit("").alias("text")
    )
    parsed = pages.select(
        row.alias("row"), host.alias("host"), parse_udf(utf8(html_col)).alias("page")
    )
    parsed = materialize(parsed.select("row", "host", "page.*"))

    keep_mask_udf = make_arrow_udf(
        spark, partial(_compute_keep_masks, threshold, trust_markup), "array<boolean>"
    )
    keep_masks = materialize(
        _score_layouts(parsed).select(
            "host", "layout", keep_mask_udf("nodes").alias("is_kept")
        )
    )
    content_blocks = F.filter("blocks", lambda block: F.get("is_kept", block["node"]))
    with_text = F.col("row").withField(
        "text", F.array_join(content_blocks["text"], "\n\n")
    )
    return (
        skew_join(parsed, keep_masks, ["host", "layout"])
        .select(with_text.alias("row"))
        .select("row.*")
    )


def _score_layouts(parsed: DataFrame) -> DataFrame:
    """Return each host's distinct layouts, with style tree statistics attached to their `nodes`."""
    layouts = parsed.groupBy("host", "layout").agg(
        F.count("*").alias("pages"), F.first("nodes").alias("nodes")
    )
    nodes = materialize(layouts).select(
        "host", "layout", "pages", F.posexplode("nodes").alias("node", "fields")
    )
    nodes = nodes.select("host", "layout", "pages", "node", "fields.*")
    scored_nodes = skew_join(
        nodes.drop("pages"), _build_style_tree(parsed, nodes), ["host", "path"]
    )
    fields = F.struct(
        "node",
        "parent",
        "is_apart",
        "pages",
        "styles",
        "presentation",
        "content",
        "characters",
    )
    return scored_nodes.groupBy("host", "layout").agg(
        F.sort_array(F.collect_list(fields)).alias("nodes")
    )


def _build_style_tree(parsed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute page and style counts, both importance scores and the mean character count per `host` and `path`."""
    pages = F.col("pages")
    characters = F.col("characters")
    by_style = nodes.groupBy("host", "path", "style").agg(F.sum("pages").alias("pages"))
    presentation = by_style.groupBy("host", "path").agg(
        F.count("*").alias("styles"),
        F.sum("pages").alias("pages"),
        (F.ln(F.sum("pages")) - F.sum(pages * F.ln("pages")) / F.sum("pages")).alias(
            "style_entropy"
        ),
    )
    blocks = F.arrays_zip("blocks.node", "blocks.feature", "blocks.characters")
    features = parsed.select(
        "host", F.col("nodes.path").alias("paths"), F.inline(blocks)
    ).dropna(subset="feature")
    by_feature = features.groupBy(
        "host", F.get("paths", "node").alias("path"), "feature"
    ).agg(F.count("*").alias("pages"), F.max("characters").alias("characters"))
    content = by_feature.groupBy("host", "path").agg(
        (F.sum(characters * F.ln("pages")) / F.sum("characters")).alias("text_entropy"),
        F.sum(characters * pages).alias("characters"),
    )
    normalizer = F.ln(pages + _PRIOR_PAGES)
    # Round so that scores don't depend on floating-point summation order.
    return (
        presentation.join(content, ["host", "path"], "left")
        .fillna(0)
        .select(
            "host",
            "path",
            "pages",
            "styles",
            F.round(F.col("style_entropy") / normalizer, 9).alias("presentation"),
            F.round(1 - F.col("text_entropy") / normalizer, 9).alias("content"),
            (characters / pages).alias("characters"),
        )
    )


def _parse_pages(sources: pa.Array) -> pa.Array:
    return pa.array(
        [
            _parse_page(source.decode(errors="replace"))
            for source in sources.to_pylist()
        ],
        _PAGE,
    )


def _parse_page(html: str) -> tuple[int, list[tuple], list[tuple]]:
    """Parse a page into its layout hash, nodes and text blocks.

    A block's feature is the hash of its text with numbers normalized, or null if the same node already has that
    feature on this page.
    """
    containers, texts = parse_page(html)
    nodes = [(node.path, node.parent, node.style, node.is_apart) for node in containers]
    blocks, seen = [], set()
    for node, text in texts:
        feature = signed_hash(_DIGITS.sub("0", text))
        blocks.append(
            (node, text, None if (node, feature) in seen else feature, len(text))
        )
        seen.add((node, feature))
    return signed_hash(repr(nodes)), nodes, blocks


def _compute_keep_masks(
    threshold: float, trust_markup: bool, layouts: pa.Array
) -> pa.Array:
    masks = (
        select_content_nodes(
            [Node(**node) for node in layout.as_py()], threshold, trust_markup
        )
        for layout in layouts
    )
    return pa.array(list(masks), pa.list_(pa.bool_()))
