"""Main text extraction with a site style tree (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where each node represents the same branch across pages.
A node's importance is how much its text and presentation vary between pages, both measured by
entropy. Low-importance branches form the site template and are removed from each page.

Entropy cannot distinguish user comments from an article, and is unreliable for hosts with few
pages. Nodes therefore also carry a role derived from the markup: declared boilerplate is
unimportant however much it varies, and the declared article is important however often it repeats.

The tree is a DataFrame with one row per node, built by aggregation, so no task has to hold an
entire host.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from forgepulse.llm.chunks import map_chunks
from forgepulse.llm.corpus import sanitize_text, workspace
from forgepulse.llm.html_outline import FURNITURE, INSIDE, UNDECLARED, Outline
from forgepulse.operators.skew import skew_aware_join
from forgepulse.scratch import materialize

# Identical text falls below this threshold when it appears on three pages, but not on two.
MIN_IMPORTANCE = 0.3

# Rotating ads and teasers vary somewhat, but clearly less than the host's main text.
RELATIVE_IMPORTANCE = 0.75

# For a node with n styles, presentation importance is weighted by 1 - _ATTENUATION ** n.
_ATTENUATION = 0.9

# Blocks of up to this many words are compared by word trigrams, so that a date or counter does not
# prevent template detection. Longer blocks are compared by exact match.
_SHORT_BLOCK = 20

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)"

_OUTLINE_SCHEMA = """host string, version long, layout long, branches array<struct<
    node: long, parent: long, label: string, style: long, role: string,
    words: long, linked_words: double, features: map<long, int>>>"""


def build_style_tree(pages: DataFrame, use_roles: bool = True) -> DataFrame:
    """Build the style tree for each host, with one row per node.

    Returns ``host``, ``node``, ``parent``, ``label``, ``role``, the counts ``pages``, ``styles``
    and ``words``, and four scores in [0, 1]: ``presentation`` and ``content`` importance,
    ``linked_share`` and the combined ``importance``. The last three are null for a node with no
    direct text.
    """
    with workspace(pages.sparkSession) as scratch:
        return materialize(
            _merge_outlines(scratch.store(_extract_outlines(pages, use_roles)))
        )


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    relative_importance: float = RELATIVE_IMPORTANCE,
    use_roles: bool = True,
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each row, with boilerplate removed.

    A node is kept if its importance reaches ``min_importance`` and, outside a declared article,
    ``relative_importance`` times that of its host's main text. If nothing varies across a host's
    pages, only declared boilerplate is removed. Character references are decoded, whitespace within
    a block is collapsed, and blocks are joined with newlines in page order.

    Null or empty ``html`` yields empty text. A page whose URL is null or has no host is treated as
    its own site. Duplicate pages count once in the tree, but each produces an output row. Empty
    input yields an empty result.
    """
    with workspace(pages.sparkSession) as scratch:
        outlines = scratch.store(_extract_outlines(pages, use_roles))
        tree = scratch.store(_merge_outlines(outlines))
        boilerplate_nodes = _find_boilerplate_nodes(
            tree, min_importance, relative_importance
        )
        # Materialize so that Spark knows the size and broadcasts the table only if it is small.
        templates = materialize(_build_layout_templates(outlines, boilerplate_nodes))
    template = F.coalesce("template", F.array())
    content_blocks = F.filter(
        "blocks", lambda block: ~F.array_contains(template, block.node)
    )
    return skew_aware_join(
        _extract_text_blocks(pages, use_roles), templates, "layout", "left"
    ).select("page_id", "url", F.array_join(content_blocks["text"], "\n").alias("text"))


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.make_valid_utf8(F.col("url").cast("string"))
    url_host = F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))
    host = F.coalesce(url_host, F.concat(F.lit("#"), F.xxhash64("html")))
    return pages.select(
        "page_id", url.alias("url"), host.alias("host"), sanitize_text("html")
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


class _Page(Outline):
    """A parsed page with a path hash per branch (``nodes``) and a combined hash (``layout``)."""

    def __init__(self, host: str, markup: str, use_roles: bool):
        super().__init__(markup)
        self.host = host
        self.node_roles = (
            self.roles() if use_roles else [UNDECLARED] * len(self.branches)
        )
        self.nodes: list[int] = []
        for branch, role in zip(self.branches, self.node_roles):
            parent_key = host if branch.parent is None else self.nodes[branch.parent]
            self.nodes.append(_hash(f"{parent_key}/{branch.label} {role}"))
        self.layout = _hash(str(sorted(set(self.nodes))))


def _parse_pages(chunk: pa.RecordBatch, use_roles: bool) -> list[_Page]:
    columns = chunk["host"].to_pylist(), chunk["html"].to_pylist()
    return [_Page(host, markup, use_roles) for host, markup in zip(*columns)]


def _extract_page_features(page: _Page) -> dict:
    """Return a page's contribution to its host's tree, with features weighted by word count."""
    nodes = page.nodes
    branches = {
        node: {
            "node": node,
            "parent": None if branch.parent is None else nodes[branch.parent],
            "label": branch.label,
            "style": _hash(" ".join(branch.style)),
            "role": role,
            "words": 0,
            "linked_words": 0.0,
            "features": {},
        }
        for node, branch, role in zip(nodes, page.branches, page.node_roles)
    }
    for block in page.blocks:
        branch, n_words = branches[nodes[block.branch]], block.text.count(" ") + 1
        branch["words"] += n_words
        branch["linked_words"] += n_words * block.linked_share
        if 3 < n_words <= _SHORT_BLOCK:
            words = block.text.split(" ")
            trigrams = map(" ".join, zip(words, words[1:], words[2:]))
            branch["features"].update(dict.fromkeys(map(_hash, trigrams), 1))
        else:
            branch["features"][_hash(block.text)] = n_words
    text_hash = _hash("\n".join(block.text for block in page.blocks))
    return dict(
        host=page.host,
        version=text_hash,
        layout=page.layout,
        branches=[*branches.values()],
    )


def _extract_outlines(pages: DataFrame, use_roles: bool) -> DataFrame:
    def featurize(chunk: pa.RecordBatch) -> dict:
        rows = [_extract_page_features(page) for page in _parse_pages(chunk, use_roles)]
        return {name: [row[name] for row in rows] for name in rows[0]}

    host_pages = _with_host(pages).select("host", "html")
    return map_chunks(host_pages, featurize, _OUTLINE_SCHEMA, "html").dropDuplicates(
        ["layout", "version"]
    )


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    branches = outlines.select("host", F.inline("branches"))
    group_keys = ["host", "node", "parent", "label", "role"]
    word_sums = [F.sum(name).alias(name) for name in ("words", "linked_words")]
    presentation = (
        branches.groupBy(*group_keys, "style")
        .agg(F.count("*").alias("pages"), *word_sums)
        .groupBy(*group_keys)
        .agg(
            F.sum("pages").alias("pages"),
            F.count("*").alias("styles"),
            _weighted_mean_log("pages", weight="pages").alias("style_sharing"),
            *word_sums,
        )
    )
    # A feature distributed uniformly over n pages has entropy log n.
    content = (
        branches.select("node", F.explode("features").alias("feature", "weight"))
        .groupBy("node", "feature")
        .agg(F.count("*").alias("pages"), F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(_weighted_mean_log("pages", weight="weight").alias("feature_entropy"))
    )
    max_entropy = F.log1p("pages")
    style_diversity = (1 - F.pow(_ATTENUATION, "styles")) * F.col("presentation")
    importance = (1 - (1 - F.col("content")) * (1 - style_diversity)) * (
        1 - F.col("linked_share")
    )
    return (
        presentation.join(content, "node", "left")
        .select(
            *group_keys,
            "pages",
            "styles",
            "words",
            F.abs((F.log("pages") - F.col("style_sharing")) / max_entropy).alias(
                "presentation"
            ),
            (1 - F.col("feature_entropy") / max_entropy).alias("content"),
            F.try_divide("linked_words", "words").alias("linked_share"),
        )
        .withColumn("importance", importance)
    )


def _weighted_mean_log(column: str, weight: str) -> Column:
    return F.sum(F.col(weight) * F.log(column)) / F.sum(weight)


def _find_boilerplate_nodes(
    tree: DataFrame, min_importance: float, relative_importance: float
) -> DataFrame:
    """Return the nodes to remove. A host's main text is the node maximising importance * words."""
    importance = F.col("importance")
    role = F.col("role")
    main_texts = (
        tree.filter((role != FURNITURE) & (importance >= min_importance))
        .groupBy("host")
        .agg(F.max_by(importance, importance * F.col("words")).alias("main"))
    )
    threshold = F.when(role == INSIDE, min_importance).when(
        role == UNDECLARED,
        F.greatest(F.lit(min_importance), relative_importance * F.col("main")),
    )
    is_boilerplate = (role == FURNITURE) | (
        F.col("main").isNotNull() & (importance < threshold)
    )
    return (
        skew_aware_join(tree, main_texts, "host", "left")
        .filter(is_boilerplate)
        .select("node")
    )


def _build_layout_templates(
    outlines: DataFrame, boilerplate_nodes: DataFrame
) -> DataFrame:
    """Collect the boilerplate nodes per layout. Each list is bounded by one page's node count."""
    layout_nodes = outlines.select(
        "layout", F.explode("branches.node").alias("node")
    ).distinct()
    template_nodes = skew_aware_join(layout_nodes, boilerplate_nodes, "node")
    return template_nodes.groupBy("layout").agg(
        F.collect_list("node").alias("template")
    )


def _extract_text_blocks(pages: DataFrame, use_roles: bool) -> DataFrame:
    """Reparse pages into text blocks, which is cheaper than storing and shuffling all the text."""

    def extract_blocks(chunk: pa.RecordBatch) -> dict:
        parsed = _parse_pages(chunk, use_roles)
        return {
            "page_id": chunk["page_id"],
            "url": chunk["url"],
            "layout": [page.layout for page in parsed],
            "blocks": [
                [(page.nodes[block.branch], block.text) for block in page.blocks]
                for page in parsed
            ],
        }

    schema = "page_id long, url string, layout long, blocks array<struct<node: long, text: string>>"
    return map_chunks(_with_host(pages), extract_blocks, schema, "html")
