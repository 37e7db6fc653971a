"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The tree is built by aggregating the outlines of a host's pages by node. An element's presentation
importance measures how much its sequence of children varies across pages, and a text node's
content importance how much its blocks vary; both are entropies normalized to [0, 1]. The scores
are combined bottom-up, and low-importance branches are pruned from each page. Outside the article,
varying text is not enough: ads and teasers vary too, but always fill the same slot. A branch there
is kept only if its presentation entropy is comparable to the article's.

Entropy is uninformative for hosts with one or two pages, and cannot distinguish reader comments
from an article. Branches that the markup identifies as boilerplate are therefore pruned too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.llm.frames import join_salted, salt_groups
from daybook.llm.outline import (
    ADVERT_WORDS,
    TEXT_BLOCK_TAGS,
    TABLE_TAGS,
    TEXT_NODE,
    Outline,
)
from daybook.llm.texts import map_texts
from daybook.operators.skew import aggregate_for_join
from daybook.tasks import map_partitions, register_module_by_value
from daybook.workspace import scratch, stage

register_module_by_value(__name__)

# Tags, and keywords in roles, ids and classes, that mark non-article content.
_BOILERPLATE_TAGS = frozenset("nav aside footer dialog menu".split())
_AD_OR_COMMENT_WORDS = ADVERT_WORDS | {"comment", "comments", "replies", "disqus"}
_BOILERPLATE_WORDS = _AD_OR_COMMENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination footer contentinfo sidebar "
    "complementary related share social newsletter subscribe notice cookie cookies consent popup "
    "modal banner form [hidden]".split()
)
_CONTAINER_WORDS = frozenset(
    "area block box container list section slot thread wrap wrapper".split()
)
_CONTENT_TAGS = TEXT_BLOCK_TAGS | TABLE_TAGS | {TEXT_NODE, "ul", "ol", "dl"}
_HEADER_WORDS = frozenset(["header", "masthead"])
_ARTICLE_WORDS = frozenset(["article", "post", "entry", "story"])

# Modifier classes such as "has-sidebar" and "tag-social" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(^|[-_])(has|with|without|no|tag|category)[-_]")

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_NODE = ["site", "node"]
_SHAPE = ["site", "shape"]
_SKELETON_SCHEMA = """struct<
    shape long,
    gist long,
    nodes array<struct<node long, parent int, label string, style long>>,
    blocks array<struct<node long, text long, share double, chars long, linked double>>>"""


@dataclass(frozen=True)
class PruningConfig:
    """Settings for combining importance scores and pruning branches below ``threshold``.

    An element with ``n`` presentation styles takes ``attenuation ** n`` of its importance from
    its children and the rest from its own entropy. Without ``use_markup``, only entropy is used.
    """

    threshold: float = 0.5
    attenuation: float = 0.9
    use_markup: bool = True


def extract_main_text(
    pages: DataFrame, config: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return the main ``text`` for each row of ``pages`` (page_id, url, html), one block per line.

    Null html yields empty text. Pages without a host are scored independently. Duplicate rows are
    all returned, but near-duplicate pages sharing 90% of their text count once in the tree, so
    their article is not mistaken for a template. Ties between candidate article bodies go to the
    first. Empty input returns no rows, and other columns are not read.

    Pruning decisions are computed once per host and page shape, and the texts are joined only
    with that small table. Node and shape keys of hot hosts are salted to mitigate skew.
    """
    host = regexp_extract(
        lower(coalesce(col("url").cast("string"), lit(""))), _HOST_PATTERN, 1
    )
    site = when(host == "", xxhash64("html")).otherwise(xxhash64(host)).alias("site")
    with scratch() as stage_result:
        outlined = pages.select(
            site, map_texts("html", _build_skeletons, _SKELETON_SCHEMA).alias("it")
        )
        duplicate_groups = outlined.groupBy("site", "it.shape", "it.gist")
        deduplicated = duplicate_groups.agg(
            F.min("it").alias("it"), count("*").alias("copies")
        )
        skeletons = stage(deduplicated.select("site", "it.*", "copies"))
        totals = skeletons.agg(F.sum("copies"), F.sum(size("nodes"))).first()
        total_pages, total_nodes = (total or 0 for total in totals)
        tree = stage(salt_groups(_build_style_tree(skeletons), "pages", total_nodes))
        shape_counts = skeletons.groupBy(_SHAPE).agg(F.sum("copies").alias("pages"))
        decisions = _compute_pruning_decisions(skeletons, tree, config).join(
            shape_counts, _SHAPE
        )
        salted_decisions = stage_result(salt_groups(decisions, "pages", total_pages))
    schema = "struct<shape long, blocks array<struct<number int, text string>>>"
    parsed = pages.select(
        "page_id", "url", site, map_texts("html", _blocks, schema).alias("it")
    )
    content_blocks = F.filter("blocks", lambda block: get("stays", block.number))
    joined = join_salted(
        parsed.select("*", "it.*").drop("it"), salted_decisions, _SHAPE, "page_id"
    )
    return joined.select(
        "page_id", "url", array_join(content_blocks.text, "\n").alias("text")
    )


def _build_style_tree(skeletons: DataFrame) -> DataFrame:
    """Aggregate ``pages``, ``styles``, ``importance`` and mean ``chars`` per site and node."""
    occurrences = skeletons.select("site", inline("nodes")).filter(
        col("label") != TEXT_NODE
    )
    pages = F.sum("count")
    weighted_log_sum = F.sum(col("count") * ln("count"))
    style_entropy = when(pages > 1, 1 - weighted_log_sum / pages / ln(pages)).otherwise(
        1.0
    )
    elements = (
        occurrences.groupBy(*_NODE, "style")
        .count()
        .groupBy(_NODE)
        .agg(
            pages.alias("pages"),
            count("*").alias("styles"),
            style_entropy.alias("importance"),
        )
        .withColumn("chars", lit(0.0))
    )

    # Smooth with a pseudocount of two, so text only counts as template once three pages share it.
    site_counts = aggregate_for_join(
        skeletons, ["site"], (count("*") + 2).alias("site_pages")
    )
    text_stats = (
        skeletons.select("site", inline("blocks"))
        .groupBy(*_NODE, "text")
        .agg(
            count("*").alias("pages"),
            F.sum("share").alias("share"),
            F.sum("chars").alias("chars"),
            F.sum(col("share") * (1 - col("linked"))).alias("prose"),
        )
    )
    leaves = aggregate_for_join(
        text_stats,
        _NODE,
        expr("bigint(round(sum(share))) AS pages"),
        expr("sum(prose) / sum(share) AS prose"),
        expr("sum(prose * ln(pages)) / sum(share) AS spread"),
        expr("sum(chars) / sum(share) AS chars"),
    ).join(site_counts, "site")
    leaves = leaves.selectExpr(
        *_NODE,
        "pages",
        "1L AS styles",
        "prose - spread / ln(site_pages) AS importance",
        "chars",
    )
    # Round away floating-point differences from summation order, so ties resolve deterministically.
    rounded = {name: F.round(name, 6) for name in ("importance", "chars")}
    return elements.unionByName(leaves).withColumns(rounded)


def _compute_pruning_decisions(
    skeletons: DataFrame, tree: DataFrame, config: PruningConfig
) -> DataFrame:
    """Compute ``stays``, a mask of the nodes whose text is kept, per site and page shape."""

    def compute_masks(shapes: Iterator[tuple]) -> Iterator[dict]:
        for site, shape, nodes in shapes:
            yield {
                "site": site,
                "shape": shape,
                "stays": _Page(list(nodes), config).stays(),
            }

    exploded = skeletons.select(
        "site", "shape", posexplode("nodes").alias("number", "it")
    )
    nodes = exploded.select(
        "site", "shape", "number", "it.node", "it.parent", "it.label"
    )
    node = struct("number", "parent", "label", "styles", "importance", "chars")
    shapes = (
        join_salted(nodes.distinct(), tree, _NODE, "shape")
        .groupBy(_SHAPE)
        .agg(sort_array(collect_list(node)).alias("nodes"))
    )
    return map_partitions(
        shapes, compute_masks, "site long, shape long, stays array<boolean>"
    )


class _Page:
    """The nodes of one page shape, parents first, with their statistics from the style tree."""

    def __init__(self, nodes: list[dict], config: PruningConfig):
        self._nodes, self._pruning = nodes, config
        self._parents = [node["parent"] for node in nodes]
        self._labels = [node["label"] for node in nodes]
        self._tags = [label.split()[0] for label in self._labels]

    def stays(self) -> list[bool]:
        """Return a mask of the nodes whose text is kept.

        Text is pruned if both it and its branch have low importance, or if it fills a template
        slot outside the article. A line repeated across many articles is therefore kept as long
        as it appears among their paragraphs.
        """
        boilerplate = self._furniture()
        threshold = self._pruning.threshold
        importance = self._composite_importance(boilerplate)
        leaves = [
            i
            for i, tag in enumerate(self._tags)
            if tag == TEXT_NODE and not boilerplate[i]
        ]
        if not leaves:
            return [False] * len(self._nodes)
        articles = self._inherited(self._is_article)
        branches = self._inherited(lambda i: self._is_branch(i, articles[i]))
        body = max(
            leaves, key=lambda i: self._nodes[i]["chars"] * (importance[i] + 0.05)
        )
        if articles[body]:
            importance[branches[body]] = 1.0
        candidates = [
            i
            for i in leaves
            if max(importance[i], importance[branches[i]]) >= threshold
        ]
        article_root = self._article_top(body, articles[body], candidates)
        in_article = self._with_twins(article_root or branches[body])
        branch_entropy = [self._nodes[branch]["importance"] for branch in branches]
        has_article_markup = article_root and self._pruning.use_markup

        def is_main_content(leaf: int) -> bool:
            is_varied = branch_entropy[leaf] >= threshold * branch_entropy[
                body
            ] or self._is_headline(leaf)
            return in_article[leaf] or is_varied and not has_article_markup

        content_leaves = set(filter(is_main_content, candidates))
        return [index in content_leaves for index in range(len(self._nodes))]

    def _composite_importance(self, boilerplate: list[int]) -> list[float]:
        composite = [0.0] * len(self._nodes)
        scores_by_parent = defaultdict(list)
        for node in reversed(self._nodes):
            index = node["number"]
            importance = node["importance"]
            if child_scores := scores_by_parent.pop(index, None):
                child_weight = self._pruning.attenuation ** node["styles"]
                importance += child_weight * (
                    sum(child_scores) / len(child_scores) - importance
                )
            if not boilerplate[index] and (child_scores or node["label"] == TEXT_NODE):
                composite[index] = importance
                scores_by_parent[node["parent"]].append(importance)
        return composite

    def _furniture(self) -> list[int]:
        """Return each node's enclosing boilerplate node, or 0. Article wrappers are exempt."""
        if not self._pruning.use_markup:
            return [0] * len(self._nodes)
        articles = {
            i
            for i, label in enumerate(self._labels)
            if _tokenize_label(label) & _ARTICLE_WORDS
        }
        in_content = self._inherited(lambda i: i in articles or self._is_article(i))
        in_article = self._inherited(
            lambda i: i in articles or self._tags[i] == "article"
        )
        words = [
            _tokenize_label(label, bool(article))
            for label, article in zip(self._labels, in_article)
        ]
        longest = max(self._nodes, key=lambda node: node["chars"])["number"]
        headlines = {i for i, tag in enumerate(self._tags) if tag in ("h1", "main")}
        wrappers = self._above({i for i in headlines if in_content[i]})
        wrappers |= self._above(headlines) & self._above({longest})

        def is_boilerplate(index: int) -> bool:
            if self._tags[index] in _BOILERPLATE_TAGS:
                return True
            is_header = words[index] & _HEADER_WORDS and not in_content[index]
            return (
                bool(is_header or words[index] & _BOILERPLATE_WORDS)
                and index not in wrappers
            )

        return self._inherited(is_boilerplate)

    def _article_top(
        self, body: int, marked_article: int, candidates: list[int]
    ) -> int:
        """Return the lowest common ancestor of headline, body and any marked article, or the root."""
        headlines = [i for i in candidates if self._is_headline(i) and i != body]
        if not headlines:
            return marked_article
        headline = max((i for i in headlines if i < body), default=headlines[0])
        common_ancestor = max(self._above({headline}) & self._above({body}))
        return min(common_ancestor, marked_article or common_ancestor)

    def _with_twins(self, subtree_root: int) -> list[int]:
        """Return a truthy value for nodes in the subtree or in a sibling with the same label."""
        if not subtree_root:
            return [1] * len(self._nodes)
        sibling_key = self._parents[subtree_root], self._labels[subtree_root]
        return self._inherited(
            lambda i: (self._parents[i], self._labels[i]) == sibling_key
        )

    def _is_headline(self, leaf: int) -> bool:
        return self._tags[self._parents[leaf]] == "h1"

    def _is_branch(self, index: int, article: int) -> bool:
        """Return whether the node starts its own branch.

        Plain paragraphs, lists, tables and article sections belong to their parent's branch.
        """
        is_section = self._tags[index] == "section" and self._tags[article] == "article"
        return self._labels[index] not in _CONTENT_TAGS and not is_section

    def _is_article(self, index: int) -> bool:
        return self._pruning.use_markup and self._tags[index] in ("article", "main")

    def _inherited(self, predicate: Callable[[int], bool]) -> list[int]:
        """Return each node's nearest ancestor-or-self that matches ``predicate``, or the root."""
        nearest = [0]
        for index, parent in enumerate(self._parents[1:], 1):
            nearest.append(index if predicate(index) else nearest[parent])
        return nearest

    def _above(self, indices: set[int]) -> set[int]:
        """Return the given nodes and all their ancestors."""
        ancestors = set()
        for index in indices:
            while index >= 0 and index not in ancestors:
                ancestors.add(index)
                index = self._parents[index]
        return ancestors


def _tokenize_label(label: str, in_article: bool = False) -> set[str]:
    """Split a node label into words, skipping modifier classes and heading anchors.

    Inside an article, an id is treated as a heading anchor unless it only names comments or ads.
    """
    words = set()
    for name in label.split():
        parts = set(re.findall("[^-_#]+", name))
        is_anchor = (
            in_article
            and name.startswith("#")
            and not parts <= _AD_OR_COMMENT_WORDS | _CONTAINER_WORDS
        )
        if not is_anchor and not _MODIFIER_CLASS_PATTERN.search(name.lstrip("#")):
            words |= parts
    return words


def _hash_dominant_text(outline: Outline) -> int:
    """Hash the longest blocks that together make up 90% of a page's text."""
    texts = sorted(
        {text for _, text, _ in outline.blocks}, key=lambda text: (-len(text), text)
    )
    cumulative_chars = list(accumulate(map(len, texts), initial=0))
    return _hash(
        "\n".join(texts[: bisect_left(cumulative_chars, 0.9 * cumulative_chars[-1])])
    )


def _build_skeletons(pages: pa.Array) -> list[tuple]:
    """Build page outlines with texts replaced by hashes. Block shares sum to 1 per page and node."""
    skeletons = []
    for outline in map(Outline, pages.to_pylist()):
        node_ids, texts_by_node = [], defaultdict(dict)
        for parent, label, position in outline.nodes:
            node_ids.append(
                _hash(f"{node_ids[parent] if node_ids else ''} {label} {position}")
            )
        nodes = [
            (
                node_id,
                parent,
                label,
                _hash(repr([node_ids[child] for child in children])),
            )
            for node_id, (parent, label, _), children in zip(
                node_ids, outline.nodes, outline.children
            )
        ]
        for index, text, link_density in outline.blocks:
            # A headline is often a link to its own page, which does not make it navigation.
            is_headline = outline.nodes[outline.nodes[index][0]][1].startswith("h1")
            texts_by_node[index][text] = 0.0 if is_headline else link_density
        blocks = []
        for index, link_density_by_text in texts_by_node.items():
            chars = sum(map(len, link_density_by_text))
            for text, link_density in link_density_by_text.items():
                blocks.append(
                    (
                        node_ids[index],
                        _hash(text),
                        len(text) / chars,
                        len(text),
                        link_density,
                    )
                )
        skeletons.append(
            (_hash_structure(outline), _hash_dominant_text(outline), nodes, blocks)
        )
    return skeletons


def _blocks(pages: pa.Array) -> list[tuple]:
    outlines = map(Outline, pages.to_pylist())
    return [
        (_hash_structure(outline), [block[:2] for block in outline.blocks])
        for outline in outlines
    ]


def _hash_structure(outline: Outline) -> int:
    return _hash(repr(outline.nodes))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)
