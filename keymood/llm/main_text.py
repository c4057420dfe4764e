"""Extract the main text of web pages by tag-path ratios.

See Wu et al., "Web News Extraction via Path Ratios", 2013. The paragraphs of an article share a tag path, and
that path contains long, punctuated text. For each page:

1. Text length and punctuation counts are summed per path, and normalised by the path's block count.
2. Both are smoothed over the path tree: aggregated per container, with a fraction propagated to its ancestors.
3. The two are combined into one score, their geometric mean. A path inherits the highest score of its ancestors,
   so that headings and lists next to high-scoring paragraphs are retained.
4. Paths that reach a fraction of the page's highest score are content, unless most of their text is link text.

Paths that the markup identifies as boilerplate (navigation, adverts, comments, etc.) are excluded from scoring.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymood.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, TagPath, parse_page

# Tags, and words in ids, classes and roles, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# The role of an article's own header, as opposed to the page's.
_LEAD_ROLE = "lead"
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_PUNCTUATION = ".,;:!?。、，；：！？،؟।"

# The fractions of a container's score that propagate to its parent and to bare text in a nested container.
# Both are below the default threshold, so neither is enough to select a path with no score of its own.
_OUTWARD, _INWARD = 0.25, 0.4
# Weight multipliers for each ancestor level above the headline, and for text outside the article or main element.
_AWAY_FROM_HEADLINE, _OUTSIDE_ARTICLE = 0.2, 0.05


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add `text`, the article extracted from each page's full `html` (one block per line), and its length `n_chars`.

    A null page, or one without an article, yields an empty string. Pages are processed independently, with no shuffle.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article_text(html.as_py() or "", threshold)
                for html in html_batch
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf("html")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


@dataclass
class _PathStats:
    """Per-path counts of blocks, non-link characters, link characters and punctuation marks."""

    blocks: int = 0
    length: int = 0
    linked: int = 0
    marks: int = 0


def extract_article_text(html: str, threshold: float = 0.5) -> str:
    """Return the headline and the text of paths scoring at least `threshold` times the maximum, in document order."""
    title, blocks, paths = parse_page(html)
    roles = _find_boilerplate_roles(blocks, paths)
    headline = _find_headline(title, blocks, roles)
    blocks = [block for block in blocks if block is headline or not roles[block.path]]
    path_stats = defaultdict(_PathStats)
    for block in (block for block in blocks if block is not headline):
        stats = path_stats[block.path]
        stats.blocks += 1
        stats.length += len(block.text) - block.linked
        stats.linked += block.linked
        stats.marks += sum(map(block.text.count, _PUNCTUATION))
    candidates = {
        path: stats
        for path, stats in path_stats.items()
        if stats.length >= stats.linked
    }

    weights = _compute_path_weights(paths, headline)
    scopes = _find_containers(paths)
    # Also normalise by the parent count, so that a list of comments or teasers weighs no more than a single one.
    parent_counts = {
        path: path.parent.elements if path.parent else 1 for path in candidates
    }
    ratios = {
        path: weights[path] / math.sqrt(stats.blocks * parent_counts[path])
        for path, stats in candidates.items()
    }
    length_scores = _smooth_scores(
        {path: ratios[path] * stats.length for path, stats in candidates.items()},
        scopes,
    )
    punct_scores = _smooth_scores(
        {path: ratios[path] * (stats.marks + 1) for path, stats in candidates.items()},
        scopes,
    )
    scores = _inherit_scores(
        {path: math.sqrt(length_scores[path] * punct_scores[path]) for path in paths},
        scopes,
    )

    min_score = threshold * max(map(scores.get, candidates), default=0)
    content_paths = {path for path in candidates if scores[path] >= min_score}
    return "\n".join(
        block.text
        for block in blocks
        if block is headline or block.path in content_paths
    )


def _find_headline(
    title: str, blocks: list[Block], roles: dict[TagPath, set[str]]
) -> Block | None:
    """Return the heading matching most of the title, even in a header, falling back to the content's longest `h1`."""
    headings = [
        block
        for block in blocks
        if block.path.tag in HEADINGS and roles[block.path] <= {"header", _LEAD_ROLE}
    ]
    title_matches = [
        block
        for block in headings
        if 2 * len(block.text) > len(title) and block.text in title
    ]
    h1_headings = [
        block
        for block in headings
        if block.path.tag == "h1" and "header" not in roles[block.path]
    ]
    return max(
        title_matches or h1_headings,
        key=lambda block: (not roles[block.path], len(block.text)),
        default=None,
    )


def _iter_path_to_root(path: TagPath | None) -> Iterator[TagPath]:
    while path:
        yield path
        path = path.parent


def _find_boilerplate_roles(
    blocks: list[Block], paths: list[TagPath]
) -> dict[TagPath, set[str]]:
    """Map each path to the boilerplate roles that the markup assigns to it or its ancestors.

    Roles are ignored on wrappers: elements that contain the main element, or an article or headline along with most
    of the text.
    """
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.path] += len(block.text) - block.linked
    landmarks = defaultdict(set)
    for path in paths[:0:-1]:
        text_lengths[path.parent] += text_lengths[path]
        landmarks[path.parent] |= landmarks[path] | {path.tag} & {
            "main",
            "article",
            "h1",
        }

    roles = {paths[0]: set()}
    in_article = {paths[0]: False}
    for path in paths[1:]:
        words = map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", path.names)),
        )
        own_roles = _BOILERPLATE_TAGS & {path.tag} | _BOILERPLATE_WORDS.intersection(
            words
        )
        inner_tags = landmarks[path]
        has_most_text = 2 * text_lengths[path] > text_lengths[paths[0]]
        if (
            "main" in inner_tags
            or has_most_text
            and (
                "h1" in inner_tags or own_roles == {"form"} and "article" in inner_tags
            )
        ):
            own_roles = set()
        if path.tag == "article" and in_article[path.parent] and "h1" not in inner_tags:
            own_roles = {"comment"}
        if own_roles == {"header"} and (
            in_article[path.parent] or path.parent.tag == "main"
        ):
            own_roles = {_LEAD_ROLE}
        roles[path] = roles[path.parent] | own_roles
        in_article[path] = in_article[path.parent] or path.tag == "article"
    return roles


def _find_containers(paths: list[TagPath]) -> dict[TagPath, TagPath]:
    """Map each path to its text container: the enclosing article, or else the nearest layout element."""
    leaf_counts = Counter()
    for path in paths:
        leaf_counts[path.parent, path.tag, path.names] += (
            0 if path.children else path.elements
        )
    containers = {paths[0]: paths[0]}
    scopes = {paths[0]: paths[0]}
    for path in paths[1:]:
        parent_container = containers[path.parent]
        is_container = parent_container.tag != "article" and (
            path.tag not in PROSE_TAGS or path.tag == "td"
        )
        containers[path] = path if is_container else parent_container
        is_paragraph_like = (
            not path.children and leaf_counts[path.parent, path.tag, path.names] > 1
        )
        scopes[path] = parent_container if is_paragraph_like else containers[path]
    return scopes


def _compute_path_weights(
    paths: list[TagPath], headline: Block | None
) -> dict[TagPath, float]:
    """Weight each path by how likely it is to contain the article, based only on its position in the tree."""
    if headline:
        weights, weight = {}, 1.0
        for path in _iter_path_to_root(headline.path):
            weights[path] = weight
            if path.tag in ("article", "main"):
                weight *= _OUTSIDE_ARTICLE
            if path.tag not in PROSE_TAGS:
                weight *= _AWAY_FROM_HEADLINE
    else:
        weights = {paths[0]: _OUTSIDE_ARTICLE} | {
            path: 1.0 for path in paths if path.tag in ("article", "main")
        }
    for path in paths[1:]:
        weights.setdefault(path, weights[path.parent])
    return weights


def _smooth_scores(
    scores: dict[TagPath, float], scopes: dict[TagPath, TagPath]
) -> dict[TagPath, float]:
    """Sum the scores per container and propagate a fraction of each total to its parent."""
    smoothed = Counter()
    for path, score in scores.items():
        smoothed[scopes[path]] += score
    for path in reversed(scopes):
        smoothed[path.parent] += _OUTWARD * smoothed[path]
    return smoothed


def _inherit_scores(
    scores: dict[TagPath, float], scopes: dict[TagPath, TagPath]
) -> dict[TagPath, float]:
    """Assign each path the maximum of its own and its ancestors' scores. A standalone `div` inherits only a fraction."""
    max_scores, inherited = {None: 0.0}, {}
    for path, score in scores.items():
        max_scores[path] = max(score, max_scores[path.parent])
        is_standalone_div = path.tag == "div" and scopes[path] is path
        inherited[path] = (
            max(score, _INWARD * max_scores[path])
            if is_standalone_div
            else max_scores[path]
        )
    return inherited
