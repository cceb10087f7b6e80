"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a root-to-leaf tag path with high text and punctuation density per node, whereas menus
and notices have low density across many nodes. For each page:

1. Aggregate text length and punctuation counts by tag path.
2. Combine the totals and per-node ratios into one score, penalising link text. Exclude regions labelled as
   boilerplate, unless they have the page's highest score even after a heavy penalty.
3. Smooth the scores over the path tree, which boosts headings, lists and tables near high-scoring paragraphs.
4. Select the blocks whose paths score at least a given fraction of the maximum.

Each page is parsed independently and in full, so no shuffle is needed.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from revpulse.llm.batches import map_texts
from revpulse.llm.tag_paths import Block, TagPath, read_blocks

THRESHOLD = 0.45

BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav search select".split()
)

# Keywords in a class, id or role that mark an element as an advert, even if it is inline.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement adverts promo sponsor sponsored".split()
)

# Keywords that mark any kind of boilerplate.
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """breadcrumb breadcrumbs comment commentlist comments contentinfo cookie cookies disqus footer masthead nav navbar
    newsletter pager pagination popup sidebar signup subscribe toolbar topbar widget""".split()
)

# Keywords that suggest boilerplate but can also describe a section's topic, as in "market-share".
AMBIGUOUS_WORDS = frozenset(
    """advertising alert banner complementary consent copyright dialog disclaimer discussion foot gdpr header hidden
    legal login menu modal navigation notice overlay recommended related replies reply respond search share sharing side
    social tags""".split()
)

# Layout keywords that do not describe a topic, such as "buttons" in "share-buttons".
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container content form icons inner item items left link links
    list main media page panel post posts right section site stories text thread tools top wrap wrapper""".split()
)

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Elements that structure text without separating it from the surrounding content.
TEXT_TAGS = frozenset(
    """a blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary table tbody
    td tfoot th thead tr ul""".split()
)

PUNCTUATION = ".,;:!?。，、；：！？"

# Smoothing decay factor, applied once per container between two paths.
_DECAY = 0.25
_DECAY_IN_ARTICLE = 0.8

# Weight of text outside the article or main element, if the page has one.
_OUTSIDE_LANDMARK_WEIGHT = 0.1

# Score multiplier for text in the same container as a headline.
_HEADLINE_BOOST = 3.0

# Each boilerplate label multiplies the score by this factor. To override the label, the discounted score must still
# be the highest on the page and at least that of a short sentence.
_LABEL_DISCOUNT = 0.1
_MIN_OVERRIDE_SCORE = 40.0

_CELLS = ("td", "th")
_CELL_CHARS = 200

_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LAYOUT_STATE = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_].|s[-_](?:open|closed|on|off)$"
)


@dataclass
class PathCounts:
    """Aggregated counts for the blocks of one tag path."""

    nodes: int = 0
    chars: int = 0
    linked_chars: int = 0
    punctuation: int = 0

    @property
    def unlinked_share(self) -> float:
        """The fraction of the text that is not inside a link."""
        return max(1 - self.linked_chars / self.chars, 0.0)

    @property
    def fused(self) -> float:
        """The geometric mean of total and per-node unlinked text length, boosted by a similar punctuation term."""
        text_len = self.chars * self.unlinked_share
        punct_count = 1 + self.punctuation
        return (text_len * text_len / self.nodes) ** 0.5 * (
            punct_count * punct_count / self.nodes
        ) ** 0.125


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``text`` column containing the article's blocks in document order, joined by single spaces.

    Pages are parsed in full regardless of nesting depth, using about 40 bytes of memory per input byte. Null, empty
    and boilerplate-only pages give an empty string. Paths with tied scores are kept or dropped together. All rows are
    preserved, including duplicates, and empty input gives empty output. Existing columns are preserved, except that
    a ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, threshold) for page in batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts(html_col, extract_batch, "string"))


def main_text(page: str, threshold: float = THRESHOLD) -> str:
    """Extract the article text from a single HTML page."""
    paths, blocks = read_blocks(page, _is_advert)
    counts = count_by_path(blocks)
    weights = _markup_weights(paths, counts)
    scores = {path: counts[path].fused * weight for path, weight in weights.items()}
    smoothed = smooth_scores(paths, scores)
    cutoff = threshold * max(smoothed.values())
    selected_paths = {
        p
        for p in scores
        if _effective_score(p, counts[p], scores[p], smoothed[p]) >= cutoff > 0
    }
    selected_paths |= _find_link_only_cells(selected_paths, counts) & scores.keys()
    return " ".join(block.text for block in blocks if block.path in selected_paths)


def count_by_path(blocks: list[Block]) -> dict[TagPath, PathCounts]:
    """Aggregate block counts for each tag path that contains text."""
    counts: dict[TagPath, PathCounts] = defaultdict(PathCounts)
    for block in blocks:
        path_counts = counts[block.path]
        path_counts.nodes += 1
        path_counts.chars += len(block.text)
        path_counts.linked_chars += block.linked_chars
        path_counts.punctuation += sum(map(block.text.count, PUNCTUATION))
    return dict(counts)


def smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Sum all scores for each path, decayed once per intervening container, in two passes over the tree."""
    decays = _decay_factors(paths)
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        smoothed[path.parent] += decays[path] * smoothed[path]
    for path in paths[1:]:
        smoothed[path] += decays[path] * (
            smoothed[path.parent] - decays[path] * smoothed[path]
        )
    return smoothed


def _decay_factors(paths: list[TagPath]) -> dict[TagPath, float]:
    """Return the decay factor between each path and its parent, which is 1 unless the path is a container."""
    containers = {path.parent for path in paths if path.tag != "a"}
    article_paths, decays = set(), {}
    for path in paths[1:]:
        if path.parent in article_paths or path.parent.tag == "article":
            article_paths.add(path)
            decays[path] = (
                _DECAY_IN_ARTICLE if path.labels and path.tag not in TEXT_TAGS else 1.0
            )
        elif (
            path.tag == "td"
            or path.tag == "div"
            and not path.labels
            and path.parent is not paths[0]
        ):
            decays[path] = _DECAY if path in containers else 1.0
        else:
            decays[path] = 1.0 if path.tag in TEXT_TAGS else _DECAY
    return decays


def _effective_score(
    path: TagPath, counts: PathCounts, raw_score: float, smoothed_score: float
) -> float:
    """Return the score to compare against the threshold.

    A headline may be one container away from its text without penalty. Link-only blocks are scored only if they are
    headings or paragraphs; link-only cells are selected separately, based on the other cells in their rows.
    """
    tag = path.parent.tag if path.tag == "a" else path.tag
    if tag == "h1":
        return raw_score + (smoothed_score - raw_score) / _DECAY
    if path.tag == "a":
        return smoothed_score if tag in ("h2", "h3", "p") else 0.0
    return smoothed_score * counts.unlinked_share**0.5


def _find_link_only_cells(
    selected_paths: set[TagPath], counts: dict[TagPath, PathCounts]
) -> set[TagPath]:
    """Return link-only cells in rows with a selected data cell. Long cells count as layout columns, not data."""
    rows = {
        p.parent
        for p in selected_paths
        if p.tag in _CELLS and counts[p].chars <= _CELL_CHARS * p.elements
    }
    return {
        p
        for p in counts
        if p.tag == "a" and p.parent.tag in _CELLS and p.parent.parent in rows
    }


def _markup_weights(
    paths: list[TagPath], counts: dict[TagPath, PathCounts]
) -> dict[TagPath, float]:
    """Return the weight of each non-boilerplate path that contains text.

    Weights are reduced outside a non-empty article or main element, and for paths repeated under many parents, as is
    typical of comments and teasers. They are boosted near a headline.
    """
    landmarks: dict[TagPath, frozenset[str]] = {paths[0]: frozenset()}
    for path in _non_boilerplate_paths(paths, counts)[1:]:
        landmarks[path] = landmarks[path.parent] | ({path.tag} & {"article", "main"})
    landmarks_with_text = frozenset().union(
        *(landmarks[path] for path in counts if path in landmarks)
    )
    headline_proximity = smooth_scores(
        paths, {path: 1.0 for path in landmarks if path.tag == "h1"}
    )
    return {
        path: _OUTSIDE_LANDMARK_WEIGHT ** len(landmarks_with_text - landmarks[path])
        * _HEADLINE_BOOST ** min(headline_proximity[path], path.tag != "h1")
        / _spread_penalty(path)
        for path in counts
        if path in landmarks
    }


def _spread_penalty(path: TagPath) -> float:
    return (path.parent or path).elements ** 0.75


def _non_boilerplate_paths(
    paths: list[TagPath], counts: dict[TagPath, PathCounts]
) -> list[TagPath]:
    """Return the paths, parents first, excluding subtrees with a boilerplate tag or non-overridden label."""
    wrappers = _find_layout_wrappers(paths, counts)
    article_paths = set()
    label_counts = {paths[0]: 0}
    for path in paths[1:]:
        in_article = path.parent in article_paths or path.parent.tag == "article"
        if in_article:
            article_paths.add(path)
        is_excluded = (
            path.tag in BOILERPLATE_TAGS
            and not (in_article and path.tag == "header")
            or path.hidden
        )
        if path.parent in label_counts and not is_excluded:
            is_flagged = path not in wrappers and _has_boilerplate_label(
                path.tag, path.labels, in_article
            )
            label_counts[path] = label_counts[path.parent] + is_flagged
    overrides = _find_override_paths(label_counts, counts)
    content_paths = {paths[0]}
    for path in list(label_counts)[1:]:
        if path.parent in content_paths and (
            path in overrides or label_counts[path] == label_counts[path.parent]
        ):
            content_paths.add(path)
    return [path for path in label_counts if path in content_paths]


def _find_override_paths(
    label_counts: dict[TagPath, int], counts: dict[TagPath, PathCounts]
) -> set[TagPath]:
    """Return the path with the best discounted score and its ancestors, if it reaches ``_MIN_OVERRIDE_SCORE``.

    Nothing is overridden if the page has an article element with no boilerplate label on it or its ancestors.
    """
    if any(
        path.tag == "article" and not num_labels
        for path, num_labels in label_counts.items()
    ):
        return set()
    candidates = (path for path in label_counts if path in counts)
    discounted = {
        p: counts[p].fused / _spread_penalty(p) * _LABEL_DISCOUNT ** label_counts[p]
        for p in candidates
    }
    best_path = max(discounted, key=discounted.get, default=None)
    overrides = set()
    path = (
        best_path
        if best_path and discounted[best_path] >= _MIN_OVERRIDE_SCORE
        else None
    )
    while path:
        overrides.add(path)
        path = path.parent
    return overrides


def _find_layout_wrappers(
    paths: list[TagPath], counts: dict[TagPath, PathCounts]
) -> set[TagPath]:
    """Return the paths that act as page layout wrappers, regardless of their labels.

    A wrapper contains most of the text and a headline or main element. For a form, the page's first heading suffices.
    """
    chars = {
        path: counts[path].chars - counts[path].linked_chars if path in counts else 0
        for path in paths
    }
    headline_ancestors, first_heading_ancestors = set(), {
        next((path for path in paths if path.tag in HEADINGS), None)
    }
    for path in reversed(paths[1:]):
        chars[path.parent] += chars[path]
        if path.tag in ("h1", "main") or path in headline_ancestors:
            headline_ancestors |= {path, path.parent}
        if path in first_heading_ancestors:
            first_heading_ancestors.add(path.parent)
    forms = {path for path in first_heading_ancestors if path and path.tag == "form"}
    return {
        path for path in headline_ancestors | forms if 2 * chars[path] > chars[paths[0]]
    }


@lru_cache(maxsize=4096)
def _has_boilerplate_label(tag: str, labels: str, in_article: bool) -> bool:
    """Return whether an element's labels mark it as boilerplate. Headers inside an article are exempt."""
    may_be_topic = in_article or tag == "section" or tag in HEADINGS
    for words in _tokenize_labels(labels):
        ambiguous_matches = words & AMBIGUOUS_WORDS - (
            {"header"} if in_article else set()
        )
        is_topic = may_be_topic and (
            tag in HEADINGS or words - AMBIGUOUS_WORDS - LAYOUT_WORDS
        )
        if words & BOILERPLATE_WORDS or ambiguous_matches and not is_topic:
            return True
    return tag == "form"


@lru_cache(maxsize=4096)
def _is_advert(labels: str) -> bool:
    return any(words & ADVERT_WORDS for words in _tokenize_labels(labels))


def _tokenize_labels(labels: str) -> list[set[str]]:
    """Split each label into lower-case words, skipping state and modifier labels such as ``has-sidebar``."""
    return [
        set(map(str.lower, _LABEL_WORD.findall(name)))
        for name in labels.split()
        if not _LAYOUT_STATE.search(name)
    ]
