"""DOM node features based on markup, text, and position relative to the page's likely main article."""

import re

import numpy as np

from heliofleet.llm.batches import sizes_to_offsets
from heliofleet.llm.maintext.dom import (
    HAS_CONTROL,
    IS_TITLE,
    KIND,
    NAMED_BOILERPLATE,
    NAMED_CONTENT,
    NAMED_HEADER,
    DomTrees,
)

# Phrases that are typical of notices, adverts and comment threads.
CUE_PHRASES = re.compile(
    r"©|\b(?:advertisement|all rights reserved|comments?|cookies|copyright|log in|newsletter|privacy policy|read more"
    r"|related|reply|share this|sign (?:in|up)|sponsored|subscribe)\b"
)
CUE_CHARS = 240
SHORT_CHARS = 40


def compute_node_features(trees: DomTrees) -> np.ndarray:
    """Return a feature matrix with one row per node.

    Containers and text runs each get an extra copy of the features, so the model learns separate weights for them.
    """
    agg = _TreeAggregator(trees)
    is_text = trees.kind == KIND["text"]
    n_chars = np.maximum(agg.total(trees.n_chars), 1)
    n_runs = np.maximum(agg.total(is_text), 1)
    has_flag = {
        flag: trees.flags & flag > 0
        for flag in (NAMED_CONTENT, NAMED_BOILERPLATE, NAMED_HEADER)
    }
    is_boilerplate = has_flag[NAMED_BOILERPLATE] | np.isin(
        trees.kind, (KIND["margin"], KIND["form"])
    )
    has_cue = np.array(
        [
            0 < len(text) <= CUE_CHARS and bool(CUE_PHRASES.search(text.lower()))
            for text in trees.texts
        ]
    )
    ends_sentence = np.array(
        [text.endswith((".", "!", "?", "。", '"', "”")) for text in trees.texts]
    )

    penalty = agg.n_above(is_boilerplate) + has_cue
    prose_score = (trees.n_chars - trees.n_link_chars) * 8 ** (
        3 - np.minimum(penalty, 3)
    )
    is_headline, is_lead = _find_headline_and_lead(trees, agg, penalty)
    containers = _find_text_containers(trees, n_runs)
    is_densest = agg.best(
        np.bincount(containers[is_text], prose_score[is_text], len(is_text))
    )
    is_lead_container = np.bincount(containers[is_lead], minlength=len(is_lead)) > 0
    has_headline, has_lead, has_densest = (
        agg.total(mask) > 0 for mask in (is_headline, is_lead, is_densest)
    )
    spans_article = has_lead & np.where(
        agg.of_page(has_headline), has_headline, agg.total(is_lead_container) > 0
    )
    is_article_root = agg.best(spans_article * (trees.depth + 1))
    is_card = _detect_cards(trees, n_runs, is_text)
    after_lead = agg.total_before(is_lead) > 0

    columns = [
        *(trees.kind == kind for kind in KIND.values()),
        *has_flag.values(),
        np.ones(len(is_text)),
        is_boilerplate & ~has_lead,
        is_boilerplate & ~has_densest,
        has_flag[NAMED_CONTENT] & ~is_boilerplate,
        agg.n_above(is_boilerplate & ~has_lead) > 0,
        agg.n_above(np.isin(trees.kind, (KIND["article"], KIND["main"]))) > 0,
        agg.n_above((trees.kind == KIND["article"]) & has_lead) > 0,
        agg.total(trees.flags & HAS_CONTROL) * ~has_lead > 0,
        agg.total(trees.n_link_chars) / n_chars,
        agg.total(trees.n_link_chars) / n_chars > 0.6,
        agg.total(trees.n_chars * has_cue) / n_chars,
        agg.total(has_cue) * ~has_lead > 0,
        agg.total(ends_sentence) / n_runs,
        agg.total(prose_score) / np.maximum(agg.of_page(agg.total(prose_score)), 1),
        np.minimum(np.log(n_chars / n_runs), 6) / 6,
        n_runs[trees.parent] * (trees.parent >= 0) == 1,
        *(has_headline, has_lead, has_densest, spans_article, is_article_root, is_card),
        *(
            agg.n_above(mask) > 0
            for mask in (
                is_article_root,
                is_lead_container,
                is_densest,
                is_card & ~has_lead,
            )
        ),
        agg.total(is_card) * ~has_lead > 0,
        agg.of_page(has_headline)
        & ~has_headline
        & (agg.total_before(is_headline) == 0),
        after_lead & (agg.n_above(is_article_root) == 0),
        ~after_lead & ~has_lead & ~has_headline,
        _has_marked_similar_sibling(trees, has_lead),
    ]
    base_features = np.array(columns, np.float32)
    return np.vstack(
        [base_features, base_features * (n_runs > 1), base_features * is_text]
    ).T


class _TreeAggregator:
    """Computes sums and maxima over trees. Subtrees and pages are contiguous node ranges, so totals use prefix sums."""

    def __init__(self, trees: DomTrees) -> None:
        self.end = trees.end
        self.roots = np.flatnonzero(trees.parent < 0)
        self.page = np.cumsum(trees.parent < 0) - 1

    def total(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def total_before(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = sizes_to_offsets(values)[:-1]
        return prefix_sums - self.of_page(prefix_sums)

    def n_above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors that are set in ``mask``, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def of_page(self, values: np.ndarray) -> np.ndarray:
        return values[self.roots][self.page]

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first highest-scoring node, provided its score is positive."""
        is_max = (scores == np.maximum.reduceat(scores, self.roots)[self.page]) & (
            scores > 0
        )
        return is_max & (self.total_before(is_max) == 0)


def _find_headline_and_lead(
    trees: DomTrees, agg: _TreeAggregator, penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each page's most likely headline and its lead, the first run of plain prose after it."""
    is_text = trees.kind == KIND["text"]
    low_link_density = 2 * trees.n_link_chars < trees.n_chars
    in_h1, in_heading = (
        agg.n_above(trees.kind == KIND[kind]) > 0 for kind in ("headline", "heading")
    )
    in_article = agg.n_above(np.isin(trees.kind, (KIND["article"], KIND["main"]))) > 0
    in_header = (
        agg.n_above((trees.kind == KIND["header"]) | (trees.flags & NAMED_HEADER > 0))
        > 0
    )
    score = 40 - 8 * np.minimum(penalty + (in_header & ~in_article), 4) + 4 * in_article
    is_title = trees.flags & IS_TITLE > 0
    is_headline = agg.best(
        (is_text & (in_h1 | in_heading & is_title))
        * (score + 6 * is_title + 2 * low_link_density + in_h1)
    )
    after_headline = agg.total_before(is_headline) > 0
    is_long = trees.n_chars > 2 * SHORT_CHARS
    is_lead = agg.best(
        (is_text & low_link_density & ~in_h1 & ~in_heading)
        * (score + 6 * after_headline + 3 * is_long)
    )
    return is_headline, is_lead


def _find_text_containers(trees: DomTrees, n_runs: np.ndarray) -> np.ndarray:
    """Return each node's nearest ancestor-or-self that contains multiple text runs, falling back to its root."""
    containers = np.where(
        (n_runs > 1) | (trees.parent < 0), np.arange(len(n_runs)), trees.parent
    )
    while not np.array_equal(containers, next_containers := containers[containers]):
        containers = next_containers
    return containers


def _has_marked_similar_sibling(trees: DomTrees, mask: np.ndarray) -> np.ndarray:
    """Return whether each node has a sibling with the same tag and class that is set in ``mask``."""
    group_ids = np.unique((trees.parent + 1) << 32 | trees.style, return_inverse=True)[
        1
    ]
    return (np.bincount(group_ids, mask)[group_ids] > mask) & (trees.parent >= 0)


def _detect_cards(
    trees: DomTrees, n_runs: np.ndarray, is_text: np.ndarray
) -> np.ndarray:
    """Return a mask of small, repeated containers that start with a short text run, such as comments and teasers."""
    runs = np.append(np.flatnonzero(is_text), 0)
    first_run = runs[np.searchsorted(runs[:-1], np.arange(len(is_text)))]
    short_start = (trees.n_chars[first_run] <= SHORT_CHARS) & (
        trees.kind[trees.parent[first_run]] != KIND["heading"]
    )
    is_candidate = (
        (n_runs > 1)
        & (n_runs <= 5)
        & short_start
        & (trees.kind != KIND["table"])
        & (trees.kind != KIND["list"])
    )
    return is_candidate & _has_marked_similar_sibling(trees, is_candidate)
