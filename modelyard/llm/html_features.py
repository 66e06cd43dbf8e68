"""Compute per-block classifier features from a page's markup and text.

This module does not assign labels. Elements are scored as candidates for the page's main content
(the "story"), mostly by how much coherent prose they contain. Each boilerplate cue is discounted by
the fraction of the story under it. A "sidebar" class or a form wrapping the whole article therefore
carries no signal, while the same cue next to the article is a strong one.
"""

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

from modelyard.llm.html_blocks import CUES, HEADING_TAGS, Block, Page

FEATURES = (
    "constant",
    "length",
    "sentence",
    "heading",
    "links",
    "links_around",
    "headline",
    "in_story",
    "near_story",
    "own_article",
    "other_article",
    "beside_article",
    "announced",
    "counted",
    *CUES,
)

# A candidate's score is the log of its prose score, plus bonuses for a headline and article
# markup, minus the largest penalty among its enclosing cues.
_BONUS = {"h1": 1.2, "heading": 0.5, "article": 0.3}
_CUE_PENALTIES = {
    "landmark": 3.0,
    "talk": 3.0,
    "advert": 1.5,
    "header": 1.5,
    "anchor": 0.0,
    "": 0.0,
}
_OTHER_HANDICAP = 0.5
_SHARPNESS = 6.0
_FINALISTS = 8

# Sentence bonus in characters, and the fraction of a child's prose score propagated to its parent.
_SENTENCE_WORTH, _PASSED_UP = 40, 0.65

# Fraction of story proximity propagated to the parent, with and without a content boundary.
_NEAR_CLOSED, _NEAR_OPEN = 0.3, 0.85

# Maximum distance in blocks between a headline and the start of its story, in either direction.
_MAX_HEADLINE_DISTANCE = 4

_SENTENCE_ENDS = tuple('.!?:"”。！？')
_COUNT_PATTERN = re.compile(r"\d{1,4} \w+( \w+ [\"“„«].*)?")


def _prose_score(block: Block) -> float:
    score = len(block.text) + _SENTENCE_WORTH * block.text.endswith(_SENTENCE_ENDS)
    return 0.0 if block.furniture else score * (1 - block.link_share)


def _separation_score(story_share: float) -> float:
    """Score how separate an element is from the story, given the fraction of it that it contains."""
    return (1 - story_share) ** 4


class _PageStats:
    """Aggregate statistics over a page's element tree."""

    def __init__(self, page: Page):
        self.elements = page.elements
        self.blocks = page.blocks
        self.tags = [page.elements[block.element].tag for block in page.blocks]
        self.sizes = self.totals([1] * len(page.elements))
        self.counted = self._under_a_count()
        self.prose = [
            _prose_score(b) * (n not in self.counted) for n, b in enumerate(page.blocks)
        ]
        self.zones = [0]
        for idx, element in enumerate(page.elements[1:], 1):
            self.zones.append(idx if element.cue else self.zones[element.parent])

    def by_element(self, block_values: list[float]) -> list[float]:
        sums = [0.0] * len(self.elements)
        for block, value in zip(self.blocks, block_values):
            sums[block.element] += value
        return sums

    def totals(self, element_values: list[float]) -> list[float]:
        """Sum the values over each element's subtree."""
        totals = list(element_values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals

    def holds(self, ancestor: int, descendant: int) -> bool:
        return ancestor <= descendant < ancestor + self.sizes[ancestor]

    def _under_a_count(self) -> range:
        """Return the block range for a heading like "3 Responses", unless others are numbered."""
        headings = [n for n, tag in enumerate(self.tags) if tag in HEADING_TAGS]
        numbered = [n for n in headings[1:] if self.blocks[n].text[0].isdigit()]
        if len(numbered) != 1 or not _COUNT_PATTERN.fullmatch(
            self.blocks[start := numbered[0]].text
        ):
            return range(0)
        parent = self.elements[self.blocks[start].element].parent
        stop = start + 1
        while stop < len(self.blocks) and self.holds(
            parent, element := self.blocks[stop].element
        ):
            is_peer = (
                self.tags[stop] in HEADING_TAGS and self.tags[stop] <= self.tags[start]
            )
            if is_peer and self.elements[element].parent == parent:
                return range(start, stop * self.blocks[stop].furniture)
            stop += 1
        follows_prose = any(
            block.text.endswith(_SENTENCE_ENDS) for block in self.blocks[:start]
        )
        return range(start, stop * (follows_prose and self.tags[start] != "h1"))

    def _opening(self, story: int) -> tuple[int, bool]:
        """Return the index of the story's opening block and whether it is a headline."""
        first = next(
            n for n, block in enumerate(self.blocks) if self.holds(story, block.element)
        )
        headings = []
        for n in range(max(first - _MAX_HEADLINE_DISTANCE, 0), len(self.blocks))[
            : 2 * _MAX_HEADLINE_DISTANCE
        ]:
            block = self.blocks[n]
            container = self.elements[zone := self.zones[block.element]]
            if container.cue == "header" and self.elements[
                container.parent
            ].tag not in ("", "body"):
                zone = self.zones[container.parent]
            if (
                self.tags[n] in HEADING_TAGS
                and self.holds(zone, story)
                and not block.furniture
            ):
                headings.append(n)
            elif (
                n < first
                and container.cue in ("landmark", "frame")
                and not self.holds(zone, story)
            ):
                headings.clear()
            elif (
                n >= first
                and self.holds(zone, story)
                and block.text.endswith(_SENTENCE_ENDS)
            ):
                break
        return min(headings, key=lambda n: (self.tags[n], -n), default=first), bool(
            headings
        )

    def stories(self) -> list[tuple[float, int, int, bool]]:
        """Return the top story candidates as (probability, element, start block, has headline)."""
        prose = self.by_element(self.prose)
        elements = self.elements
        scores = {}
        for idx in range(len(prose) - 1, 0, -1):
            if elements[idx].cue in ("", "anchor") and not elements[idx].role:
                decay = 1.0 if self.sizes[idx] == 1 else _PASSED_UP
                prose[elements[idx].parent] += decay * prose[idx]
                prose[idx] *= self.sizes[idx] > 1
        penalties = [0.0] * len(prose)
        in_article = [False] * len(prose)
        for idx, element in enumerate(elements):
            penalty = _CUE_PENALTIES.get(element.cue, _OTHER_HANDICAP) * (
                not element.role
            )
            # Article markup overrides a weak cue inherited from an ancestor.
            inherited = penalties[element.parent]
            penalties[idx] = max(
                penalty, inherited * (not element.role or inherited > _OTHER_HANDICAP)
            )
            in_article[idx] = bool(element.role) or in_article[element.parent]
            if prose[idx]:
                bonus = _BONUS["article"] * in_article[idx]
                scores[idx] = math.log(prose[idx]) + bonus - penalties[idx]
        candidates = []
        for story in heapq.nlargest(_FINALISTS, scores, key=scores.get):
            start, has_headline = self._opening(story)
            # Multiple headings at the same level indicate list items or sections, not a headline.
            peer_count = sum(
                e.tag == self.tags[start] for e in elements[story:][: self.sizes[story]]
            )
            bonus = (has_headline and peer_count < 2) * _BONUS.get(
                self.tags[start], _BONUS["heading"]
            )
            weight = math.exp(_SHARPNESS * (scores[story] + bonus))
            candidates.append((weight, story, start, has_headline))
        total = sum(weight for weight, *_ in candidates)
        return [(weight / total, *rest) for weight, *rest in candidates]


def block_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield the `FEATURES` of each block. All except `length` are in the range [0, 1]."""
    stats = _PageStats(page)
    n_elements = len(page.elements)
    probs = [0.0] * n_elements
    headline_probs = [0.0] * len(page.blocks)
    stories = stats.stories()
    evidence = probs[:]
    for prob, story, start, has_headline in stories:
        # A single line does not discount its cue, even if the page has no better candidate.
        has_structure = (
            has_headline or page.elements[story].role or stats.sizes[story] > 2
        )
        probs[story], evidence[story] = prob, prob * bool(has_structure)
        headline_probs[start] += prob * has_headline
    lengths = [len(block.text) for block in page.blocks]
    link_lengths = [len(block.text) * block.link_share for block in page.blocks]
    char_counts = map(stats.by_element, (lengths, link_lengths))
    text_chars, link_chars, shares, evidence = map(
        stats.totals, (*char_counts, probs, evidence)
    )
    # A story may span sibling elements of the same class, so they share one cue discount.
    group_keys = [
        (e.parent, e.tag, e.attributes.get("class", n))
        for n, e in enumerate(page.elements)
    ]
    group_evidence = Counter()
    for key, share in zip(group_keys, evidence):
        group_evidence[key] += share

    in_story = probs[:]
    proximity = probs[:]
    article = [0] * n_elements
    article_prob = 0.0
    # A story may extend into surrounding elements, unless bounded by article markup or an h1.
    h1_counts = stats.totals([element.tag == "h1" for element in page.elements])
    for idx, element in reversed(list(enumerate(page.elements))[1:]):
        is_boundary = h1_counts[idx] or element.role in ("article", "main")
        proximity[element.parent] += (
            _NEAR_CLOSED if is_boundary else _NEAR_OPEN
        ) * proximity[idx]
    cues = [dict.fromkeys(CUES, 0.0)] * n_elements
    for idx, element in enumerate(page.elements[1:], 1):
        in_story[idx] += in_story[parent := element.parent]
        proximity[idx] = max(proximity[idx], proximity[parent])
        is_article_root = (
            element.role == "article" or element.role and not article[parent]
        )
        article[idx], cues[idx] = idx if is_article_root else article[parent], cues[
            parent
        ]
        article_prob += probs[idx] * bool(article[idx])
        if element.cue:
            cues[idx] = cues[parent] | {
                element.cue: _separation_score(group_evidence[group_keys[idx]])
            }

    for idx, block in enumerate(page.blocks):
        element, non_headline_prob = block.element, 1 - headline_probs[idx]
        container = page.elements[element].parent
        own_article = article[element] and shares[article[element]]
        other_article = (
            non_headline_prob * bool(article[element]) * _separation_score(own_article)
        )
        cue_strengths = [
            non_headline_prob * strength for strength in cues[element].values()
        ]
        yield (
            1.0,
            math.log(min(max(len(block.text), 15), 240) / 60),
            block.text.endswith(_SENTENCE_ENDS),
            stats.tags[idx] in HEADING_TAGS,
            non_headline_prob * block.link_share,
            non_headline_prob * link_chars[container] / text_chars[container],
            headline_probs[idx],
            in_story[element] * (1 - max(other_article, *cue_strengths)),
            proximity[element],
            own_article,
            other_article,
            non_headline_prob * max(article_prob - own_article, 0.0),
            block.furniture,
            idx in stats.counted,
            *cue_strengths,
        )
