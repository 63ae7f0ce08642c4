"""Extract a page's main content by selecting the slots of its host's template that contain the article."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

from tillstream.llm.page_outline import HEADING_TAGS, PROSE_TAGS, ROOT, Block, PathNode

# Score multipliers for containers that are marked up as content or directly follow the headline.
_ROLE_WEIGHTS = {"article": 100, "main": 10}
_HEADLINE_WEIGHT = 4
_SUBHEADINGS = HEADING_TAGS - {"h1"}
# Shorter text between the headline and the body is treated as a byline or date.
_LEAD_PARAGRAPH_CHARS = 80
# Headings of comment and related-content sections, and ad labels.
_NON_CONTENT_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ |readers?'? |user )?(?:comments|kommentare|commentaires|comentarios)|1 comment"
    r"|\d+ (?:responses?|reply|replies)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_AD_LABEL_PATTERN = re.compile(
    "advertisement|sponsored|anzeige|publicité|publicidad", re.IGNORECASE
)


class SlotStats(NamedTuple):
    """Per-page counts for a DOM path: elements, total characters, link characters and characters not seen elsewhere."""

    elements: float
    chars: float
    link_chars: float
    new_chars: float


class Template(NamedTuple):
    """A host's page template: ``fixed`` holds the tokens of its static text, and ``slots`` maps path tokens to stats."""

    fixed: frozenset[int] = frozenset()
    slots: Mapping[int, SlotStats] = {}


def extract_article_text(blocks: list[Block], template: Template = Template()) -> str:
    """Return the article's text blocks, joined by newlines.

    The article is the container whose slots have the most novel text, plus its headline. Static template text,
    boilerplate, comments, link lists and widgets that rotate through a few texts are removed. Paths missing from
    the template fall back to statistics from this page.
    """
    nodes = {block.place.token: block.place for block in blocks}
    slots = _compute_page_slots(blocks) | {
        token: template.slots[token] for token in nodes if token in template.slots
    }
    roles = _propagate_roles(nodes, slots)
    text_blocks = [
        block
        for block in blocks
        if block.text and _is_content_candidate(block, roles[block.place.token])
    ]
    text_blocks = list(_drop_non_content_sections(text_blocks, nodes))
    if not text_blocks:
        return ""
    containers = _find_containers(nodes, slots)
    body = _select_main_container(text_blocks, template.fixed, containers, slots, roles)
    region = _find_article_region(body, nodes, slots, containers) - _find_record_lists(
        text_blocks, body, template.fixed, nodes, slots, containers
    )

    def compute_novelty(tokens: set[int]) -> float:
        return sum(slots[token].new_chars for token in tokens) / max(
            1, sum(slots[token].chars for token in tokens)
        )

    body_novelty = compute_novelty(
        {
            block.place.token
            for block in text_blocks
            if containers[block.place.token] == body
        }
    )

    def is_prose(block: Block) -> bool:
        token = block.place.token
        tag = block.place.tag
        slot = slots[block.place.token]
        is_link = (
            tag != "p"
            and 2 * block.link_chars > len(block.text)
            and 2 * slot.link_chars > slot.chars
        )
        is_repetitive = (
            containers[token] != body and 2 * compute_novelty({token}) < body_novelty
        )
        return tag in HEADING_TAGS or not (is_link or is_repetitive)

    region_blocks = [block for block in text_blocks if block.place.token in region]
    article = [block for block in region_blocks if is_prose(block)]
    # Drop a container's heading if all of its other content was filtered out.
    empty_containers = {
        containers[block.place.token] for block in region_blocks if not is_prose(block)
    } - {body}
    empty_containers -= _with_ancestors(
        [block.place.token for block in article if block.place.tag not in _SUBHEADINGS],
        nodes,
    )
    article = [
        block
        for block in article
        if containers[block.place.token] not in empty_containers
    ]
    if not any(block.place.tag == "h1" for block in article):
        preceding_blocks = [
            block
            for block in text_blocks[: text_blocks.index(region_blocks[0])]
            if block.token not in template.fixed
        ]
        article = (
            _find_headline_and_lead(preceding_blocks, nodes[body].parent) + article
        )
    static_chars = sum(
        len(block.text) for block in article if block.token in template.fixed
    )
    # If most of the article is identical across pages, the pages are duplicates and the text is not boilerplate.
    if 2 * static_chars <= sum(slots[token].chars for token in region):
        article = [block for block in article if block.token not in template.fixed]
    return "\n".join(block.text for block in article)


def _compute_page_slots(blocks: list[Block]) -> dict[int, SlotStats]:
    element_counts = defaultdict(int)
    char_counts = defaultdict(int)
    link_char_counts = defaultdict(int)
    for node, text, link_chars in blocks:
        element_counts[node.token] += not text
        char_counts[node.token] += len(text)
        link_char_counts[node.token] += link_chars
    return {
        token: SlotStats(
            n,
            char_counts[token],
            link_char_counts[token],
            char_counts[token] - link_char_counts[token],
        )
        for token, n in element_counts.items()
    }


def _propagate_roles(
    nodes: Mapping[int, PathNode], slots: Mapping[int, SlotStats]
) -> dict[int, frozenset[str]]:
    """Return each node's own and inherited roles. A wrapper of the headline and most of the page is not boilerplate."""
    subtree_chars = Counter()
    headline_ancestors = set()
    for token, node in reversed(nodes.items()):
        subtree_chars[token] += slots[token].new_chars
        subtree_chars[node.parent] += subtree_chars[token]
        if token in headline_ancestors or node.tag in ("h1", "main"):
            headline_ancestors |= {token, node.parent}
    roles = {ROOT.parent: frozenset()}
    for token, node in nodes.items():
        role = (
            "furniture"
            if node.role == "header" and node.parent == ROOT.token
            else node.role
        )
        if (
            role in ("furniture", "header")
            and token in headline_ancestors
            and 2 * subtree_chars[token] > subtree_chars[ROOT.token]
        ):
            role = (
                role if node.tag in ("header", "nav", "footer", "aside") else node.tag
            )
        roles[token] = roles[node.parent] | {role}
    return roles


def _is_content_candidate(block: Block, roles: frozenset[str]) -> bool:
    if "furniture" in roles or _AD_LABEL_PATTERN.fullmatch(block.text):
        return False
    return "header" not in roles or block.place.tag in HEADING_TAGS


def _drop_non_content_sections(
    text_blocks: list[Block], nodes: Mapping[int, PathNode]
) -> Iterator[Block]:
    """Drop blocks from a heading like "3 comments" up to the next sibling or higher-level heading, or its parent's end."""
    heading, skipped_tokens = ROOT, set()
    for block in text_blocks:
        node = block.place
        if node.tag in _SUBHEADINGS and _NON_CONTENT_HEADING_PATTERN.fullmatch(
            block.text
        ):
            heading, skipped_tokens = node, {node.parent}
        elif (
            not skipped_tokens
            or node == heading
            or (node.tag in HEADING_TAGS and node.tag < heading.tag)
        ):
            skipped_tokens = set()
        elif ROOT.token in (
            path := _with_ancestors([node.token], nodes, below=skipped_tokens)
        ):
            skipped_tokens = set()
        else:
            skipped_tokens |= path
        if not skipped_tokens:
            yield block


def _find_containers(
    nodes: Mapping[int, PathNode], slots: Mapping[int, SlotStats]
) -> dict[int, int]:
    """Map each node to its container: the nearest ancestor-or-self that is not a paragraph or used as one."""
    parents = {node.parent for node in nodes.values()}
    containers = {}
    for token, node in nodes.items():
        is_paragraph = node.tag in PROSE_TAGS or (
            token not in parents and slots[token].elements > 1
        )
        # A table cell with block children is a layout container.
        containers[token] = (
            containers[node.parent]
            if is_paragraph and not (node.tag == "td" and token in parents)
            else token
        )
    return containers


def _select_main_container(
    text_blocks: list[Block],
    static_tokens: frozenset[int],
    containers: Mapping[int, int],
    slots: Mapping[int, SlotStats],
    roles: Mapping[int, frozenset[str]],
) -> int:
    """Select the container with the most novel text on this page and across the host.

    Scores are normalized by element count, so a list of comments counts as a single comment.
    """
    dynamic_blocks = [
        block for block in text_blocks if block.token not in static_tokens
    ]
    below_headline = {
        containers[block.place.token]
        for previous, block in pairwise(dynamic_blocks)
        if previous.place.tag == "h1"
    }
    page_chars, text_scores = Counter(), Counter()
    for node, text, link_chars in dynamic_blocks:
        page_chars[node.token] += 0 if node.tag == "h1" else len(text) - link_chars
    for token, chars in page_chars.items():
        text_scores[containers[token]] += math.sqrt(chars * slots[token].new_chars)

    def score_container(container: int) -> float:
        role_weight = max(_ROLE_WEIGHTS.get(role, 1) for role in roles[container])
        return (
            (1 + text_scores[container])
            / slots[container].elements
            * role_weight
            * (_HEADLINE_WEIGHT if container in below_headline else 1)
        )

    return max(
        dict.fromkeys(containers[block.place.token] for block in text_blocks),
        key=score_container,
    )


def _find_headline_and_lead(
    preceding_blocks: list[Block], body_parent: int
) -> list[Block]:
    """Return the headline and lead paragraphs from the blocks that precede the article body."""
    headings = {
        i: block.place
        for i, block in enumerate(preceding_blocks)
        if block.place.tag in HEADING_TAGS
    }
    headline_indices = [i for i, node in headings.items() if node.tag == "h1"]
    headline_indices = headline_indices or [
        i
        for i, node in headings.items()
        if node.parent == body_parent or i == len(preceding_blocks) - 1
    ]
    if not headline_indices:
        return []
    headline, *lead_candidates = preceding_blocks[headline_indices[-1] :]
    return [
        headline,
        *[
            block
            for block in lead_candidates
            if len(block.text) - block.link_chars >= _LEAD_PARAGRAPH_CHARS
        ],
    ]


def _find_article_region(
    body: int,
    nodes: Mapping[int, PathNode],
    slots: Mapping[int, SlotStats],
    containers: Mapping[int, int],
) -> set[int]:
    """Return the path tokens of the enclosing <article>, or else of ``body`` and its continuation containers.

    Nested articles are separate content and are excluded.
    """
    ancestor = body
    while ancestor in nodes and nodes[ancestor].tag != "article":
        ancestor = nodes[ancestor].parent
    region = (
        {ancestor}
        if ancestor in nodes
        else {
            body,
            *_find_continuation_containers(nodes[body], nodes, slots, containers),
        }
    )
    for token, node in nodes.items():
        if node.parent in region and node.tag != "article":
            region.add(token)
    return region


def _find_continuation_containers(
    body: PathNode,
    nodes: Mapping[int, PathNode],
    slots: Mapping[int, SlotStats],
    containers: Mapping[int, int],
) -> set[int]:
    """Return sibling containers that share the body's name prefix and headline and contain prose paragraphs."""
    has_headline = any(
        node.tag == "h1" and containers[token] == body.parent
        for token, node in nodes.items()
    )
    if not (body.family and has_headline):
        return set()
    paragraphs = [token for token, node in nodes.items() if node.tag == "p"]
    prose_containers = {
        containers[token]
        for token in paragraphs
        if slots[token].new_chars >= _LEAD_PARAGRAPH_CHARS * slots[token].elements
    }
    return {
        token
        for token in prose_containers
        if (nodes[token].parent, nodes[token].family) == (body.parent, body.family)
    }


def _find_record_lists(
    text_blocks: list[Block],
    body: int,
    static_tokens: frozenset[int],
    nodes: Mapping[int, PathNode],
    slots: Mapping[int, SlotStats],
    containers: Mapping[int, int],
) -> set[int]:
    """Return the path tokens of non-body containers that repeat a record, such as a comment, under a static heading."""
    heading_parents = {
        block.place.parent
        for block in text_blocks
        if block.place.tag in _SUBHEADINGS and block.token in static_tokens
    }
    record_ancestors = _with_ancestors(
        [
            nodes[token].parent
            for token in containers.values()
            if slots[token].elements > 1
        ],
        nodes,
    )
    list_tokens = {
        token
        for token in heading_parents & record_ancestors
        if containers[token] == token
    } - _with_ancestors([body], nodes)
    for token, node in nodes.items():
        if node.parent in list_tokens:
            list_tokens.add(token)
    return list_tokens


def _with_ancestors(
    tokens: Iterable[int], nodes: Mapping[int, PathNode], below: Container[int] = ()
) -> set[int]:
    visited = set()
    for token in tokens:
        while token in nodes and token not in visited and token not in below:
            visited.add(token)
            token = nodes[token].parent
    return visited
