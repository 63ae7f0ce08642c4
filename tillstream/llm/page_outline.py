"""Parse HTML into a sequence of block elements and text blocks, each identified by its DOM path."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import xxhash

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)"""
    r"""|(script|style|title|textarea|noscript|template|svg|iframe|select)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?=[\s=/]|$)(?![^"=]*")|aria-hidden=["']?true|display:\s*none""",
    re.IGNORECASE,
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose tags hold body text; container tags define the page layout.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd table thead tbody tfoot tr td th caption".split()
)
PROSE_TAGS |= set("figure figcaption address details summary".split())
_CONTAINER_TAGS = frozenset(
    "div section article main center header footer nav aside form fieldset dialog menu".split()
)
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr html head body".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Tag names and class, id or role keywords that indicate boilerplate around the article.
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead banner footer contentinfo aside "
    "sidebar complementary widget form search button label dialog modal popup cookie cookies consent notice alert "
    "newsletter subscribe signup ad ads advert adverts advertisement sponsor sponsored promo share sharing social "
    "related recommended comment comments reply replies discussion".split()
)
# Classes such as has-comments, which describe an element's state or context rather than its purpose.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:(?:has|with|without|no)[-_][\w-]+|[\w-]+[-_](?:enabled|disabled)\b)"
)
# The name prefix shared by the parts of a component, excluding grid layout prefixes.
_FAMILY_PATTERN = re.compile(r"(?!(?:col|column|span|grid|cell)[-_])[a-z]+(?=[-_])|")
# Pages reuse a small set of elements, so per-element results cache well.
_ELEMENT_CACHE_SIZE = 4096


class PathNode(NamedTuple):
    """A node representing all elements on a page that share a DOM path.

    ``role`` is "furniture" (boilerplate), "header", "article", "main" or empty. ``family`` is the element's name
    prefix, such as "story" for "story-intro".
    """

    token: int
    parent: int
    tag: str
    role: str
    family: str = ""


class Block(NamedTuple):
    """A text segment in the element at ``place``, or the start of that element if ``text`` is empty."""

    place: PathNode
    text: str = ""
    link_chars: int = 0

    @property
    def token(self) -> int:
        """Hash of the block's DOM path and text, stable across pages."""
        return (
            _hash_path_step(self.place.token, self.text)
            if self.text
            else self.place.token
        )


ROOT = PathNode(token=1, parent=0, tag="body", role="")


def parse_blocks(page: str) -> list[Block]:
    """Parse a page into blocks in document order, skipping scripts, styles, comments and hidden inline text.

    Decodes character references and collapses whitespace. Like a browser, tolerates missing or unmatched end tags.
    """
    blocks, stack = [Block(ROOT)], _OpenElementStack()
    text_buffer = []
    link_chars = 0
    in_link = False
    skipped_tags = []
    parts = _MARKUP_PATTERN.split(page) + [None, "", "br", ""]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if text and not skipped_tags:
            text_buffer.append(html.unescape(text))
            link_chars += len(text_buffer[-1]) if in_link else 0
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _BLOCK_TAGS and tag not in ("br", "hr"):
            in_link = not closing if tag == "a" else in_link
            if skipped_tags and tag == skipped_tags[0]:
                skipped_tags = skipped_tags[:-1] if closing else [*skipped_tags, tag]
            elif not (
                skipped_tags
                or closing
                or tag in _VOID_TAGS
                or stack.innermost.tag == "pre"
            ):
                skipped_tags = (
                    [tag] if _infer_role(tag, attributes) == "furniture" else []
                )
            continue
        if text_buffer and (block_text := " ".join("".join(text_buffer).split())):
            blocks.append(
                Block(stack.innermost, block_text, min(link_chars, len(block_text)))
            )
        text_buffer = []
        link_chars = 0
        skipped_tags = []
        in_link = in_link and not closing
        if closing:
            stack.close(tag)
        elif tag in _BLOCK_TAGS:
            blocks.append(Block(stack.open(tag, attributes)))
    return blocks


class _OpenElementStack:
    """Stack of currently open block elements, each with a running count of its children by tag."""

    def __init__(self) -> None:
        self._stack: list[tuple[PathNode, dict[str, int]]] = [(ROOT, {})]
        self._depths: Counter[str] = Counter()

    @property
    def innermost(self) -> PathNode:
        return self._stack[-1][0]

    def open(self, tag: str, attributes: str) -> PathNode:
        while self.innermost.tag == "p" or self.innermost.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.close(self.innermost.tag)
        (parent, child_counts), name, role = (
            self._stack[-1],
            _get_element_name(attributes),
            _infer_role(tag, attributes),
        )
        child_counts[tag] = child_counts.get(tag, 0) + 1
        # Unnamed table cells and top-level containers can only be distinguished by position.
        if not name and (
            tag == "td"
            or (
                tag == "div"
                and len(self._stack) <= 2
                and HEADING_TAGS.isdisjoint(child_counts)
            )
        ):
            name = "" if parent.role else str(child_counts[tag])
        self._stack.append((_build_path_node(parent.token, tag, role, name), {}))
        self._depths[tag] += 1
        return self.innermost

    def close(self, tag: str) -> None:
        target_depth = self._depths[tag] - 1
        while self._depths[tag] > target_depth >= 0:
            self._depths[self._stack.pop()[0].tag] -= 1


def _get_element_name(attributes: str) -> str:
    """Return the first two classes, or else the id. Extra classes and numeric suffixes vary by page and are dropped."""
    if not attributes:
        return ""
    names = {
        key.lower(): value.lstrip("\"'")
        for key, value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = " ".join(_STATE_CLASS_PATTERN.sub("", names.get("class", "")).split()[:2])
    return re.sub("[-_][0-9]{3,}", "", classes) or re.sub(
        "[-_][0-9]+", "", names.get("id", "")
    )


def _infer_role(tag: str, attributes: str) -> str:
    if not attributes:
        return _infer_role_from_names(tag, "")
    if _HIDDEN_PATTERN.search(attributes):
        return "furniture"
    # Ignore heading ids and an article's extra classes, which reflect the topic rather than the role.
    values = [
        value
        for key, value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        if tag not in HEADING_TAGS or key.lower() != "id"
    ]
    return _infer_role_from_names(
        tag,
        (
            _get_element_name(attributes)
            if tag in ("article", "main")
            else " ".join(values)
        ),
    )


@lru_cache(_ELEMENT_CACHE_SIZE)
def _infer_role_from_names(tag: str, names: str) -> str:
    words = {
        tag,
        *map(
            str.lower,
            re.findall("[A-Z]*[a-z0-9]+|[A-Z]+", _STATE_CLASS_PATTERN.sub("", names)),
        ),
    }
    if not _BOILERPLATE_NAMES.isdisjoint(word.rstrip("0123456789") for word in words):
        return "furniture"
    return "header" if "header" in words else tag if tag in ("article", "main") else ""


@lru_cache(_ELEMENT_CACHE_SIZE)
def _build_path_node(parent: int, tag: str, role: str, name: str) -> PathNode:
    return PathNode(
        _hash_path_step(parent, f"<{tag} {role} {name}"),
        parent,
        tag,
        role,
        _FAMILY_PATTERN.match(name)[0],
    )


def _hash_path_step(parent: int, step: str) -> int:
    return xxhash.xxh64_intdigest(step.encode(errors="replace"), parent) >> 1
