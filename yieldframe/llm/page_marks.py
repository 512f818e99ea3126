"""Assign each block a page region based on the markup. Regions feed the block classifier; nothing is dropped here."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import takewhile

from yieldframe.llm.html_blocks import HEADING_TAGS, Block, Element

# Block regions: inside the article, outside it, in marked boilerplate, or on a page with no identifiable article.
ARTICLE = "article"
BESIDE = "beside"
FURNITURE = "furniture"
UNMARKED = "unmarked"

_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Words in a class, id or role that indicate boilerplate such as menus, notices, adverts and comments.
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr header masthead
    menu modal nav navbar navigation newsletter pager pagination popup promo replies respond sidebar signup
    sponsor sponsored subscribe toolbar
    """.split())
# Words that often indicate boilerplate, but also name topics and page-builder containers. Prose overrides them.
_AMBIGUOUS_WORDS = frozenset("""
    advertising alert banner discussion login notice recommended related reply search share sharing side social widget
    """.split())
# Words that indicate the article and the page's main content area.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
# Markers that can also appear on a page's outer wrapper, as in "content-sidebar-wrap", and words that indicate one.
_LAYOUT_MARKERS = frozenset("footer form header menu nav navbar side sidebar".split())
_WRAPPER_WORDS = frozenset("container layout page wrap wrapper".split())
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?P<before>[0-9]+ |leave an? )?(?:comments?|repl(?:y|ies)|kommentare?|commentaires?|comentarios?)"
    r"(?P<after> \([0-9]+\))?:?",
    re.IGNORECASE,
)
# Text of the reply link under a user comment, in the same languages.
_REPLY_LINKS = frozenset("reply antworten répondre responder".split())
# Classes such as "has-sidebar", "tag-cookies" or "comments-open" describe only layout, topic or state, not a role.
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:category|has|no|tag|with)-|-(?:closed|disabled|enabled|open)$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _attribute_words(
    element: Element, attributes: tuple[str, ...] = ("class", "id", "role", "itemprop")
) -> set[str]:
    if (
        not element.attributes
        or element.in_code
        or element.tag in ("html", "body")
        or element.tag in HEADING_TAGS
    ):
        return set()
    names = " ".join(element.attributes.get(name, "") for name in attributes)
    role_names = (name for name in names.split() if not _DESCRIPTIVE_CLASS.search(name))
    return {word.lower() for name in role_names for word in _NAME_WORD.findall(name)}


def _non_link_text_lengths(elements: list[Element], blocks: list[Block]) -> Counter:
    """Return the length of non-link text in each element, including its descendants."""
    lengths = Counter()
    for block in blocks:
        lengths[block.holder] += block.plain_length
    for element in reversed(elements[1:]):
        lengths[element.parent] += lengths[element]
    return lengths


def _elements_containing(elements: list[Element], *tags: str) -> set[Element]:
    """Return the elements with any of the given tags, plus their ancestors."""
    containers = set()
    for element in reversed(elements):
        if element.tag in tags or element in containers:
            containers.update((element, element.parent))
    return containers


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent


def _elements_within(
    elements: list[Element], is_root: Callable[[Element], object]
) -> set[Element]:
    """Return the elements that satisfy ``is_root``, plus their descendants."""
    subtree = set()
    for element in elements:
        if element.parent in subtree or is_root(element):
            subtree.add(element)
    return subtree


def _role_words(element: Element, first_block: Block | None) -> set[str]:
    """Return an element's attribute words, ignoring an id that is just an anchor for its ``first_block`` heading."""
    words = _attribute_words(element)
    if words and first_block and first_block.box.tag in HEADING_TAGS:
        id_words = _attribute_words(element, ("id",))
        if "comments" not in id_words and id_words <= {
            word.lower() for word in _NAME_WORD.findall(first_block.text)
        }:
            return _attribute_words(element, ("class", "role", "itemprop"))
    return words


def _remove_boilerplate(
    elements: list[Element],
    blocks: list[Block],
    is_prose: Callable[[Block], bool],
    long_length: int,
) -> list[Block]:
    """Remove blocks inside elements marked as boilerplate.

    A marker is ignored if its element wraps the page's body text: a form or class name with the headline and half
    of the text; an unclosed tag with half of the text; or a form or named wrapper with 90% of a text that is not
    short. An ambiguous word is also ignored if its elements contain prose that is inside the article or makes up
    half of the page's text.
    """
    lengths = _non_link_text_lengths(elements, blocks)
    headline_containers = _elements_containing(elements, "h1", "main")
    half_length = lengths[elements[0]] / 2
    min_wrapper_length = max(0.9 * lengths[elements[0]], 2 * long_length)
    first_blocks: dict[Element, Block] = {}
    for block in blocks:
        first_blocks |= dict.fromkeys(
            takewhile(
                lambda element: element not in first_blocks,
                _self_and_ancestors(block.holder),
            ),
            block,
        )
    boilerplate = set()
    headers = set()
    article_elements = set()
    ambiguous_words = {None: frozenset()}
    for element in elements:
        words = _role_words(
            element,
            first_blocks.get(element) if element.parent in article_elements else None,
        )
        markers = words & _BOILERPLATE_WORDS | {element.tag} & {"form"}
        is_wrapper = markers <= _LAYOUT_MARKERS and (
            element.tag == "form" or bool(words & _WRAPPER_WORDS)
        )
        if (element in headline_containers and lengths[element] > half_length) or (
            is_wrapper and lengths[element] >= min_wrapper_length
        ):
            markers, words = set(), words - _AMBIGUOUS_WORDS
        if element.closed or lengths[element] <= half_length:
            markers |= {element.tag} & _BOILERPLATE_TAGS
        if (
            element.parent in article_elements
            or element.tag in ("article", "main")
            or words & _ARTICLE_WORDS
        ):
            article_elements.add(element)
        if (
            element.parent in boilerplate
            or markers - {"header"}
            or (markers and element not in article_elements)
        ):
            boilerplate.add(element)
        elif element.parent in headers or markers:
            headers.add(element)
        ambiguous_words[element] = (
            ambiguous_words[element.parent] | words & _AMBIGUOUS_WORDS
        )
    # Keep only the headings from an article's own header.
    content_blocks = (block for block in blocks if block.holder not in boilerplate)
    content_blocks = [
        block
        for block in content_blocks
        if block.holder not in headers or block.box.tag in HEADING_TAGS
    ]

    prose_weights = Counter()
    min_weight = sum(block.plain_length for block in content_blocks) / 2
    for block in content_blocks:
        if ambiguous_words[block.holder] and is_prose(block):
            weight = min_weight if block.holder in article_elements else len(block.text)
            prose_weights.update(dict.fromkeys(ambiguous_words[block.holder], weight))
    return [
        block
        for block in content_blocks
        if all(
            prose_weights[word] >= min_weight for word in ambiguous_words[block.holder]
        )
    ]


def _remove_side_articles(
    elements: list[Element], blocks: list[Block], long_length: int
) -> list[Block]:
    """Remove nested and sibling articles (comments or teasers) if one article has the headline and its own body."""
    headline_containers = _elements_containing(elements, "h1")
    nearest_article = {None: None}
    for element in elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    content_blocks = [
        block
        for block in blocks
        if not nearest_article[block.holder]
        or nearest_article[block.holder] in headline_containers
    ]
    body_length = sum(
        len(block.text)
        for block in content_blocks
        if nearest_article[block.holder] and block.box.tag not in HEADING_TAGS
    )
    return content_blocks if body_length >= long_length else blocks


def _remove_replies(
    elements: list[Element], blocks: list[Block], short_length: int
) -> list[Block]:
    """Remove text containers that have a "Reply" link, unless they contain the headline or the first prose block."""
    reply_links = [
        block
        for block in blocks
        if block.link_density == 1 and block.text.lower() in _REPLY_LINKS
    ]
    first_prose = next(
        (block for block in blocks if block.plain_length >= short_length), None
    )
    if not reply_links or not first_prose:
        return blocks
    lengths = _non_link_text_lengths(elements, blocks)
    nearest_container = {None: None}
    for element in elements:
        nearest_container[element] = (
            element
            if lengths[element] >= short_length
            else nearest_container[element.parent]
        )
    comment_roots = {nearest_container[link.holder] for link in reply_links}.difference(
        _elements_containing(elements, "h1"), _self_and_ancestors(first_prose.holder)
    )
    comment_elements = _elements_within(elements, comment_roots.__contains__)
    return [block for block in blocks if block.holder not in comment_elements]


def _remove_comment_sections(
    blocks: list[Block], in_article: bool, short_length: int
) -> list[Block]:
    """Remove blocks from a heading such as "3 comments" up to the next heading of the same or a higher level.

    Before any body text, such a heading is only a comment counter. A bare heading such as "Comments" is treated as
    part of the article if the article continues with a section of the same level on another topic.
    """
    heading_matches = {
        block: _COMMENTS_HEADING.fullmatch(block.text)
        for block in blocks
        if block.box.tag in HEADING_TAGS
    }
    last_topic_index = {
        block.box.tag: index
        for index, block in enumerate(blocks)
        if heading_matches.get(block, True) is None
    }
    content_blocks = []
    comment_level = None
    seen_text = False
    for index, block in enumerate(blocks):
        if block not in heading_matches:
            seen_text |= len(block.text) >= short_length
        elif seen_text and (comment_level is None or block.box.tag <= comment_level):
            match = heading_matches[block]
            article_continues = (
                in_article and last_topic_index.get(block.box.tag, 0) > index
            )
            is_comment_section = (
                match
                and block.box.tag != "h1"
                and (match["before"] or match["after"] or not article_continues)
            )
            comment_level = block.box.tag if is_comment_section else None
        if comment_level is None:
            content_blocks.append(block)
    return content_blocks


def _find_article_by_markup(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Return the blocks under the most specific content marker that contains the headline or a third of the text.

    A headline just before the marked content is included unless it is a link, as site names usually are.
    """
    for tag, words in (
        ("article", set()),
        (None, _ARTICLE_WORDS),
        ("main", _MAIN_WORDS),
    ):
        subtree = _elements_within(
            elements,
            lambda element: element.tag == tag or words & _attribute_words(element),
        )
        marked_blocks = [block for block in blocks if block.holder in subtree]
        has_headline = any(block.box.tag == "h1" for block in marked_blocks)
        has_enough_text = 3 * sum(len(block.text) for block in marked_blocks) > sum(
            len(block.text) for block in blocks
        )
        if has_enough_text or (has_headline and tag == "article"):
            headlines = [
                block
                for block in blocks[: blocks.index(marked_blocks[0])]
                if block.box.tag == "h1"
            ]
            return (
                marked_blocks
                if has_headline
                else [block for block in headlines[-1:] if block.plain_length]
                + marked_blocks
            )
    return []


def _find_article_by_headline(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Return the blocks of the smallest container with the headline, half the text and two thirds of the text after it.

    A container is skipped if it has a sibling with the same tag and class that also consists of paragraphs rather
    than bare text, because it may be only one section of the article.
    """
    headline_index = next(
        (
            i
            for i, block in enumerate(blocks)
            if block.box.tag == "h1" and block.plain_length
        ),
        None,
    )
    if headline_index is None:
        return []
    lengths = _non_link_text_lengths(
        elements, [block for block in blocks if block.box.tag not in HEADING_TAGS]
    )
    following_length = sum(
        block.plain_length
        for block in blocks[headline_index:]
        if block.box.tag not in HEADING_TAGS
    )
    min_length = max(lengths[elements[0]] / 2, 2 * following_length / 3)

    def sibling_key(element: Element) -> tuple:
        return element.parent, element.tag, element.attributes.get("class")

    paragraph_parents = {
        element.parent
        for element in elements
        if lengths[element] and element.depth == element.block_depth
    }
    sibling_counts = Counter(
        sibling_key(element) for element in paragraph_parents if element
    )
    for container in _self_and_ancestors(blocks[headline_index].box):
        if (
            lengths[container] > min_length
            and sibling_counts[sibling_key(container)]
            == (container in paragraph_parents)
            and container.tag not in ("html", "body")
        ):
            subtree = _elements_within(elements, lambda element: element is container)
            return [block for block in blocks if block.holder in subtree]
    return []


def classify_block_regions(
    elements: list[Element],
    blocks: list[Block],
    is_prose: Callable[[Block], bool],
    short_length: int,
    long_length: int,
) -> list[str]:
    """Return each block's region according to the markup: ``ARTICLE``, ``BESIDE``, ``FURNITURE`` or ``UNMARKED``."""
    content = _remove_boilerplate(elements, blocks, is_prose, long_length)
    content = _remove_replies(
        elements, _remove_side_articles(elements, content, long_length), short_length
    )
    article = _find_article_by_markup(elements, content) or _find_article_by_headline(
        elements, content
    )
    regions = dict.fromkeys(content, BESIDE) | dict.fromkeys(
        article or content, FURNITURE
    )
    non_comment_blocks = _remove_comment_sections(
        article or content, bool(article), short_length
    )
    regions |= dict.fromkeys(non_comment_blocks, ARTICLE if article else UNMARKED)
    return [regions.get(block, FURNITURE) for block in blocks]
