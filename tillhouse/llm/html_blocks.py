"""Parse HTML into DOM leaf blocks and extract features for block classification."""

import re
import sys
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags by layout role: inline, void, not rendered as body text, structure within a single passage (such as
# lists and tables), and headings.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_STRUCTURAL_TAGS = frozenset(
    "blockquote dl figure li ol table tbody thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes. <p> is omitted because every block-level tag closes it.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

# Tags and class, id or role keywords that commonly indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr "
    "header legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond search share side sidebar signup social sponsor sponsored subscribe "
    "tags toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_MAX_ANCESTOR_TAGS = 32
_MAX_WRAPPERS = 8
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element, with state inherited from its ancestors and the index range of its descendant ``blocks``.

    ``region`` is inferred from the markup: ``article``, other ``content``, ``furniture`` (boilerplate), ``enclosed``
    (content nested in boilerplate), or ``unmarked``. The ``furniture`` field holds the tag or keyword that identified
    the boilerplate.
    """

    tag: str
    parent: "Element | None" = None
    tags: frozenset[str] = frozenset()
    region: str = "unmarked"
    furniture: str = ""
    hidden: bool = False
    blocks: range = range(sys.maxsize)


@dataclass
class Block:
    """A run of text between block-level tags, with whitespace collapsed."""

    text: str
    element: Element
    linked_chars: int


@dataclass
class _TextRun:
    parts: list[str] = field(default_factory=list)
    linked_chars: int = 0
    after_break: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._element = Element("root")
        self._open = Counter()
        self._run = _TextRun()
        self._in_link = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            if self._run.after_break:
                self._end_block()
            self._run.parts.append(" ")
            self._run.after_break = True
        elif tag == "hr":
            self._end_block()
        elif tag in _INLINE_TAGS or tag in _VOID_TAGS:
            self._in_link |= tag == "a" and "href" in dict(attrs)
        else:
            if tag not in _HIDDEN_TAGS:
                self._end_block()
                while (
                    self._element.tag == "p"
                    or self._element.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    self._close()
            self._element = _make_child_element(
                self._element, tag, dict(attrs), len(self.blocks)
            )
            self._open[tag] += 1

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        if tag in _HEADING_TAGS and self._element.tag in _HEADING_TAGS:
            tag = self._element.tag
        if self._open[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data):
        if not self._element.hidden:
            self._run.parts.append(data)
            self._run.linked_chars += len(data.strip()) * self._in_link
            self._run.after_break &= data.isspace()

    def parse_marked_section(self, i, report=1):
        """Parse ``<![`` as a comment, as browsers do. The base class may abort parsing instead."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> None:
        """Flush pending text and close all open elements, discarding any truncated trailing tag or comment."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        while self._element.parent:
            self._close()
        self._end_block()

    def _end_block(self) -> None:
        if self._run.parts and not self._element.hidden:
            if text := " ".join("".join(self._run.parts).split()):
                self.blocks.append(
                    Block(text, self._element, min(self._run.linked_chars, len(text)))
                )
            self._run = _TextRun()

    def _close(self) -> str:
        self._end_block()
        closed, self._element = self._element, self._element.parent
        self._open[closed.tag] -= 1
        self._in_link &= closed.hidden
        closed.blocks = range(closed.blocks.start, len(self.blocks))
        return closed.tag


def _make_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None], first_block: int
) -> Element:
    words = set()
    hidden = parent.hidden or tag in _HIDDEN_TAGS
    if attributes and tag not in ("html", "body"):
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        ).split()
        names = " ".join(name for name in names if not name.startswith(_STATE_PREFIXES))
        words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(names)}
        hidden |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
    boilerplate = (
        tag if tag in _BOILERPLATE_TAGS else min(words & _BOILERPLATE_WORDS, default="")
    )
    region = parent.region
    if boilerplate:
        region = "furniture"
    elif tag in ("article", "main") or words & _CONTENT_WORDS:
        is_article = "article" in (tag, region)
        region = (
            "enclosed" if parent.furniture else "article" if is_article else "content"
        )
    tags = (
        parent.tags
        if tag in parent.tags or len(parent.tags) >= _MAX_ANCESTOR_TAGS
        else parent.tags | {tag}
    )
    return Element(
        tag,
        parent,
        tags,
        region,
        boilerplate or parent.furniture,
        hidden,
        range(first_block, sys.maxsize),
    )


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible text blocks in document order, decoding character references and tolerating malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.finish()
    return parser.blocks


def find_main_region(blocks: list[Block]) -> str:
    """Return the highest-priority content region on the page, or ``unmarked`` if there is none."""
    regions = {block.element.region for block in blocks}
    return next(
        (region for region in ("article", "content", "enclosed") if region in regions),
        "unmarked",
    )


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return features describing each block's ancestors, text, and position relative to the main text container."""
    group_keys = [_find_container(block.element) for block in blocks]
    container_chars: Counter[Element] = Counter()
    group_chars: Counter[tuple[Element, str]] = Counter()
    group_sizes = Counter(group_keys)
    non_link_counts = Counter(
        key
        for block, key in zip(blocks, group_keys)
        if 3 * block.linked_chars <= 2 * len(block.text)
    )
    for block, key in zip(blocks, group_keys):
        unlinked_chars = (len(block.text) - block.linked_chars) * (
            block.element.region != "furniture"
        )
        container_chars[key[0]] += unlinked_chars
        group_chars[key] += unlinked_chars
    total_chars = max(container_chars.total(), 1)
    main_region = find_main_region(blocks)
    h1_containers = {
        container
        for block, (container, _) in zip(blocks, group_keys)
        if block.element.tag == "h1"
    }
    main_container = max(
        container_chars,
        key=lambda c: container_chars[c] * (3 if c in h1_containers else 1),
        default=None,
    )

    features = []
    for i, (block, (container, path)) in enumerate(zip(blocks, group_keys)):
        element, text = block.element, block.text
        region = f"{element.region}/{main_region}"
        position = (
            "in"
            if container is main_container
            else (
                "below"
                if i in main_container.blocks
                else i < main_container.blocks.start
            )
        )
        link_density = f"links:{-(-3 * block.linked_chars // len(text))}"
        # A link among plain-text siblings is content; a link-only group is a menu, regardless of its markup.
        group = f"group:{min(group_sizes[container, path], 2)}:{non_link_counts[container, path] > 0}"
        features.append(
            [
                *(f"in:{tag}" for tag in sorted(element.tags)),
                f"leaf:{element.tag}",
                f"furniture:{element.furniture}:{element.tag in _HEADING_TAGS}:{'article' in element.tags}",
                f"region:{element.region}",
                f"main:{element.region == main_region}",
                f"side:{position}",
                f"{link_density}:{element.tag}",
                f"{link_density}:{group}",
                f"{group}:{path}",
                f"words:{min(text.count(' ').bit_length(), 7)}",
                f"ending:{text[-1] if text[-1] in '.!?:|' else ''}",
                f"copyright:{'©' in text}:{element.region}",
                f"{region}:{link_density}",
                f"{region}:side:{position}",
                f"{region}:prose:{4 * container_chars[container] // total_chars}",
                f"{region}:alike:{4 * group_chars[container, path] // total_chars}:{'div' in path}",
                f"{region}:titled:{container in h1_containers}",
                f"{region}:edge:{i == 0}:{i == len(blocks) - 1}",
            ]
        )
    return features


def _find_container(element: Element) -> tuple[Element, str]:
    """Return the nearest multi-block container, skipping wrappers and structural tags, and the tag path to it."""
    path = ""
    for _ in range(_MAX_WRAPPERS):
        if len(element.blocks) > 1 and element.tag not in _STRUCTURAL_TAGS:
            break
        element, path = element.parent, f"{element.tag}/{path}"
    return element, path
