"""Parse possibly malformed HTML into a tree of containers and text blocks in a single pass."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from html import unescape

import xxhash

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|noframes|iframe"
_TOKEN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_RAW_TEXT_TAGS})(?=[\s/>]) [^>]* (?:(?<=/)> | .*?(?:</\1\s*>|\Z))
            | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?
            | [!?/][^>]*>? )
        | (.[^<]*)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# HTML elements grouped by content: none (void), a single text block, or multiple blocks.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre address caption figcaption summary legend".split()
)
_CONTAINER_TAGS = set(
    """article aside blockquote center dd details dialog div dl dt fieldset figure footer form
    header hgroup li main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
_LAYOUT_TAGS = {"div", "td"}
_INSET_TAGS = {"div", "section", "center", "details"}
_WRAPPER_TAGS = _CONTAINER_TAGS - {"aside", "dialog"}
# Body text elements, which add to their parent's score but are never candidates themselves.
_CONTENT_PART_TAGS = _PARAGRAPH_TAGS | set(
    "blockquote dd dl dt figure hgroup li ol tbody tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Boilerplate elements are identified by tag, ARIA role, or a keyword in their class or id.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    template video""".split()
)
BOILERPLATE_ROLES = set(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search toolbar""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
# A class or id with one of these prefixes describes the page's layout or topic, not the element.
_QUALIFIERS = {"has", "no", "with", "without", "category", "tag"}
_ARTICLE_HEADERS = {"article header", "entry header", "post header", "story header"}

# Fraction of a container's score that propagates to its parent.
_DECAY = 0.5
_ARTICLE_BONUS = 4
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8
# Minimum non-heading words in a notice. Shorter insets are treated as labels within the article.
_NOTICE_WORDS = 4

# A text block as (index in document order, text).
Block = tuple[int, str]


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Overlong numeric references are truncated first, since Python refuses to parse integers with
    thousands of digits.
    """
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class Container:
    """An HTML element. Its path segment ``step`` is its tag and first class or id, digits masked."""

    __slots__ = """tag step parent children blocks is_furniture is_article article
        chars link_chars links score""".split()

    def __init__(self, tag: str, raw_attrs: str, parent: "Container | None"):
        self.tag = self.step = tag
        self.parent = parent
        self.children = []
        self.blocks = []
        self.chars = self.link_chars = self.links = self.score = 0
        self.is_article = tag == "article"
        self.article = parent and parent.article
        markers = {tag} & BOILERPLATE_TAGS
        if raw_attrs:
            markers |= self._read_attributes(raw_attrs)
        # A header inside an article holds the headline, so it is not boilerplate.
        self.is_furniture = bool(markers - {"header"} if self.article else markers)
        if self.is_article:
            self.article = self

    def _read_attributes(self, raw_attrs: str) -> set[str]:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        names = attrs.get("class", "").split()
        # Ignore heading ids, which describe the topic rather than the element.
        if self.tag not in _HEADING_TAGS:
            names += attrs.get("id", "").split()
        if names:
            self.step += "." + re.sub(r"\d+", "#", names[0].lower())
        if attrs.get("role") == "main":
            self.tag = "main"
        self.is_article |= attrs.get("itemprop") == "articleBody"
        markers = {attrs.get("role")} & BOILERPLATE_ROLES
        for name in names:
            words = [word.lower() for word in _NAME_PART.findall(name)]
            if (
                _QUALIFIERS.isdisjoint(words[:-1])
                and " ".join(words) not in _ARTICLE_HEADERS
            ):
                markers |= BOILERPLATE_WORDS.intersection(words)
        if "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", "")):
            markers.add("hidden")
        return markers

    def lineage(self) -> Iterator["Container"]:
        """Yield this container and its ancestors, excluding the root."""
        container = self
        while container.parent:
            yield container
            container = container.parent

    def path(self) -> list[str]:
        return [container.step for container in self.lineage()][::-1]


class Outline:
    """A page's tree of scored containers, built in time and memory linear in the page length."""

    def __init__(self, html: str):
        self._root = Container("body", "", None)
        self._all, self._open, self._open_tags = (
            [self._root],
            [("", self._root)],
            Counter(),
        )
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._n_blocks = 0
        self._wrappers = set()
        for _, closing, tag, raw_attrs, text in _TOKEN.findall(html):
            if text:
                self._pieces.append(_unescape_html(text))
                self._link_chars += self._in_link * len(self._pieces[-1].strip())
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        while len(self._open) > 1:
            self._end(self._open[-1][0])
        self._end_block()
        self._score()
        self._number_unnamed()

    def candidates(self) -> Iterator[Container]:
        """Yield non-overlapping main content candidates, highest scoring first."""
        remaining = [
            node
            for node in self._within(self._root)
            if node.score and node.tag not in _CONTENT_PART_TAGS
        ]
        while remaining:
            best = max(
                remaining, key=lambda node: node.score * _ARTICLE_BONUS**node.is_article
            )
            yield best
            overlapping = {*best.lineage(), *self._within(best), self._root}
            remaining = [node for node in remaining if node not in overlapping]

    def digest_of(self, container: Container) -> bytes:
        """Hash the text in the container's subtree, excluding boilerplate."""
        texts = (text for node in self._within(container) for _, text in node.blocks)
        return xxhash.xxh3_64_digest("\n".join(texts))

    def insets(self, container: Container) -> dict[int, list[Block]]:
        """Return the blocks of each inset in ``container``, keyed by a hash of its path and text.

        An inset is a nested section, or a paragraph with a class or id. Insets with the same path
        are merged, and each block belongs only to its innermost inset.
        """
        path_hashes = {container: (0, None)}
        inset_blocks = defaultdict(list)
        word_counts = Counter()
        for node in self._within(container):
            if node is not container:
                path_hash, inset_hash = path_hashes[node.parent]
                path_hash = xxhash.xxh3_64_intdigest(node.step, path_hash)
                if node.tag in _INSET_TAGS or node.step.startswith("p."):
                    inset_hash = path_hash
                path_hashes[node] = path_hash, inset_hash
                if inset_hash is not None:
                    inset_blocks[inset_hash] += node.blocks
                    if node.tag not in _HEADING_TAGS:
                        word_counts[inset_hash] += sum(
                            text.count(" ") + 1 for _, text in node.blocks
                        )
        return {
            xxhash.xxh3_64_intdigest("\n".join(text for _, text in blocks), inset_hash)
            >> 1: blocks
            for inset_hash, blocks in inset_blocks.items()
            if word_counts[inset_hash] >= _NOTICE_WORDS
        }

    def at(self, path: Sequence[str]) -> list[Container]:
        """Return the non-boilerplate containers that match ``path`` and contain text."""
        matches = [self._root]
        for step in path:
            children = (child for container in matches for child in container.children)
            matches = [
                child
                for child in children
                if child.step == step and not child.is_furniture
            ]
        return [container for container in matches if container.chars]

    def text_of(
        self, containers: Sequence[Container], notices: Collection[int] = ()
    ) -> str:
        """Return the containers' text in document order, excluding boilerplate.

        If they contain no ``h1``, the nearest preceding one is prepended. The :meth:`insets` listed
        in ``notices`` are removed, unless they make up at least half of the text.
        """
        nodes = [node for container in containers for node in self._within(container)]
        blocks = sorted(block for node in nodes for block in node.blocks)
        if notices:
            insets = (
                inset
                for container in containers
                for inset in self.insets(container).items()
            )
            boilerplate = {
                block
                for digest, inset_blocks in insets
                if digest in notices
                for block in inset_blocks
            }
            if 2 * sum(len(text) for _, text in boilerplate) < sum(
                len(text) for _, text in blocks
            ):
                blocks = [block for block in blocks if block not in boilerplate]
        if blocks and all(node.tag != "h1" for node in nodes):
            headlines = (node for node in self._within(self._root) if node.tag == "h1")
            preceding = [
                block
                for node in headlines
                for block in node.blocks
                if block < blocks[0]
            ]
            blocks[:0] = sorted(preceding)[-1:]
        return "\n\n".join(text for _, text in blocks)

    @staticmethod
    def _within(container: Container) -> Iterator[Container]:
        stack = [container]
        while stack:
            yield (container := stack.pop())
            stack += [
                child
                for child in reversed(container.children)
                if not child.is_furniture
            ]

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self._in_link = "href" in raw_attrs.lower()
            self._open[-1][1].links += self._in_link
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1][0]
            ) in _PARAGRAPH_TAGS or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end(open_tag)
            self._push(tag, Container(tag, raw_attrs, self._open[-1][1]))
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not raw_attrs.endswith("/")
        ):
            # Track inline elements only if they are boilerplate or nested in one with the same tag.
            # Inside <pre>, their classes are only used for syntax highlighting.
            raw_attrs = "" if self._open_tags["pre"] else raw_attrs
            if raw_attrs or tag in BOILERPLATE_TAGS or self._open_tags[tag]:
                element = Container(tag, raw_attrs, self._open[-1][1])
                if element.is_furniture or self._open_tags[tag]:
                    # Save the current text buffer on the element, to be restored when it closes.
                    element.is_furniture, element.blocks, self._pieces = (
                        True,
                        [self._pieces],
                        [],
                    )
                    self._push(tag, element)

    def _push(self, tag: str, container: Container) -> None:
        container.parent.children.append(container)
        self._all.append(container)
        self._open.append((tag, container))
        self._open_tags[tag] += 1
        # Wrappers around the main landmark or an article with an h1 are layout, not boilerplate.
        landmark = (
            container if container.tag == "main" else tag == "h1" and container.article
        )
        for wrapper in landmark.lineage() if landmark else ():
            if wrapper in self._wrappers or wrapper.tag not in _WRAPPER_TAGS:
                break
            wrapper.is_furniture = False
            self._wrappers.add(wrapper)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag, container = self._open[-1]
            if closed_tag in _PARAGRAPH_TAGS or closed_tag in _CONTAINER_TAGS:
                self._end_block()
                self._in_link &= not container.links
            else:
                self._pieces = container.blocks[0]
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            container = self._open[-1][1]
            container.blocks.append((self._n_blocks, text))
            container.chars += len(text)
            container.link_chars += min(self._link_chars, len(text))
            container.score += max(len(text) - self._link_chars, 0)
            self._n_blocks += 1
        self._pieces, self._link_chars = [], 0

    def _score(self) -> None:
        """Propagate non-link text scores up the tree, decaying at each level.

        There is no decay within an article, so a section never outscores the whole article.
        Containers with high link density are treated as menus and marked as boilerplate.
        """
        for node in reversed(self._all[1:]):
            is_menu = (
                node.links >= _MENU_LINKS
                and node.link_chars >= _MENU_LINK_SHARE * node.chars
            )
            if (
                is_menu
                and node.tag not in _PARAGRAPH_TAGS
                and node not in self._wrappers
            ):
                node.is_furniture = True
            if not node.is_furniture:
                parent = node.parent
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.links += node.links
                parent.score += node.score * (
                    1 if node.tag in _CONTENT_PART_TAGS or parent.article else _DECAY
                )

    def _number_unnamed(self) -> None:
        """Disambiguate layout elements with no class or id by appending their sibling position."""
        for parent in self._all:
            unnamed = (
                node
                for node in parent.children
                if node.step in _LAYOUT_TAGS and node.children
            )
            for position, child in enumerate(unnamed, start=1):
                child.step += f":{position}"
