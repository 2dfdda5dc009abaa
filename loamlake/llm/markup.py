"""Parse possibly malformed HTML into a well-nested stream of block tags and text blocks.

Inline elements are flattened into the enclosing text block. Missing end tags are inferred, and unmatched ones are
ignored.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"
PLAIN = ""
# Elements nested beyond this depth become siblings, as they do in browsers.
MAX_DEPTH = 64

# HTML tags grouped by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SKIPPED_TAGS = "script style title textarea noscript template svg iframe select button object video audio canvas".split()
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BLOCK_TAGS = (
    HEADINGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote caption center dd details div dl dt fieldset figcaption figure hgroup legend li "
        "main ol p pre section summary table tbody td tfoot th thead tr ul".split()
    )
)
_LAYOUT_TAGS = frozenset("article div form section table td".split())
_PROSE_TAGS = HEADINGS | {"p", "li"}
# Within an article, these count as content even if they contain only a link.
_NON_MENU_TAGS = HEADINGS | {
    "p",
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "pre",
    "td",
    "th",
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Maps each start tag to the open elements it implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}} | dict.fromkeys(HEADINGS, HEADINGS)
_IMPLIED_END_TAGS |= {
    MAIN: {"nav", "header", "aside", "footer", "menu"},
    ARTICLE: {"nav", "header", "menu"},
}

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# The subset that marks boilerplate with its own title, such as the site name.
_TITLED_BOILERPLATE_WORDS = frozenset(
    "banner consent cookie cookies dialog header masthead modal navbar popup".split()
)

_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        | ({"|".join(_SKIPPED_TAGS)})(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# No valid code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERLONG_NUMBER = re.compile(r"&#\d{20,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Names that contain a boilerplate word but are not boilerplate. Anchoring at the start of a name keeps matching linear.
_LAYOUT_CLASS = re.compile(
    r"(?<!\S)\S*\b(?:has|with|no|tag|category)[-_]\S*|\b(?:article|entry|post|story)[-_]{0,2}header\b"
)


@dataclass(slots=True, eq=False)
class StartTag:
    """An element's start tag. `style` is its first CSS class without digits, which tend to vary between pages."""

    tag: str
    style: str
    role: str
    # A form, or a container such as `content-sidebar-wrap`, looks like boilerplate but may wrap the whole article.
    may_be_layout: bool = False


class TextBlock(NamedTuple):
    """A run of text with character references decoded and whitespace collapsed."""

    text: str
    # Number of characters inside links that could be part of a menu.
    link_chars: int


# None closes the innermost open element.
Token = StartTag | TextBlock | None


def tokenize(page: str) -> list[Token]:
    """Tokenize an HTML page, skipping scripts, styles, comments and form controls."""
    tokenizer = _PageTokenizer()
    for text, is_end_tag, tag, attributes in _iter_markup(page):
        if text:
            tokenizer.add_text(
                html.unescape(_OVERLONG_NUMBER.sub("\ufffd", text))
                if "&" in text
                else text
            )
        if tag and tag not in _DOCUMENT_TAGS:
            tokenizer.end(tag) if is_end_tag else tokenizer.start(tag, attributes)
    tokens = tokenizer.finish()
    if any(isinstance(token, StartTag) and token.may_be_layout for token in tokens):
        for container in _find_layout_containers(tokens):
            container.role = ARTICLE if container.tag == ARTICLE else PLAIN
    return tokens


def _find_layout_containers(tokens: list[Token]) -> tuple[StartTag, ...]:
    """Return the containers around a title that were misclassified as boilerplate.

    They qualify only if the page has no other article and they hold more non-link text than its non-boilerplate parts.
    """
    stack, prose_chars, candidates = [], Counter(), []
    for token in tokens:
        if token is None:
            stack.pop()
            continue
        containers = tuple(element for element in stack if element.role == FURNITURE)
        if isinstance(token, TextBlock):
            prose_chars[containers] += len(token.text) - token.link_chars
            continue
        stack.append(token)
        is_title = token.tag == "h1" and token.role != FURNITURE
        if not containers and (is_title or token.role == ARTICLE):
            return ()
        if is_title and all(container.may_be_layout for container in containers):
            candidates.append(containers)
    best_candidate = max(candidates, key=prose_chars.__getitem__, default=())
    return best_candidate if prose_chars[best_candidate] > prose_chars[()] else ()


def _iter_markup(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag, attributes) for each markup match, then the trailing text."""
    offset = 0
    for match in _MARKUP.finditer(page):
        yield page[offset : match.start()], bool(match[2]), (
            match[3] or ""
        ).lower(), match[4]
        offset = match.end()
    yield page[offset:], False, "", ""


class _PageTokenizer:
    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._open: list[StartTag] = []
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Tag of the inline boilerplate element whose text is being skipped, with one entry per nesting level.
        self._muting: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muting:
            self._text.append(text)
            self._link_chars += len(text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            while self._open and self._is_ended_by(self._open[-1].tag, tag):
                self._pop()
            self._push(self._element(tag, attributes))
        elif self._muting[-1:] == [tag]:
            self._muting.append(tag)
        elif attributes and tag not in _VOID_TAGS and not attributes.endswith("/"):
            self._start_inline(self._element(tag, attributes))

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()
        if self._muting[-1:] == [tag]:
            self._muting.pop()
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> list[Token]:
        while self._open:
            self._pop()
        self._end_block()
        return self._tokens

    @staticmethod
    def _is_ended_by(open_tag: str, tag: str) -> bool:
        return open_tag == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ())

    def _start_inline(self, element: StartTag) -> None:
        """Handle inline boilerplate without splitting its paragraph. Classes in `pre` are just syntax highlighting."""
        if element.role != FURNITURE or self._muting or self._open_tags["pre"]:
            return
        if self._open and self._open[-1].tag in _PROSE_TAGS:
            self._muting.append(element.tag)
        else:
            self._push(element)

    def _element(self, tag: str, attributes: str) -> StartTag:
        # A header inside `article` or `main` contains the title, so it is not boilerplate.
        exempt_names = (
            {"header"} if self._open_tags[ARTICLE] or self._open_tags[MAIN] else set()
        )
        role = (
            FURNITURE
            if tag in _BOILERPLATE_TAGS - exempt_names
            else tag if tag in (ARTICLE, MAIN) else PLAIN
        )
        if not attributes:
            return StartTag(tag, "", role, may_be_layout=tag == "form")
        values = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        classes = values.get("class", "")
        # Ignore heading ids, which just repeat the heading text.
        names = f"{classes} {values.get('role', '')} {'' if tag in HEADINGS else values.get('id', '')}"
        words = set(re.findall("[a-z]+", _LAYOUT_CLASS.sub("", names))) - exempt_names
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        if words & _BOILERPLATE_WORDS or is_hidden:
            role = MAIN if role == MAIN else FURNITURE
        elif values.get("role") in (ARTICLE, MAIN):
            role = values["role"]
        is_explicit_boilerplate = (
            words & _TITLED_BOILERPLATE_WORDS
            or not _BOILERPLATE_WORDS.isdisjoint(names.split())
        )
        may_be_layout = (
            role == FURNITURE
            and tag in _LAYOUT_TAGS
            and not (is_hidden or is_explicit_boilerplate)
        )
        return StartTag(
            tag,
            "".join(re.findall("[a-z]+", classes.lstrip().partition(" ")[0])),
            role,
            may_be_layout,
        )

    def _push(self, element: StartTag) -> None:
        if len(self._open) == MAX_DEPTH:
            self._pop()
        self._end_block()
        self._open.append(element)
        self._open_tags[element.tag] += 1
        self._tokens.append(element)
        if element.role == MAIN or element.tag == "h1":
            self._clear_wrappers()

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate role of any `form` or `div` that wraps the main content or a titled article."""
        outermost = next(
            (
                depth
                for depth, element in enumerate(self._open)
                if element.role in (MAIN, ARTICLE)
            ),
            0,
        )
        for element in self._open[:outermost]:
            if element.tag in ("div", "form"):
                element.role = PLAIN

    def _pop(self) -> str:
        self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._tokens.append(None)
        self._in_link, self._muting = False, []
        return tag

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            is_content = (
                self._open_tags[ARTICLE] and self._open[-1].tag in _NON_MENU_TAGS
            )
            self._tokens.append(
                TextBlock(text, 0 if is_content else min(self._link_chars, len(text)))
            )
        self._text, self._link_chars = [], 0
