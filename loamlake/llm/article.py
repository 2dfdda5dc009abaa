"""Extract a page's main content using the wrapper induced for its host."""

from collections.abc import Iterator
from itertools import accumulate

from loamlake.llm.markup import ARTICLE, FURNITURE, HEADINGS, MAIN, TextBlock, tokenize
from loamlake.llm.wrappers import GROUP, TEXT, Term, build_page_expression, generalise

# Text counts as template text once it is identical on this many pages, provided they are not all duplicates.
_MIN_TEMPLATE_PAGES = 3
_MENU_LINK_DENSITY = 0.7
_MAIN_CONTENT_RATIO = 0.75
# Layout elements, as opposed to content elements such as paragraphs, lists and quotations.
_CONTAINERS = frozenset("article center div main section table tbody td tr".split())
# Comment thread detection: tags allowed in a thread, tags that indicate an article section, and valid byline lengths.
_THREAD_TAGS = frozenset("article div li ol section ul".split()) | {GROUP}
_SECTION_TAGS = HEADINGS | {"dl", "figure", "pre", "table"}
_BYLINE_CHARS = range(4, 61)


def main_text(page: str, wrapper: Term | None) -> str:
    """Return the text blocks that match the wrapper's article slots, in page order and separated by blank lines.

    The page is aligned with the wrapper, which is generalised wherever they differ, so any page can be processed.
    """
    tokens = tokenize(page)
    page_expression = build_page_expression(tokens, numbered=True)
    block_indices = []
    for region in _find_content_regions(
        generalise(wrapper, page_expression) if wrapper else page_expression
    ):
        texts = list(_iter_prose(region))
        # If a host's pages are mostly identical, treat the shared text as content rather than boilerplate.
        drop_template = 2 * sum(
            text.chars for text in texts if _is_template(text)
        ) < sum(text.chars for text in texts)
        headings = [
            text
            for term in region.terms()
            if term.tag in HEADINGS
            for text in term.inside
        ]
        for text in texts:
            if not (drop_template and _is_template(text)) or text in headings:
                block_indices += text.blocks
    blocks = [token.text for token in tokens if isinstance(token, TextBlock)]
    return "\n\n".join(blocks[i] for i in sorted(block_indices))


def _find_content_regions(root: Term) -> list[Term]:
    """Return the article elements, or the main containers if articles are absent or just teasers by a titled one."""
    main = next(_find_by_role(root, MAIN), root)
    if titled_articles := [
        article
        for article in _find_by_role(main, ARTICLE)
        if any(term.tag == "h1" for term in article.terms())
    ]:
        return [_remove_comment_threads(article) for article in titled_articles]
    main = _remove_comment_threads(main)
    articles = list(_find_by_role(main, ARTICLE))
    containers = _find_main_containers(main)
    has_standalone_content = any(map(_has_title, containers)) and not any(
        next(_find_by_role(container, ARTICLE), None) for container in containers
    )
    return containers if has_standalone_content or not articles else articles


def _find_main_containers(container: Term) -> list[Term]:
    """Return the smallest container with most of the host's non-template prose, plus the title's container.

    A container that includes the title only needs more than half of the prose.
    """
    while True:
        children = [term for term in _iter_children(container) if _has_prose(term)]
        if not children or any(
            term.tag not in _CONTAINERS and _count_varying_chars(term)
            for term in children
        ):
            return [container]
        largest, total_chars = max(children, key=_count_varying_chars), sum(
            map(_count_varying_chars, children)
        )
        is_whole_article = (
            _has_title(largest) and 2 * _count_body_chars(largest) > total_chars
        )
        if (
            not is_whole_article
            and _count_varying_chars(largest) <= _MAIN_CONTENT_RATIO * total_chars
        ):
            return [container]
        if any(map(_has_title, children)) and not _has_title(largest):
            return [term for term in children if term is largest or _has_title(term)]
        container = largest


def _remove_comment_threads(container: Term, in_article: bool = False) -> Term:
    """Remove comment threads that follow a heading and its body text, regardless of how their containers are named.

    Inside an article element, a thread must also have a template heading, so that interviews are not misclassified.
    """
    in_article = in_article or container.role == ARTICLE
    children = [term for term in container.inside if _has_prose(term)]
    intro_length = _count_intro_terms(children)
    for i in reversed(range(len(children))):
        term = children[i]
        if term.tag not in _CONTAINERS and term.tag != GROUP:
            if _count_body_chars(term):
                break
        elif (
            i >= intro_length
            and _is_comment_thread(term)
            and (not in_article or _has_caption(term))
        ):
            del children[i]
        elif term.repeated:
            break
        else:
            children[i] = _remove_comment_threads(term, in_article)
    return container._replace(inside=tuple(children))


def _is_comment_thread(term: Term, in_group: bool = False) -> bool:
    """Return whether all of a term's prose is in repeated records that each have a byline."""
    if term.tag not in _THREAD_TAGS:
        return False
    if term.tag != GROUP and (term.repeated or in_group) and _has_byline(term):
        return True
    children = [child for child in term.inside if _count_body_chars(child)]
    return bool(children) and all(
        _is_comment_thread(child, term.tag == GROUP) for child in children
    )


def _has_byline(record: Term) -> bool:
    """Return whether a record always starts with one short slot followed by much longer text."""
    first = record.inside[0]
    while first.inside and not (first.optional or first.repeated):
        first = first.inside[0]
    is_short_slot = (
        first.tag == TEXT
        and first.literal is None
        and first.chars // first.matches in _BYLINE_CHARS
    )
    is_section = any(term.tag in _SECTION_TAGS for term in record.terms())
    return (
        is_short_slot
        and not (first.optional or is_section)
        and _count_body_chars(record) > 3 * first.chars
    )


def _count_intro_terms(terms: list[Term]) -> int:
    """Return the length of the shortest prefix with non-template heading and body text, or `len(terms)` if none."""
    running_totals = zip(
        accumulate(map(_count_body_chars, terms)),
        accumulate(map(_count_varying_chars, terms)),
        strict=True,
    )
    return next(
        (
            length
            for length, (body_chars, varying_chars) in enumerate(running_totals, 1)
            if 0 < body_chars < varying_chars
        ),
        len(terms),
    )


def _has_caption(term: Term) -> bool:
    return any(
        _is_template(text)
        for subterm in term.terms()
        if subterm.tag in HEADINGS
        for text in _iter_prose(subterm)
    )


def _find_by_role(term: Term, role: str) -> Iterator[Term]:
    """Yield the outermost elements with the given role that contain prose from the current page."""
    if term.role == role and _has_prose(term):
        yield term
    elif term.role != FURNITURE:
        for child in term.inside:
            yield from _find_by_role(child, role)


def _iter_children(term: Term) -> Iterator[Term]:
    for child in term.inside:
        yield from _iter_children(child) if child.tag == GROUP else [child]


def _iter_prose(term: Term, allow_links: bool = False) -> Iterator[Term]:
    """Yield the text nodes under a term, skipping boilerplate and nodes with high link density across all pages."""
    if term.tag == TEXT and (
        allow_links or term.link_chars < _MENU_LINK_DENSITY * term.chars
    ):
        yield term
    elif term.role != FURNITURE:
        for child in term.inside:
            yield from _iter_prose(child, allow_links or term.tag == "h1")


def _is_template(text: Term) -> bool:
    return (
        text.literal is not None
        and text.witness is None
        and text.matches >= _MIN_TEMPLATE_PAGES
    )


def _has_prose(term: Term) -> bool:
    return any(text.blocks for text in _iter_prose(term))


def _has_title(term: Term) -> bool:
    return any(
        subterm.tag == "h1" and _count_varying_chars(subterm)
        for subterm in term.terms()
    )


def _count_varying_chars(term: Term) -> int:
    return sum(
        text.chars - text.link_chars
        for text in _iter_prose(term)
        if not _is_template(text)
    )


def _count_body_chars(term: Term) -> int:
    """Count the non-template characters outside headings."""
    if term.tag in HEADINGS or term.role == FURNITURE:
        return 0
    return (
        _count_varying_chars(term)
        if term.tag == TEXT
        else sum(map(_count_body_chars, term.inside))
    )
