"""Parse an HTML page into elements and text, tolerating malformed markup as a browser does."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import itemgetter
from typing import Self

# Candidate article containers, block-level elements (which break a line), and void elements.
CONTAINERS = frozenset("article center div form main section td".split())
BLOCKS = CONTAINERS | frozenset(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th
    thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCKS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and roles that are always boilerplate, and class/id words that usually indicate it.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer label menu nav object select svg template
    video""".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination
    popup promo recommended related replies reply respond responses share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Boilerplate words inside compound names such as "topnav" or "commentbox".
BOILERPLATE_COMPOUND = re.compile(
    r"""advert|breadcrumb|comment(?!ar|at)|cookie|footer|newsletter|sidebar
      | (?:menu|nav)\b | \bads?(?:block|box|slot|space|unit|wrap)""",
    re.VERBOSE,
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}

# Captions that mark a container as comments, an ad or teasers when they are its first text.
BOILERPLATE_CAPTION = re.compile(
    r"""[\d\s]*+(reader\ )?
        (advertisement|anzeige|comentarios|commentaires|comments|kommentare|leave\ a\ reply
        |most\ (popular|read)|publicidad|publicité|related\ (articles|posts|stories)|replies
        |responses|share\ this|sponsored|werbung|you\ (may|might)\ also\ like)[\d\s():]*+""",
    re.IGNORECASE | re.VERBOSE,
)

# Score multipliers based on markup, and the fraction of a container's score its parent inherits.
ARTICLE_BONUS = 2.0
CONTENT_BONUS = 1.25
INHERITED_SHARE = 0.7
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8

# Assumed maximum number of non-link characters in a title, including its byline and summary.
TITLE_BLOCK_CHARS = 300

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</\1[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncate to eight digits: that already exceeds the Unicode range, and Python refuses to parse
# integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"\d{3,}")
# These classes describe a page's topic or state rather than an element's role.
_IGNORED_CLASS_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. After the page is scored, its counts include those of its descendants.

    Attributes:
        step: The element's segment of a generalised selector path.
        block: The nearest block-level ancestor, or the element itself if it is block-level.
        is_clutter: Whether it is definitely boilerplate.
        is_suspect: Whether it looks like boilerplate. It may still turn out to wrap the article.
        in_article: Whether it or an ancestor is marked up or named as an article.
        articles: The number of article elements among itself and its ancestors.
        in_code: Whether it is part of source code, where classes are only syntax highlighting.
        has_title: Whether it is on the path from an ``h1`` up to that heading's nearest container.
        shows_title: Whether its extracted text would include an ``h1``.
        holds_article: Whether it is or contains an article marker: an ``h1`` or the main element.
        texts_before: The number of non-blank text runs that precede it on the page.
        prose: The number of characters outside links.
        shown_prose: The number of those characters that its extracted text would include.
    """

    tag: str
    step: str = ""
    parent: Self | None = None
    block: Self | None = None
    is_clutter: bool = False
    is_suspect: bool = False
    in_article: bool = False
    articles: int = 0
    in_code: bool = False
    has_title: bool = False
    shows_title: bool = False
    holds_article: bool = False
    texts_before: int = 0
    bonus: float = 1.0
    prose: int = 0
    shown_prose: int = 0
    link_text: int = 0
    links: int = 0
    score: float = 0.0


class Outline:
    """A parsed page: its elements in document order, root first, and their text runs."""

    def __init__(self, html: str):
        self._current = root = Element("body")
        root.block = root
        self.elements = [root]
        self._runs: list[tuple[int, Element, str]] = []
        self._texts = 0
        self._open: Counter[str] = Counter()
        self._read(html)
        self._score()

    def best_container(self) -> Element:
        """Return the highest-scoring container, breaking ties by document order.

        If that is only an article's body and the title is outside it, return the whole article.
        """
        best = ancestor = max(self.elements, key=lambda element: element.score)
        while ancestor.parent and not (
            ancestor.shows_title and ancestor.tag in CONTAINERS
        ):
            ancestor = ancestor.parent
        adds_only_title = ancestor.shown_prose - best.shown_prose <= TITLE_BLOCK_CHARS
        is_full_article = (
            ancestor.articles
            or ancestor.in_article
            and adds_only_title
            and not best.articles
        )
        return ancestor if is_full_article else best

    def path_to(self, element: Element) -> str:
        """Return the path of tags and generalised classes from the root to an element."""
        steps = []
        while element.parent:
            steps.append(element.step)
            element = element.parent
        return " ".join(reversed(steps))

    def at_path(self, path: str) -> list[Element]:
        """Return the highest-scoring element at a path, plus matching siblings if it has a class.

        Suspected boilerplate siblings are excluded, since menus and comments reuse layout classes.
        """
        steps = path.split()
        depths = {self.elements[0]: 0}
        for element in self.elements[1:]:
            depth = depths.get(element.parent, len(steps))
            if (
                depth < len(steps)
                and element.step == steps[depth]
                and not element.is_clutter
            ):
                depths[element] = depth + 1
        matches = [element for element, depth in depths.items() if depth == len(steps)]
        best = max(matches, key=lambda element: element.score, default=None)
        return [
            element
            for element in matches
            if element is best
            or (
                element.parent is best.parent
                and "." in best.step
                and not element.is_suspect
            )
        ]

    def text_in(self, containers: Sequence[Element]) -> str:
        """Extract the containers' text without boilerplate, one line per block."""
        included = set(containers)
        for element in self.elements:
            if element.parent in included and not (
                element.is_clutter or element.is_suspect
            ):
                included.add(element)
        blocks = groupby(
            (run for run in self._runs if run[1] in included), itemgetter(0)
        )
        lines = (
            " ".join("".join(_decode_entities(run[2]) for run in runs).split())
            for _, runs in blocks
        )
        return "\n".join(filter(None, lines))

    def _read(self, html: str) -> None:
        parts = _MARKUP.split(html + "<p>")
        line_number = 0
        in_link = False
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._runs.append((line_number, self._current, text))
            if stripped_text := text.strip():
                self._weigh(stripped_text, in_link)
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            line_number += tag in BLOCKS
            if tag == "a" or slash and tag in CONTAINERS or tag == "p":
                in_link = tag == "a" and not slash and "href" in attributes.lower()
                self._current.links += in_link
            if not slash:
                self._start(tag, attributes)
            elif self._open[tag]:
                while self._close().tag != tag:
                    pass

    def _weigh(self, text: str, in_link: bool) -> None:
        element = self._current
        if in_link:
            element.link_text += len(text)
        else:
            element.score += len(text)
            if BOILERPLATE_CAPTION.fullmatch(text):
                while element.parent and element.tag not in CONTAINERS:
                    element = element.parent
                element.is_suspect |= (
                    element.texts_before == self._texts and element.bonus == 1
                )
        self._texts += 1

    def _start(self, tag: str, attributes: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(
            (open_block := self._current.block).tag, ()
        ):
            while self._close() is not open_block:
                pass
        if tag in VOID_TAGS or tag not in BLOCKS and attributes.endswith("/"):
            return
        self._current = _create_element(tag, attributes, self._current)
        self._current.texts_before = self._texts
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self) -> Element:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        return closed

    def _suspect_inner_articles(self) -> None:
        """Flag nested articles as likely comments or teasers if the outer one has its own text."""
        article_groups: list[tuple[Element, list[Element]]] = []
        for element in self.elements[1:]:
            if element.articles > element.parent.articles == 0:
                article_groups.append((element, []))
            elif element.articles > element.parent.articles == 1:
                article_groups[-1][1].append(element)
        for outer, nested in article_groups:
            has_own_text = (
                outer.prose - sum(inner.prose for inner in nested) > TITLE_BLOCK_CHARS
            )
            for article in nested:
                article.is_suspect |= has_own_text

    def _score(self) -> None:
        """Score each container by its non-link text length, discounted by nesting depth."""
        root, *descendants = self.elements
        if not any(element.holds_article for element in descendants):
            next(
                (element for element in descendants if element.in_article), root
            ).holds_article = True
        for element in reversed(self.elements):
            element.shown_prose = int(element.score)
            element.prose += element.shown_prose
            if element.parent and not element.is_clutter:
                element.parent.prose += element.prose
                element.parent.holds_article |= element.holds_article
        self._suspect_inner_articles()
        for element in reversed(descendants):
            # A wrapper around the whole article can be a form, or be named after its sidebar.
            if element.holds_article and 2 * element.prose > root.prose:
                element.is_suspect = False
            elif (
                element.links >= MENU_LINKS
                and element.tag in BLOCKS
                and element.tag != "p"
            ):
                total_chars = element.link_text + element.prose
                element.is_suspect |= element.link_text > MENU_LINK_SHARE * total_chars
            if not (element.is_clutter or element.is_suspect):
                is_container = element.tag in CONTAINERS
                element.parent.score += element.score * (
                    INHERITED_SHARE if is_container else 1
                )
                element.parent.has_title |= element.has_title and not is_container
                element.parent.shows_title |= element.shows_title
                element.parent.shown_prose += element.shown_prose
                element.parent.links += element.links
                element.parent.link_text += element.link_text
        eligible = {root}
        for element in descendants:
            if element.parent in eligible and not (
                element.is_clutter or element.is_suspect
            ):
                eligible.add(element)
            bonus = ARTICLE_BONUS if element.has_title else element.bonus
            element.score *= (
                bonus if element in eligible and element.tag in CONTAINERS else 0
            )


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _create_element(tag: str, attributes: str, parent: Element) -> Element:
    """Create an element and classify it by its tag and attributes."""
    element = Element(tag, tag, parent, is_clutter=tag in BOILERPLATE_TAGS)
    element.has_title = element.shows_title = tag == "h1"
    element.in_code = parent.in_code or tag in ("code", "pre")
    element.block = element if tag in BLOCKS else parent.block
    role, words = tag, set()
    if attributes:
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        classes = [
            name
            for name in values.get("class", "").split()
            if not name.startswith(_IGNORED_CLASS_PREFIXES)
        ]
        ids = values.get("id", "").split()[:1]
        selectors = sorted(f".{name}" for name in classes) or [
            f"#{name}" for name in ids
        ]
        element.step += _SERIAL_NUMBER.sub("*", "".join(selectors))
        # A heading's id is usually a slug of its text, so it says nothing about its role.
        role_hints = classes if tag[1:].isdigit() else classes + ids
        role_hints = (
            [] if element.in_code else [*role_hints, values.get("itemprop", "")]
        )
        words = {word.lower() for word in _NAME_WORD.findall(" ".join(role_hints))}
        element.is_suspect = bool(
            BOILERPLATE_WORDS & words or BOILERPLATE_COMPOUND.search(" ".join(words))
        )
        role = values.get("role", tag).lower()
        is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
        if (
            is_hidden
            or role in BOILERPLATE_ROLES
            or _INVISIBLE.search(values.get("style", ""))
        ):
            element.is_clutter = True

    has_content_hint = role == "main" or not words.isdisjoint(CONTENT_WORDS)
    element.bonus = (
        ARTICLE_BONUS if role == "article" else CONTENT_BONUS if has_content_hint else 1
    )
    is_article = role in ("article", "main") or not words.isdisjoint(ARTICLE_WORDS)
    element.in_article = parent.in_article or is_article
    element.articles = parent.articles + (role == "article")
    element.holds_article = role in ("main", "h1")
    element.is_suspect = role == "form" or role != "main" and element.is_suspect
    if (role == "header" or "header" in words) and not element.in_article:
        element.is_suspect = True
        element.is_clutter |= words <= {"header", "page", "site"}
    return element
