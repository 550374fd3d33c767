"""Extract visible text, title, meta tags and links from HTML. Every regex runs in linear time."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Elements that begin or end a line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section summary table td th title tr ul".split()
)

# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "script": "src",
}

_INSIDE_TAG = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|template)(?![\w-])({_INSIDE_TAG})>.*?(?:</\1\s*+>|\Z)
            | (/?[a-z][\w:-]*+)({_INSIDE_TAG})>
            | [!?][^<>]*+> )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Page(NamedTuple):
    """Text, metadata and links extracted from an HTML page."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse possibly malformed HTML. The text has one line per block and excludes scripts, styles and comments."""
    leading_text, *parts = _MARKUP.split(html)
    lines = [[leading_text]]
    title = None
    metas = []
    links = []
    for hidden_tag, hidden_attributes, tag, attributes, text in zip(*[iter(parts)] * 5):
        name = (tag or hidden_tag or "").lower()
        if name.removeprefix("/") in _BLOCK_TAGS:
            lines.append([])
        lines[-1].append(text)
        if name == "title" and title is None:
            title = _normalize_text(text)
        elif name == "meta":
            metas.append(_parse_attributes(attributes))
        elif name in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes or hidden_attributes or "").get(
                _LINK_ATTRIBUTES[name]
            )
        ):
            link = {"path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}", "url": url}
            links.append(
                link | {"text": _normalize_text(text)} if name == "a" else link
            )
    return Page(
        "\n".join(filter(None, (_normalize_text("".join(line)) for line in lines))),
        title,
        metas,
        links,
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(source)
    }


def _normalize_text(text: str) -> str:
    return text and " ".join(unescape(text).split())
