"""Links of a page's navigation list, and relative addresses made absolute."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

# The parts of an address: scheme, host, path, query and fragment, as RFC 3986 (appendix B) splits them.
ADDRESS = re.compile(r"^(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$", re.DOTALL)
CHUNK = 4096


def without_dots(path: str) -> str:
    """``path`` without the segments . and .."""
    kept: list[str] = []
    segments = path.split("/")
    for i, segment in enumerate(segments):
        if segment == "..":
            if len(kept) > 1:
                kept.pop()
        elif segment != ".":
            kept.append(segment)
        if segment in (".", "..") and i == len(segments) - 1:
            kept.append("")
    return "/".join(kept)


def absolute(link: str, page: str | None) -> str | None:
    """``link`` as seen from the address ``page``; None if neither has a scheme."""
    scheme, host, path, query, fragment = ADDRESS.match(link).groups()
    if scheme is None:
        base_scheme, base_host, base_path, base_query, _ = ADDRESS.match(page or "").groups()
        if base_scheme is None:
            return None
        scheme = base_scheme
        if host is None:
            host = base_host
            if path == "":
                path, query = base_path, base_query if query is None else query
            else:
                if not path.startswith("/"):
                    path = ("/" if base_host is not None and not base_path else base_path[: base_path.rfind("/") + 1]) + path
                path = without_dots(path)
        else:
            path = without_dots(path)
    else:
        path = without_dots(path)
    parts = (f"{scheme}:", "" if host is None else f"//{host}", path, "" if query is None else f"?{query}", "" if fragment is None else f"#{fragment}")
    return "".join(parts)


def file_name(link: str) -> str:
    """What follows the last slash of an address's path."""
    return ADDRESS.match(link)[3].rsplit("/", 1)[-1]


@dataclass
class Link:
    href: str
    text: str = ""


@dataclass
class Item:
    depth: int  # of the list that it belongs to
    link: Link | None = None


class NavigationList(HTMLParser):
    """The list items of a page's first nav element, each with the first link that it holds."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.items: list[Item] = []
        self.navs = self.lists = 0
        self.open: list[Item] = []
        self.link: Link | None = None
        self.unseen = False  # within script or style
        self.done = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.done:
            return
        if tag == "nav":
            self.navs += 1
        elif not self.navs:
            return
        elif tag in ("ul", "ol", "menu"):
            self.lists += 1
        elif tag == "li":
            # A new item ends the one before it in the same list.
            self.close_items(self.lists)
            self.items.append(Item(self.lists))
            self.open.append(self.items[-1])
        elif tag == "a":
            self.link = None
            href = next((v or "" for k, v in attrs if k == "href"), None)
            if href is not None:
                self.link = Link(href.strip())
                for item in self.open:
                    item.link = item.link or self.link
        elif tag in ("script", "style"):
            self.unseen = True

    def handle_endtag(self, tag: str) -> None:
        if self.done or not self.navs:
            return
        if tag == "nav":
            self.navs -= 1
            self.done = not self.navs
        elif tag in ("ul", "ol", "menu"):
            self.close_items(self.lists)
            self.lists = max(self.lists - 1, 0)
        elif tag == "li":
            self.close_items(self.lists)
        elif tag == "a":
            self.link = None
        elif tag in ("script", "style"):
            self.unseen = False

    def close_items(self, depth: int) -> None:
        while self.open and self.open[-1].depth >= depth:
            self.open.pop()
            self.link = None

    def handle_data(self, data: str) -> None:
        if self.link and not self.unseen and not self.done:
            self.link.text += data


def navigation_links(html: str | None) -> list[tuple[int, str, str]]:
    """(position, text, href) for each item with a link in the first nav element. None has no links."""
    page = NavigationList()
    for k in range(0, len(html or ""), CHUNK):
        page.feed(html[k : k + CHUNK])
        if page.done:
            break
    else:
        page.close()
    return [(n, item.link.text.strip(), item.link.href) for n, item in enumerate(page.items) if item.link]
