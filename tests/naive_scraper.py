"""DOM-based reference implementation of the scraping rules, used to validate the Spark jobs."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass
class Node:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)

    @property
    def classes(self):
        return self.attrs.get("class", "").split()

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def texts(self):
        return [item for item in self.walk() if isinstance(item, str)]

    def all(self, tag=None, predicate=lambda node: True):
        return [
            n
            for n in self.walk()
            if isinstance(n, Node) and tag in (None, n.tag) and predicate(n)
        ]

    def first(self, tag=None, predicate=lambda node: True):
        return next(iter(self.all(tag, predicate)), None)

    def select(self, selector):
        selectors = {entry.strip() for entry in selector.split(",")}
        return self.all(
            None,
            lambda n: selectors
            & {n.tag, *(f"{t}.{c}" for t in ("", n.tag) for c in n.classes)},
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self.handle_endtag(tag)
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.stack[-1].children.append(node)
        if tag not in ("br", "img", "link", "meta"):
            self.stack.append(node)

    def handle_endtag(self, tag):
        if tag in [node.tag for node in self.stack]:
            while self.stack.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.stack[-1].tag not in ("script", "style"):
            self.stack[-1].children.append(data)


def parse_html(page: str) -> Node:
    builder = TreeBuilder()
    builder.feed(page)
    builder.close()
    return builder.stack[0]


def get_clean_text(node) -> str:
    return " ".join("".join(node.texts()).split()) if node else ""


def get_attribute(node, name) -> str:
    return node.attrs.get(name, "") if node else ""


def find_first_match(pattern, text) -> str:
    return next(iter(re.findall(pattern, text, re.I)), "")


def extract_article(url, page):
    paragraphs = ["".join(p.texts()) for p in parse_html(page).all("p")]
    return len(paragraphs), "".join(
        f"{part}\n\n" for part in [f"url: {url}", *paragraphs]
    )


def extract_business(page):
    root = parse_html(page)
    title = get_attribute(
        root.first("meta", lambda n: n.attrs.get("property") == "og:title"), "content"
    )
    name = get_clean_text(
        root.first("h1", lambda n: "biz-page-title" in n.classes)
    ) or " ".join(title.split())
    count_text = get_clean_text(
        root.first("span", lambda n: "review-count" in n.classes)
    )
    review_count = int(find_first_match("[0-9]+", count_text.replace(",", "")) or 0)
    return name, review_count if review_count < 2**63 else 0


def extract_reviews(page):
    def class_contains(substring):
        return lambda node: substring in get_attribute(node, "class")

    for position, block in enumerate(
        parse_html(page).all("div", class_contains("review"))[:10], 1
    ):
        bodies = block.all("p", lambda n: n.attrs.get("lang") == "en") + block.all(
            "p", class_contains("review-content")
        )
        bodies += block.all("p", lambda n: len(get_clean_text(n)) > 50)
        authors = (
            block.select("a.user-display-name")
            + block.all("a", class_contains("user"))
            + [None]
        )
        star_rating_node = block.first(
            None, lambda n: "star" in get_attribute(n, "aria-label").lower()
        )
        ratings = [
            get_attribute(
                block.first("meta", lambda n: n.attrs.get("itemprop") == "ratingValue"),
                "content",
            ),
            find_first_match(
                r"([0-9]+(?:\.[0-9]+)?) *star",
                get_attribute(block.first("div", class_contains("rating")), "title"),
            ),
            find_first_match(
                r"[0-9]+(?:\.[0-9]+)?", get_attribute(star_rating_node, "aria-label")
            ),
        ]
        if bodies and get_clean_text(bodies[0]):
            yield position, get_clean_text(bodies[0]), get_clean_text(authors[0]), next(
                filter(None, ratings), ""
            )


def amount(texts):
    numeric_text = (
        re.sub(r"[$,]|CAD|USD|k?g|lb|oz", "", texts[0]).strip() if texts else ""
    )
    return (
        float(numeric_text)
        if re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?", numeric_text, re.I
        )
        else None
    )


def extract_products(url, page, site):
    for position, block in enumerate(
        parse_html(page).select(site["block_selector"]), 1
    ):
        if site["name_selector"] is None:
            marker = site["name_marker"]
            names = [
                text.strip()
                for text in block.texts()
                if marker is not None and marker in text.lower()
            ]
        else:
            names = [
                "".join(text.strip() for text in node.texts())
                for node in block.select(site["name_selector"])
            ]
        if site["price_selector"] is None:
            prices = [text for text in block.texts() if "$" in text]
        else:
            prices = [
                "".join(node.texts()) for node in block.select(site["price_selector"])
            ]
        quantities = [
            text
            for text in block.texts()
            if any(unit in text.lower() for unit in site["quantity_markers"])
        ]
        links = [
            node.attrs.get("href", url) for node in block.all("a") if site["own_link"]
        ] + [url]
        if names and (prices or not site["price_required"]):
            yield position, site["site_id"], names[0], amount(prices) or 0.0, amount(
                quantities
            ) or 1.0, links[0]
