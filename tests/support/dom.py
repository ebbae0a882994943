"""A minimal DOM built on the standard library's HTML parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def all(self, tag, css_class=""):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                classes = child.attributes.get("class", "").split()
                if child.tag == tag and css_class in ("", *classes, " ".join(classes)):
                    matches.append(child)
                matches += child.all(tag, css_class)
        return matches

    def first(self, tag, css_class="", attribute=None):
        for node in self.all(tag, css_class):
            return node.attributes.get(attribute) if attribute else node.text
        return None


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(node)
        if tag not in VOID:
            self.path.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse(html):
    builder = _DomBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]
