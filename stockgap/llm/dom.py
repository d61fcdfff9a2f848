"""Parse a web page into a block-level tree and align it with another page's tree.

Only block elements become nodes. Repeated siblings, such as the paragraphs of an article, share a
node, so pages built from the same template have nearly the same small tree regardless of length.
"""

import re
from dataclasses import dataclass, field
from html import unescape

# HTML element categories.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "div section article main table caption tr td th address center details summary"
    " fieldset".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}
_CONTROL_TAGS = frozenset("button select label svg object canvas audio video".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer header masthead menu nav navbar navigation"
    " newsletter notice pagination popup promo related share sidebar social sponsor sponsored"
    " subscribe widget".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe an element's context, not the element.
_CONTEXT_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\s(?:class|id|role|hidden|style)\b", re.IGNORECASE)
# As in a browser, elements nested deeper than this are flattened into siblings. Their text is kept.
_MAX_DEPTH = 100


@dataclass
class Page:
    """A parsed page: tree nodes (0 is the root) and (node, text, link character count) blocks."""

    parents: list[int] = field(default_factory=lambda: [0])
    labels: list[str] = field(default_factory=lambda: ["body"])
    chrome: set[int] = field(default_factory=set)
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    @property
    def skeleton(self) -> str:
        """The tree structure without its text, serialized for storage and comparison."""
        return " ".join(map("{}:{}".format, self.parents, self.labels))

    def body_blocks(self) -> list[tuple[int, str]]:
        """Return the candidate main-content blocks, based only on this page's markup.

        Drops boilerplate, then narrows to <article> if present, or else to <main> if present.
        Outside an article, a node whose text is mostly links is dropped as a menu.
        """
        tags = [label.partition(".")[0] for label in self.labels]
        subtrees = {
            tag: self._within(
                {node for node, node_tag in enumerate(tags) if node_tag == tag}
            )
            for tag in ("article", "main")
        }
        # Ancestors of <main> or of an article's headline are layout wrappers, regardless of name.
        layout_nodes = set()
        for node, tag in enumerate(tags):
            if tag == "main" or (tag == "h1" and node in subtrees["article"]):
                while node and tags[node] not in ("nav", "aside", "footer"):
                    layout_nodes.add(node)
                    node = self.parents[node]
        boilerplate_nodes = self._within(self.chrome - layout_nodes)
        blocks = [block for block in self.blocks if block[0] not in boilerplate_nodes]
        if article := [
            (node, text) for node, text, _ in blocks if node in subtrees["article"]
        ]:
            return article
        blocks = [block for block in blocks if block[0] in subtrees["main"]] or blocks
        content_scores = [0] * len(tags)
        for node, text, link_chars in blocks:
            content_scores[node] += len(text) - 2 * link_chars
        return [
            (n, text)
            for n, text, _ in blocks
            if content_scores[n] > 0 or tags[n] == "h1"
        ]

    def _within(self, roots: set[int]) -> set[int]:
        nodes = set(roots)
        for node, parent in enumerate(self.parents):
            if parent in nodes:
                nodes.add(node)
        return nodes


def parse_page(html: str) -> Page:
    """Parse any text as HTML, tolerating unclosed and unmatched tags."""
    builder = _PageBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        *(parts[n::5] for n in (2, 3, 4, 5)), strict=True
    ):
        if tag and closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.page


@dataclass
class _Element:
    tag: str
    node: int
    linked: bool = False
    muted: bool = False


class _PageBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._open = [_Element("body", 0)]
        self._shared_nodes: dict[tuple[int, str, bool], int] = {}
        self._texts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if not self._open[-1].muted:
            self._texts.append(unescape(text))
            self._linked += len(self._texts[-1].strip()) if self._open[-1].linked else 0

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.page.blocks.append((self._open[-1].node, text, self._linked))
            self._texts, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self._close_implied(("p", *_IMPLIED_END_TAGS.get(tag, ())))
            del self._open[_MAX_DEPTH:]
            name, is_boilerplate, is_hidden = _classify_element(attributes)
            parent = self._open[-1]
            node = self._node(
                parent.node, tag, name, is_boilerplate or tag in _BOILERPLATE_TAGS
            )
            self._open.append(
                _Element(tag, node, parent.linked, parent.muted or is_hidden)
            )
        elif tag not in _IGNORED_TAGS and (tag == "a" or not attributes.endswith("/")):
            _, is_boilerplate, is_hidden = _classify_element(attributes)
            parent = self._open[-1]
            skip_text = (
                parent.muted or is_boilerplate or is_hidden or tag in _CONTROL_TAGS
            )
            if len(self._open) < 2 * _MAX_DEPTH:
                self._open.append(
                    _Element(tag, parent.node, parent.linked or tag == "a", skip_text)
                )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return
            if tag not in _BLOCK_TAGS and self._open[depth].tag in _BLOCK_TAGS:
                return

    def _close_implied(self, tags: tuple[str, ...]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
            elif self._open[depth].tag in _BLOCK_TAGS:
                return

    def _node(self, parent: int, tag: str, name: str, is_boilerplate: bool) -> int:
        """Get or create a node. Unnamed containers differ only by position, so never share one."""
        label = f"{tag}.{name}" if name else tag
        key = (parent, label, is_boilerplate)
        if key not in self._shared_nodes or not (
            name or tag in _PROSE_TAGS or tag == "tr"
        ):
            self._shared_nodes[key] = len(self.page.labels)
            self.page.parents.append(parent)
            self.page.labels.append(label)
            if is_boilerplate:
                self.page.chrome.add(self._shared_nodes[key])
        return self._shared_nodes[key]


def _classify_element(attributes: str) -> tuple[str, bool, bool]:
    """Return the first class, id or role name (letters only), plus boilerplate and hidden flags."""
    if not _RELEVANT_ATTRIBUTE.search(attributes):
        return "", False, False
    values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = _CONTEXT_NAME.sub(
        "", " ".join(values.get(key, "") for key in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    name = re.sub(r"[^a-z]", "", next(iter(names.split()), ""))
    return (
        name,
        not _BOILERPLATE_KEYWORDS.isdisjoint(re.findall(r"[a-z]+", names)),
        is_hidden,
    )


def align(skeleton: str, model: str) -> list[str]:
    """Map each skeleton node to a slot in the model tree using simple tree matching (Yang, 1991).

    A matched node's slot is the index of its model node. An unmatched node's slot is its path from
    the nearest matched ancestor.
    """
    (labels, children), (model_labels, model_children) = _parse_skeleton(
        skeleton
    ), _parse_skeleton(model)

    def match_subtrees(node: int, model_node: int) -> list[tuple[int, int]]:
        """Return a maximum matching that preserves labels, parents and sibling order."""
        if labels[node] != model_labels[model_node]:
            return []
        # Each DP cell is (pair count, pairs from its last match, backpointer).
        prev_row: list[tuple] = [(0, [], None)] * (len(model_children[model_node]) + 1)
        for child in children[node]:
            row = prev_row[:1]
            for i, model_child in enumerate(model_children[model_node]):
                pairs = match_subtrees(child, model_child)
                candidate = (prev_row[i][0] + len(pairs), pairs, prev_row[i])
                row.append(
                    max(prev_row[i + 1], row[i], candidate, key=lambda cell: cell[0])
                )
            prev_row = row
        matched, cell = [(node, model_node)], prev_row[-1]
        while cell:
            matched += cell[1]
            cell = cell[2]
        return matched

    if skeleton == model:
        return [str(node) for node in range(len(labels))]
    node_mapping = dict(match_subtrees(0, 0))
    slots = ["0"] * len(labels)
    for node, child_nodes in enumerate(children):
        for child in child_nodes:
            slots[child] = str(
                node_mapping.get(child, f"{slots[node]}/{labels[child]}")
            )
    return slots


def _parse_skeleton(skeleton: str) -> tuple[list[str], list[list[int]]]:
    entries = [entry.split(":") for entry in skeleton.split(" ")]
    children: list[list[int]] = [[] for _ in entries]
    for node, (parent, _) in enumerate(entries[1:], 1):
        children[int(parent)].append(node)
    return [label for _, label in entries], children
