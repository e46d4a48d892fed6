"""Block-level DOM trees for a batch of pages, stored as flat arrays in document order."""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np

from tarnhouse.llm.batches import lengths_to_offsets
from tarnhouse.llm.pages.markup import (
    BLOCK_KIND_BY_TAG,
    IMPLIED_END_TAGS,
    SKIPPED_TAGS,
    VOID_TAGS,
    AttributeHint,
    NodeKind,
    hint_of,
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)

# Python rejects integer strings with thousands of digits, so truncate numeric character references
# to eight digits, which is already outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Forest:
    """Block elements and text nodes in preorder. Node i's subtree is the range ``[i, ends[i])``.

    Each page has a root, which is its own parent. Only ``TEXT`` nodes have text.
    """

    parents: np.ndarray
    ends: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        """Parse HTML pages, tolerating malformed markup."""
        builder = _DomBuilder(cache(hint_of))
        for page in pages:
            builder.add_page(page)
        return cls(
            *np.array(builder.nodes, np.int64).reshape(-1, 6).T.copy(), builder.texts
        )

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        pointers = np.where(mask, np.arange(len(mask)), self.parents)
        while not np.array_equal(next_pointers := pointers[pointers], pointers):
            pointers = next_pointers
        return pointers

    def page_numbers(self) -> np.ndarray:
        """Return the page index of each node."""
        return np.cumsum(self.depths == 0) - 1

    def page_texts(self, keep_mask: np.ndarray) -> list[str]:
        """Join each page's text nodes selected by ``keep_mask``, one per line."""
        lines_by_page = [[] for _ in range((self.depths == 0).sum())]
        page_indices = self.page_numbers()
        for node in np.flatnonzero(keep_mask & (self.kinds == NodeKind.TEXT)):
            lines_by_page[page_indices[node]].append(self.texts[node])
        return ["\n".join(lines) for lines in lines_by_page]


class _DomBuilder:
    """Builds nodes from tags. Open elements are (tag, node) pairs, where node is None if skipped."""

    def __init__(self, find_hint: Callable[[str], AttributeHint]):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._find_hint = find_hint
        self._open: list[tuple[str, int | None]] = []
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_links = 0
        self._link_depth = 0

    def add_page(self, page: str) -> None:
        root = len(self.nodes)
        self.nodes.append([root, 0, 0, NodeKind.GENERIC, AttributeHint.NONE, 0])
        self.texts.append("")
        self._open.append(("", root))
        parts = _MARKUP_PATTERN.split(page)
        for text, closing, tag, attributes in zip(
            *(parts[offset::5] for offset in (0, 2, 3, 4))
        ):
            if text:
                self._add_text(text)
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(parts[-1])
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self._run.append(text)
            self._run_links += len(text) if self._link_depth else 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        kind = BLOCK_KIND_BY_TAG.get(tag)
        hint = (
            self._find_hint(attributes)
            if attributes and tag not in ("html", "body")
            else 0
        )
        if kind is not None:
            self._end_tag("p")
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        elif hint == AttributeHint.FURNITURE and self._stands_alone():
            kind = NodeKind.GENERIC

        if tag in VOID_TAGS or (tag in SKIPPED_TAGS and attributes.endswith("/")):
            if tag in ("br", "hr") and self._open[-1][1] is not None:
                self._end_run()
        elif (
            hint == AttributeHint.HIDDEN
            or tag in SKIPPED_TAGS
            or self._open[-1][1] is None
        ):
            self._push(tag, None)
        elif kind is not None:
            self._end_run()
            self._push(tag, self._add_node(kind, hint, ""))
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _stands_alone(self) -> bool:
        """Return whether an inline element starting here is outside any run of inline text."""
        in_container = (
            BLOCK_KIND_BY_TAG.get(self._open[-1][0], NodeKind.GENERIC)
            <= NodeKind.ARTICLE
        )
        return in_container and not any(map(str.strip, reversed(self._run)))

    def _push(self, tag: str, node: int | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, node = self._open[-1]
        if node is not None:
            self._end_run()
            self.nodes[node][1] = len(self.nodes)
        self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add_node(
                    NodeKind.TEXT,
                    AttributeHint.NONE,
                    text,
                    min(self._run_links, len(text)),
                )
            self._run, self._run_links = [], 0

    def _add_node(
        self, kind: NodeKind, hint: AttributeHint, text: str, link_chars: int = 0
    ) -> int:
        node, parent = len(self.nodes), self._open[-1][1]
        self.nodes.append([parent, node + 1, len(self._open), kind, hint, link_chars])
        self.texts.append(text)
        return node
