"""Split an HTML page into leaf text blocks and extract a feature vector for each block."""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import xxhash

# Tags grouped by their role in the HTML standard: void, inline, and never rendered as body text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# Start tags that implicitly close an open element whose end tag is optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "body": {"head"}}

TAG_BUCKETS = 256
NAME_BUCKETS = 512
WORD_BUCKETS = 256
MEASURES = 12
NUM_FEATURES = TAG_BUCKETS + NAME_BUCKETS + WORD_BUCKETS + MEASURES

_PATH_BYTES = (TAG_BUCKETS + NAME_BUCKETS) // 8
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references that are far outside the Unicode range and too long for Python to parse as an int.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


class Element:
    """An HTML element. ``path`` is a bitmask of the hashed tags and class/id tokens of it and its ancestors."""

    def __init__(
        self, tag: str, names: Sequence[str], parent: "Element | None", is_hidden: bool
    ) -> None:
        self.tag = tag
        self.names = names
        self.parent = parent
        self.unshown = is_hidden
        self.path = _hash_to_bitmask(tag, TAG_BUCKETS) | (parent.path if parent else 0)
        for name in names:
            self.path |= _hash_to_bitmask(name, NAME_BUCKETS) << TAG_BUCKETS
        self.depth = parent.depth + 1 if parent else 0
        self.prose = 0  # Number of non-link characters in all descendant blocks.

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


class Block(NamedTuple):
    text: str
    element: Element
    link_share: float
    shared_depth: (
        int  # Depth of the lowest common ancestor of this block and the previous one.
    )


def extract_leaf_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html))
    parser.close()
    return parser.blocks


def vectorise_blocks(blocks: Sequence[Block], start: int, stop: int) -> np.ndarray:
    """Build the feature matrix for ``blocks[start:stop]``: hashed tag path, hashed words, size and position."""
    batch = blocks[start:stop]
    page_prose_chars = blocks[0].element.lineage()[-1].prose + 1
    paths, word_indices, metrics = [], [], []
    for row, (text, element, link_share, shared_depth) in enumerate(batch):
        paths.append(
            (
                element.path | _hash_to_bitmask(f"own {element.tag}", TAG_BUCKETS)
            ).to_bytes(_PATH_BYTES, "little")
        )
        words = text.encode().lower().translate(_DIGITS_TO_ZERO, b".,:;!?").split()
        word_indices.append(
            np.fromiter(map(zlib.crc32, words), np.intp, len(words)) % WORD_BUCKETS
            + row * WORD_BUCKETS
        )
        parent = element.parent or element
        previous = blocks[max(0, start + row - 1)].element
        containers = (element, parent, parent.parent or parent)
        depth_deltas = (previous.depth - shared_depth, element.depth - shared_depth)
        prose_ratios = (
            min(1.0, container.prose / page_prose_chars) for container in containers
        )
        flags = (
            text[-1] in ".!?",
            previous.parent is parent,
            previous.path == element.path,
            link_share > 0.5,
        )
        metrics.append(
            (len(words), len(text), *depth_deltas, link_share, *prose_ratios, *flags)
        )

    path_bits = np.unpackbits(np.frombuffer(b"".join(paths), np.uint8)).reshape(
        len(batch), -1
    )
    counts = np.bincount(
        np.concatenate(word_indices), minlength=len(batch) * WORD_BUCKETS
    ).reshape(len(batch), -1)
    dense_features = np.array(metrics, np.float32)
    term_frequencies = counts.astype(np.float32) / (dense_features[:, :1] + 1)
    dense_features[:, :4] = np.log1p(dense_features[:, :4]) / 2
    return np.hstack(
        [path_bits, 3 * term_frequencies, 2 * dense_features], dtype=np.float32
    )


def _hash_to_bitmask(word: str, num_buckets: int) -> int:
    """Hash a word to two bits, so that a single collision doesn't make two words indistinguishable."""
    digest = xxhash.xxh3_64_intdigest(word.encode())
    return 1 << digest % num_buckets | 1 << (digest >> 32) % num_buckets


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.current = Element("page", (), None, False)
        self.open_tags = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False
        self.after_break = False
        self.shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        if tag == "br":
            self._break_line()
        elif tag in INLINE_TAGS and not is_hidden and not self.current.unshown:
            self.in_link |= tag == "a" and "href" in attr_map
        else:
            if (
                tag not in INLINE_TAGS
                and tag not in NON_CONTENT_TAGS
                and not self.current.unshown
            ):
                self._end_block()
                while (
                    self.current.tag == "p"
                    or self.current.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    self._close_element()
            if tag not in VOID_TAGS:
                labels = " ".join(
                    attr_map.get(name, "")
                    for name in ("class", "id", "role", "itemprop")
                )
                names = (
                    [name.lower() for name in _NAME_PART_PATTERN.findall(labels)]
                    if tag not in ("html", "body")
                    else []
                )
                self.current = Element(
                    tag, names, self.current, is_hidden or self.current.unshown
                )
                self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.in_link &= tag != "a"
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(0, remaining):
            self._close_element()

    def handle_data(self, data: str) -> None:
        if not self.current.unshown:
            self.pieces.append(data)
            self.linked += len(data.strip()) if self.in_link else 0
            self.after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self.current.parent:
            self._close_element()

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if not self.current.unshown:
            if self.after_break:
                self._end_block()
            self.pieces.append(" ")
            self.after_break = True

    def _close_element(self) -> None:
        if not self.current.unshown:
            self._end_block()
        self.current.parent.prose += self.current.prose
        self.open_tags[self.current.tag] -= 1
        self.current = self.current.parent
        self.shared_depth = min(self.shared_depth, self.current.depth)

    def _end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                Block(
                    text,
                    self.current,
                    min(1.0, self.linked / len(text)),
                    self.shared_depth,
                )
            )
            self.current.prose += max(0, len(text) - self.linked)
            self.shared_depth = self.current.depth
        self.pieces, self.linked = [], 0
