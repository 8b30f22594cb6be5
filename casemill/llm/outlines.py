"""A flat, serializable representation of a parsed page for main text extraction."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from casemill.llm.arrays import (
    Words,
    lengths_to_offsets,
    hash_words,
    to_list_array,
    splitmix64,
    ranges,
)
from casemill.llm.html_blocks import CONTAINER_TAGS, Block, Element, Page

_MENU_LINK_DENSITY = 0.6


class Container(NamedTuple):
    """A region of a page. ``outer`` is the ID of its parent container."""

    number: int
    path: int
    outer: int | None
    first_block: int
    end_block: int


class Passage(NamedTuple):
    """A block not classified as boilerplate by its markup. ``article`` is the ID of the enclosing article."""

    number: int
    item: int
    text: str
    words: int
    path: int
    headline: bool
    in_main: bool
    article: int | None
    box: Container


def _is_boilerplate(block: Block) -> bool:
    element = block.element
    if element.tag == "h1":
        return (element.article or element).furniture
    if element.article is None:
        return element.furniture or block.link_share > _MENU_LINK_DENSITY
    return element.furniture or (block.link_share == 1 and element.tag in ("li", "div"))


def _find_container(block: Block) -> Element:
    """Return the block's container. An element with a single block is treated as a paragraph, not a container."""
    element = block.element
    is_multi_block = element.end_block - element.first_block > 1
    return (
        element
        if element.box is None or (is_multi_block and element.tag in CONTAINER_TAGS)
        else element.box
    )


class Outline(NamedTuple):
    """A page's items and passages. Paths are shifted to fit a signed 64-bit column.

    Pages with identical items share a ``key``; ``variant`` distinguishes those whose markup structure differs.
    ``sections`` holds a hash of each ancestor folder of the page and of its declared language.
    """

    key: bytes
    variant: bytes
    items: list[str]
    block_count: int
    passages: list[Passage]
    sections: list[int]

    @classmethod
    def of(cls, html: str, folders: Sequence[str] = ()) -> "Outline":
        page, ids = Page(html), {None: None}

        def to_passage(block: Block) -> Passage:
            element = block.element
            node = _find_container(block)
            article_id, node_id, parent_id = (
                ids.setdefault(e, len(ids)) for e in (element.article, node, node.box)
            )
            container = Container(
                node_id, node.path - 2**63, parent_id, node.first_block, node.end_block
            )
            context = (
                element.path - 2**63,
                element.tag == "h1",
                element.in_main,
                article_id,
                container,
            )
            return Passage(
                block.number,
                block.item,
                block.text,
                block.text.count(" ") + 1,
                *context,
            )

        passages = [
            to_passage(block) for block in page.blocks if not _is_boilerplate(block)
        ]
        markup = [(p.number, p.path, p.in_main, p.article, *p.box) for p in passages]
        key, variant = (
            xxh3_128_digest(text.encode())
            for text in ("\n".join(page.items), repr(markup))
        )
        _, *sections = accumulate(
            folders,
            lambda seed, name: xxh3_64_intdigest(f"/{name}".encode(), seed),
            initial=0,
        )
        if page.language:
            sections.append(xxh3_64_intdigest(f"lang {page.language}".encode()))
        return cls(key, variant, page.items, len(page.blocks), passages, sections)

    def with_items(self, items: list[str]) -> "Outline":
        """Return a copy with its text taken from ``items``. An empty list keeps only the layout."""
        passages = [
            Passage(*p[:2], items[p.item] if items else "", *p[3:])
            for p in self.passages
        ]
        return self._replace(items=items, passages=passages)


class Tokens(NamedTuple):
    """The tags and words of a batch of pages as one dictionary-encoded stream, with page and item offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    first_items: np.ndarray
    first_tokens: np.ndarray

    @classmethod
    def of(cls, pages: list[Outline]) -> "Tokens":
        words = Words.of(
            pa.array([item for page in pages for item in page.items], pa.string())
        )
        first_items = lengths_to_offsets([len(page.items) for page in pages])
        return cls(
            words.vocabulary,
            words.codes,
            first_items,
            lengths_to_offsets(words.per_text),
        )

    def compact(self) -> tuple:
        """Encode the stream to compress well: first occurrences become zero and codes are split into byte planes."""
        vocabulary = pc.binary_join(
            to_list_array(self.vocabulary, [0, len(self.vocabulary)]), " "
        )
        is_new = np.diff(np.maximum.accumulate(self.codes), prepend=-1) > 0
        is_new &= self.codes == np.cumsum(is_new) - 1
        codes = np.where(is_new, 0, self.codes + 1).astype("<i4")
        planes = [plane.tobytes() for plane in codes.view(np.uint8).reshape(-1, 4).T]
        return vocabulary, planes, self.first_items, np.diff(self.first_tokens)

    @classmethod
    def restored(
        cls,
        vocabulary: pa.Array,
        planes: list,
        first_items: np.ndarray,
        item_sizes: np.ndarray,
    ) -> "Tokens":
        """Decode a stream from the output of :meth:`compact`."""
        codes = np.column_stack(
            [np.frombuffer(plane, np.uint8) for plane in planes]
        ).view("<i4")[:, 0]
        codes = np.where(codes, codes, np.cumsum(codes == 0)) - 1
        return cls(
            pc.split_pattern(vocabulary, " ").flatten(),
            codes,
            first_items,
            lengths_to_offsets(item_sizes),
        )

    def items(self) -> list[list[str]]:
        """Return the items of each page."""
        items = pc.binary_join(
            to_list_array(self.vocabulary.take(self.codes), self.first_tokens), " "
        )
        return to_list_array(items, self.first_items).to_pylist()

    def page_numbers(self) -> np.ndarray:
        """Return the page index of each token."""
        return np.repeat(
            np.arange(len(self.first_items) - 1),
            np.diff(self.first_tokens[self.first_items]),
        )

    def in_passages(self, pages: list[Outline]) -> np.ndarray:
        """Return the positions of all passage words, given the ``pages`` this stream was built from."""
        offsets = self.first_items.tolist()
        items = np.array(
            [
                offset + p.item
                for page, offset in zip(pages, offsets)
                for p in page.passages
            ],
            int,
        )
        return ranges(self.first_tokens[items], np.diff(self.first_tokens)[items])

    def runs(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, page index and hash of every token n-gram that does not cross a page boundary."""
        hashes = hash_words(self.vocabulary)[self.codes]
        pages = self.page_numbers()
        width = 1
        while step := min(width, ngram_size - width):
            hashes = splitmix64(hashes[:-step], width) ^ hashes[step:]
            width = width + step
        starts = np.flatnonzero(pages[: len(hashes)] == pages[ngram_size - 1 :])
        return starts, pages[starts], hashes[starts]
