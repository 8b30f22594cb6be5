"""Find token n-grams that are repeated across most pages in a section of a host."""

from typing import NamedTuple

import numpy as np

from casemill.llm.arrays import splitmix64, ranges
from casemill.llm.outlines import Outline, Tokens

# A passage shared by fewer pages is as likely to come from a multi-part article as from boilerplate.
_MIN_PAGES = 8
_MIN_PAGE_FRACTION = 0.75


def memberships(pages: list[Outline]) -> list[tuple[bytes, bytes]]:
    """Return a key and variant per (page, section) pair. Pages with identical items share a key within a section."""
    return [
        (page.key + section.to_bytes(8), page.variant)
        for page in pages
        for section in page.sections
    ]


class SectionRuns(NamedTuple):
    """Per-section n-gram hashes, each with its index into :func:`memberships` and the passage words it covers.

    Starts with one empty sentinel n-gram per membership, whose count is the number of pages in the section.
    """

    members: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls,
        pages: list[Outline],
        tokens: Tokens,
        ngrams: tuple,
        host_counts: np.ndarray,
        n: int,
    ) -> "SectionRuns":
        """Select the ``ngrams`` that overlap a passage, skipping those too rare on the host per ``host_counts``."""
        is_frequent = (host_counts[ngrams[0]] >= _MIN_PAGES) & (
            host_counts[ngrams[0] + n - 1] >= _MIN_PAGES
        )
        positions, page_ids, hashes = (arr[is_frequent] for arr in ngrams)
        starts, ends = np.searchsorted(
            tokens.in_passages(pages), [positions, positions + n]
        )
        page_ids, hashes, starts, lengths = (
            arr[starts < ends] for arr in (page_ids, hashes, starts, ends - starts)
        )

        sections = np.array(
            [section for page in pages for section in page.sections], np.uint64
        )
        member_page_ids = np.array(
            [page_id for page_id, page in enumerate(pages) for _ in page.sections], int
        )
        ngram_starts, ngram_ends = np.searchsorted(
            page_ids, [member_page_ids, member_page_ids + 1]
        )
        member_ids = np.arange(len(sections))
        ngram_ids = ranges(ngram_starts, ngram_ends - ngram_starts)
        members = np.repeat(member_ids, ngram_ends - ngram_starts)
        sentinels = (
            member_ids,
            sections,
            np.zeros_like(member_ids),
            np.zeros_like(member_ids),
        )
        entries = (
            members,
            splitmix64(hashes[ngram_ids]) ^ sections[members],
            starts[ngram_ids],
            lengths[ngram_ids],
        )
        return cls(*map(np.concatenate, zip(sentinels, entries)))

    def covered(self, page_counts: np.ndarray, word_count: int) -> np.ndarray:
        """Return a mask of passage words repeated across most of a section, given each n-gram's page count in it."""
        is_frequent = (page_counts >= _MIN_PAGES) & (
            page_counts >= _MIN_PAGE_FRACTION * page_counts[self.members]
        )
        covered = np.zeros(word_count, bool)
        covered[ranges(self.firsts[is_frequent], self.lengths[is_frequent])] = True
        return covered
