"""Suffix arrays over token streams, used to find long substrings duplicated across pages."""

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix of non-negative ``tokens``, in lexicographic suffix order.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes still tied.
    """
    num_tokens = len(tokens)
    suffix_array = np.arange(num_tokens)
    tied = np.arange(num_tokens)
    # A suffix's rank is the 1-based position of the first suffix in its tie group; the empty suffix has rank 0.
    ranks = np.zeros(num_tokens + 1, np.int64)
    keys, prefix_len = tokens.astype(np.int64), 1
    while len(tied):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        starts = suffix_array[tied][sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = starts
        ranks[starts] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0)) + 1
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = (
            ranks[starts] * (num_tokens + 1)
            + ranks[np.minimum(starts + prefix_len, num_tokens)]
        )
        prefix_len = 2 * prefix_len
    return suffix_array


def count_sharing_pages(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, per token, the maximum number of distinct pages sharing a ``length``-token substring that covers it.

    ``page_ids`` holds the page index of each token and must be non-decreasing. Substrings never cross page boundaries.
    """
    num_tokens = len(tokens)
    num_pages = int(page_ids.max(initial=0)) + 1
    suffixes = build_suffix_array(tokens)
    suffixes = suffixes[
        suffixes + length
        <= np.searchsorted(page_ids, np.arange(num_pages), side="right")[
            page_ids[suffixes]
        ]
    ]
    # Suffixes with a common prefix are adjacent in the suffix array.
    matches = np.arange(1, len(suffixes))
    for offset in reversed(range(length)):
        matches = matches[
            tokens[suffixes[matches] + offset] == tokens[suffixes[matches - 1] + offset]
        ]
    matches_previous = np.zeros(len(suffixes) + 1, bool)
    matches_previous[matches] = True
    repeated = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    starts = suffixes[repeated]
    substring_ids = np.cumsum(~matches_previous[repeated]) - 1
    page_counts = np.bincount(
        np.unique(substring_ids * num_pages + page_ids[starts], return_counts=True)[0]
        // num_pages
    )

    max_page_counts = np.ones(num_tokens, np.int64)
    for offset in range(length):
        max_page_counts[starts + offset] = np.maximum(
            max_page_counts[starts + offset], page_counts[substring_ids]
        )
    return max_page_counts
