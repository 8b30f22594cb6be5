"""Extract the main text of web pages by removing content repeated across pages of the same host.

The tags and words of a host's pages are concatenated into one token stream. A suffix array finds long
substrings that occur on multiple distinct pages; these are removed as boilerplate, and the unique spans
between them are kept. Repetition alone cannot distinguish an article from a comment or rotating advert,
or a template from a frequently quoted passage, so markup is used as well: elements marked as non-content
are excluded, and text inside a marked article counts as boilerplate only if it occurs on nearly every
page of the host or of one of its sections.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    xxhash64,
)

from casemill.llm.arrays import ranges
from casemill.llm.host_shares import (
    union_with_bundle_id,
    count_doc_frequencies,
    select_distinct_pages,
    get_distinct_page_indices,
    make_shard_mapper,
    given,
    get_host_doc_frequencies,
    max_frequency_per_token,
    serialize,
    aggregate_ngram_counts,
    save_shards,
    aggregate_section_counts,
    union_by_name,
    load_shard_tokens,
    lookup_section_counts,
    unpacked,
)
from casemill.llm.outlines import Container, Outline, Passage, Tokens
from casemill.llm.sections import SectionRuns, memberships
from casemill.llm.suffix_array import count_sharing_pages
from casemill.llm.tables import sanitize_text
from casemill.llm.tasks import map_groups
from casemill.llm.urls import extract_host, extract_path_segments
from casemill.operators.skew import join_many_to_one
from casemill.session import materialize, scratch_tables, session_settings

NGRAM_SIZE = 8
GROUP_BYTES = 2**20

_HEADLINE_WEIGHT = 3

_SHARD_KEYS = ["host", "share"]
_TEXT_SCHEMA = "page_id long, url string, text string"
# Without this, shuffle files from every step stay on disk until JVM garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _PathStats(NamedTuple):
    """Counts for one DOM path: pages containing it, words, blocks, and blocks fully repeated on other pages."""

    path: int
    holders: int
    words: int
    blocks: int
    repeated: int


class _RegionStats(NamedTuple):
    """Totals for one container path: pages with unique text there, and the sum of each page's top container score."""

    path: int
    holders: int
    size: int


class _BoilerplateThreshold(NamedTuple):
    """Minimum count and fraction of a host's distinct pages that must contain a substring for it to be boilerplate."""

    pages: int
    share: float

    def of(self, page_count: int) -> int:
        return max(self.pages, math.ceil(self.share * page_count))


_IN_ARTICLES = _BoilerplateThreshold(4, 0.75)
_ELSEWHERE = _BoilerplateThreshold(2, 0.5)
_STOCK = _BoilerplateThreshold(8, 0.9)


def _strip_repeated_text(text: str, is_repeated: np.ndarray) -> str:
    """Remove long repeated word runs from a block. Return "" if little is unique, as in "Posted on <date>"."""
    repeated_count = np.count_nonzero(is_repeated)
    if not repeated_count:
        return text
    if len(is_repeated) - repeated_count < min(NGRAM_SIZE, repeated_count):
        return ""
    words = text.split(" ")
    offsets = [0, *(np.flatnonzero(np.diff(is_repeated)) + 1), len(words)]
    runs = (
        words[start:end]
        for start, end in pairwise(offsets)
        if not is_repeated[start] or end - start < NGRAM_SIZE
    )
    return " ".join(word for run in runs for word in run)


def _split_by_passage(
    pages: list[Outline], sharing: np.ndarray
) -> list[dict[Passage, np.ndarray]]:
    """Split the per-word ``sharing`` array into a passage-to-slice mapping for each page."""
    bounds = pairwise(
        accumulate(
            (passage.words for page in pages for passage in page.passages), initial=0
        )
    )
    return [
        {passage: sharing[slice(*next(bounds))] for passage in page.passages}
        for page in pages
    ]


def _select_article_blocks(blocks: list[Passage]) -> list[Passage]:
    """Return the blocks of articles with a headline, or of all articles if none has one."""
    article_blocks = [block for block in blocks if block.article is not None]
    headlined_articles = {block.article for block in article_blocks if block.headline}
    return (
        [block for block in article_blocks if block.article in headlined_articles]
        if headlined_articles
        else article_blocks
    )


def _compute_path_stats(pages: Iterable[dict[Passage, np.ndarray]]) -> list[_PathStats]:
    word_counts = Counter()
    block_counts = Counter()
    repeated_counts = Counter()
    page_counts = Counter()
    for passage_freqs in pages:
        page_counts.update({block.path for block in passage_freqs})
        for block, doc_freqs in passage_freqs.items():
            word_counts[block.path] += block.words
            block_counts[block.path] += 1
            repeated_counts[block.path] += bool(doc_freqs.min() > 1)
    return [
        _PathStats(
            path,
            page_counts[path],
            word_counts[path],
            block_counts[path],
            repeated_counts[path],
        )
        for path in block_counts
    ]


def _find_boilerplate_paths(path_stats: list[_PathStats]) -> set[int]:
    """Find template paths whose text nearly always occurs on another page too, such as rotating adverts.

    Return an empty set if a path with the most words is also mostly repeated, as content is then indistinguishable.
    """
    max_words = max((stats.words for stats in path_stats), default=0)
    if any(
        2 * stats.repeated > stats.blocks
        for stats in path_stats
        if stats.words == max_words
    ):
        return set()
    return {
        stats.path
        for stats in path_stats
        if stats.holders >= _STOCK.pages and stats.repeated >= _STOCK.of(stats.blocks)
    }


def _extract_unique_texts(
    sharing: dict[Passage, np.ndarray],
    section_masks: dict[Passage, np.ndarray],
    page_count: int,
    boilerplate_paths: set[int],
) -> dict[Passage, str]:
    """Strip boilerplate from a page's blocks, given each word's document frequency across ``page_count`` pages.

    Words flagged in ``section_masks`` are also removed, unless they make up most of the text, which means
    the section contains versions of the same article.
    """

    def strip_boilerplate(threshold: int, blocks: list[Passage]) -> dict[Passage, str]:
        texts = {
            block: _strip_repeated_text(block.text, sharing[block] >= threshold)
            for block in blocks
        }
        if section_masks:
            filtered = {
                block: _strip_repeated_text(
                    block.text, (sharing[block] >= threshold) | section_masks[block]
                )
                for block in blocks
            }
            texts = (
                filtered
                if 2 * sum(map(len, filtered.values())) >= sum(map(len, texts.values()))
                else texts
            )
        return {block: text for block, text in texts.items() if text}

    content_blocks = [
        block
        for block, doc_freqs in sharing.items()
        if not (block.path in boilerplate_paths and doc_freqs.min() > 1)
    ]
    content_blocks = [
        block for block in content_blocks if block.in_main
    ] or content_blocks
    # If no text is unique, the article itself was republished, so retry with a higher threshold.
    if article_blocks := _select_article_blocks(content_blocks):
        return strip_boilerplate(
            _IN_ARTICLES.of(page_count), article_blocks
        ) or strip_boilerplate(page_count + 1, article_blocks)
    return strip_boilerplate(
        _ELSEWHERE.of(page_count), content_blocks
    ) or strip_boilerplate(max(2, page_count), content_blocks)


def _score_containers(texts: dict[Passage, str]) -> Counter[Container]:
    """Score each container by its unique text length, giving extra weight to containers that follow a headline."""
    scores = Counter()
    headlined_containers = {
        block.box for previous, block in pairwise(texts) if previous.headline
    }
    for block, text in texts.items():
        scores[block.box] += len(text) * (
            _HEADLINE_WEIGHT if block.box in headlined_containers else 1
        )
    return scores


def _compute_region_stats(pages: Iterable[dict[Passage, str]]) -> list[_RegionStats]:
    page_counts, total_scores = Counter(), Counter()
    for texts in pages:
        for path, score in {
            container.path: score
            for container, score in reversed(_score_containers(texts).most_common())
        }.items():
            page_counts[path] += 1
            total_scores[path] += score
    return [
        _RegionStats(path, page_counts[path], total_scores[path])
        for path in page_counts
    ]


def _select_container_passages(
    container: Container, blocks: list[Passage]
) -> list[Passage]:
    """Return the unique passages in a container and its same-path siblings, plus the preceding headline."""
    siblings = {
        block.box
        for block in blocks
        if block.box.outer == container.outer and block.box.path == container.path
    }
    indices = [index for index, block in enumerate(blocks) if block.box in siblings]
    first_block = min(s.first_block for s in siblings)
    end_block = max(s.end_block for s in siblings)
    first, last = indices[0], indices[-1]
    while first and first_block <= blocks[first - 1].number == blocks[first].number - 1:
        first -= 1
    while (
        last + 1 < len(blocks)
        and blocks[last].number + 1 == blocks[last + 1].number < end_block
    ):
        last += 1
    headlines = [block for block in blocks[: first + 1] if block.headline]
    return list(dict.fromkeys([*headlines[-1:], *blocks[first : last + 1]]))


def _select_main_texts(
    pages: list[Outline],
    unique_texts: list[dict[Passage, str]],
    regions: list[_RegionStats],
) -> list[str]:
    """Return each page's text from the container whose path has the highest mean score.

    Marked articles and pages with no blocks removed keep all their unique text.
    """
    mean_scores = {region.path: region.size / region.holders for region in regions}

    def select_page_text(page: Outline, texts: dict[Passage, str]) -> str:
        blocks = list(texts)
        if blocks and len(blocks) < page.block_count and blocks[0].article is None:
            scores = _score_containers(texts)
            blocks = _select_container_passages(
                max(scores, key=lambda c: (mean_scores.get(c.path, 0), scores[c])),
                blocks,
            )
        return "\n".join(texts[block] for block in blocks)

    return list(map(select_page_text, pages, unique_texts))


def _split_section_mask(
    pages: list[Outline], mask: np.ndarray
) -> list[dict[Passage, np.ndarray]]:
    return _split_by_passage(pages, mask) if mask.any() else [{}] * len(pages)


def _deduplicate_by_key(identities: list[tuple[bytes, bytes]]) -> dict[bytes, int]:
    """Map each key to the index of its smallest variant."""
    return {
        key: index
        for (key, _), index in sorted(
            zip(identities, range(len(identities))), reverse=True
        )
    }


def extract_host_texts(
    documents: list[str], folders: list[list[str]] | None = None
) -> list[str]:
    """Extract the main text from each of one host's HTML ``documents``. Pages with identical items count once.

    ``folders`` contains each document's URL path segments, excluding the last.
    """
    pages = list(map(Outline.of, documents, folders or [()] * len(documents)))
    index_by_key = _deduplicate_by_key([(page.key, page.variant) for page in pages])
    tokens = Tokens.of(pages)
    distinct_indices = list(index_by_key.values())
    page_indices = tokens.page_numbers()
    offsets = tokens.first_tokens[tokens.first_items]
    distinct_mask = np.isin(page_indices, distinct_indices)
    token_freqs = np.ones_like(page_indices)
    token_freqs[distinct_mask] = count_sharing_pages(
        tokens.codes[distinct_mask], page_indices[distinct_mask], NGRAM_SIZE
    )
    token_freqs = token_freqs[
        ranges(offsets[[index_by_key[page.key] for page in pages]], np.diff(offsets))
    ]
    word_freqs = token_freqs[tokens.in_passages(pages)]

    section_runs = SectionRuns.of(
        pages, tokens, tokens.runs(NGRAM_SIZE), token_freqs, NGRAM_SIZE
    )
    _, doc_freqs, hash_indices = count_doc_frequencies(
        section_runs.members,
        section_runs.hashes,
        list(_deduplicate_by_key(memberships(pages)).values()),
    )
    section_masks = _split_section_mask(
        pages, section_runs.covered(doc_freqs[hash_indices], len(word_freqs))
    )

    passage_freqs = _split_by_passage(pages, word_freqs)
    boilerplate_paths = _find_boilerplate_paths(
        _compute_path_stats(passage_freqs[index] for index in distinct_indices)
    )
    unique_texts = [
        _extract_unique_texts(*page, len(distinct_indices), boilerplate_paths)
        for page in zip(passage_freqs, section_masks)
    ]
    return _select_main_texts(
        pages,
        unique_texts,
        _compute_region_stats(unique_texts[index] for index in distinct_indices),
    )


def _stats_array_type(kind: type) -> str:
    return f"array<struct<{', '.join(f'{name} long' for name in kind._fields)}>>"


def _build_shard_stats_row(share: dict, kind: type, figures: list) -> dict:
    """Build a row containing a shard's keys and its per-path statistics (``figures``)."""
    struct_type = pa.struct([(name, pa.int64()) for name in kind._fields])
    return {name: [share[name]] for name in _SHARD_KEYS} | {
        "figures": pa.array([figures], pa.list_(struct_type))
    }


def _aggregate_host_stats(shares: DataFrame, kind: type) -> DataFrame:
    """Return one row per shard and path, with statistics summed over all the host's shards as ``total``."""
    sums = [
        F.sum(name).over(Window.partitionBy("host", "path")).alias(name)
        for name in kind._fields[1:]
    ]
    return shares.select(*_SHARD_KEYS, inline("figures")).select(
        *_SHARD_KEYS, struct("path", *sums).alias("total")
    )


def _filter_distinct_pages(facts: pa.Table, page_values: list) -> list:
    return [page_values[index] for index in get_distinct_page_indices(facts)]


def _map_shards(
    shares: DataFrame, func: Callable[[dict, pa.Table], dict], schema: str, *facts
) -> DataFrame:
    """Apply ``func`` to each saved shard and its matching rows in ``facts``. Only ``facts`` are shuffled."""
    pages = shares.drop("identities", "memberships")
    return map_groups(
        pages, ["bundle"], make_shard_mapper(func), schema, union_with_bundle_id(*facts)
    )


def _compute_shard_path_stats(share: dict, facts: pa.Table) -> dict:
    pages = unpacked(share["layouts"])
    tokens = load_shard_tokens(share)
    starts, page_indices, hashes = ngrams = tokens.runs(NGRAM_SIZE)
    token_freqs = max_frequency_per_token(
        len(tokens.codes),
        starts,
        get_host_doc_frequencies(share, facts, page_indices, hashes),
        NGRAM_SIZE,
    )
    word_freqs = token_freqs[tokens.in_passages(pages)]
    stats_row = _build_shard_stats_row(
        share,
        _PathStats,
        _compute_path_stats(
            _filter_distinct_pages(facts, _split_by_passage(pages, word_freqs))
        ),
    )
    section_runs = serialize(
        SectionRuns.of(pages, tokens, ngrams, token_freqs, NGRAM_SIZE)
    )
    return stats_row | {
        "shares": [share["shares"]],
        "sharing": [serialize(word_freqs)],
        "section_runs": [section_runs],
    }


def _extract_shard_unique_texts(
    share: dict, facts: pa.Table
) -> tuple[list[Outline], list[dict[Passage, str]]]:
    pages = list(
        map(
            Outline.with_items,
            unpacked(share["layouts"]),
            load_shard_tokens(share).items(),
        )
    )
    word_freqs = unpacked(*given(facts, "sharing"))
    section_runs = unpacked(*given(facts, "section_runs"))
    (page_count,) = given(facts, "page_count")
    boilerplate_paths = _find_boilerplate_paths(
        [
            _PathStats(**stats)
            for path_stats in given(facts, "places")
            for stats in path_stats
        ]
    )
    section_masks = _split_section_mask(
        pages,
        section_runs.covered(
            lookup_section_counts(section_runs.hashes, facts), len(word_freqs)
        ),
    )
    page_inputs = zip(_split_by_passage(pages, word_freqs), section_masks)
    return pages, [
        _extract_unique_texts(*page, page_count, boilerplate_paths)
        for page in page_inputs
    ]


def _compute_shard_region_stats(share: dict, facts: pa.Table) -> dict:
    texts = (
        _filter_distinct_pages(facts, _extract_shard_unique_texts(share, facts)[1])
        if given(facts, "unmarked")
        else []
    )
    return _build_shard_stats_row(share, _RegionStats, _compute_region_stats(texts))


def _compute_host_stats(shares: DataFrame) -> DataFrame:
    """Return host-level statistics for each shard: document frequencies, ``page_count``, ``places`` and ``regions``."""
    with scratch_tables(shares.sparkSession) as save:
        distinct_pages, section_members = (
            save(select_distinct_pages(shares, column))
            for column in ("identities", "memberships")
        )
        ngram_counts = aggregate_ngram_counts(shares, distinct_pages, NGRAM_SIZE, save)
        key_schema = "host string, share long"
        schema = f"{key_schema}, figures {_stats_array_type(_PathStats)}, shares long, sharing binary, section_runs binary"
        shard_stats = save(
            _map_shards(
                shares, _compute_shard_path_stats, schema, distinct_pages, ngram_counts
            )
        )

        # Each shard needs its own paths plus the host's path with the most words (ties go to the most repeated).
        totals = _aggregate_host_stats(shard_stats, _PathStats)
        total = col("total")
        sort_key = struct(total["words"], 2 * total["repeated"] - total["blocks"])
        top_paths = totals.groupBy("host").agg(
            array(max_by(total, sort_key)).alias("places")
        )
        page_counts = distinct_pages.groupBy("host").agg(
            F.sum(F.size("counted")).alias("page_count")
        )
        host_stats = shard_stats.select(*_SHARD_KEYS).join(
            page_counts.join(top_paths, "host", "left"), "host"
        )
        path_stats = totals.groupBy(*_SHARD_KEYS).agg(
            collect_list(total).alias("places")
        )
        shard_state = shard_stats.select(*_SHARD_KEYS, "sharing", "section_runs")
        repeat_stats = materialize(
            union_by_name(
                shard_state,
                aggregate_section_counts(shard_stats, section_members),
                host_stats,
                path_stats,
            ),
            "repeats",
        )

        # Containers are only compared outside articles, so hosts without such text need no region statistics.
        unmarked_flags = shares.select(
            "share",
            F.max("unmarked").over(Window.partitionBy("host")).alias("unmarked"),
        )
        shards_to_score = save(unmarked_flags.where("unmarked"))
        if shards_to_score.isEmpty():
            return repeat_stats.withColumn(
                "regions", lit(None).cast(_stats_array_type(_RegionStats))
            )
        schema = f"{key_schema}, figures {_stats_array_type(_RegionStats)}"
        shard_regions = _map_shards(
            shares,
            _compute_shard_region_stats,
            schema,
            distinct_pages,
            repeat_stats,
            shards_to_score,
        )
        regions = (
            _aggregate_host_stats(shard_regions, _RegionStats)
            .groupBy(*_SHARD_KEYS)
            .agg(collect_list(total).alias("regions"))
        )
        return union_by_name(repeat_stats, materialize(regions, "regions"))


def _build_text_rows(addresses: dict, texts: list[str]) -> dict:
    ids = pa.array(addresses["page_id"], pa.int64())
    urls = pa.array(addresses["url"], pa.string())
    return {"page_id": ids, "url": urls, "text": pa.array(texts, pa.string())}


def _extract_host(host: pa.Table) -> dict:
    texts = extract_host_texts(given(host, "html"), given(host, "folders"))
    return _build_text_rows(host.select(["page_id", "url"]).to_pydict(), texts)


def _extract_shard(share: dict, facts: pa.Table) -> dict:
    regions = [
        _RegionStats(**region)
        for regions in given(facts, "regions")
        for region in regions
    ]
    return _build_text_rows(
        unpacked(share["addresses"]),
        _select_main_texts(*_extract_shard_unique_texts(share, facts), regions),
    )


def extract_main_text(pages: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each full ``html`` page, one block per line in page order.

    Character references are decoded and whitespace within a block is collapsed to one space. There is one
    output row per input row, including duplicates. Null or empty pages produce empty text. A page with no
    host, or the only page of its host, is extracted using markup alone. Other columns are ignored. A host's
    sections are its URL directories, at any depth, and the languages its pages declare.

    Hosts with more than ``group_bytes`` of HTML are split into shards of about that size. Counts are
    aggregated per host before any text is selected, so the output does not depend on ``group_bytes``.
    """
    derived_columns = [
        sanitize_text("html").alias("html"),
        extract_host("url").alias("host"),
    ]
    with_host = pages.select(col("page_id").cast("long"), "url", *derived_columns)
    shard_count = ceil(F.sum(octet_length("html")) / group_bytes)
    shard_counts = (
        with_host.dropna(subset="host").groupBy("host").agg(shard_count.alias("shares"))
    )
    large_hosts = materialize(shard_counts.where("shares > 1"), "hosts")
    enriched = join_many_to_one(
        with_host, large_hosts, "host", "left", spread_by=["page_id", "url"]
    )
    segments = extract_path_segments(sanitize_text("url"))
    enriched = enriched.withColumn(
        "folders", F.slice(segments, 1, greatest(F.size(segments) - 1, lit(0)))
    )
    shard_id = when(isnull("host"), xxhash64("page_id", "url", "html")).otherwise(0)
    unsharded_pages = enriched.where(isnull("shares")).select(
        "page_id", "url", "html", "folders", "host", shard_id.alias("share")
    )
    (shard_count,) = large_hosts.agg(F.sum("shares")).first()
    text_dfs = []
    if not shard_count or not unsharded_pages.isEmpty():
        text_dfs.append(
            map_groups(unsharded_pages, _SHARD_KEYS, _extract_host, _TEXT_SCHEMA)
        )
    if shard_count:
        shards = save_shards(enriched.dropna(subset="shares"), group_bytes, shard_count)
        with session_settings(pages.sparkSession, _SHUFFLE_CLEANUP_CONF):
            text_dfs.append(
                _map_shards(
                    shards, _extract_shard, _TEXT_SCHEMA, _compute_host_stats(shards)
                )
            )
    return union_by_name(*text_dfs)
