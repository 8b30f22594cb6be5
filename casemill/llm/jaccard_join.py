"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Equal sets are reduced to one, so copies cost nothing further.
2. The segment subsets of all sets (see :mod:`casemill.llm.pigeonhole`) are counted in one shuffle.
   Each set spends its allowances on its rarest subsets. Most find enough that nobody shares, and are done.
3. The lists that remain in use are gathered into groups, each named after a member, the pivot. Every
   similar pair meets in a group, and a document travels once per group, not once per list or partner.
4. Groups are cut into blocks of bounded size. A tile of two blocks is joined in one task, through an
   index of subsets and one-deletion neighbours, and emits only links that connect something new.
5. At first each block meets only its group's first, which connects most of a group of near copies at
   linear cost. Then the members outside the group's largest component meet all the others.

No link is lost. Work is quadratic only in members that share most of their text yet stay unconnected,
and even that is spread over bounded tiles. Where the links themselves are wanted and not only what they
connect, :func:`similar_pairs` has all blocks of a group meet in place of step 5.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casemill.llm.arrays import to_binary_array, lengths_to_offsets, to_list_array
from casemill.llm.pigeonhole import (
    BAND_LIMIT,
    SizeBands,
    find_all_links,
    hash_segment_subsets,
    find_spanning_links,
)
from casemill.llm.shingles import ShingleSets
from casemill.llm.tables import select_id_and_text
from casemill.llm.tasks import slice_batches, map_groups, map_partitions
from casemill.operators.components import connected_components
from casemill.operators.skew import (
    find_hot_keys,
    join_many_to_one,
    broadcast_lookup,
    spread,
)
from casemill.session import Saver, materialize, scratch_tables

BLOCK_BYTES = 2**21

# However short its texts, a block has about this many members at most.
_BLOCK_MEMBERS = 1024

_BAND_ASSIGNMENT_SCHEMA = "doc_id long, size long, digest binary, band long, home boolean, spare long, signatures array<long>"

_TileJoin = Callable[[pa.Table], dict]


def _assign_bands(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bands: SizeBands
) -> Iterator[dict]:
    """A row for each set in its own band and, if it may have partners there, in the next.

    A signature is the hash of a segment subset with the band as its remainder. ``spare`` segments get no allowance.
    """
    for batch in slice_batches(batches):
        all_sets = ShingleSets.of(batch["text"], shingle_words)
        own = bands.own(all_sets.sizes)
        reach = bands.own(bands.largest_partner(all_sets.sizes))
        for home, chosen, band in (
            (True, own >= 0, own),
            (False, reach > own, reach[reach > own]),
        ):
            sets = all_sets.only(chosen)
            allowances = bands.allowances(sets.sizes, band)
            segments = bands.segments[band]
            subsets, _ = hash_segment_subsets(sets, segments)
            signatures = subsets.view(np.int64) * BAND_LIMIT + np.repeat(band, segments)
            # A set with one allowance is similar to its equals only.
            seeking = allowances > 1
            yield {
                "doc_id": batch["doc_id"].filter(chosen),
                "size": sets.sizes,
                "digest": to_binary_array(
                    sets.digests().ravel(), 2 * np.arange(len(band) + 1)
                ),
                "band": band,
                "home": np.full(len(band), home),
                "spare": segments - allowances,
                "signatures": to_list_array(
                    signatures[np.repeat(seeking, segments)],
                    lengths_to_offsets(segments * seeking),
                ),
            }


def _copies(placements: DataFrame, saved: Saver) -> DataFrame:
    """``doc_id``, ``digest`` and ``original`` for each set that also occurs under a smaller id."""
    sets = placements.where("home AND size > 0").select("doc_id", "digest")
    equals = sets.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    repeated = saved(equals.where("original < last").drop("last"))
    return join_many_to_one(sets, repeated, "digest", spread_by=["doc_id"]).where(
        "doc_id > original"
    )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """The postings whose signature occurs again, with its list's length as ``cost`` and smallest id as ``pivot``.

    A posting is shuffled once. Those of the few lists too long for one task are aggregated where they are.
    """
    figures = {"cost": count("*"), "pivot": F.min("doc_id")}
    hot = find_hot_keys(postings, ["signature"])
    whole_list = Window.partitionBy("signature")
    ordinary = postings if hot is None else postings.join(hot, "signature", "left_anti")
    listed = ordinary.withColumns(
        {name: value.over(whole_list) for name, value in figures.items()}
    )
    if hot is not None:
        crowded = postings.join(hot, "signature", "left_semi")
        long_lists = crowded.groupBy("signature").agg(
            *[value.alias(name) for name, value in figures.items()]
        )
        listed = listed.unionByName(crowded.join(broadcast(long_lists), "signature"))
    return listed.where("cost > 1")


def _select_pivots(placements: DataFrame) -> DataFrame:
    """``band``, ``doc_id`` and ``pivots``: the smallest member of each shared list that the set has to stay in.

    All sets rank lists in the same order, so two similar ones both keep the first list that they share.
    """
    matched = _filter_shared_postings(
        placements.select("doc_id", explode("signatures").alias("signature"))
    )
    cheapest_first = sort_array(collect_set(struct("cost", "signature", "pivot")))
    by_set = matched.groupBy("doc_id", pmod("signature", lit(BAND_LIMIT)).alias("band"))
    ranked = by_set.agg(cheapest_first["pivot"].alias("pivots"))
    needed = size("pivots") - col("spare")
    staying = ranked.join(
        placements.select("doc_id", "band", "spare").distinct(), ["doc_id", "band"]
    ).where(needed > 0)
    return staying.select(
        "band",
        "doc_id",
        array_distinct(F.slice("pivots", 1, needed.cast("int"))).alias("pivots"),
    )


def _assign_groups(pivots: DataFrame) -> DataFrame:
    """``group``, ``band`` and ``doc_id``. A pivot's lists go to the group of its own smallest pivot.

    That merges the many groups in which the same near copies would meet, and cannot chain any further.
    """
    direct = pivots.select("band", "doc_id", explode("pivots").alias("pivot"))
    keyed = direct.withColumn("group", xxhash64("band", "pivot"))
    parents = pivots.groupBy(xxhash64("band", "doc_id").alias("group")).agg(
        F.min(array_min("pivots")).alias("up")
    )
    moved = join_many_to_one(keyed, parents, "group", "left", spread_by=["doc_id"])
    return moved.select(
        xxhash64("band", coalesce("up", "pivot")).alias("group"), "band", "doc_id"
    ).distinct()


class _Candidates(NamedTuple):
    """The saved outcome of steps 1 to 3, with the ``texts`` of the documents that are members of any group."""

    placements: DataFrame
    copies: DataFrame
    memberships: DataFrame
    texts: DataFrame

    @classmethod
    def among(
        cls, documents: DataFrame, shingle_words: int, bands: SizeBands, saved: Saver
    ) -> "_Candidates":
        place = partial(_assign_bands, shingle_words=shingle_words, bands=bands)
        placements = saved(
            map_partitions(
                select_id_and_text(spread(documents)), place, _BAND_ASSIGNMENT_SCHEMA
            )
        )
        copies = saved(_copies(placements, saved))
        originals = placements.join(
            broadcast_lookup(copies, "doc_id", "digest"),
            ["doc_id", "digest"],
            "left_anti",
        )
        memberships = saved(
            _assign_groups(saved(_select_pivots(originals.dropna(subset="doc_id"))))
        )
        wanted = select_id_and_text(documents).join(
            broadcast_lookup(memberships, "doc_id"), "doc_id", "left_semi"
        )
        return cls(placements, copies, memberships, saved(wanted.distinct()))

    def sized_members(self) -> DataFrame:
        return self.memberships.join(
            self.texts.select("doc_id", octet_length("text").alias("bytes")), "doc_id"
        )

    def with_groups(self, rows: DataFrame, per_group: DataFrame) -> DataFrame:
        return join_many_to_one(
            rows, per_group, "group", spread_by=["doc_id"], profile=self.memberships
        )

    def in_blocks(self, block_bytes: int, saved: Saver) -> tuple[DataFrame, DataFrame]:
        """The number of ``blocks`` of each group with several members, and those members with their ``block``."""
        figures = [
            count("*").alias("members"),
            _count_required_blocks(lit(True), block_bytes).alias("blocks"),
        ]
        groups = saved(
            self.sized_members()
            .groupBy("group")
            .agg(*figures)
            .where("members > 1")
            .drop("members")
        )
        block = pmod(xxhash64("doc_id"), "blocks")
        return groups, self.with_groups(self.memberships, groups).withColumn(
            "block", block
        )

    def map_tiles(
        self, blocked: DataFrame, partners: Column, compute: _TileJoin, schema: str
    ) -> DataFrame:
        """What ``compute`` makes of each tile, when every member meets the blocks in its array of ``partners``."""
        tile = struct(
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
        sent = blocked.join(self.texts, "doc_id").withColumn(
            "partner", explode(partners)
        )
        tiled = sent.select(
            "group", "band", tile.alias("tile"), "doc_id", "label", "text"
        )
        return map_groups(tiled, ["group", "band", "tile"], compute, schema)


def _count_required_blocks(chosen: Column, block_bytes: int) -> Column:
    weight = least(col("bytes") / block_bytes + 1 / _BLOCK_MEMBERS, lit(1))
    return ceil(F.sum(when(chosen, weight).otherwise(0)))


def _find_tile_spanning_links(
    tile: pa.Table, shingle_words: int, bands: SizeBands
) -> dict:
    sets = ShingleSets.of(tile["text"].combine_chunks(), shingle_words)
    doc_ids = tile["doc_id"].to_numpy()
    links = find_spanning_links(
        sets, tile["label"].to_numpy(), bands, tile["band"][0].as_py()
    )
    return {"a": doc_ids[links[:, 0]], "b": doc_ids[links[:, 1]]}


def _find_tile_pairs(tile: pa.Table, shingle_words: int, bands: SizeBands) -> dict:
    """The links between two blocks, whose numbers are the labels, or those inside a block that meets itself."""
    sets = ShingleSets.of(tile["text"].combine_chunks(), shingle_words)
    doc_ids = tile["doc_id"].to_numpy()
    blocks = tile["tile"][0].as_py()
    labels = doc_ids if blocks["low"] == blocks["high"] else tile["label"].to_numpy()
    links, similarities = find_all_links(sets, labels, bands, tile["band"][0].as_py())
    return {
        "a": doc_ids[links].min(axis=1),
        "b": doc_ids[links].max(axis=1),
        "similarity": similarities,
    }


def _find_links_within_groups(
    found: _Candidates, join_tile: _TileJoin, block_bytes: int, saved: Saver
) -> DataFrame:
    """Links ``a``-``b`` that connect all that the similar pairs of each group connect."""

    def links_in(blocked: DataFrame, partners: Column) -> DataFrame:
        return saved(found.map_tiles(blocked, partners, join_tile, "a long, b long"))

    groups, blocked = found.in_blocks(block_bytes, saved)
    block, blocks = col("block"), col("blocks")
    others_or_first = when(
        (block == 0) & (blocks > 1), sequence(lit(1), blocks - 1)
    ).otherwise(array(lit(0)))
    links = links_in(blocked.withColumn("label", col("doc_id")), others_or_first)
    unfinished = groups.where(blocks > 2).select("group")
    if unfinished.isEmpty():
        return links

    known = connected_components(links, saved).toDF("doc_id", "label")
    labelled = found.with_groups(found.sized_members(), unfinished).join(
        known, "doc_id", "left"
    )
    labelled = saved(labelled.withColumn("label", coalesce("label", "doc_id")))
    weights = labelled.groupBy("group", "label").agg(F.sum("bytes").alias("bytes"))
    cores = weights.groupBy("group").agg(
        F.max(struct("bytes", "label"))["label"].alias("core")
    )
    split = found.with_groups(labelled, cores)
    in_core = col("label") == col("core")
    outer = _count_required_blocks(~in_core, block_bytes)
    inner = _count_required_blocks(in_core, block_bytes)
    counts = split.groupBy("group").agg(outer.alias("outer"), inner.alias("inner"))
    # Blocks of the core have negative numbers and need not meet each other.
    block = when(in_core, -1 - pmod(xxhash64("doc_id"), "inner")).otherwise(
        pmod(xxhash64("doc_id"), "outer")
    )
    partners = sequence(when(in_core, 0).otherwise(-col("inner")), col("outer") - 1)
    blocked = found.with_groups(split, saved(counts.where("outer > 0"))).withColumn(
        "block", block
    )
    return links.union(links_in(blocked, partners))


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a chain of links reaches.

    Two whole texts are linked if their sets (see :class:`ShingleSets`) share at least ``percent`` of
    their union. A null, empty or blank text is linked with nothing. Every row gives one row; rows with
    the same ``doc_id`` share a component, and those without one have none. Other columns are ignored.
    ``block_bytes`` bounds a task's memory and never changes the result.
    """
    bands = SizeBands(percent)
    join_tile = partial(
        _find_tile_spanning_links, shingle_words=shingle_words, bands=bands
    )
    with scratch_tables(documents.sparkSession) as saved:
        found = _Candidates.among(documents, shingle_words, bands, saved)
        links = _find_links_within_groups(found, join_tile, block_bytes, saved)

        named = connected_components(
            links.union(found.copies.select("doc_id", "original")), saved
        )
        smallest = named.groupBy("component").agg(F.min("node").alias("smallest"))
        linked = join_many_to_one(
            named, smallest, "component", spread_by=["node"]
        ).withColumnRenamed("node", "doc_id")
        sizes = found.placements.where("home").select(
            "doc_id", col("size").alias("n_shingles")
        )
        rows = sizes.join(linked, "doc_id", "left")
        component = coalesce("smallest", "doc_id").alias("component_id")
        return materialize(rows.select("doc_id", "n_shingles", component), "components")


class SimilarPairs(NamedTuple):
    """The whole result of the join, with copies left unexpanded.

    ``members`` has ``doc_id``, ``n_shingles``, the ``representative``, which is the smallest id with the
    same set, and ``n_links``, the number of other documents that are similar, copies included. ``pairs``
    has each link between representatives once, as ``a`` below ``b`` and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def _count_links(members: DataFrame, pairs: DataFrame, saved: Saver) -> DataFrame:
    """``n_links`` of each ``representative``: the sizes of its own class and of all linked ones, less itself."""
    named = members.dropna(subset="doc_id")
    classes = saved(
        named.groupBy("representative").agg(count_distinct("doc_id").alias("size"))
    )
    ends = (
        pairs.select("a", "b")
        .union(pairs.select("b", "a"))
        .toDF("representative", "partner")
    )
    linked = join_many_to_one(
        ends, classes.toDF("partner", "size"), "partner", spread_by=["representative"]
    )
    reached = linked.select("representative", "size").union(classes)
    return saved(
        reached.groupBy("representative").agg((F.sum("size") - 1).alias("n_links"))
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Every link behind the :func:`jaccard_components`, with its exact similarity.

    Exact copies cost nothing, but ``n`` different near copies of one text really have about ``n * n / 2``
    links; to deduplicate, components are enough. Every row is a member, also a repeated one. A null,
    empty or blank text represents itself and has no links, and a row without id has no representative
    either. An id is taken to name one text: if it has several, the classes that it represents count as
    one, and a pair gets its highest similarity. Other columns are ignored.
    """
    bands = SizeBands(percent)
    pair_tile = partial(_find_tile_pairs, shingle_words=shingle_words, bands=bands)
    with scratch_tables(documents.sparkSession) as saved:
        found = _Candidates.among(documents, shingle_words, bands, saved)
        _, blocked = found.in_blocks(block_bytes, saved)
        labelled = blocked.withColumn("label", col("block"))
        every_block = sequence(lit(0), col("blocks") - 1)
        links = found.map_tiles(
            labelled, every_block, pair_tile, "a long, b long, similarity double"
        )
        pairs = materialize(
            links.groupBy("a", "b").agg(F.max("similarity").alias("similarity")),
            "pairs",
        )

        sets = found.placements.where("home").join(
            found.copies.distinct(), ["doc_id", "digest"], "left"
        )
        representative = coalesce("original", "doc_id").alias("representative")
        members = saved(
            sets.select("doc_id", col("size").alias("n_shingles"), representative)
        )
        counts = _count_links(members, pairs, saved)
        counted = join_many_to_one(
            members, counts, "representative", "left", spread_by=["doc_id"]
        )
        counted = counted.select(
            *members.columns, coalesce("n_links", lit(0)).alias("n_links")
        )
        return SimilarPairs(materialize(counted, "members"), pairs)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``documents`` with all their columns, keeping the smallest id of each of the :func:`jaccard_components`.

    Of several rows with that id, one stays. Rows without id or without words all stay.
    """
    components = jaccard_components(documents, shingle_words, percent).dropna(
        subset="doc_id"
    )
    per_id = components.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("leads")
    ).count()
    affected = materialize(
        per_id.where("NOT leads OR count > 1").drop("count"), "duplicates"
    )
    kept = documents.join(broadcast_lookup(affected, "doc_id"), "doc_id", "left_anti")
    repeated = affected.where("leads")
    if not repeated.isEmpty():
        kept = kept.union(
            documents.join(
                broadcast_lookup(repeated, "doc_id"), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return kept.to(documents.schema)
