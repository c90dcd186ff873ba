"""An exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

1. Shingles are ordered by corpus frequency, rarest first. For shingles unique to one set, only their count is kept.
2. Two similar sets must share a shingle in their prefixes. Each prefix shingle maps to a hub, the most representative
   set containing it, and each set is replicated to the hubs of its prefix shingles. Near-duplicates map to the same
   few hubs, which keeps the replication factor low.
3. Each hub's sets are joined in a trie (`moodmill.llm.set_trie`), and the links are merged into connected components.

A hub with too many sets for one task is partitioned into tiles. The hub's own set is replicated to every tile, which
connects a large near-duplicate cluster across tiles. Only sets that remain outside the hub's component are then
compared against the other tiles.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    EncodedWords,
    sizes_to_offsets,
    find_run_starts,
    rolling_hashes,
)
from moodmill.llm.blocks import BLOCK_BYTES, Block, TextBlocks
from moodmill.llm.components import connected_components, relabel
from moodmill.llm.corpus import semi_join_docs, salted_join
from moodmill.llm.set_trie import SetTrie
from moodmill.sources.scratch import stage_table

_BYTES_PER_WORD = 6
_SETS_PER_TILE = 250
_ORDERED_SET_SCHEMA = (
    "doc_id long, text_hash long, set_key binary, size long, shared array<long>"
)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = 2_000_000,
    count_links: bool = False,
) -> DataFrame:
    """Group documents that are linked, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``component_size``, ``is_first`` (marks the group's canonical row) and ``text_hash``. Words are split on ASCII
    whitespace, and A to Z are lowercased. Shingles are compared by 56-bit hashes. A text with too few words forms one
    shingle; a null or blank text has none and is never linked. Long texts are compared in full. Identical rows are
    linked like any other duplicates; null ids sort last. Other columns are ignored; empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of other rows that a row is directly linked to. Pairs are never
    materialized, but all tiles of a hub must be compared pairwise, which is quadratic in near-duplicate cluster size.

    ``block_bytes`` and ``tile_shingles`` bound per-task memory and do not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    ordered_sets = TextBlocks(docs, id_col, text_col, block_bytes).with_counts(
        lambda block: _ShingleSets(block, shingle_words),
        lambda sets, counts: sets.ordered(counts, min_jaccard),
        _ORDERED_SET_SCHEMA,
        bytes_per_fingerprint=_BYTES_PER_WORD,
    )
    ordered_sets = stage_table(ordered_sets)
    sets = ordered_sets.filter(F.col("shared").isNotNull()).select(
        "set_key", "size", "shared"
    )
    weight = F.least(
        F.greatest(F.size("shared") / tile_shingles, F.lit(1 / _SETS_PER_TILE)),
        F.lit(1.0),
    )
    sets = sets.withColumn("weight", weight.cast("decimal(9, 8)"))
    assignments = _assign_prefix_hubs(sets, min_jaccard)
    components = _cluster_sets(sets, assignments, min_jaccard).withColumnRenamed(
        "node", "set_key"
    )

    rows = salted_join(
        ordered_sets.drop("shared"), components, "set_key", "doc_id", "left"
    )
    if count_links:
        doc_counts = (
            ordered_sets.filter(F.col("set_key").isNotNull())
            .groupBy("set_key")
            .agg(F.count("*").alias("copies"))
        )
        rows = salted_join(
            rows,
            _count_links(sets, assignments, doc_counts, min_jaccard),
            "set_key",
            "doc_id",
            "left",
        )
    rows = stage_table(rows.withColumn("component", F.coalesce("component", "set_key")))
    sort_key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    groups = rows.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("component_size")
    )
    groups = groups.filter(
        F.col("component").isNotNull() & (F.col("component_size") > 1)
    )
    canonical_key = F.coalesce("first", sort_key)
    return salted_join(rows, groups, "component", "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        (canonical_key == sort_key).alias("is_first"),
        "text_hash",
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the canonical row of each group from `group_near_duplicates`, with all its columns."""
    canonical_rows = group_near_duplicates(
        docs, shingle_words, threshold, id_col, text_col
    ).filter("is_first")
    return semi_join_docs(docs, canonical_rows, id_col, text_col, once=True)


class _ShingleSets:
    """A block's shingle sets. Only the first occurrence of a text is counted, since its duplicates share its set."""

    def __init__(self, block: Block, width: int):
        words = EncodedWords(block.texts, lower_ascii=True)
        hashes = words.hashes()
        shingles = rolling_hashes(hashes, width)
        self._block, self._sets = block, []
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start >= width:
                doc_shingles = np.sort(shingles[start : stop - width + 1])
                self._sets.append(doc_shingles[find_run_starts(doc_shingles)])
            else:
                self._sets.append(
                    rolling_hashes(hashes[start:stop], max(stop - start, 1))
                )
        self._counted = [
            doc_set[:0] if is_dup else doc_set
            for doc_set, is_dup in zip(self._sets, block.later_copy)
        ]
        self.fingerprints = np.concatenate(self._counted)

    def ordered(self, counts: np.ndarray, threshold: Fraction) -> pa.Table:
        """Return each set's key, size and shared shingles in global order (null if too few to reach ``threshold``)."""
        tokens = _frequency_order_bits(counts) | (
            self.fingerprints >> np.uint64(8)
        ).view(np.int64)
        shared = []
        for doc_set, (start, stop) in zip(
            self._sets, pairwise(sizes_to_offsets(list(map(len, self._counted))))
        ):
            shared_tokens = tokens[start:stop][counts[start:stop] > 1]
            shared.append(
                np.sort(shared_tokens)
                if len(shared_tokens) >= max(threshold * len(doc_set), 1)
                else None
            )
        keys = [
            xxhash.xxh3_128_digest(doc_set) if len(doc_set) else None
            for doc_set in self._sets
        ]
        return pa.table(
            {
                "doc_id": self._block.ids,
                "text_hash": self._block.text_hashes,
                "set_key": pa.array(keys, pa.binary()),
                "size": list(map(len, self._sets)),
                "shared": pa.array(shared, pa.list_(pa.int64())),
            }
        )


def _frequency_order_bits(counts: np.ndarray) -> np.ndarray:
    """Encode log-scaled counts as a token's top byte, so that tokens sort in the global order, rarest first."""
    return (3.9 * np.log2(counts)).astype(np.int64) << 56


def _cluster_sets(
    sets: DataFrame, assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the connected components of the similarity graph over ``sets``."""
    members = stage_table(
        _with_tokens(_assign_tiles(assignments.drop("token").distinct()), sets)
    )
    members = members.withColumn("label", F.col("set_key"))
    multi_tile_members = members.filter(F.col("tiles") > 1)
    hub_sets = multi_tile_members.filter(F.col("set_key") == F.col("hub")).drop("tile")
    hub_replicas = salted_join(
        multi_tile_members.select("hub", "tile").distinct(), hub_sets, "hub", "tile"
    )
    components = connected_components(
        _join_cells(members.unionByName(hub_replicas), ["hub", "tile"], threshold)
    )
    return (
        components
        if multi_tile_members.isEmpty()
        else _link_unmatched_sets(multi_tile_members, components, threshold)
    )


def _link_unmatched_sets(
    multi_tile_members: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare sets outside their hub's component with all of its tiles, in batches, and return updated components."""
    hub_labels = components.select(
        F.col("node").alias("hub"), F.col("component").alias("hub_label")
    )
    members = relabel(multi_tile_members.drop("size", "shared"), "label", components)
    members = stage_table(salted_join(members, hub_labels, "hub", "set_key", "left"))
    unmatched = members.filter(F.col("label") != F.coalesce("hub_label", "hub"))
    if unmatched.isEmpty():
        return components

    unmatched = unmatched.select(
        "hub", "set_key", "label", "weight", F.col("tiles").alias("hosts")
    )
    unmatched = stage_table(_assign_tiles(unmatched, least=1)).withColumnsRenamed(
        {"tile": "party", "tiles": "parties"}
    )
    probes = unmatched.select(
        "hub", "set_key", "label", _explode_range("hosts").alias("tile"), "party"
    )
    candidates = salted_join(
        members, unmatched.select("hub", "parties").distinct(), "hub", "set_key"
    )
    candidates = candidates.select(
        "hub", "set_key", "label", "tile", _explode_range("parties").alias("party")
    )
    cells = _with_tokens(probes.unionByName(candidates), multi_tile_members)
    merges = connected_components(
        _join_cells(cells, ["hub", "tile", "party"], threshold)
    )
    newly_linked = merges.join(components, "node", "left_anti")
    return stage_table(
        relabel(components, "component", merges).unionByName(newly_linked)
    )


def _with_tokens(df: DataFrame, sets: DataFrame) -> DataFrame:
    return df.join(
        sets.select("set_key", "size", "shared").dropDuplicates(["set_key"]), "set_key"
    )


def _assign_prefix_hubs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's ``token`` values that pass the prefix and positional filters, with each token's ``hub``.

    A token passes if it could be the first one shared with a similar set. Both sets must then have enough tokens
    from that position onward to cover their entire overlap.
    """
    num, denom = threshold.as_integer_ratio()
    size = F.col("size")
    n_shared = F.size("shared").cast("long")
    min_overlap = F.expr(f"(size * {num} + {denom - 1}) div {denom}")
    prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
    postings = sets.withColumn("n_shared", n_shared).select(
        "*", F.posexplode(prefix).alias("at", "token")
    )
    agg_exprs = {
        "hub": F.min_by("set_key", F.struct(-F.col("n_shared") / size, "set_key")),
        "least_size": F.min(size),
    }

    # Tokens encode their frequency. A rare token's postings fit in one task, so use a window to avoid a join.
    is_rare = F.col("token") < int(_frequency_order_bits(np.array(_SETS_PER_TILE)))
    rare_postings = postings.filter(is_rare)
    rare_postings = rare_postings.withColumns(
        {
            name: expr.over(Window.partitionBy("token"))
            for name, expr in agg_exprs.items()
        }
    )
    hubs = (
        postings.filter(~is_rare)
        .groupBy("token")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    assignments = rare_postings.unionByName(
        salted_join(postings.filter(~is_rare), hubs, "token", "set_key")
    )
    can_link = (F.col("n_shared") - F.col("at")) * (num + denom) >= (
        size + F.col("least_size")
    ) * num
    return assignments.filter(can_link | (F.col("set_key") == F.col("hub"))).select(
        "hub", "token", "set_key", "weight"
    )


def _assign_tiles(members: DataFrame, least: int = 2) -> DataFrame:
    """Hash-partition each hub into ``tiles`` of total weight about 1, dropping hubs with under ``least`` members."""
    members = stage_table(members)
    hubs = members.groupBy("hub").agg(
        F.ceil(F.sum("weight")).cast("int").alias("tiles"),
        F.count("*").alias("members"),
    )
    joined = salted_join(
        members,
        hubs.filter(F.col("members") >= least).drop("members"),
        "hub",
        "set_key",
    )
    return joined.withColumn("tile", F.pmod(F.hash("set_key", "hub"), "tiles"))


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _join_cells(
    members: DataFrame, group_cols: list[str], threshold: Fraction
) -> DataFrame:
    """Run the similarity join within each cell (a ``group_cols`` group) and return the links between set labels."""

    def join_cell(cell):
        trie = SetTrie(threshold)
        # Insert sets with the fewest unique shingles first: they match most others, whose subtrees can then be pruned.
        for row in np.argsort(cell["private"].to_numpy()).tolist():
            trie.link(
                cell["label"][row].as_py(),
                cell["shared"][row].values.to_numpy(),
                cell["size"][row].as_py(),
            )
        links = [{"a": label, "b": min_label} for label, min_label in trie.links()]
        return pa.Table.from_pylist(
            links, pa.schema({"a": pa.binary(), "b": pa.binary()})
        )

    n_unshared = (F.col("size") - F.size("shared")).alias("private")
    cells = members.select(*group_cols, "label", "size", "shared", n_unshared).groupBy(
        *group_cols
    )
    return cells.applyInArrow(join_cell, "a binary, b binary")


def _count_links(
    sets: DataFrame, assignments: DataFrame, doc_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute ``n_links`` per set. A pair found at several hubs is counted only at its first shared token's hub."""

    def count_cell_links(key, cell):
        rows = sorted(cell.to_pylist(), key=lambda row: row["tile"])
        build_tile = key[1].as_py()
        probe_tile = key[2].as_py()
        trie = SetTrie(threshold)
        link_counts = [0] * len(rows)
        for index, row in enumerate(rows):
            tokens = np.array(row["shared"])
            hub_tokens = set(row["tokens"])
            for match_index, first_token in (
                trie.similar(tokens, row["size"]) if row["tile"] == probe_tile else ()
            ):
                if first_token in hub_tokens:
                    link_counts[index] += rows[match_index]["copies"]
                    link_counts[match_index] += row["copies"]
            if row["tile"] == build_tile:
                trie.store(index, tokens, row["size"])
        return pa.table(
            {"set_key": [row["set_key"] for row in rows], "n_links": link_counts}
        )

    members = assignments.groupBy("hub", "set_key", "weight").agg(
        F.collect_list("token").alias("tokens")
    )
    members = _with_tokens(_assign_tiles(members), sets).join(doc_counts, "set_key")
    cells = members.withColumn("other", _explode_range("tiles"))
    cells = cells.withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    cross_set_links = cells.groupBy("hub", "low", "high").applyInArrow(
        count_cell_links, "set_key binary, n_links long"
    )
    same_set_links = doc_counts.select(
        "set_key", (F.col("copies") - 1).alias("n_links")
    )
    return (
        cross_set_links.unionByName(same_set_links)
        .groupBy("set_key")
        .agg(F.sum("n_links").alias("n_links"))
    )
