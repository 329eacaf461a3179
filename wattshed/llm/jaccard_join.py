"""Exact Jaccard similarity self-join on word shingles, using grouped prefixes (Bouros, Ge and Mamoulis, 2012).

Shingles are sorted by ascending frequency. Two similar sets must share a shingle in their prefixes, the first few
shingles in that order. Sets with the same size and prefix are grouped, so candidate pairs are filtered once per pair
of groups before their members are verified.

Two optimisations keep the join small. Identical sets are deduplicated first, and sets whose prefix would contain
only shingles unique to that set, the common case, are pruned.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import is_true
from wattshed.llm.chunks import to_list_array, map_chunks
from wattshed.llm.corpus import (
    ROW_KEY,
    row_key_join_condition,
    select_keyed_texts,
    materialize_and_free_shuffle,
)
from wattshed.llm.shingles import (
    count_shared_shingles,
    compute_shingle_sets,
    compute_set_digests,
)
from wattshed.operators.components import connected_components
from wattshed.operators.joins import broadcast_if_small, fits_broadcast
from wattshed.operators.ranking import first_per_key, top_n_per_key
from wattshed.sources.folders import Folder, create_scratch_folder

SET_DIGEST_COLUMNS = ["size", "owner", "check"]
# Entries that share a shingle are compared in TILE_SIDE x TILE_SIDE tiles to spread the work across tasks.
TILE_SIDE = 2_000
# Before expanding a cell pair with more than MAX_EXPANSION entry pairs, try to link its components by sampling.
MAX_EXPANSION, PROBES = 64, 32


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a similarity of at least ``threshold``.

    Returns the row key, ``n_shingles`` and ``component_id``, the component's smallest ``doc_id``, for every input row.
    ``kept`` flags the first row key in each component. Texts without words are never linked. Rows that share an id
    are compared independently by text, and ``component_id`` is null only if all ids in the component are null.
    """
    with create_scratch_folder(docs.sparkSession, "jaccard") as scratch:
        join = GroupedPrefixJoin(docs, threshold, width, scratch)
        components = materialize_and_free_shuffle(
            join.components().toDF("set_id", "component"), scratch
        )
        assignments = join.membership().join(components, "set_id", "left")
        assignments = materialize_and_free_shuffle(
            assignments.withColumn("component", F.coalesce("component", "set_id")),
            scratch,
        )

        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
        non_empty = assignments.where("size > 0")
        first_keys = materialize_and_free_shuffle(
            non_empty.groupBy("component").agg(F.min(sort_key).alias("first")), scratch
        )
        assignments = non_empty.join(first_keys, "component").unionByName(
            assignments.where("size = 0").withColumn("first", sort_key)
        )
        result_columns = F.col("first.doc_id").alias("component_id"), (
            F.col("first") == sort_key
        ).alias("kept")
        return materialize_and_free_shuffle(
            assignments.select(
                *ROW_KEY, F.col("size").alias("n_shingles"), *result_columns
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep one full row per component, as flagged by :func:`find_near_duplicates`. Ties are broken arbitrarily."""
    key_counts = (
        find_near_duplicates(docs, threshold, width)
        .where("n_shingles > 0")
        .groupBy(*ROW_KEY, "kept")
        .count()
    )
    duplicate_keys = materialize_and_free_shuffle(
        key_counts.where("NOT kept OR count > 1")
    )
    retained_docs = docs.join(
        broadcast_if_small(duplicate_keys),
        row_key_join_condition(docs, duplicate_keys),
        "left_anti",
    )
    tied_keys = duplicate_keys.where("kept")
    if tied_keys.isEmpty():
        return retained_docs
    return retained_docs.union(
        docs.join(
            tied_keys, row_key_join_condition(docs, tied_keys), "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def find_similar_sets(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``a``, ``b``, ``similarity``) and each ``doc_id``'s ``set_id``.

    The pair count is quadratic in the cluster size. :func:`find_near_duplicates` clusters without listing every pair.
    """
    with create_scratch_folder(docs.sparkSession, "jaccard") as scratch:
        join = GroupedPrefixJoin(docs, threshold, width, scratch)
        return materialize_and_free_shuffle(join.links()), materialize_and_free_shuffle(
            join.membership().select("doc_id", "set_id")
        )


class GroupedPrefixJoin:
    """A grouped prefix similarity join whose intermediate tables are materialised in ``scratch``."""

    def __init__(self, docs: DataFrame, threshold: float, width: int, scratch: Folder):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._scratch = scratch

        texts = select_keyed_texts(docs)
        self._signatures = self._keep(compute_set_digests(texts, width))
        representatives = self._signatures.groupBy(*SET_DIGEST_COLUMNS).agg(
            F.min(F.struct(*ROW_KEY)).alias("example")
        )
        self._distinct = self._keep(
            representatives.withColumn("set_id", F.monotonically_increasing_id())
        )
        self._sets = self._keep(self._joinable_sets(texts, width))

        prefixes = self._keep(self._prefixes())
        groups = self._keep(
            prefixes.groupBy("size", "prefix").agg(F.min("set_id").alias("group_id"))
        )
        self._members = self._keep(
            prefixes.join(groups, ["size", "prefix"]).select("set_id", "group_id")
        )
        self._entries = self._entries_of(groups)

    def membership(self) -> DataFrame:
        """Return each row key with the ``size`` and ``set_id`` of its shingle set."""
        return self._signatures.join(self._distinct, SET_DIGEST_COLUMNS).select(
            *ROW_KEY, "size", "set_id"
        )

    def links(self) -> DataFrame:
        assignments = self._members.withColumn("component", F.col("set_id"))
        return self._verified(
            self._keep(_expand_cell_pairs(*self._pair_cells(assignments), assignments))
        )

    def components(self) -> DataFrame:
        """Return the connected component of each linked set.

        Each set is first compared with a few likely matches, which connects a cluster of near-duplicates with about
        one verification per member. The remaining candidate pairs can only affect the result if their sets are still
        in different components, and all such pairs are eventually verified.
        """
        seed_pairs = self._keep(self._likely_pairs())
        edges = self._keep(self._verified(seed_pairs))
        components = self._keep(connected_components(edges))
        assignments = self._members.join(
            components.toDF("set_id", "component"), "set_id", "left"
        )
        assignments = self._keep(
            assignments.withColumn("component", F.coalesce("component", "set_id"))
        )

        cell_pairs, entries = self._pair_cells(assignments)
        large_cell_pairs = cell_pairs.where(
            F.col("a.entries") * F.col("b.entries") > MAX_EXPANSION
        )
        if not large_cell_pairs.isEmpty():
            edges = edges.union(
                self._keep(
                    self._verified(
                        self._keep(_sample_probe_pairs(large_cell_pairs, entries))
                    )
                )
            )
            components = self._keep(connected_components(edges))
            cell_pairs = _filter_unconnected_pairs(cell_pairs, components)

        remaining_pairs = self._keep(
            _expand_cell_pairs(cell_pairs, entries, assignments).join(
                seed_pairs, ["a", "b"], "left_anti"
            )
        )
        return (
            components
            if remaining_pairs.isEmpty()
            else connected_components(edges.union(self._verified(remaining_pairs)))
        )

    def _keep(self, rows: DataFrame) -> DataFrame:
        return materialize_and_free_shuffle(rows, self._scratch)

    def _least_overlap(self) -> Column:
        """Return the minimum overlap that a set of the given ``size`` needs to meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")

    def _joinable_sets(self, texts: DataFrame, width: int) -> DataFrame:
        """Return ``set_id`` and ``shingles`` for sets with enough non-unique shingles to reach the minimum overlap."""
        shared_counts = self._distinct.where("size > 0").join(
            count_shared_shingles(texts, width), "owner"
        )
        candidates = self._keep(
            shared_counts.where(F.col("shared") >= self._least_overlap()).select(
                "example.*", "set_id"
            )
        )

        def compute_shingles(rows: pa.RecordBatch) -> tuple:
            shingles, offsets = compute_shingle_sets(rows["text"], width)
            return rows["set_id"], to_list_array(shingles.view("int64"), offsets)

        candidate_texts = (
            texts.join(
                broadcast_if_small(candidates),
                row_key_join_condition(texts, candidates),
            )
            .select("set_id", "text")
            .distinct()
        )
        return map_chunks(
            candidate_texts, compute_shingles, "set_id bigint, shingles array<bigint>"
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's ``size`` and ``prefix``, omitting shingles unique to the set, which sort first."""
        postings = self._sets.select(
            "set_id",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        shared_shingles = self._keep(
            postings.groupBy("shingle").count().where("count > 1")
        )
        sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        sorted_sets = (
            postings.join(shared_shingles, "shingle")
            .groupBy("set_id", "size")
            .agg(sorted_shingles.alias("shared"))
        )
        sorted_sets = sorted_sets.withColumn("size", F.col("size").cast("bigint"))
        prefix_length = (F.size("shared") - self._least_overlap() + 1).cast("int")
        return (
            sorted_sets.where(prefix_length > 0)
            .withColumn("prefix", F.slice("shared", 1, prefix_length))
            .drop("shared")
        )

    def _entries_of(self, groups: DataFrame) -> DataFrame:
        """Build the inverted index, with one entry per group and prefix ``shingle``.

        If this is the first shingle shared with another set, only it and later shingles can overlap. ``reach`` is
        the maximum size of the other set for which that overlap still meets the threshold.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        with_shared_counts = groups.withColumn(
            "shared", F.size("prefix") + self._least_overlap() - 1
        )
        entries = with_shared_counts.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        )
        max_match_size = F.expr(
            f"(shared - place) * {numerator + denominator} div {numerator} - size"
        ).alias("reach")
        previous_shingle = F.get("prefix", F.col("place") - 1).alias("previous")
        return entries.select(
            "shingle", "group_id", "size", max_match_size, previous_shingle
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each set with its group's first set, and each group with the max-slack group per prefix shingle."""
        rank_key = F.struct(
            (F.col("reach") - F.col("size")).alias("slack"), "group_id", "size", "reach"
        )
        pivots = self._keep(
            self._entries.where("reach >= size")
            .groupBy("shingle")
            .agg(F.max(rank_key).alias("b"))
        )
        pivot_pairs = (
            _build_join_side(self._entries, "a")
            .join(pivots, "shingle")
            .where(_size_filter_condition())
        )
        return _deduplicate_pairs(
            pivot_pairs.select("a.group_id", "b.group_id")
            .toDF("a", "b")
            .union(self._members)
        )

    def _pair_cells(self, assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the cell pairs that may contain similar sets, and the index entries in those cells.

        A cell aggregates the entries for one shingle and component, so pairs within a component are never generated.
        An entry's ``example`` is the id of a representative set.
        """
        groups = assignments.groupBy("group_id", "component").agg(
            F.min("set_id").alias("example")
        )
        entries = self._entries.join(groups, "group_id")
        # The smaller set in a matching pair always satisfies reach >= size.
        may_be_smaller = F.col("reach") >= F.col("size")
        tile_counts = entries.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("contested"),
            F.ceil(F.count_if(may_be_smaller) / TILE_SIDE).alias("rows"),
            F.ceil(F.count("*") / TILE_SIDE).alias("columns"),
        )
        tile_counts = self._keep(
            tile_counts.where("contested AND rows > 0").drop("contested")
        )
        entries = self._keep(entries.join(tile_counts, "shingle"))

        cells = entries.groupBy("shingle", "component", "rows", "columns").agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.count("*").alias("entries"),
        )
        smaller = _replicate_to_tiles(
            cells.where(may_be_smaller), "a", own="rows", across="columns"
        )
        larger = _replicate_to_tiles(cells, "b", own="columns", across="rows")
        pairs = smaller.join(larger, ["shingle", "rows", "columns"]).where(
            "a.component != b.component"
        )
        return self._keep(pairs.where(_size_filter_condition())), entries.drop(
            "rows", "columns"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter materialised candidate pairs to those that meet the threshold, adding their ``similarity``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        joined = pairs
        can_broadcast = fits_broadcast(pairs)
        for side in ("a", "b"):
            sets = self._sets.toDF(side, f"of_{side}")
            joined = joined.join(
                (
                    sets.join(F.broadcast(pairs), side, "left_semi")
                    if can_broadcast
                    else sets
                ),
                side,
            )
        overlap = F.size(F.array_intersect("of_a", "of_b")).cast("bigint")
        union_size = F.size("of_a") + F.size("of_b") - overlap
        return joined.where(overlap * denominator >= union_size * numerator).select(
            "a", "b", (overlap / union_size).alias("similarity")
        )


def _sample_probe_pairs(cell_pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """For each component pair, sample a few sets from each side of its largest cell pair and pair them up."""
    largest_first = [(F.col("a.entries") * F.col("b.entries")).desc(), "shingle"]
    pairs = first_per_key(cell_pairs, ["a.component", "b.component"], largest_first)
    pairs = pairs.select(
        "shingle", F.col("a.component").alias("a"), F.col("b.component").alias("b")
    )
    sampled = top_n_per_key(
        entries, ["shingle", "component"], [F.xxhash64("example", "shingle")], PROBES
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            sampled.select("shingle", F.col("component").alias(side), "example"),
            ["shingle", side],
        )
        pairs = pairs.withColumn(side, F.col("example")).drop("example")
    return _deduplicate_pairs(pairs)


def _filter_unconnected_pairs(
    cell_pairs: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep the cell pairs whose two components have not been merged in the updated ``components``."""
    for side in ("a", "b"):
        with_node = cell_pairs.withColumn("node", F.col(f"{side}.component"))
        cell_pairs = with_node.join(
            components.toDF("node", f"merged_{side}"), "node", "left"
        )
    return cell_pairs.where(~is_true(F.col("merged_a") == F.col("merged_b"))).select(
        "shingle", "a", "b"
    )


def _expand_cell_pairs(
    cell_pairs: DataFrame, entries: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Expand cell pairs into group pairs, and then into candidate pairs of their member sets."""
    pairs = cell_pairs
    for side in ("a", "b"):
        pairs = pairs.withColumn("component", F.col(f"{side}.component")).drop(side)
        pairs = pairs.join(
            _build_join_side(entries, side, "component"), ["shingle", "component"]
        ).where(_size_filter_condition())
    # Groups with the same previous shingle were already paired on that shingle.
    pairs = pairs.where("a.size <= b.size").where(
        ~is_true(F.col("a.previous") == F.col("b.previous"))
    )
    group_keys = [
        F.struct(f"{side}.group_id", f"{side}.component").alias(side)
        for side in ("a", "b")
    ]
    pairs = pairs.select(*group_keys).distinct()
    for side in ("a", "b"):
        members = assignments.select(
            F.struct("group_id", "component").alias(side), "set_id"
        )
        pairs = (
            pairs.join(members, side).withColumn(side, F.col("set_id")).drop("set_id")
        )
    return _deduplicate_pairs(pairs)


def _build_join_side(rows: DataFrame, name: str, *join_keys: str) -> DataFrame:
    """Select ``shingle`` and any extra join keys, packing the entry or cell into a struct column called ``name``."""
    return rows.select(
        "shingle", *join_keys, F.struct(*rows.drop("shingle").columns).alias(name)
    )


def _replicate_to_tiles(
    cells: DataFrame, name: str, own: str, across: str
) -> DataFrame:
    """Hash each cell to a bucket on the ``own`` axis of its shingle's tile grid and replicate it along ``across``."""
    cells = cells.withColumn(own, F.pmod(F.xxhash64("component"), F.col(own)))
    cells = cells.withColumn(across, F.explode(F.sequence(F.lit(0), F.col(across) - 1)))
    return _build_join_side(cells, name, "rows", "columns")


def _size_filter_condition() -> Column:
    return (F.col("a.size") <= F.col("b.reach")) & (F.col("b.size") <= F.col("a.reach"))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
