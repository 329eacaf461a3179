"""Main text extraction for web pages, using wrappers inferred from all pages of the same host.

A wrapper records which texts belong to the site template and how much text each slot typically holds. Each page is
aligned with its wrapper, and the main text is taken from the slots of the highest-scoring region. A host whose
layouts do not fit in one wrapper gets several, with statistics aggregated across the slots they share.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.chunks import map_partitions
from wattshed.llm.corpus import null_to_empty, materialize_and_free_shuffle
from wattshed.llm.html_blocks import CONTAINER_TAGS, HEADING_TAGS, PROSE_TAGS, Page
from wattshed.llm.url_filter import extract_url_host
from wattshed.llm.wrappers import (
    GROUP,
    LINK,
    TEXT,
    Term,
    from_json,
    generalise,
    hash_text,
    map_slots,
    build_page_pattern,
)
from wattshed.operators.joins import join_dimension

# Merge each layout's shapes, then each host's layouts, in this many buckets to avoid skew from large hosts.
NUM_MERGE_BUCKETS = 512
# A pattern that would push a wrapper over this limit goes into an overflow wrapper. A single shape has no size limit.
MAX_WRAPPER_TERMS = 1_000
# The id of each host's default wrapper. Overflow wrappers use the hash of their first shape as their id.
DEFAULT_WRAPPER_ID = -1
MERGE_SCHEMA = "host string, layout bigint, shape bigint, wrapper_id bigint, is_full boolean, wrapper string"
WRAPPER_CACHE_SIZE = 256
OUTPUT_BATCH_ROWS = 500
# Regions that are marked up as the article or contain the title have their weight multiplied by this factor.
LANDMARKS = ("article", "main", "h1")
LANDMARK_FACTOR = 4


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, one block per line in page order.

    Character references are decoded and whitespace is collapsed. Null or boilerplate-only pages produce empty text.
    A page whose host has no wrapper is extracted using only its own structure, and URLs without a host are grouped as
    one host. Ids may be null or duplicated. ``wrappers`` defaults to those inferred from ``pages``.
    """
    wrappers = (
        materialize_and_free_shuffle(infer_wrappers(pages))
        if wrappers is None
        else wrappers
    )

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        parse_wrapper = lru_cache(WRAPPER_CACHE_SIZE)(
            lambda wrapper: wrapper and from_json(wrapper)
        )
        for batch in batches:
            inputs = zip(batch["html"], batch["wrapper"], strict=True)
            texts = [
                extract_page_text(html.as_py(), parse_wrapper(wrapper.as_py()))
                for html, wrapper in inputs
            ]
            yield batch["page_id"], batch["url"], texts

    routed = _with_wrapper_ids(
        _with_hosts(pages), wrappers.where(F.col("fit").isNotNull())
    )
    with_wrappers = join_dimension(
        routed,
        wrappers.where(F.col("fit").isNull()).drop("fit"),
        ["host", "wrapper_id"],
    )
    return map_partitions(
        with_wrappers, extract_partition, "page_id bigint, url string, text string"
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer wrappers and return each ``wrapper`` as JSON, with its ``host`` and ``wrapper_id``.

    Hosts with multiple wrappers also get routing rows with a null ``wrapper``. These map each ``fit``, a shape or
    layout hash, to a ``wrapper_id``.

    Each task first merges pages with the same shape. Shapes are then aligned layout by layout in hash order, so the
    result does not depend on the input partitioning.
    """
    wrappers = map_partitions(
        _with_hosts(pages).select("host", "html"), _merge_equal_shapes, MERGE_SCHEMA
    )
    merge_stages = []
    for bucket in (
        F.xxhash64("layout", F.col("shape") % NUM_MERGE_BUCKETS),
        F.col("layout") % NUM_MERGE_BUCKETS,
        F.lit(0),
    ):
        partitioned = wrappers.withColumn("lane", bucket).repartition("host", "lane")
        ordered = partitioned.sortWithinPartitions("host", "lane", "layout", "shape")
        merge_stages.append(
            materialize_and_free_shuffle(
                map_partitions(ordered, _merge_buckets, MERGE_SCHEMA)
            )
        )
        wrappers = merge_stages[-1].where(
            F.col("wrapper").isNotNull() & ~F.col("is_full")
        )

    default_wrappers = wrappers.withColumn(
        "wrapper_id", F.lit(DEFAULT_WRAPPER_ID).cast("bigint")
    )
    overflow_wrappers = reduce(DataFrame.union, merge_stages).where("is_full")
    wrappers = default_wrappers.union(overflow_wrappers).select(
        "host", "wrapper_id", "wrapper"
    )
    if overflow_wrappers.isEmpty():
        return wrappers.withColumn("fit", F.lit(None).cast("bigint"))
    hosts = overflow_wrappers.select("host").distinct()
    wrappers = wrappers.join(hosts, "host", "anti").union(
        _aggregate_slot_stats(wrappers.join(hosts, "host", "semi"))
    )
    routes = _build_wrapper_routes(
        merge_stages[0].join(hosts, "host", "semi"),
        [*merge_stages[1:], default_wrappers],
    )
    return wrappers.unionByName(routes, allowMissingColumns=True)


def extract_page_text(html: str, wrapper: Term | None = None) -> str:
    page = Page(html)
    pattern = build_page_pattern(page, with_blocks=True)
    aligned = generalise(wrapper, pattern) if wrapper else pattern
    return "\n".join(
        page.texts[index]
        for index in sorted(_select_main_blocks(_build_region(aligned, aligned)))
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    page_id = F.col("page_id").cast("bigint")
    return pages.select(
        page_id,
        "url",
        extract_url_host("url").alias("host"),
        null_to_empty("html").alias("html"),
    )


def _hash_shape(pattern: Term) -> int:
    return hash_text(pattern.expression())


def _hash_layout(pattern: Term) -> int:
    return hash_text(" ".join(sorted(pattern.skeleton())))


def _with_wrapper_ids(pages: DataFrame, routes: DataFrame) -> DataFrame:
    """Look up each page's ``wrapper_id`` by shape, falling back to its layout and then to the default wrapper."""
    default_id = F.lit(DEFAULT_WRAPPER_ID).cast("bigint")
    if routes.isEmpty():
        return pages.withColumn("wrapper_id", default_id)
    page_columns = pages.columns

    def add_route_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shapes, layouts = [], []
            for html, has_routes in zip(
                batch["html"], batch["has_routes"].to_pylist(), strict=True
            ):
                pattern = has_routes and build_page_pattern(Page(html.as_py()))
                shapes.append(pattern and _hash_shape(pattern))
                layouts.append(pattern and _hash_layout(pattern))
            yield *(batch[name] for name in page_columns), shapes, layouts

    flagged = join_dimension(
        pages, routes.select("host", F.lit(True).alias("has_routes")).distinct(), "host"
    )
    schema = "page_id bigint, url string, host string, html string, shape bigint, layout bigint"
    keyed_pages = map_partitions(flagged, add_route_keys, schema)
    for route_key in "shape", "layout":
        lookup = routes.select(
            "host",
            F.col("fit").alias(route_key),
            F.col("wrapper_id").alias(f"by_{route_key}"),
        )
        keyed_pages = join_dimension(keyed_pages, lookup, ["host", route_key])
    return keyed_pages.select(
        *page_columns,
        F.coalesce("by_shape", "by_layout", default_id).alias("wrapper_id"),
    )


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
    for batch in batches:
        merged: dict[tuple[str, int], Term] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            pattern = build_page_pattern(Page(html.as_py()))
            key = host, _hash_shape(pattern)
            merged[key] = generalise(merged[key], pattern) if key in merged else pattern
        yield from _rows_to_column_batches(
            (host, _hash_layout(term), shape, shape, False, term.to_json())
            for (host, shape), term in merged.items()
        )


def _merge_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
    buckets = groupby(_batches_to_rows(batches), lambda row: (row["host"], row["lane"]))
    return _rows_to_column_batches(
        merged for _, bucket in buckets for merged in _merge_bucket(bucket)
    )


def _merge_bucket(rows: Iterable[dict]) -> Iterator[tuple]:
    """Yield one row per shape with the id of its wrapper. The wrapper JSON is stored on the row of its first shape.

    If a merge would exceed the size limit, the larger side is emitted as full. This leaves exactly one wrapper open
    for the next merge stage.
    """
    first_key, wrapper = None, None
    for key, shape_rows in groupby(
        rows, lambda row: (row["host"], row["layout"], row["shape"])
    ):
        pattern = reduce(generalise, (from_json(row["wrapper"]) for row in shape_rows))
        if wrapper is None:
            first_key, wrapper = key, pattern
        elif (merged := generalise(wrapper, pattern)).size() <= MAX_WRAPPER_TERMS:
            wrapper = merged
            yield *key, first_key[-1], False, None
        elif pattern.size() > wrapper.size():
            yield *key, key[-1], True, pattern.to_json()
        else:
            yield *first_key, first_key[-1], True, wrapper.to_json()
            first_key, wrapper = key, pattern
    yield *first_key, first_key[-1], False, wrapper.to_json()


def _build_wrapper_routes(
    shapes: DataFrame, later_stages: Iterable[DataFrame]
) -> DataFrame:
    """Resolve each shape to its final wrapper across merge stages. A layout uses the wrapper of its first shape."""
    shapes = shapes.select("host", "layout", "shape", "wrapper_id")
    for stage in later_stages:
        id_mapping = stage.select(
            "host",
            F.col("shape").alias("wrapper_id"),
            F.col("wrapper_id").alias("into"),
        )
        joined = shapes.join(id_mapping, ["host", "wrapper_id"], "left")
        shapes = joined.withColumn("wrapper_id", F.coalesce("into", "wrapper_id")).drop(
            "into"
        )
    layouts = shapes.groupBy("host", "layout").agg(F.min_by("wrapper_id", "shape"))
    return shapes.select("host", F.col("shape").alias("fit"), "wrapper_id").union(
        layouts
    )


def _aggregate_slot_stats(wrappers: DataFrame) -> DataFrame:
    """Update each slot with the length, text and page aggregated by host and path, as aligning the slots would."""

    def explode_slots(row: dict) -> Iterator[tuple]:
        slots: dict[int, Term] = {}
        map_slots(from_json(row["wrapper"]), slots.setdefault)
        for path, slot in slots.items():
            yield row["host"], row[
                "wrapper_id"
            ], path, slot.length, slot.text, slot.page

    def apply_slot_stats(row: dict) -> Iterator[tuple]:
        stats_by_path = {slot.pop("path"): slot for slot in row["slots"] or ()}
        wrapper = map_slots(
            from_json(row["wrapper"]),
            lambda path, slot: slot._replace(**stats_by_path[path]),
        )
        yield row["host"], row["wrapper_id"], wrapper.to_json()

    def value_if_constant(name: str) -> Column:
        return F.when(
            (F.count(name) == F.count("*")) & (F.min(name) == F.max(name)), F.min(name)
        ).alias(name)

    keys = ["host", "wrapper_id"]
    key_schema = "host string, wrapper_id bigint"
    slot_schema = f"{key_schema}, path bigint, length bigint, text bigint, page bigint"
    slots = materialize_and_free_shuffle(
        _flat_map_rows(wrappers, explode_slots, slot_schema)
    )
    path_stats = slots.groupBy("host", "path").agg(
        F.sum("length").alias("length"), *map(value_if_constant, ("text", "page"))
    )
    slot_stats = slots.select(*keys, "path").join(path_stats, ["host", "path"])
    by_wrapper = slot_stats.groupBy(keys).agg(
        F.collect_list(F.struct("path", "length", "text", "page")).alias("slots")
    )
    return _flat_map_rows(
        wrappers.join(by_wrapper, keys, "left"),
        apply_slot_stats,
        f"{key_schema}, wrapper string",
    )


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    return map_partitions(
        df,
        lambda batches: _rows_to_column_batches(
            chain.from_iterable(map(func, _batches_to_rows(batches)))
        ),
        schema,
    )


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _rows_to_column_batches(rows: Iterator[tuple]) -> Iterator[Iterable]:
    while batch_rows := list(islice(rows, OUTPUT_BATCH_ROWS)):
        yield map(list, zip(*batch_rows, strict=True))


@dataclass(frozen=True)
class Region:
    """A term pruned to the current page's candidate content. ``weight`` is its host-wide non-template text length."""

    term: Term
    parts: list["Region"]
    weight: int
    has_title: bool = False
    has_landmark: bool = False

    def standing(self) -> int:
        return self.weight * (LANDMARK_FACTOR if self.has_landmark else 1)

    def blocks(self) -> list[int]:
        return [
            *self.term.blocks,
            *(index for part in self.parts for index in part.blocks()),
        ]

    def titles(self) -> list[int]:
        if self.term.tag == "h1":
            return self.blocks()
        return [
            index for part in self.parts if part.has_title for index in part.titles()
        ]


def _build_region(term: Term, element: Term) -> Region:
    """Build the region tree for ``term``. ``element`` is the term itself or, for a group, its enclosing element."""
    parts = []
    for child in term.children:
        if child.blocks and _is_content_candidate(child, element):
            parts.append(Region(child, [], 0 if child.is_constant else child.length))
        elif child.children and not child.is_furniture:
            if (
                part := _build_region(child, element if child.tag == GROUP else child)
            ).parts:
                parts.append(part)
    weight = sum(part.weight for part in parts)
    has_title = (term.tag == "h1" and weight > 0) or any(
        part.has_title for part in parts
    )
    has_landmark = (term.tag in LANDMARKS and weight > 0) or any(
        part.has_landmark for part in parts
    )
    return Region(term, parts, weight, has_title, has_landmark)


def _is_content_candidate(slot: Term, element: Term) -> bool:
    """Return False for menu links and for template text, except plain prose such as a standard heading."""
    if slot.is_constant and element.key not in PROSE_TAGS:
        return False
    if slot.tag == TEXT or element.tag in HEADING_TAGS:
        return True
    lengths = {
        tag: sum(child.length for child in element.children if child.tag == tag)
        for tag in (TEXT, LINK)
    }
    return lengths[TEXT] >= lengths[LINK]


def _select_main_blocks(root: Region) -> set[int]:
    """Select blocks by descending into the dominant container, stopping at the element enclosing title and body."""
    region = root
    while region.parts and region.term.tag != "article":
        best = max(region.parts, key=Region.standing)
        is_container = (
            best.term.tag in CONTAINER_TAGS or best.term.tag == "td"
        ) and not best.term.repeated
        if not is_container or 2 * best.standing() < sum(
            part.standing() for part in region.parts
        ):
            break
        siblings = [part for part in region.parts if part is not best]
        would_drop_title = region is not root and any(
            part.has_title for part in siblings
        )
        would_drop_prose = any(
            part.term.key == "p" and part.weight for part in siblings
        )
        if not best.has_landmark and (would_drop_title or would_drop_prose):
            break
        region = best
    if region is root:
        return {index for part in root.parts if part.weight for index in part.blocks()}
    return {
        *region.blocks(),
        *(() if region.has_title or region.term.tag == "article" else root.titles()),
    }
