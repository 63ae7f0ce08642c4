"""Extract the main text of web pages by inferring each host's template.

Tokens generated by the same part of a template occur equally often on each page. Tokens are therefore grouped into
equivalence classes by their occurrence vector across a host's pages, and the frequent, ordered and nested classes
form the template (Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003). The article is
extracted from the remaining slots.

Every step aggregates by token, page or class, so all of a host's pages are used without collecting them in one task.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    lit,
    lower,
    min_by,
    regexp_extract,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillstream.llm.batches import split_batches
from tillstream.llm.columns import let, text_or_empty
from tillstream.llm.page_outline import parse_blocks
from tillstream.llm.page_slots import SlotStats, Template, extract_article_text
from tillstream.operators.lookup import join_lookup, join_skewed
from tillstream.plans.lineage import Iterations, materialize

# One row per distinct token per page.
_OCCURRENCES_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("host", "page", "token", "parent", "chars", "link_chars")
    }
    | {"positions": pa.list_(pa.int32())}
)
# Minimum fraction of pages on which a template rule must hold. This tolerates a few malformed pages.
_MIN_CONSISTENCY_RATIO = 0.9


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, *, row_tokens: int = 1000
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from the full ``html``, one line per block.

    See ``deduce_templates`` for the parameters. If the host has no template or the URL is null, extraction uses only
    the page's own markup. Null HTML or a page without an article yields an empty string. Each input row produces one
    output row, including duplicates. Other columns are ignored.
    """
    templates = deduce_templates(pages, min_pages, row_tokens=row_tokens)
    keyed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        _host_hash(),
        _page_hash(),
        text_or_empty("html").alias("html"),
    )

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            template_cache, texts = {}, []
            keys = zip(
                batch["host"].to_pylist(), batch["page"].to_pylist(), strict=True
            )
            for key, tokens, markup in zip(
                keys, batch["template"], batch["html"], strict=True
            ):
                if key not in template_cache:
                    template_cache[key] = _build_template(tokens.as_py() or [])
                texts.append(
                    extract_article_text(
                        parse_blocks(markup.as_py()), template_cache[key]
                    )
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, batch["html"].type)
            )

    return _with_templates(keyed_pages, templates).mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def deduce_templates(
    pages: DataFrame, min_pages: int = 4, *, row_tokens: int = 1000
) -> DataFrame:
    """Infer the ``template`` of each ``host`` (a hostname hash) as an array of tokens.

    Each token has an equivalence ``class`` and the ``parent_class`` that class is nested in. A token is either
    ``fixed`` text or an element with ``slot`` statistics. A class must appear on at least ``min_pages`` pages,
    regardless of host size.

    A template with at most ``row_tokens`` tokens is a single row with a null ``page``. Larger templates have one row
    per ``page`` (an HTML hash) with that page's tokens, so row size does not grow with a host's number of layouts.
    """
    with Iterations() as iterations:
        keyed_pages = pages.select(_host_hash(), _page_hash(), "html").dropna()
        occurrences = iterations.keep(
            keyed_pages.mapInArrow(
                _extract_occurrences, from_arrow_schema(_OCCURRENCES_SCHEMA)
            )
        )
        tokens = iterations.keep(_with_equivalence_classes(occurrences))

        frequent_tokens = tokens.where(col("pages") >= min_pages)
        # Classes with only text and no markup are duplicated articles, not template content.
        markup_classes = frequent_tokens.where("chars = 0").select("host", "class")
        frequent_tokens = iterations.keep(
            frequent_tokens.join(markup_classes, ["host", "class"], "left_semi")
        )

        members = _filter_nested_tokens(frequent_tokens).join(
            _find_ordered_classes(occurrences, frequent_tokens),
            ["host", "class"],
            "left_semi",
        )
        members = members.join(_aggregate_slot_stats(tokens), ["host", "token"], "left")
        slot_totals = [
            col("occurrences"),
            *[coalesce(f"slot_{name}", lit(0)) for name in SlotStats._fields[1:]],
        ]
        slot = struct(
            *[
                (value / col("pages")).alias(name)
                for name, value in zip(SlotStats._fields, slot_totals)
            ]
        )
        entry = struct(
            "token",
            "class",
            "parent_class",
            (col("chars") > 0).alias("fixed"),
            slot.alias("slot"),
        )
        entries = iterations.keep(members.select("host", "token", entry.alias("entry")))
        large_hosts = iterations.keep(
            entries.groupBy("host")
            .count()
            .where(col("count") > row_tokens)
            .select("host")
        )
        return materialize(_build_template_rows(entries, occurrences, large_hosts))


def _build_template_rows(
    entries: DataFrame, occurrences: DataFrame, large_hosts: DataFrame
) -> DataFrame:
    """Aggregate entries into one ``template`` per page for ``large_hosts``, and one per host otherwise."""
    host_entries = entries.join(large_hosts, "host", "left_anti").select(
        "host", lit(None).cast("long").alias("page"), "entry"
    )
    template = sort_array(collect_set("entry")).alias("template")
    if large_hosts.isEmpty():
        return host_entries.groupBy("host", "page").agg(template)
    page_entries = join_skewed(
        occurrences, entries.join(large_hosts, "host", "left_semi"), ["host", "token"]
    )
    return (
        host_entries.union(page_entries.select(*host_entries.columns))
        .groupBy("host", "page")
        .agg(template)
    )


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each page to its ``template``. ``page`` is null for host-level templates."""
    host_templates = templates.where("page IS NULL")
    page_templates = templates.where("page IS NOT NULL")
    if page_templates.isEmpty():
        return join_lookup(pages.drop("page"), host_templates, "host")
    # Materialized separately, these two may be small enough to broadcast, which avoids shuffling the other hosts' pages.
    host_templates = materialize(host_templates)
    large_hosts = materialize(page_templates.select("host").distinct())
    joined_by_host = join_lookup(
        pages.drop("page").join(large_hosts, "host", "left_anti"),
        host_templates,
        "host",
    )
    return joined_by_host.unionByName(
        join_skewed(
            pages.join(large_hosts, "host", "left_semi"),
            page_templates,
            ["host", "page"],
            "left",
        )
    )


def _host_hash() -> Column:
    hostname = regexp_extract(
        lower("url"), r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return when(hostname != "", xxhash64(hostname)).alias("host")


def _page_hash() -> Column:
    return xxhash64("html").alias("page")


def _with_equivalence_classes(occurrences: DataFrame) -> DataFrame:
    """Assign each host's tokens a ``class``: a hash of the occurrence vector, aggregated incrementally over pages."""
    count = size("positions")
    entry_hash = xxhash64("page", count)
    vector_aggs = [
        F.count("*"),
        F.sum(count),
        bit_xor(entry_hash),
        F.sum(shiftrightunsigned(entry_hash, 40)),
    ]
    return occurrences.groupBy("host", "token", "parent", "chars").agg(
        xxhash64(*vector_aggs).alias("class"),
        vector_aggs[0].alias("pages"),
        vector_aggs[1].alias("occurrences"),
        F.max("link_chars").alias("link_chars"),
        F.min(col("positions")[0]).alias("earliest"),
    )


def _find_ordered_classes(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return the classes whose tokens appear in the same order in every repetition on nearly every page."""
    members = occurrences.join(
        frequent_tokens.select("host", "token", "class"), ["host", "token"]
    )
    token_positions = collect_set(struct("positions", "token")).alias("tokens")
    per_page = members.groupBy("host", "class", "page").agg(token_positions)

    def hash_token_order(tokens: Column) -> Column:
        # The interleaved positions (every token's first, then every token's second, etc.) must be ascending.
        positions = tokens["positions"]
        repetitions = transform(
            positions[0],
            lambda _, i: transform(positions, lambda offsets: get(offsets, i)),
        )
        return when(
            let(
                flatten(repetitions),
                lambda interleaved: interleaved == sort_array(interleaved),
            ),
            xxhash64(tokens["token"]),
        )

    orders = per_page.select(
        "host", "class", let(sort_array("tokens"), hash_token_order).alias("order")
    )
    order_counts = (
        orders.groupBy("host", "class", "order").count().groupBy("host", "class")
    )
    agreement = F.max(when(col("order").isNotNull(), col("count"))) / F.sum("count")
    return order_counts.agg(agreement.alias("agreement")).where(
        col("agreement") >= _MIN_CONSISTENCY_RATIO
    )


def _filter_nested_tokens(frequent_tokens: DataFrame) -> DataFrame:
    """Keep properly nested tokens and add ``parent_class``, the class of the element in which their class starts.

    An element's parent must be in ``parent_class`` or in the element's own class; otherwise its occurrence vector
    matches by coincidence. A text token must appear on nearly all pages that contain its element; otherwise it is
    a slot value.
    """
    parents = frequent_tokens.select("host", "token", "class", "pages").toDF(
        "host", "parent", "outer_class", "outer_pages"
    )
    members = frequent_tokens.join(parents, ["host", "parent"], "left")
    parent_class = min_by("outer_class", struct("earliest", "token")).over(
        Window.partitionBy("host", "class")
    )
    is_constant = col("pages") >= _MIN_CONSISTENCY_RATIO * col("outer_pages")
    is_nested = (col("outer_class") == col("class")) | col("outer_class").eqNullSafe(
        col("parent_class")
    )
    is_template_token = when(col("chars") > 0, is_constant).otherwise(is_nested)
    return members.withColumn("parent_class", parent_class).where(is_template_token)


def _aggregate_slot_stats(tokens: DataFrame) -> DataFrame:
    """Sum each element's characters across pages: total, in links, and outside links in distinct texts."""
    return (
        tokens.where("chars > 0")
        .groupBy("host", col("parent").alias("token"))
        .agg(
            F.sum(col("chars") * col("occurrences")).alias("slot_chars"),
            F.sum(col("link_chars") * col("occurrences")).alias("slot_link_chars"),
            F.sum(col("chars") - col("link_chars")).alias("slot_new_chars"),
        )
    )


def _extract_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        rows = []
        for host, page, markup in zip(*batch.to_pydict().values(), strict=True):
            rows_by_token = {}
            for position, block in enumerate(parse_blocks(markup)):
                if (token := block.token) not in rows_by_token:
                    parent = block.place.token if block.text else block.place.parent
                    rows_by_token[token] = (
                        host,
                        page,
                        token,
                        parent,
                        len(block.text),
                        block.link_chars,
                        [],
                    )
                rows_by_token[token][-1].append(position)
            rows += rows_by_token.values()
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_OCCURRENCES_SCHEMA))
        )


def _build_template(tokens: list[dict]) -> Template:
    fixed_tokens = frozenset(entry["token"] for entry in tokens if entry["fixed"])
    return Template(
        fixed_tokens,
        {
            entry["token"]: SlotStats(**entry["slot"])
            for entry in tokens
            if not entry["fixed"]
        },
    )
