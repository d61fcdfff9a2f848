"""Extract the main text of web pages using per-host wrapper induction.

Each page is aligned with its host's most common DOM tree. Slots in that tree with recurring text
are classified as template, and slots that vary as content. This detects boilerplate that no tag or
class identifies. Menus, ads and comments can also vary, so elements marked up as such are removed
as well.

Induction counts over all pages using only aggregations, so it scales to hosts of any size.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from stockgap.llm.dom import align, parse_page
from stockgap.llm.runtime import broadcast_if_small, use_small_batches, working_tables
from stockgap.operators.joins import skew_aware_join
from stockgap.session import materialize_to_scratch

_TEXTS_TYPE = pa.list_(pa.struct({"node": pa.int32(), "digest": pa.int64()}))
_OUTLINE_TYPE = pa.struct({"skeleton": pa.string(), "texts": _TEXTS_TYPE})
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_ALIGNMENT_CACHE_SIZE = 1024


def induce_wrappers(
    pages: DataFrame,
    min_pages: int = 3,
    min_constant_ratio: float = 0.8,
    min_support: float = 0.05,
) -> DataFrame:
    """Return the ``model`` tree and its ``template`` slots for each ``host`` that has a template.

    A text is constant if it appears in the same slot on at least ``min_pages`` pages. A slot belongs
    to the template if at least ``min_constant_ratio`` of its texts are constant and it is populated
    on at least ``min_support`` of the host's pages. Pages are deduplicated first, so a repeated
    article is not mistaken for boilerplate.
    """
    use_small_batches(pages.sparkSession)

    @arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def build_outlines(html: pa.Array) -> pa.Array:
        return pa.array(map(_build_outline, html.to_pylist()), _OUTLINE_TYPE)

    @arrow_udf("array<string>")
    def align_slots(skeletons: pa.Array, models: pa.Array) -> pa.Array:
        alignments = map(
            functools.cache(align), skeletons.to_pylist(), models.to_pylist()
        )
        return pa.array(alignments, pa.list_(pa.string()))

    pages_with_host = pages.select(_extract_host().alias("host"), "html").dropna()
    with working_tables(pages.sparkSession) as materialize:
        outlines = pages_with_host.select(
            "host", build_outlines("html").alias("page")
        ).select("host", "page.*")
        outlines = materialize(outlines.distinct())
        models = materialize(_select_host_models(outlines))
        text_counts = (
            skew_aware_join(outlines, models, ["host"], "inner")
            .select("host", "texts", align_slots("skeleton", "model").alias("slots"))
            .select("host", "slots", inline("texts"))
            .groupBy("host", col("slots")[col("node")].alias("slot"), "digest")
            .count()
        )
        constant_count = F.sum(when(col("count") >= min_pages, col("count")))
        return materialize_to_scratch(
            text_counts.groupBy("host", "slot")
            .agg(F.sum("count").alias("filled"), constant_count.alias("constant"))
            .where(col("constant") >= min_constant_ratio * col("filled"))
            .join(models, "host")
            .where(col("filled") >= min_support * col("pages"))
            .groupBy("host", "model")
            .agg(array_sort(collect_list("slot")).alias("template"))
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page.

    If ``wrappers`` is not provided, it is induced from ``pages``. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are separated by a blank line.
    Null pages and pages without main text yield an empty string. If a page has no host, or its host
    has no template, extraction relies on markup alone. Every row is returned regardless of its id.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers

    @arrow_udf("string")
    def extract_texts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cached_align = functools.lru_cache(_ALIGNMENT_CACHE_SIZE)(align)

        def extract_page_text(
            html: str | None, model: str | None, template: list[str] | None
        ) -> str:
            page = parse_page(html or "")
            blocks = page.body_blocks()
            if template:
                slots = cached_align(page.skeleton, model)
                template_slots = set(template)
                blocks = [
                    (node, text)
                    for node, text in blocks
                    if slots[node] not in template_slots
                ]
            return "\n\n".join(text for _, text in blocks)

        for columns in batches:
            yield pa.array(
                map(extract_page_text, *(column.to_pylist() for column in columns)),
                pa.string(),
            )

    wrapper_size = (
        length("model") + length(array_join("template", "")) + 16 * size("template")
    )
    pages_with_host = pages.select(
        "page_id", "url", "html", _extract_host().alias("host")
    )
    return skew_aware_join(
        pages_with_host, broadcast_if_small(wrappers, wrapper_size), ["host"]
    ).select("page_id", "url", extract_texts("html", "model", "template").alias("text"))


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))


def _build_outline(html: str) -> tuple[str, list[tuple[int, int]]]:
    """Return the page's DOM skeleton and a text digest for each candidate content node."""
    page = parse_page(html)
    hashers = defaultdict(xxhash.xxh64)
    for node, text in page.body_blocks():
        hashers[node].update(f"{text}\n".encode())
    return page.skeleton, [
        (node, hasher.intdigest() >> 1) for node, hasher in hashers.items()
    ]


def _select_host_models(outlines: DataFrame) -> DataFrame:
    most_common_skeleton = F.max(struct("count", length("skeleton"), "skeleton"))[
        "skeleton"
    ]
    return (
        outlines.groupBy("host", "skeleton")
        .count()
        .groupBy("host")
        .agg(most_common_skeleton.alias("model"), F.sum("count").alias("pages"))
    )
