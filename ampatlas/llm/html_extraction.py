"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds the n-grams shared by multiple
distinct pages. Blocks covered by shared n-grams are boilerplate; unique text is kept.
Large hosts are processed in shards whose counts are then summed, so the result does not depend on the sharding.

Repetition alone cannot detect a user comment or the menu of a single-page host, and it would remove an article
that a host publishes twice. So text in a body declared by the markup is removed only if most pages with the same
template share it, and text in an inferred body only if most of the host's pages do. Any remaining text outside a
declared article or inside declared boilerplate is also dropped.
"""

import math
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from ampatlas.llm import blocks
from ampatlas.llm.corpus import sanitize_text
from ampatlas.llm.html_blocks import BLOCK_SCHEMA, FURNITURE, MAIN, read_blocks
from ampatlas.operators.joins import lookup_join, estimate_row_bytes
from ampatlas.storage.scratch import stage_observed

MIN_TOKENS = 6
SHARD_BYTES = 4 * 2**20
SHARDS_PER_TASK = 8

# A block counts as covered if at least this fraction of its tokens is in shared n-grams.
_MIN_COVERAGE = 0.8
# Minimum (count, fraction) of pages for a boilerplate n-gram: per template in declared bodies, per host in inferred.
_DECLARED_TEMPLATE_THRESHOLDS = (8, 0.8)
_INFERRED_TEMPLATE_THRESHOLDS = (3, 0.5)

# Hash of the empty n-gram. Every page contains it, so its count is the host's page count.
_EMPTY_NGRAM = 0
# Per-row overhead for shard sizing, so that empty pages also count.
_ROW_BYTES = 100
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_SHARD_KEY = ["host", "shard"]
# N-grams outside declared bodies have a null template. Rows where key = template hold the template's page count.
_COUNTS_SCHEMA = (
    "host bigint NOT NULL, shard int, template bigint, key bigint, pages bigint"
)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort all suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the suffix array and a mask of the entries that differ from the previous one within ``depth`` tokens.
    """
    ranks = tokens.astype(np.int64) + 1
    sorted_depth = 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks << 31 | np.pad(ranks, (0, step))[step:]
        sorted_depth += step
        order = np.argsort(keys, stable=sorted_depth == depth)
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        if sorted_depth == depth:
            return order, is_group_start
        ranks[order] = np.cumsum(is_group_start)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).dictionary_encode()
    return np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )[encoded.indices.to_numpy()]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


class _NgramIndex:
    """Suffix-ordered index of all n-grams of ``length`` tokens that do not cross a segment boundary.

    ``hashes`` identifies the distinct n-grams. For each occurrence, ``run`` holds its index into ``hashes`` and
    ``starts`` holds its token offset.
    """

    def __init__(self, tokens: np.ndarray, segment_ids: np.ndarray, length: int):
        self._length, self._size = length, len(tokens)
        order, is_group_start = suffix_array(
            pa.array(tokens).dictionary_encode().indices.to_numpy(), length
        )
        in_segment = (
            segment_ids == np.pad(segment_ids, (0, length - 1))[length - 1 :]
        )[order]
        is_new_ngram = np.diff(np.cumsum(is_group_start)[in_segment], prepend=0) != 0
        self.starts = order[in_segment]
        self.run = np.cumsum(is_new_ngram) - 1
        first_starts = self.starts[is_new_ngram]
        self.hashes = np.zeros(len(first_starts), np.uint64)
        for offset in range(length):
            self.hashes = blocks.splitmix64(
                self.hashes + tokens[first_starts + offset] + 1
            )

    def once_per_page(
        self, page_of_token: np.ndarray, page_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (n-gram, page) pairs for the pages selected by ``page_mask``."""
        pages = page_of_token[self.starts]
        is_new = (
            (np.diff(self.run, prepend=-1) != 0) | (np.diff(pages, prepend=-1) != 0)
        ) & page_mask[pages]
        return self.run[is_new], pages[is_new]

    def over_tokens(self, values: np.ndarray) -> np.ndarray:
        """Return, per token, the maximum of ``values`` over the occurrences containing it, or 0 if there are none."""
        end_values = np.zeros(self._size + self._length - 1, values.dtype)
        end_values[self.starts + self._length - 1] = values
        return blocks.sliding_extreme(np.maximum, end_values, self._length)


class _BodyNgrams:
    """Word n-grams in the blocks of declared bodies. ``templates`` has a row per signature type and a column per page.

    N-grams never cross block boundaries. Padding both sides by half an n-gram lets a short block match as a whole,
    and lets the words between a block boundary and a varying date or name match even if there are fewer than n.
    """

    def __init__(
        self, texts: pa.Array, page: np.ndarray, templates: np.ndarray, min_tokens: int
    ):
        words = pc.split_pattern(texts, " ")
        padding = min_tokens // 2
        self._templates = templates
        self._words = words.value_lengths().to_numpy()
        sizes = self._words + 2 * padding
        offsets = blocks.positions_in_runs(sizes) - padding
        self._is_word = (offsets >= 0) & (offsets < np.repeat(self._words, sizes))
        self._page = np.repeat(page, sizes)
        tokens = np.zeros(len(offsets), np.uint64)
        tokens[self._is_word] = _hash_texts(words.flatten())
        self._runs = _NgramIndex(
            tokens, np.repeat(np.arange(len(sizes)) + 1, sizes), min_tokens
        )

    def _keys(self, ngram_ids: np.ndarray, template: np.ndarray) -> np.ndarray:
        return blocks.splitmix64(
            self._runs.hashes[ngram_ids] + template.view(np.uint64)
        ).view(np.int64)

    def counts(
        self, page_mask: np.ndarray, share: float, candidates: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (template, key, page count) arrays for the n-grams on at least ``share`` of a template's pages.

        If ``candidates`` is given, only those keys are counted.
        """
        ngram_ids, page = self._runs.once_per_page(self._page, page_mask)
        upper_bounds = np.bincount(ngram_ids)[ngram_ids]
        for template in self._templates:
            _, inverse = np.unique(template, return_inverse=True)
            min_pages = share * np.bincount(inverse, page_mask)[inverse]
            may_be_frequent = upper_bounds >= min_pages[page]
            pages = page[may_be_frequent]
            keys = self._keys(ngram_ids[may_be_frequent], template[pages])
            if candidates is not None:
                is_candidate = _is_in(keys, candidates)
                keys = keys[is_candidate]
                pages = pages[is_candidate]
            keys, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            is_frequent = counts >= min_pages[pages[first_indices]]
            yield template[pages[first_indices]][is_frequent], keys[
                is_frequent
            ], counts[is_frequent]

    def covered(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks covered by the n-grams with the given keys."""
        pages = self._page[self._runs.starts]
        hits = np.any(
            [
                _is_in(self._keys(self._runs.run, template[pages]), keys)
                for template in self._templates
            ],
            0,
        )
        return (
            blocks.sum_runs(self._runs.over_tokens(hits)[self._is_word], self._words)
            >= _MIN_COVERAGE * self._words
        )


class _Shard:
    """One shard of a host's pages, with their blocks flattened into a single batch."""

    def __init__(self, rows: pa.Table, min_tokens: int):
        self._min_tokens = min_tokens
        self.pages = rows["blocks"].combine_chunks()
        self._blocks = pa.RecordBatch.from_struct_array(self.pages.flatten())
        self._page, self._zone = (
            self.pages.value_parent_indices().to_numpy(),
            self._blocks["zone"].to_numpy(),
        )
        self._declared = self._page_maximum(self._zone) >= MAIN
        self._in_declared_body = self._declared & (
            self._zone == self._page_maximum(self._zone)
        )
        self.declares_body = (
            np.bincount(self._page[self._declared], minlength=len(self.pages)) > 0
        )

    def _page_maximum(self, values: np.ndarray) -> np.ndarray:
        page_max = np.zeros(len(self.pages), values.dtype)
        np.maximum.at(page_max, self._page, values)
        return page_max[self._page]

    @cached_property
    def templates(self) -> np.ndarray:
        """Four template signatures per page, so that a template can be detected even when its markup varies.

        The signatures group pages by host alone, by the layout enclosing the body, by the tag paths of the blocks
        outside the body, and by the layout of all blocks. Block order and duplicate blocks are ignored.
        """
        layout = self._blocks["layout"].to_numpy()
        path = self._blocks["path"].to_numpy()
        body = self._in_declared_body
        templates = []
        for signature_type, hashes in enumerate(
            [0 * layout, layout * body, path * (~body & (layout != 0)), layout]
        ):
            distinct = np.unique(
                (self._page.astype(np.int64) << 32 | hashes)[hashes != 0]
            )
            sums = np.full(len(self.pages), signature_type, np.uint64)
            np.add.at(
                sums,
                distinct >> 32,
                blocks.splitmix64((distinct % 2**32).astype(np.uint64)),
            )
            templates.append(blocks.splitmix64(sums).view(np.int64))
        return np.stack(templates)

    def bodies(self) -> _BodyNgrams:
        body = self._in_declared_body
        return _BodyNgrams(
            self._blocks["text"].filter(body),
            self._page[body],
            self.templates,
            self._min_tokens,
        )

    def body_counts(
        self, page_mask: np.ndarray, share: float, candidates: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the three ``_BodyNgrams.counts`` rows, plus per-template totals of selected pages declaring a body."""
        page_mask = page_mask & self.declares_body
        parts = list(self.bodies().counts(page_mask, share, candidates))
        for template in self.templates:
            hashes, inverse = np.unique(
                template[self.declares_body], return_inverse=True
            )
            parts.append(
                (
                    hashes,
                    hashes,
                    np.bincount(
                        inverse[page_mask[self.declares_body]], minlength=len(hashes)
                    ),
                )
            )
        return np.concatenate(parts, axis=1)

    @cached_property
    def _stream(self) -> tuple[_NgramIndex, np.ndarray]:
        """The index of n-grams outside declared bodies, and the token count of each block.

        Each block's words are wrapped in two markup tokens, and n-grams never cross segment boundaries. A block in
        a declared body is reduced to a separator: a single-token segment.
        """
        texts = self._blocks["text"]
        in_body = self._in_declared_body
        words = pc.split_pattern(texts.filter(~in_body), " ")
        sizes = np.ones(len(texts), np.int64)
        paths = self._blocks["path"].to_numpy().astype(np.uint64)
        sizes[~in_body] = words.value_lengths().to_numpy() + 2

        tokens = np.repeat(paths, sizes)
        is_word = np.repeat(~in_body, sizes)
        offsets = blocks.sizes_to_offsets(sizes)
        is_word[offsets[:-1]] = is_word[offsets[1:] - 1] = False
        tokens[is_word] = _hash_texts(words.flatten())
        is_segment_start = (
            (np.diff(self._page, prepend=-1) != 0) | in_body | np.roll(in_body, 1)
        )
        return (
            _NgramIndex(
                tokens, np.repeat(np.cumsum(is_segment_start), sizes), self._min_tokens
            ),
            sizes,
        )

    @property
    def runs(self) -> np.ndarray:
        """The hashes of the distinct n-grams outside declared bodies."""
        return self._stream[0].hashes

    def pages_with_run(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the pages selected by ``page_mask`` that contain each n-gram in ``runs``."""
        ngrams, sizes = self._stream
        return np.bincount(
            ngrams.once_per_page(np.repeat(self._page, sizes), page_mask)[0],
            minlength=len(self.runs),
        )

    def judge(
        self, page_counts: np.ndarray, host_pages: int, body_keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Classify blocks using host-wide counts and return masks of the boilerplate blocks and the blocks to keep."""
        page, (ngrams, sizes), declared = self._page, self._stream, self._declared
        doc_freq = np.maximum(ngrams.over_tokens(page_counts[ngrams.run]), 1)

        def is_covered(min_pages: int, share: float = 0.0) -> np.ndarray:
            return (
                blocks.sum_runs(doc_freq >= max(min_pages, share * host_pages), sizes)
                >= _MIN_COVERAGE * sizes
            )

        # If no body is declared, use the container with the most page-specific text.
        chars = pc.utf8_length(self._blocks["text"]).to_numpy()
        in_boilerplate_zone = self._zone == FURNITURE
        _, container = np.unique(
            page << 31 | self._blocks["container"].to_numpy(), return_inverse=True
        )
        weight = np.bincount(
            container,
            ~in_boilerplate_zone * chars * blocks.sum_runs(1 / doc_freq, sizes) / sizes,
        )[container]
        in_body = np.where(
            declared, self._in_declared_body, weight == self._page_maximum(weight)
        )

        is_template = ~declared & is_covered(*_INFERRED_TEMPLATE_THRESHOLDS)
        if len(body_keys):
            is_template[self._in_declared_body] = self.bodies().covered(body_keys)
        # A declared body that is mostly template text is an article the host has republished.
        is_republished = declared & (
            np.bincount(page, in_body * chars * (is_template - 0.5))[page] > 0
        )
        is_boilerplate = np.where(in_body, is_template & ~is_republished, is_covered(2))
        is_link_list = 2 * self._blocks["link_chars"].to_numpy() > chars
        return is_boilerplate, ~is_boilerplate & ~in_boilerplate_zone & np.where(
            declared, in_body, ~is_link_list
        )


class _ShardedPages(NamedTuple):
    """Parsed ``pages``, split into ``tasks`` partitions. Every pass over them reuses the same shuffle files."""

    pages: DataFrame
    tasks: int

    def apply(
        self,
        function: Callable,
        side_input: DataFrame,
        schema: StructType | str,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Cogroup the pages with ``side_input`` and apply ``function`` to every shard, or just to those in ``only``."""
        sides = self.pages, side_input.repartitionById(self.tasks, "shard")
        if only is not None:
            shard_keys = (
                only.select(*_SHARD_KEY)
                .distinct()
                .repartitionById(self.tasks, "shard")
                .hint("merge")
            )
            sides = (shard_keys.join(side, _SHARD_KEY) for side in sides)
        # Both sides derive from the pages, so re-alias their columns to avoid ambiguous references.
        pages, side_input = (
            side.toDF(*side.columns).groupBy(*_SHARD_KEY) for side in sides
        )
        return pages.cogroup(side_input).applyInArrow(function, schema)


def _parse_and_shard(pages: DataFrame, shard_bytes: int) -> _ShardedPages:
    """Parse pages into ``blocks`` and shard by host. ``content`` hashes the blocks; ``variant`` adds their layout."""
    host = xxhash64(regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1))
    with_host = pages.select("page_id", "url", "html", host.alias("host"))
    num_shards = (
        F.sum(coalesce(octet_length("html"), lit(0)) + _ROW_BYTES) / shard_bytes
    )
    hosts, metrics = stage_observed(
        with_host.groupBy("host").agg(num_shards.alias("shards")),
        large="count_if(shards > 1)",
        shards="nvl(sum(shards), 0)",
    )
    large_hosts = hosts.filter("shards > 1").withColumn("shards", ceil("shards"))
    tasks = max(
        math.ceil(metrics["shards"] / SHARDS_PER_TASK),
        pages.sparkSession.sparkContext.defaultParallelism,
    )

    block_columns = blocks.map_blocks_to_columns(
        lambda htmls: [list(map(read_blocks, htmls.to_pylist()))],
        f"blocks array<{BLOCK_SCHEMA}>",
        sanitize_text("html"),
    )
    parsed = with_host.withColumns(
        {**block_columns, "draw": xxhash64("page_id", "url")}
    )
    joined = lookup_join(
        parsed,
        large_hosts,
        ["host"],
        ["draw"],
        "left",
        metrics["large"] * estimate_row_bytes(large_hosts),
        keys_like=with_host,
    )
    # A host's shards go to consecutive partitions. The ID is non-nullable so joins cannot push down a null filter.
    shard_expr = f"nvl(int(pmod(host, {tasks}) + pmod(draw, shards)), 0) AS shard"
    content_expr = "xxhash64(blocks.text, blocks.path, blocks.zone) AS content"
    rows = joined.fillna(1, ["shards"]).selectExpr(
        "host", shard_expr, "shards", content_expr, "page_id", "url", "blocks"
    )
    rows = rows.withColumn("variant", xxhash64("content", "blocks.layout"))
    return _ShardedPages(rows.repartitionById(tasks, "shard"), tasks)


def _select_canonical_pages(shards: _ShardedPages) -> DataFrame:
    """Deduplicate each host's pages by content, selecting one ``variant`` in one shard to be counted.

    Ties are broken by a hash of the whole row. With fewer columns, Spark would parse and shuffle the pages again.
    """
    pages = shards.pages.select(
        "host", "content", struct("variant", xxhash64("*"), "shard").alias("page")
    )
    canonical = pages.groupBy("host", "content").agg(F.min("page").alias("owner"))
    return canonical.select("host", "owner.shard", "owner.variant")


def _canonical_mask(rows: pa.Table, canonical: pa.Table) -> np.ndarray:
    mask = np.zeros(len(rows), bool)
    mask[pc.index_in(canonical["variant"].drop_null(), rows["variant"]).to_numpy()] = (
        True
    )
    return mask


def _build_counts_table(
    rows: pa.Table,
    templates: np.ndarray | pa.Array,
    keys: np.ndarray,
    pages: np.ndarray,
) -> pa.Table:
    shard_columns = {name: pa.repeat(rows[name][0], len(keys)) for name in _SHARD_KEY}
    return pa.table(
        {**shard_columns, "template": templates, "key": keys, "pages": pages}
    )


def _sum_over_host(counts: DataFrame) -> DataFrame:
    """Replace each shard's count with the host-wide total. A key has at most one row per shard."""
    return counts.withColumn("pages", expr("sum(pages) OVER (PARTITION BY host, key)"))


def _count_ngrams(
    shards: _ShardedPages, canonical_pages: DataFrame, min_tokens: int
) -> DataFrame:
    """Return each shard's n-grams with the number of distinct ``pages`` on the host that contain them.

    Counts outside declared bodies are exact. Inside them, shuffling a count for every word would cost more than
    shuffling the pages, so a shard emits only the n-grams that reach half the required share locally.
    """
    min_pages, share = _DECLARED_TEMPLATE_THRESHOLDS

    def count_shard_ngrams(rows: pa.Table, canonical: pa.Table) -> pa.Table:
        shard = _Shard(rows, min_tokens)
        page_mask = _canonical_mask(rows, canonical)
        is_multi_shard = rows["shards"][0].as_py() > 1
        page_mask &= shard.pages.value_lengths().to_numpy() > 0
        ngrams = np.append(shard.runs.view(np.int64), _EMPTY_NGRAM)
        counts = np.append(shard.pages_with_run(page_mask), page_mask.sum())
        tables = [
            _build_counts_table(
                rows, pa.nulls(len(ngrams), pa.int64()), ngrams, counts
            ).filter((counts > 1) | is_multi_shard)
        ]
        if is_multi_shard or len(rows) >= min_pages:
            tables.append(
                _build_counts_table(rows, *shard.body_counts(page_mask, share / 2))
            )
        return pa.concat_tables(tables)

    return _sum_over_host(
        shards.apply(count_shard_ngrams, canonical_pages, _COUNTS_SCHEMA)
    )


def _frequent_ngrams(counts: DataFrame, min_pages: float, share: float) -> DataFrame:
    """Return each n-gram ``key`` meeting both page thresholds in a template, for every shard with that template."""
    totals = (
        counts.filter(f"template IS NOT NULL AND pages >= {min_pages}")
        .groupBy("host", "template", "key", "pages")
        .agg(expr("collect_list(shard) FILTER (WHERE key = template) AS shards"))
        .selectExpr("*", "max(pages) OVER (PARTITION BY host, template) AS all_pages")
    )
    templates = (
        totals.filter(f"pages >= {share} * all_pages")
        .groupBy("host", "template")
        .agg(
            expr("flatten(collect_list(shards)) AS shards"),
            expr("collect_list(key) FILTER (WHERE key != template) AS keys"),
        )
    )
    return templates.withColumn("shard", explode("shards")).select(
        *_SHARD_KEY, explode("keys").alias("key")
    )


def _template_ngrams(
    shards: _ShardedPages,
    canonical_pages: DataFrame,
    counts: DataFrame,
    min_tokens: int,
) -> DataFrame:
    """Return, per shard, the ``key`` of every n-gram found in most declared bodies of one of its templates.

    The counts pruned by the shards sum to less than half the threshold, so taking the n-grams whose ``counts`` reach
    the other half gives no false negatives. These candidates are recounted, only in the shards with their template.
    """
    min_pages, share = _DECLARED_TEMPLATE_THRESHOLDS

    def recount_candidates(rows: pa.Table, side_input: pa.Table) -> pa.Table:
        keys = side_input["key"].drop_null().to_numpy()
        return _build_counts_table(
            rows,
            *_Shard(rows, min_tokens).body_counts(
                _canonical_mask(rows, side_input), 0, keys
            ),
        )

    candidates = _frequent_ngrams(counts, min_pages / 2, share / 2)
    side_input = canonical_pages.unionByName(candidates, allowMissingColumns=True)
    return _frequent_ngrams(
        _sum_over_host(
            shards.apply(
                recount_candidates, side_input, _COUNTS_SCHEMA, only=candidates
            )
        ),
        min_pages,
        share,
    )


def extract_main_text(
    pages: DataFrame, min_tokens: int = MIN_TOKENS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from the full ``html`` of each row in ``pages``.

    ``n_blocks`` counts the page's blocks and ``n_boilerplate`` counts those removed as repeated text. The retained
    blocks are joined with newlines. Pages are parsed and shuffled once, into shards of about ``shard_bytes`` of HTML.

    Null or empty HTML, or a page without main text, produces an empty string. Pages with no host in their ``url``
    are treated as one host. Duplicate rows get the same text. Other columns are ignored, and empty input
    produces an empty result.
    """
    if min_tokens < 2:
        raise ValueError("a shared run has at least two tokens")

    def extract_shard_text(rows: pa.Table, shared_ngrams: pa.Table) -> pa.Table:
        shard = _Shard(rows, min_tokens)
        indices = pc.index_in(
            np.append(shard.runs.view(np.int64), _EMPTY_NGRAM), shared_ngrams["run"]
        )
        page_counts = (
            shared_ngrams["pages"]
            .combine_chunks()
            .take(indices)
            .fill_null(1)
            .to_numpy()
        )
        is_boilerplate, keep_mask = shard.judge(
            page_counts[:-1],
            page_counts[-1],
            shared_ngrams["key"].drop_null().to_numpy(),
        )
        counts = shard.pages.value_lengths().to_numpy()
        lines = blocks.to_list_array(
            shard.pages.flatten().field("text").filter(keep_mask),
            blocks.sum_runs(keep_mask, counts, np.int64),
        )
        output_columns = [
            pc.binary_join(lines, "\n"),
            counts,
            blocks.sum_runs(is_boilerplate, counts, np.int32),
        ]
        return pa.table([rows["page_id"], rows["url"], *output_columns], schema.names)

    shards = _parse_and_shard(pages, shard_bytes)
    schema = pages.selectExpr(
        "page_id", "url", "'' AS text", "0 AS n_blocks", "0 AS n_boilerplate"
    ).schema.toNullable()
    canonical_pages = _select_canonical_pages(shards)
    counts = _count_ngrams(shards, canonical_pages, min_tokens)
    non_body_ngrams = counts.filter("template IS NULL AND pages > 1").selectExpr(
        *_SHARD_KEY, "key AS run", "pages"
    )
    body_ngrams = _template_ngrams(shards, canonical_pages, counts, min_tokens)
    return shards.apply(
        extract_shard_text,
        non_body_ngrams.unionByName(body_ngrams, allowMissingColumns=True),
        schema,
    )
