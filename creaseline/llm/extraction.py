"""Extract the main text of web pages by detecting boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated and indexed with a suffix array. N-grams shared
by several distinct pages are treated as boilerplate: the blocks they cover are removed, and unique
text is kept. The fraction of shared text in each layout container (the ``place`` column) refines
this rule. In article containers, a shared passage is a quotation or a reprint, and is removed only
if nearly every page has it. In containers with rotating ads, even text seen once is removed. Markup
handles what repetition cannot detect, such as reader comments or the menu of a single-page host.

A host too large for one task is split into page groups (the ``lot`` column), each with its own
suffix array. Distinct page counts per n-gram and word counts per container are aggregated across
groups, and blocks are classified on those totals, so the output is independent of the partitioning.

Most n-grams occur in only one group, where the local count is already the host total. To reduce
shuffle size, groups first compare short hashes, called cells, which take one or two bytes each.
Equal n-grams have equal cells, so only n-grams in a shared cell are shuffled in full and counted.
"""

import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    trim,
)

from creaseline.functions.columns import aliased_columns
from creaseline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    coverage_mask,
    mix64,
    row_sums,
    argsort_hashes,
    window_hashes,
)
from creaseline.llm.frames import utf8_bytes
from creaseline.llm.markup import BlockRole, extract_text_blocks
from creaseline.llm.tasks import with_computed_columns
from creaseline.llm.words import TokenizedTexts
from creaseline.operators.joins import null_safe_join
from creaseline.operators.partitioning import fits_broadcast
from creaseline.session import materialize_parquet

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
# Minimum fraction and number of pages for repeated text to count as template, even in an article.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.8, 5
# A container has rotating boilerplate if its shared fraction is this far above the main container's.
ROTATING_SHARE = 0.2
# Hash of the empty n-gram. Every page contains it, so its count is the number of distinct pages.
EMPTY_HASH = np.uint64(0)
# One row per distinct page in a group, with the minimum block hash among its duplicates there.
DIGESTS_SCHEMA = "host BIGINT, lot BIGINT, digest BIGINT, variant BIGINT"
# Packed arrays: a group's sorted, delta-encoded cells, and whether each occurs in other groups.
CELLS_SCHEMA = "host BIGINT, lot BIGINT, bucket BIGINT, gaps BINARY"
OVERLAPS_SCHEMA = "lot BIGINT, bucket BIGINT, is_common BINARY"
# Packed arrays: n-gram hashes and their page counts. A page with duplicates in other groups is
# counted separately, with its digest as the owner; all other counts have owner 0.
OCCURRENCES_SCHEMA = "host BIGINT, lot BIGINT, bucket BIGINT, substrings BINARY, pages BINARY, owners BINARY"
# Host-level page counts for each distinct n-gram emitted by a group, ordered by hash.
COUNTS_SCHEMA = "lot BIGINT, bucket BIGINT, pages BINARY"
HASH_DTYPES = {"substrings": np.uint64, "owners": np.int64}
PACKED_DTYPES = HASH_DTYPES | {
    "gaps": np.uint32,
    "is_common": np.bool_,
    "pages": np.uint32,
}
# Cells per byte of a host's HTML. This gives an n-gram collision rate of a few percent.
CELLS_PER_BYTE = 4
# Each group emits a row per bucket, so cap the bucket count unless the host's size requires more.
NUM_BUCKETS = 32
# Word counts per container, and the indices of the group's shared and template blocks in it.
CONTAINERS_SCHEMA = (
    "host BIGINT, lot BIGINT, place BIGINT, unique_words BIGINT, words BIGINT, "
    "shared ARRAY<BIGINT>, template ARRAY<BIGINT>"
)


def extract_main_text(
    pages: DataFrame,
    min_words: int = 6,
    group_pages: int = 256,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with one line per ``html`` block.

    ``min_words`` is the minimum length of a shared substring; block boundaries count as words.
    Large hosts are hash-partitioned into groups of about ``group_pages`` pages or ``group_bytes``
    of HTML. This only limits task size: all counts and fractions are computed over the whole host.

    Null or textless HTML produces empty text. Pages without a host are processed in isolation.
    Every row is returned. Pages with identical text count once, so duplicates are not mistaken for
    boilerplate. Other columns are ignored, and empty input produces empty output.
    """
    host = nullif(regexp_extract(lower(trim("url")), HOST_PATTERN, 1), lit(""))
    html_df = pages.select(
        "page_id", "url", utf8_bytes("html").alias("html"), host.alias("host")
    )
    num_groups_sql = f"ceil(greatest(count(*) / {group_pages:d}, sum(length(html)) / {group_bytes:d}))"
    size_aggs = aliased_columns(
        groups=num_groups_sql,
        buckets=f"greatest(ceil(sum(length(html)) / {group_bytes:d}), least({num_groups_sql}, {NUM_BUCKETS}))",
        host_bytes="sum(length(html))",
    )
    large_hosts = html_df.filter("host IS NOT NULL").groupBy("host").agg(*size_aggs)
    large_hosts = materialize_parquet(large_hosts.filter("groups > 1"))
    parsed_schema = "lines BINARY, blocks ARRAY<STRUCT<role TINYINT, place BIGINT>>"
    parsed = with_computed_columns(
        html_df, parsed_schema, _parse_pages, col("html")
    ).drop("html")
    parsed = null_safe_join(
        parsed,
        broadcast(large_hosts) if fits_broadcast(large_hosts) else large_hosts,
        ["host"],
    )
    page_hash_sql = "xxhash64(page_id, url, lines, blocks)"
    group_key_sql = f"IF(host IS NULL, {page_hash_sql}, xxhash64(host, pmod({page_hash_sql}, coalesce(groups, 1))))"

    def compute_digests(table: pa.Table) -> pa.Table:
        return PageGroup(table, min_words).digests()

    def compute_cells(table: pa.Table) -> pa.Table:
        return PageGroup(table, min_words).cells()

    def count_occurrences(table: pa.Table, overlaps: pa.Table) -> pa.Table:
        (is_common,) = _unpack_columns(overlaps.sort_by("bucket"), "is_common")
        return PageGroup(table, min_words).sightings(
            is_common, _flatten_list_column(overlaps, "spread")
        )

    def compute_container_stats(table: pa.Table, totals: pa.Table) -> pa.Table:
        counts = _unpack_columns(totals.sort_by("bucket"), "is_common", "pages")
        return PageGroup(table, min_words).places(
            *counts, _flatten_list_column(totals, "counted_elsewhere")
        )

    def extract_texts(table: pa.Table, totals: pa.Table) -> pa.Table:
        return PageGroup(table, min_words).main_texts(totals)

    keys = aliased_columns(
        lot=group_key_sql,
        host=f"IF(host IS NULL, {page_hash_sql}, xxhash64(host))",
        groups="coalesce(groups, 1)",
        variant="xxhash64(lines, blocks)",
    )
    # All steps read the same columns with the same grouping, so they reuse one shuffle.
    content_cols = ("page_id", "url", "lines", "blocks.role", "blocks.place")
    grouped = parsed.select(*content_cols, "buckets", "host_bytes", *keys).groupBy(
        "lot"
    )
    duplicates = _find_cross_group_duplicates(
        grouped.applyInArrow(compute_digests, DIGESTS_SCHEMA)
    )
    cells_by_bucket = grouped.applyInArrow(compute_cells, CELLS_SCHEMA).groupBy(
        "host", "bucket"
    )
    overlaps = cells_by_bucket.applyInArrow(_flag_shared_cells, OVERLAPS_SCHEMA)
    overlaps = overlaps.unionByName(duplicates, allowMissingColumns=True)
    occurrences = grouped.cogroup(overlaps.groupBy("lot")).applyInArrow(
        count_occurrences, OCCURRENCES_SCHEMA
    )
    counts = occurrences.groupBy("host", "bucket").applyInArrow(
        _count_pages_per_substring, COUNTS_SCHEMA
    )
    counts = counts.unionByName(overlaps.drop("spread"), allowMissingColumns=True)
    stats = _aggregate_container_stats(
        grouped.cogroup(counts.groupBy("lot")).applyInArrow(
            compute_container_stats, CONTAINERS_SCHEMA
        )
    )
    output_schema = html_df.select("page_id", "url", lit("").alias("text")).schema
    return grouped.cogroup(stats.groupBy("lot")).applyInArrow(
        extract_texts, output_schema
    )


def _find_cross_group_duplicates(digests: DataFrame) -> DataFrame:
    """List each group's cross-group duplicates (``spread``) and those ``counted_elsewhere``."""
    window_sql = "OVER (PARTITION BY host, digest)"
    window_cols = aliased_columns(
        lots=f"count(*) {window_sql}",
        original=f"min(struct(variant, lot)) {window_sql}",
    )
    digest_aggs = aliased_columns(
        spread="collect_list(digest)",
        counted_elsewhere="collect_list(IF(original.lot = lot, NULL, digest))",
    )
    return (
        digests.select("*", *window_cols)
        .filter("lots > 1")
        .groupBy("lot")
        .agg(*digest_aggs)
    )


def _flag_shared_cells(taken: pa.Table) -> pa.Table:
    """For each group in one bucket, flag the cells that also occur in another group."""
    cells = [
        np.cumsum(deltas, dtype=np.uint32)
        for deltas in _iter_packed_arrays(taken, "gaps")
    ]
    offsets, cells = lengths_to_offsets(
        [len(group_cells) for group_cells in cells]
    ), np.concatenate(cells)
    order = argsort_hashes(cells)
    is_common = np.empty(len(cells), bool)
    is_first = _is_run_start(cells[order])
    is_common[order] = ~(is_first & np.r_[is_first[1:], True])
    packed_flags = _compress_column("is_common", is_common, offsets)
    return taken.select(["lot", "bucket"]).append_column("is_common", packed_flags)


def _count_pages_per_substring(sightings: pa.Table) -> pa.Table:
    """Compute host-level distinct page counts for each group's n-grams in one bucket."""
    sizes = [
        len(group_counts) for group_counts in _iter_packed_arrays(sightings, "pages")
    ]
    ngrams, page_counts, owners = _unpack_columns(
        sightings, "substrings", "pages", "owners"
    )
    order = np.lexsort([owners, ngrams])
    totals = np.empty_like(page_counts)
    run_ids = np.cumsum(_is_run_start(ngrams[order])) - 1
    is_counted = (owners[order] == 0) | _is_run_start(ngrams[order], owners[order])
    totals[order] = np.bincount(run_ids, page_counts[order] * is_counted)[run_ids]
    is_first = _is_run_start(np.arange(len(sizes)).repeat(sizes), ngrams)
    packed_counts = _compress_column(
        "pages",
        totals[is_first],
        lengths_to_offsets(is_first)[lengths_to_offsets(sizes)],
    )
    return sightings.select(["lot", "bucket"]).append_column("pages", packed_counts)


def _aggregate_container_stats(containers: DataFrame) -> DataFrame:
    """Return two rows per group: its ``places`` with host-level word counts, and the ``home``.

    ``home`` is the host's main container, the one with the most unique words. It may not occur in
    the group itself.
    """
    container_window = Window.partitionBy("host", "place")
    host_totals = {
        name: F.sum(name).over(container_window) for name in ("unique_words", "words")
    }
    group_aggs = aliased_columns(
        places="collect_list(struct(place, unique_words, words, shared, template))",
        home="max(struct(unique_words, -place AS precedence, words))",
    )
    group_stats = (
        containers.withColumns(host_totals).groupBy("host", "lot").agg(*group_aggs)
    )
    # Shuffle only each group's small summary row to the task that picks the host's main container.
    stack_sql = "stack(2, host, NULL, home, lot, places, NULL) AS (scope, places, home)"
    main_container_sql = "max(home) OVER (PARTITION BY scope) AS home"
    return group_stats.selectExpr("lot", stack_sql).selectExpr(
        "lot", "places", main_container_sql
    )


def _is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def _pack_by_bucket(buckets: np.ndarray, **arrays: np.ndarray) -> dict:
    """Pack each array into a compressed column with one row per run of equal ``buckets``."""
    offsets = np.r_[np.flatnonzero(_is_run_start(buckets)), len(buckets)]
    columns = {
        name: _compress_column(name, values, offsets) for name, values in arrays.items()
    }
    return {"bucket": buckets[offsets[:-1]].astype(np.int64)} | columns


def _compress_column(name: str, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack array slices into a binary column, byte-shuffling small integers to compress better."""
    values = values.astype(PACKED_DTYPES[name])
    value_bytes = values.view(np.uint8).reshape(-1, values.itemsize)
    order, strategy = (
        ("C", zlib.Z_DEFAULT_STRATEGY) if name in HASH_DTYPES else ("F", zlib.Z_RLE)
    )
    rows = []
    for start, end in pairwise(offsets):
        compressor = zlib.compressobj(strategy=strategy)
        rows.append(
            compressor.compress(value_bytes[start:end].tobytes(order))
            + compressor.flush()
        )
    return pa.array(rows, pa.binary())


def _iter_packed_arrays(table: pa.Table, name: str) -> Iterator[np.ndarray]:
    """Yield the decompressed array from each non-null row of a packed column."""
    dtype = np.dtype(PACKED_DTYPES[name])
    order = "C" if name in HASH_DTYPES else "F"
    for row in table[name].drop_null().to_pylist():
        value_bytes = np.frombuffer(zlib.decompress(row), np.uint8)
        yield value_bytes.reshape(-1, dtype.itemsize, order=order).ravel().view(dtype)


def _unpack_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Decompress each named column and concatenate its rows into one array."""
    return [
        np.concatenate(
            [np.empty(0, PACKED_DTYPES[name]), *_iter_packed_arrays(table, name)]
        )
        for name in names
    ]


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return table[name].combine_chunks().flatten().to_numpy()


def _parse_pages(pages: list[bytes]) -> list[list]:
    """Parse pages into lines, compressed for the shuffle, and each line's role and container."""
    parsed = [extract_text_blocks(page.decode(errors="replace")) for page in pages]
    return [
        [
            zlib.compress("\n".join(block[0] for block in page).encode())
            for page in parsed
        ],
        [[block[1:] for block in page] for page in parsed],
    ]


class PageGroup:
    """A group of pages from one host, each a list of blocks. Arrays have one element per block."""

    def __init__(self, group: pa.Table, min_words: int):
        # Sort so that block indices are the same in every step, regardless of input order.
        self._rows = group.sort_by("variant")
        self._groups = group["groups"][0].as_py()
        page_roles = self._rows["role"].combine_chunks()
        containers = _flatten_list_column(self._rows, "place")
        texts = map(zlib.decompress, self._rows["lines"].to_pylist())
        self._texts = [line for text in texts for line in text.splitlines()]
        self._roles = page_roles.flatten().to_numpy()
        self._marks = mix64((containers + 1).astype(np.uint64) * GOLDEN_GAMMA)
        self._place_hashes, self._places = np.unique(containers, return_inverse=True)
        self._page_bounds = lengths_to_offsets(
            pc.list_value_length(page_roles).to_numpy()
        )
        self._page_of = np.repeat(
            np.arange(len(page_roles)), np.diff(self._page_bounds)
        )
        self._min_words = min_words

    def digests(self) -> pa.Table:
        """Return the distinct page digests, or no rows if the host has only one group."""
        if self._groups == 1:
            return self._report(
                digest=np.empty(0, np.int64), variant=np.empty(0, np.int64)
            )
        digests, first_indices = np.unique(self._digests, return_index=True)
        return self._report(
            digest=digests, variant=self._rows["variant"].take(first_indices)
        )

    def cells(self) -> pa.Table:
        """Return the delta-encoded n-gram cells, or no rows if the host has only one group."""
        if self._groups == 1:
            return self._report(**_pack_by_bucket(np.empty(0), gaps=np.empty(0)))
        cells = np.sort(self._cells_of(self._substrings()[1]))
        cells = cells[_is_run_start(cells)]
        buckets = cells >> 32
        cells = cells.astype(np.uint32)
        deltas = np.where(_is_run_start(buckets), cells, cells - np.roll(cells, 1))
        return self._report(**_pack_by_bucket(buckets, gaps=deltas))

    def sightings(
        self, is_common: np.ndarray, duplicate_digests: np.ndarray
    ) -> pa.Table:
        """Count the distinct pages for each n-gram whose cell occurs in multiple groups."""
        if self._groups == 1:
            empty = np.empty(0)
            return self._report(
                **_pack_by_bucket(empty, substrings=empty, pages=empty, owners=empty)
            )
        starts, ngrams = self._substrings_in(is_common)
        digests, digest_ids = np.unique(self._digests, return_inverse=True)
        ngrams = np.r_[ngrams, np.full(len(digests), EMPTY_HASH)]
        page_ids = np.r_[digest_ids[self._page_at[starts]], np.arange(len(digests))]
        is_cross_group = np.isin(digests, duplicate_digests)
        order = np.argsort(
            page_ids + len(digests) * is_cross_group[page_ids], kind="stable"
        )
        order = order[argsort_hashes(ngrams[order])]
        order = order[_is_run_start(ngrams[order], page_ids[order])]
        ngrams = ngrams[order]
        owners = (digests * is_cross_group)[page_ids[order]]
        run_starts = np.flatnonzero(_is_run_start(ngrams, owners))
        ngrams = ngrams[run_starts]
        counts = np.diff(run_starts, append=len(order))
        buckets = self._buckets_of(ngrams)
        return self._report(
            **_pack_by_bucket(
                buckets, substrings=ngrams, pages=counts, owners=owners[run_starts]
            )
        )

    def places(
        self, is_common: np.ndarray, pages: np.ndarray, excluded_digests: np.ndarray
    ) -> pa.Table:
        """Compute shared-text statistics per container from host-level n-gram page counts.

        Word counts omit the pages in ``excluded_digests``, which are counted by another group.
        """
        digests, first_indices, digest_ids = np.unique(
            self._digests, return_index=True, return_inverse=True
        )
        page_counts = count_pages_sharing_ngram(
            self._stream, self._page_at, digest_ids, self._min_words
        )
        num_host_pages = len(digests)
        if self._groups > 1:
            starts, ngrams = self._substrings_in(is_common)
            totals = pages[np.unique(np.r_[ngrams, EMPTY_HASH], return_inverse=True)[1]]
            page_counts[starts], num_host_pages = totals[:-1], totals[-1]
        template_threshold = max(TEMPLATE_PAGES, TEMPLATE_SHARE * int(num_host_pages))
        is_shared, is_template = map(
            self._covered_from, (page_counts > 1, page_counts >= template_threshold)
        )
        is_canonical = np.isin(
            self._page_of, first_indices[~np.isin(digests, excluded_digests)]
        )
        word_counts = (
            self._words.counts * self._allowed_by_markup(is_shared) * is_canonical
        )
        order = np.argsort(self._places, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self._places))

        def collect_block_indices(mask: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(
                lengths_to_offsets(mask[order])[offsets], order[mask[order]]
            )

        return self._report(
            place=self._place_hashes,
            unique_words=row_sums((word_counts * ~is_shared)[order], offsets),
            words=row_sums(word_counts[order], offsets),
            shared=collect_block_indices(is_shared),
            template=collect_block_indices(is_template),
        )

    def main_texts(self, totals: pa.Table) -> pa.Table:
        """Return each page's unique text and quotations, omitting blocks excluded by markup."""
        pages = self._rows.select(["page_id", "url"])
        block_indices = np.arange(len(self._roles))
        if not len(block_indices):
            return pages.append_column("text", pa.repeat("", len(pages)))
        containers = pa.Table.from_struct_array(
            totals["places"].combine_chunks().flatten()
        )
        main_container = totals["home"].drop_null()[0].as_py()
        is_shared = np.isin(block_indices, _flatten_list_column(containers, "shared"))
        is_template = np.isin(
            block_indices, _flatten_list_column(containers, "template")
        )
        is_allowed = self._allowed_by_markup(is_shared)
        container_flags = self._kinds_of_place(
            is_allowed, containers.sort_by("place"), main_container
        )
        in_article, is_rotating, is_mostly_shared = container_flags
        # An article that is almost entirely template text is really a widely duplicated article.
        content_words, template_words = (
            self._page_words(in_article & mask) for mask in (~is_template, is_template)
        )
        is_quotation = in_article & (
            ~is_template | (template_words > 4 * content_words)
        )
        # Ads also rotate inside article markup. Text far longer than the rest counts as a reprint.
        is_ad = in_article & is_rotating & is_mostly_shared & ~is_template
        non_ad_words = self._page_words(is_quotation & ~is_ad)
        is_quotation &= ~is_ad | (self._place_words(is_ad) > 4 * non_ad_words)
        keep_mask = (~is_shared & ~is_rotating | is_quotation) & is_allowed
        lines = list(compress(self._texts, keep_mask))
        texts = [
            b"\n".join(lines[start:end])
            for start, end in pairwise(lengths_to_offsets(keep_mask)[self._page_bounds])
        ]
        return pages.append_column("text", pa.array(texts, pa.string()))

    def _report(self, **columns) -> pa.Table:
        """Build a table with the host and group keys followed by ``columns``."""
        num_rows = len(next(iter(columns.values())))
        keys = {key: pa.repeat(self._rows[key][0], num_rows) for key in ("host", "lot")}
        return pa.table(keys | columns)

    @cached_property
    def _words(self) -> TokenizedTexts:
        return TokenizedTexts(self._texts)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self._words.hashes()

    @cached_property
    def _digests(self) -> np.ndarray:
        """Each page's deduplication hash, computed without blocks marked up as boilerplate."""
        block_hashes = mix64(row_sums(self._hashes, self._words.bounds)) * (
            self._roles != BlockRole.FURNITURE
        )
        return row_sums(block_hashes, self._page_bounds).view(np.int64)

    @cached_property
    def _stream(self) -> np.ndarray:
        """All token hashes. Container markers delimit blocks so short ones can match in full."""
        boundaries = np.c_[self._words.bounds[:-1], self._words.bounds[1:]].ravel()
        return np.insert(self._hashes, boundaries, self._marks.repeat(2))

    @cached_property
    def _page_at(self) -> np.ndarray:
        """The page index of each position in the token stream."""
        return self._page_of.repeat(self._words.counts + 2)

    def _substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each ``min_words``-token n-gram within a single page."""
        hashes = window_hashes(self._stream, self._min_words)
        page_indices = self._page_at
        starts = np.flatnonzero(
            page_indices[: len(hashes)] == page_indices[self._min_words - 1 :]
        )
        return starts, hashes[starts]

    def _substrings_in(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter ``_substrings`` by a mask over the group's sorted, distinct cells."""
        starts, hashes = self._substrings()
        mask = mask[np.unique(self._cells_of(hashes), return_inverse=True)[1]]
        return starts[mask], hashes[mask]

    def _buckets_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map n-gram hashes to buckets, each sized to hold no more n-grams than a group can."""
        return (hashes >> 32) * self._rows["buckets"][0].as_py() >> 32

    def _cells_of(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each n-gram's bucket in the high 32 bits and its cell in the low 32 bits."""
        host_bytes, num_buckets = (
            self._rows[name][0].as_py() for name in ("host_bytes", "buckets")
        )
        cells_per_bucket = min(CELLS_PER_BYTE * host_bytes // num_buckets, 1 << 32)
        return (
            self._buckets_of(hashes) << 32
            | (hashes & 0xFFFFFFFF) * cells_per_bucket >> 32
        )

    def _covered_from(self, is_start: np.ndarray) -> np.ndarray:
        """Flag the blocks that are mostly covered by n-grams starting at the given positions."""
        starts = np.flatnonzero(is_start)
        word_counts = self._words.counts
        coverage = coverage_mask(starts, self._min_words, len(is_start)).astype(
            np.int64
        )
        return (
            row_sums(coverage, lengths_to_offsets(word_counts + 2)) - 2
            > word_counts / 2
        )

    def _allowed_by_markup(self, is_shared: np.ndarray) -> np.ndarray:
        """Flag candidate blocks, trusting article markup unless most unique text is outside it."""
        is_allowed = self._roles != BlockRole.FURNITURE
        for role in (BlockRole.MAIN, BlockRole.ARTICLE):
            is_inside = self._roles >= role
            outside_words = self._page_words(is_allowed & ~is_shared & ~is_inside)
            is_allowed &= is_inside | (4 * self._page_words(is_inside) <= outside_words)
        return is_allowed

    def _kinds_of_place(
        self, is_allowed: np.ndarray, containers: pa.Table, main_container: dict
    ) -> tuple[np.ndarray, ...]:
        """Return masks of the blocks in article, rotating and mostly shared containers."""
        shared_ratios, main_shared_ratio = (
            1 - np.asarray(stats["unique_words"]) / np.maximum(stats["words"], 1)
            for stats in (containers, main_container)
        )
        is_rotating = (shared_ratios > main_shared_ratio + ROTATING_SHARE)[self._places]
        is_mostly_shared = (shared_ratios >= 0.5)[self._places]
        in_article = is_allowed & (
            (self._roles >= BlockRole.MAIN) | ~is_mostly_shared & ~is_rotating
        )
        return (
            in_article,
            is_rotating & (self._page_words(in_article) > 0),
            is_mostly_shared,
        )

    def _page_words(self, mask: np.ndarray) -> np.ndarray:
        """For each block, count the words in the selected blocks on the same page."""
        return row_sums(self._words.counts * mask, self._page_bounds)[self._page_of]

    def _place_words(self, mask: np.ndarray) -> np.ndarray:
        """For each block, count the words in the selected blocks of the same page and container."""
        page_container_ids = np.unique(
            self._page_of << 32 | self._places, return_inverse=True
        )[1]
        return np.bincount(page_container_ids, self._words.counts * mask)[
            page_container_ids
        ]


def count_pages_sharing_ngram(
    tokens: np.ndarray,
    page_indices: np.ndarray,
    digest_ids: np.ndarray,
    ngram_size: int,
) -> np.ndarray:
    """Count the distinct pages that contain the n-gram starting at each position.

    Suffixes with a common prefix are adjacent in the suffix array. The count is 0 for an n-gram
    that occurs only once or would cross a page boundary.
    """
    page_ends = np.flatnonzero(np.diff(page_indices, append=-1)) + 1
    codes = pa.array(tokens).dictionary_encode().indices.to_numpy().astype(np.int64)
    # Append a unique separator to each page so that matches cannot cross page boundaries.
    codes = np.insert(codes + len(page_ends), page_ends, np.arange(len(page_ends)))
    page_ids = np.insert(digest_ids[page_indices], page_ends, 0)
    suffixes = build_suffix_array(codes)
    matches = np.arange(len(codes) - 1)
    for offset in range(ngram_size):
        matches = matches[
            codes[suffixes[matches] + offset] == codes[suffixes[matches + 1] + offset]
        ]
    intervals = np.tile(np.cumsum(np.diff(matches, prepend=-2) > 1), 2)
    match_starts = suffixes[np.r_[matches, matches + 1]]
    page_counts = np.zeros(len(codes), np.int64)
    page_counts[match_starts] = np.bincount(
        np.unique(intervals << 32 | page_ids[match_starts]) >> 32
    )[intervals]
    return page_counts[codes >= len(page_ends)]


def build_suffix_array(codes: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling (Larsson and Sadakane).

    ``codes`` must be below 2 ** 31. Each pass sorts only the suffixes that are still tied.
    """
    suffixes = np.arange(len(codes))
    tied = np.arange(len(codes))
    ranks, prefix_length = np.r_[codes + 1, 0], 1
    while len(tied):
        starts = suffixes[tied]
        keys = (
            ranks[starts] << 32 | ranks[np.minimum(starts + prefix_length, len(codes))]
        )
        order = np.argsort(keys)
        suffixes[tied] = starts = starts[order]
        is_first = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[starts] = np.maximum.accumulate(np.where(is_first[:-1], tied + 1, 0))
        tied = tied[~(is_first[:-1] & is_first[1:])]
        prefix_length = 2 * prefix_length
    return suffixes
