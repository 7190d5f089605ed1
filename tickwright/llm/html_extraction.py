"""Extract the main text of web pages by diffing each page against the page with the closest URL.

Pages with adjacent URLs on a host are assumed to share a template, so their longest common
subsequence (LCS) of lines is boilerplate. Pairing sorts only the URLs, using sampled range
partitions, so even a very large host is spread across all tasks. Each page is then joined to the
line hashes of at most two neighbours.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, explode, lit, struct

from tickwright.llm.arrays import Batches, iter_slices, decode_strings
from tickwright.llm.html_lines import (
    ARTICLE_ELEMENT,
    MAIN_ELEMENT,
    NAMED_ARTICLE,
    UNDECLARED,
    Line,
    parse_page_lines,
)
from tickwright.llm.tables import deduplicate_by_id, with_exclusive_prefix_sum
from tickwright.llm.url_filter import url_host, url_path

SLICE_BYTES = 1 << 20


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return the ``url``, article ``text`` and ``n_shared_lines`` removed for each ``page_id``.

    Text blocks are joined with a single space and never truncated. Null or empty ``html`` yields
    empty text. A page with no host, or the only page on its host, is extracted from markup alone.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.

    Pages are parsed twice, once for hashes and once for lines, to avoid materializing them.
    """
    columns = [
        col("page_id").cast("long"),
        *(col(c).cast("string") for c in ("url", "html")),
    ]
    pages = deduplicate_by_id(pages.select(*columns), "page_id")
    page_hashes = pages.mapInArrow(_hash_page_lines, "other_id long, hashes binary")
    neighbour = struct("side", "other_path", "hashes")
    grouped = (
        _find_adjacent_pages(pages).join(page_hashes, "other_id").groupBy("page_id")
    )
    neighbours = grouped.agg(array_sort(collect_list(neighbour)).alias("neighbours"))
    parsed = pages.mapInArrow(
        _serialize_page_lines, "page_id long, url string, lines binary"
    )
    paired = parsed.join(neighbours, "page_id", "left").withColumn(
        "path", url_path(col("url"))
    )
    return paired.mapInArrow(
        _extract_batches, "page_id long, url string, text string, n_shared_lines long"
    )


def extract_main_lines(
    lines: Sequence[Line], neighbours: Sequence[np.ndarray]
) -> tuple[list[Line], int]:
    """Return the article lines and the number of shared template lines removed.

    Diffing cannot detect boilerplate whose text varies between pages, such as adverts and
    comments. Those lines are filtered out afterwards based on their markup.
    """
    is_content = _article_markup_mask(lines)
    is_template, hashes = np.zeros(len(lines), bool), line_hashes(lines)
    is_prose = is_content & np.array([line.prose for line in lines], bool)
    for neighbour_hashes in neighbours:
        is_shared = lcs_mask(hashes, neighbour_hashes)
        # A neighbour that shares no lines, or the whole article, cannot identify the template.
        if (
            is_shared.any()
            and ((is_prose if is_prose.any() else is_content) & ~is_shared).any()
        ):
            is_template = is_shared & ~_body_text_mask(lines, is_content, is_shared)
            break
    main_lines = [lines[i] for i in np.flatnonzero(is_content & ~is_template)]
    return _trim_bare_text(_drop_trailing_records(main_lines)), int(is_template.sum())


def line_hashes(lines: Sequence[Line]) -> np.ndarray:
    """Hash each line's text and boilerplate flag into the key used for alignment."""
    hashes = [
        xxhash.xxh3_64_intdigest(line.text.encode(), line.furniture) for line in lines
    ]
    return np.array(hashes, "<u8")


def lcs_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the elements of ``left`` in an LCS, using linear space (Hirschberg)."""
    mask = np.isin(left, right, kind="sort")
    left, right = left[mask], right[np.isin(right, left, kind="sort")]
    if len(left) > 1 and not np.array_equal(left, right):
        head, tail = np.array_split(left, 2)
        split = np.argmax(
            _lcs_lengths(head, right) + _lcs_lengths(tail[::-1], right[::-1])[::-1]
        )
        half_masks = lcs_mask(head, right[:split]), lcs_mask(tail, right[split:])
        mask[np.flatnonzero(mask)] = np.concatenate(half_masks)
    return mask


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the LCS length of ``left`` with every prefix of ``right``, using bit-parallel rows."""
    row = all_ones = (1 << len(right)) - 1
    for value in left:
        matches = row & int.from_bytes(
            np.packbits(right == value, bitorder="little"), "little"
        )
        row = ((row + matches) | (row - matches)) & all_ones
    deltas = np.frombuffer(
        (row ^ all_ones).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.cumsum(
        [0, *np.unpackbits(deltas, count=len(right), bitorder="little").tolist()]
    )


def _article_markup_mask(lines: Sequence[Line]) -> np.ndarray:
    """Flag the lines with the strongest article markup, excluding boilerplate and link lists."""
    is_content = [
        not line.furniture
        and (not line.link or (line.prose and line.article == ARTICLE_ELEMENT))
        for line in lines
    ]
    levels = np.array(
        [line.article if keep else -1 for line, keep in zip(lines, is_content)], int
    )
    best_level = levels.max(initial=UNDECLARED)
    sizes = np.array([len(line.text) for line in lines], int)
    if (
        best_level == NAMED_ARTICLE
        and sizes[levels == best_level].sum() < sizes[levels == UNDECLARED].sum() / 4
    ):
        # A class such as "post-date" matches the keywords but holds too little text to be the article.
        best_level = UNDECLARED
    return levels >= best_level


def _drop_trailing_records(lines: list[Line]) -> list[Line]:
    """Drop unmarked comments and teasers: blocks with a repeated DOM path after the largest block.

    Sections, tables and blocks of a declared article naturally repeat a path, so they are kept.
    """
    if not lines or lines[0].article >= MAIN_ELEMENT:
        return lines
    largest_block = _find_largest_block(lines)
    body_line = next(line for line in lines if line.container == largest_block)
    body_end = (
        max(i for i, line in enumerate(lines) if line.shape == body_line.shape) + 1
    )
    shape_counts = Counter(
        shape
        for shape, _ in {(line.shape, line.container) for line in lines[body_end:]}
    )

    def should_keep(line: Line) -> bool:
        is_declared = min(line.article, body_line.article) > UNDECLARED
        return is_declared or line.structured or shape_counts[line.shape] == 1

    return [*lines[:body_end], *filter(should_keep, lines[body_end:])]


def _find_largest_block(lines: Iterable[Line]) -> int:
    sizes: Counter[int] = Counter()
    for line in lines:
        sizes[line.container] += len(line.text)
    return max(sizes, key=sizes.get)


def _trim_bare_text(lines: list[Line]) -> list[Line]:
    """Trim leading and trailing non-prose text from an undeclared article that is mostly prose."""
    prose_indices = [
        i for i, line in enumerate(lines) if line.prose or line.article > UNDECLARED
    ]
    if 2 * sum(len(lines[i].text) for i in prose_indices) <= sum(
        len(line.text) for line in lines
    ):
        return lines
    prose_blocks = {lines[i].container for i in prose_indices}
    prose_range = range(prose_indices[0], prose_indices[-1])
    return [
        line
        for i, line in enumerate(lines)
        if i in prose_range or line.container in prose_blocks
    ]


def _body_text_mask(
    lines: Sequence[Line], is_content: np.ndarray, is_shared: np.ndarray
) -> np.ndarray:
    """Flag the article's body paragraphs, which are kept even if the neighbour shares them.

    These are in a declared article or in the block with the most unshared text. If that block
    holds all of the page's content, only paragraphs between its unshared lines are included.
    """
    body_block = _find_largest_block(
        lines[i] for i in np.flatnonzero(is_content & ~is_shared)
    )
    in_body = is_content & np.array([line.container == body_block for line in lines])
    first, last = np.flatnonzero(in_body & ~is_shared)[[0, -1]]
    if lines[first].article == UNDECLARED and not (is_content & ~in_body).any():
        in_body[:first] = in_body[last:] = False
    in_article = np.array([line.article == ARTICLE_ELEMENT for line in lines])
    return (
        is_content & (in_body | in_article) & np.array([line.prose for line in lines])
    )


def _find_adjacent_pages(pages: DataFrame) -> DataFrame:
    """Pair each page with the previous and next page on its host, ordered by path."""
    url = col("url")
    urls = pages.select(
        url_host(url).alias("host"), url_path(url).alias("path"), "page_id"
    )
    ranked = with_exclusive_prefix_sum(
        urls.filter(col("host") != ""), urls.columns, lit(1), "rank"
    )
    exploded = ranked.withColumn("side", explode(lit([-1, 1])))
    lookup_keys = exploded.select(
        "page_id", "side", "host", (col("rank") + col("side")).alias("rank")
    )
    neighbours = ranked.withColumnsRenamed(
        {"page_id": "other_id", "path": "other_path"}
    )
    return lookup_keys.join(neighbours, ["host", "rank"]).drop("host", "rank")


def _parse_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, list[list[Line]]]]:
    for batch in batches:
        for row_slice in iter_slices(batch["html"], SLICE_BYTES):
            yield batch[row_slice], [
                parse_page_lines(html)
                for html in decode_strings(batch["html"][row_slice])
            ]


def _hash_page_lines(batches: Batches) -> Batches:
    for batch, pages in _parse_batches(batches):
        hashes = [line_hashes(lines).tobytes() for lines in pages]
        yield pa.record_batch({"other_id": batch["page_id"], "hashes": hashes})


def _serialize_page_lines(batches: Batches) -> Batches:
    compress = zstandard.ZstdCompressor().compress
    for batch, pages in _parse_batches(batches):
        compressed = [
            compress(json.dumps(lines, ensure_ascii=False).encode()) for lines in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "lines", pa.array(compressed)
        )


def _extract_batches(batches: Batches) -> Batches:
    decompress = zstandard.ZstdDecompressor().decompress

    def extract_page(page: dict) -> tuple[str, int]:
        lines = [Line(*fields) for fields in json.loads(decompress(page["lines"]))]
        neighbours = page["neighbours"] or []
        neighbours.sort(
            key=lambda n: -len(commonprefix([page["path"], n["other_path"]]))
        )
        main_lines, n_shared = extract_main_lines(
            lines, [np.frombuffer(n["hashes"], "<u8") for n in neighbours]
        )
        return " ".join(line.text for line in main_lines), n_shared

    for batch in batches:
        for row_slice in iter_slices(batch["lines"], SLICE_BYTES):
            texts, shared_counts = zip(*map(extract_page, batch[row_slice].to_pylist()))
            key_columns = {name: batch[name][row_slice] for name in ("page_id", "url")}
            yield pa.record_batch(
                key_columns | {"text": texts, "n_shared_lines": shared_counts}
            )
