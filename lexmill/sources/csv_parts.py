"""CSV record grammar and parallel splitting of large files at record boundaries.

A quote starts a quoted field only at the beginning of a field, and only if it is closed just before a comma or the end
of a record. Any other quote, as in ``5" nail``, is literal text. Whether a line break ends a record therefore depends
on unbounded context in both directions.

Splitting takes two passes, as in Ge et al. (2019). First, each block of a file is scanned independently under both
possible start states: between records and inside quotes. The per-block summaries are then chained in file order to
resolve the actual state.
"""

import io
import re
from collections.abc import Sequence
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.plans.staging import checkpoint
from lexmill.sources.files import FileTree

PART_BYTES = 8 * 2**20

# These patterns behave the same in Java and Python, so the parser and the splitter share them.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_END_OF_INPUT = r"(?![\s\S])"
_RECORD_END = rf"(?:\r?\n|{_END_OF_INPUT})"
_CLOSING_QUOTE = rf'"(?=,|{_RECORD_END})'
_UNQUOTED_FIELD = r"(?:[^,\r\n]++|\r(?!\n))*+"
QUOTED_FIELD = rf'"{_QUOTED_CONTENT}{_CLOSING_QUOTE}'
FIELD = rf"(?>{QUOTED_FIELD}|{_UNQUOTED_FIELD})"
RECORD = rf"({FIELD}(?:,{FIELD})*+){_RECORD_END}"

# Matches any field except one whose opening quote is still unclosed at the end of the block.
_UNAMBIGUOUS_FIELD = (
    rf'(?>{QUOTED_FIELD}|(?!"{_QUOTED_CONTENT}{_END_OF_INPUT}){_UNQUOTED_FIELD})'
)
_UNAMBIGUOUS_FIELDS_RE = re.compile(rf"(?:{_UNAMBIGUOUS_FIELD}(?:,|\r?\n))*+".encode())
_RECORD_TAIL_RE = re.compile(rf"(?:,{_UNAMBIGUOUS_FIELD})*+\r?\n".encode())
_QUOTED_TAIL_RE = re.compile(rf"{_QUOTED_CONTENT}({_CLOSING_QUOTE})?".encode())


class BlockScan(NamedTuple):
    """Summary of the lines that start in one block, scanned in isolation. ``first_line`` is None if there are none."""

    first_line: int | None = None
    has_text: bool = False
    # If the block starts between records: whether it ends after an unclosed quote that may start a quoted field.
    opens: bool = False
    # If the block starts inside quotes: whether they close properly (None if undetermined), the offset of the next
    # record if known, and whether the block ends inside the same or another quoted field.
    closes: bool | None = None
    next_record: int | None = None
    stays_open: bool = True


_BLOCK_SCAN_SCHEMA = "first_line long, has_text boolean, opens boolean, closes boolean, next_record long, stays_open boolean"


def read_csv_parts(tree: FileTree, part_bytes: int = PART_BYTES) -> DataFrame:
    """Read every file in parts of about ``part_bytes``, as ``path``, ``modified_at``, ``part_no`` and ``content``.

    Parts are split at record boundaries, and part 0 contains the first record. They are scanned and read in parallel.
    """
    small_files = (
        tree.whole_files()
        .where(F.col("size") <= part_bytes)
        .withColumn("part_no", F.lit(0))
    )
    block_starts = F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.col("size") - 1, F.lit(part_bytes).cast("long")
        )
    )
    blocks = tree.files.where(F.col("size") > part_bytes).withColumn(
        "start", block_starts
    )
    scans = tree.map_ranges(
        blocks.withColumn("stop", F.least(F.col("start") + part_bytes, "size")),
        scan_block,
        _BLOCK_SCAN_SCHEMA,
    )
    large_file_splits = scans.groupBy("path").applyInArrow(
        _compute_file_splits, small_files.schema
    )
    return tree.read(checkpoint(small_files.union(large_file_splits))).select(
        "path", "modified_at", "part_no", "content"
    )


def scan_block(file: BinaryIO, start: int, stop: int) -> BlockScan:
    """Scan the complete lines that begin in the byte range ``[start, stop)``."""
    reader = io.BufferedReader(file)
    reader.seek(max(0, start - 1))
    if start and not reader.readline(stop - start).endswith(b"\n"):
        return BlockScan()
    first_offset = reader.tell()
    lines = reader.read(stop - 1 - first_offset) + reader.readline()

    def ends_in_quotes(pos: int) -> bool:
        return _UNAMBIGUOUS_FIELDS_RE.match(lines, pos).end() < len(lines)

    scan = BlockScan(
        first_offset, bool(re.search(rb"[^\r\n]|\r(?!\n)", lines)), ends_in_quotes(0)
    )
    quoted_tail = _QUOTED_TAIL_RE.match(lines)
    if not quoted_tail[1]:
        return scan if quoted_tail.end() == len(lines) else scan._replace(closes=False)
    record_tail = _RECORD_TAIL_RE.match(lines, quoted_tail.end())
    return scan._replace(
        closes=True,
        next_record=record_tail and first_offset + record_tail.end(),
        stays_open=ends_in_quotes(quoted_tail.end()),
    )


def find_split_offsets(scans: Sequence[BlockScan]) -> list[int]:
    """Return a file's split offsets from its ordered block scans: 0, then at most one per block after the first text."""
    resolving_scans = accumulate(
        reversed(scans),
        lambda acc, scan: acc if scan.closes is None else scan,
        initial=BlockScan(),
    )
    offsets = {0}
    quote_pending = False
    seen_text = False
    for scan, resolving_scan in zip(scans, reversed(list(resolving_scans))):
        in_quotes = quote_pending and resolving_scan.closes
        offset = scan.next_record if in_quotes else scan.first_line
        if seen_text and offset is not None:
            offsets.add(offset)
        quote_pending = scan.stays_open if in_quotes else scan.opens
        seen_text = seen_text or scan.has_text
    return sorted(offsets)


def _compute_file_splits(blocks: pa.Table) -> pa.Table:
    """Compute one file's splits in a single task. The input is a few bytes per block, or a few megabytes per terabyte."""
    offsets = find_split_offsets(
        [
            BlockScan(**scan)
            for scan in blocks.sort_by("start").select(BlockScan._fields).to_pylist()
        ]
    )
    file_metadata = blocks.select(["path", "modified_at", "size"]).take(
        [0] * len(offsets)
    )
    part_numbers = pa.array(range(len(offsets)), pa.int32())
    splits = {
        "start": offsets,
        "stop": [*offsets[1:], blocks["size"][0].as_py()],
        "part_no": part_numbers,
    }
    return pa.table(
        dict(zip(file_metadata.column_names, file_metadata.columns)) | splits
    )
