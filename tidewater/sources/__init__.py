"""Sources and sinks: Parquet tables, delimited and JSON files, block files,
pickled uploads, and the report writers."""

from tidewater.sources.blocks import (
    TRACK_KEYS,
    blocks_as_maps,
    blocks_with_keys,
    explode_blocks,
    parse_block_files,
    read_block_files,
    read_block_text,
)
from tidewater.sources.files import read_delimited, read_json_records
from tidewater.sources.pickles import decode_records, decode_review_dumps
from tidewater.sources.tables import read_current, read_table, replace_table

__all__ = [
    "TRACK_KEYS", "blocks_as_maps", "blocks_with_keys", "decode_records",
    "decode_review_dumps", "explode_blocks", "parse_block_files", "read_block_files",
    "read_block_text",
    "read_current", "read_delimited", "read_json_records", "read_table", "replace_table",
]
