"""Readers with declared schemas."""

from cartlift.sources.receipts import (
    RECEIPT_LINES_SCHEMA,
    Tables,
    candidate_list,
    read_candidate_lists,
    read_menu_products,
    read_receipt_csv,
    read_receipt_lines,
)
from cartlift.sources.exports import POS_EXPORTS_SCHEMA, LANDED_TEXT_SCHEMA, read_pos_exports, read_landed_csv

__all__ = [
    "RECEIPT_LINES_SCHEMA",
    "POS_EXPORTS_SCHEMA",
    "LANDED_TEXT_SCHEMA",
    "Tables",
    "candidate_list",
    "read_candidate_lists",
    "read_menu_products",
    "read_receipt_csv",
    "read_receipt_lines",
    "read_pos_exports",
    "read_landed_csv",
]
