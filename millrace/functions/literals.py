"""Literals of nested types."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict of any size. Catalyst parses it only once."""
    return from_json(lit(json.dumps(value)), data_type)


def translate(column: str, mapping: dict, value_type: str = "string") -> Column:
    """Look up a string column in a small mapping, returning null for missing keys."""
    return collection_literal(mapping, f"map<string,{value_type}>")[col(column)]
