"""Expressions for the metadata fields of library files."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, to_json


def build_patch_body(field_name: Column, field_value: Column) -> Column:
    """Build the JSON body that updates one field. Using a map preserves a null value as JSON ``null``."""
    return to_json(create_map(field_name, field_value))
