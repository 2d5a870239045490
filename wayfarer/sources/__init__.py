"""Readers and writers for the raw inputs and the stage outputs."""

from wayfarer.sources.tables import (
    INPUT_SCHEMAS,
    RAW_INPUTS,
    load_outputs,
    read_csv_table,
    read_input,
    read_inputs,
    write_table,
)

__all__ = [
    "INPUT_SCHEMAS",
    "RAW_INPUTS",
    "load_outputs",
    "read_csv_table",
    "read_input",
    "read_inputs",
    "write_table",
]
