"""Sources and sinks: table and text readers, the catalog and feed loaders,
their validators, and the text and table writers of the reports."""

from blotter.sources.catalog import (
    CATALOG_FIELDS,
    drop_empty_lines,
    extract_codes,
    load_codes,
    parse_code_lines,
    validate_code_lines,
)
from blotter.sources.feed import (
    INCIDENT_FIELDS,
    latest_deliveries,
    load_incidents,
    parse_incident_lines,
    typed_incidents,
    validate_incident_lines,
)
from blotter.sources.sinks import (
    read_partitioned_lines,
    write_lines,
    write_table,
)
from blotter.sources.tables import read_table
from blotter.sources.text import read_lines

__all__ = [
    "CATALOG_FIELDS",
    "INCIDENT_FIELDS",
    "drop_empty_lines",
    "extract_codes",
    "latest_deliveries",
    "load_codes",
    "load_incidents",
    "parse_code_lines",
    "parse_incident_lines",
    "read_lines",
    "read_partitioned_lines",
    "read_table",
    "typed_incidents",
    "validate_code_lines",
    "validate_incident_lines",
    "write_lines",
    "write_table",
]
