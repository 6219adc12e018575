"""Sources and sinks: landed delimited files, object URIs and prediction reports."""
from tabforest.sources.landed import (
    data_lines,
    latest_delivery,
    read_delimited,
    read_object_uri,
    select_input_files,
)

__all__ = [
    "data_lines",
    "latest_delivery",
    "read_delimited",
    "read_object_uri",
    "select_input_files",
]
