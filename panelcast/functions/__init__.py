"""Column builders: native Spark expressions for cleaning and labelling."""

from panelcast.functions.labels import classify_by_substring, effect_sentence, map_labels
from panelcast.functions.numeric import effect_size, is_finite, nan_to_null, nonfinite_to_null
from panelcast.functions.text import (
    date_status,
    iso_date,
    lead_year,
    pad_code,
    parent_code,
    parse_dirty_number,
    split_header,
    year_from_date,
    year_from_text,
)

__all__ = [
    "classify_by_substring",
    "date_status",
    "effect_sentence",
    "effect_size",
    "is_finite",
    "iso_date",
    "lead_year",
    "map_labels",
    "nan_to_null",
    "nonfinite_to_null",
    "pad_code",
    "parent_code",
    "parse_dirty_number",
    "split_header",
    "year_from_date",
    "year_from_text",
]
