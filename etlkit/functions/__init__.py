"""Column expressions used by the jobs. All but ``json_fields`` run inside the JVM."""

from etlkit.functions.casting import (accepts_bigint, accepts_double, accepts_int,
                                      accepts_timestamp, lenient_float, lenient_int)
from etlkit.functions.jsonfields import json_fields, json_number, nested_schema
from etlkit.functions.numeric import (compact_number, kelvin_to_celsius, months_to_years,
                                      range_bucket, threshold_class)
from etlkit.functions.text import STATUS_CODES, concat_label, lowercase, recode
from etlkit.functions.timefmt import (epoch_to_timestamp, format_utc, truncate_seconds,
                                      utc_date)

__all__ = [
    "accepts_bigint", "accepts_double", "accepts_int", "accepts_timestamp",
    "lenient_float", "lenient_int", "json_fields", "json_number", "nested_schema",
    "compact_number", "kelvin_to_celsius", "months_to_years", "range_bucket",
    "threshold_class", "STATUS_CODES", "concat_label", "lowercase", "recode",
    "epoch_to_timestamp", "format_utc", "truncate_seconds", "utc_date",
]
