"""Column expressions used by the jobs; all run inside the JVM."""
from ratefold.functions.ids import canonical_id
from ratefold.functions.jsontext import (
    is_json_array_or_scalar,
    json_elements_as_text,
    json_value,
    parse_whole_json,
)
from ratefold.functions.text import (
    basename_before_first_dot,
    cleansed_basename,
    contains_ignore_case,
    first_path_segment,
    split_part,
)
from ratefold.functions.timeutil import minutes_between

__all__ = [
    "basename_before_first_dot",
    "canonical_id",
    "cleansed_basename",
    "contains_ignore_case",
    "first_path_segment",
    "is_json_array_or_scalar",
    "json_elements_as_text",
    "json_value",
    "minutes_between",
    "parse_whole_json",
    "split_part",
]
