"""String helpers: file basenames, split parts, case-insensitive containment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def basename_before_first_dot(name: Column) -> Column:
    """File name up to its first dot: 'a_b.json.gz' -> 'a_b'."""
    return F.substring_index(name, ".", 1)


def cleansed_basename(name: Column) -> Column:
    """Basename with every character that is not a Unicode letter, digit or '_'
    replaced by '_', one for one (lengths stay equal)."""
    return F.regexp_replace(basename_before_first_dot(name), r"[^\p{L}\p{Nd}_]", "_")


def split_part(text: Column, delimiter: str, n: int) -> Column:
    """1-based part of ``text`` split on ``delimiter``; '' when out of range."""
    return F.split_part(text, F.lit(delimiter), F.lit(n))


def contains_ignore_case(text: Column, part: Column) -> Column:
    """``part`` occurs in ``text`` ignoring case."""
    return F.contains(F.lower(text), F.lower(part))


def first_path_segment(path: Column) -> Column:
    """'kestrel_health/rates/x.csv' -> 'kestrel_health'."""
    return F.split_part(path, F.lit("/"), F.lit(1))
