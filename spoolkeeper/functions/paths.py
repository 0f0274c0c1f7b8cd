"""Column expressions over file paths. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a spool path may contain; anything else (including any
# non-ASCII character) makes the file ineligible.
PATH_CHARS_RE = r"[^a-zA-Z0-9/:._-]"
# The directory text between a spool directory and a file name.
DATE_DIR_RE = r"^/20[0-9]{2}/[0-9]{2}/[0-9]{2}/$"


def clean_path(path: Column) -> Column:
    """Lexically clean a path: drop '.' and empty elements, resolve '..'.

    Follows the usual rules: '..' removes the previous element, '..' at the
    root of an absolute path is dropped, and leading '..' of a relative path
    is kept. An empty result is '/' for absolute paths and '.' otherwise.
    """
    is_abs = path.startswith("/")
    parts = F.split(path, "/")

    def step(acc: Column, x: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        pop = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when((x == "") | (x == "."), acc)
            .when(
                x == "..",
                F.when(F.size(acc) == 0, F.when(is_abs, acc).otherwise(F.array_append(acc, x)))
                .when(last == "..", F.array_append(acc, x))
                .otherwise(pop),
            )
            .otherwise(F.array_append(acc, x))
        )

    stack = F.aggregate(parts, F.array().cast("array<string>"), step)
    joined = F.array_join(stack, "/")
    return (
        F.when(path.isNull(), F.lit(None))
        .when(is_abs, F.concat(F.lit("/"), joined))
        .when(F.size(stack) == 0, F.lit("."))
        .otherwise(joined)
    )


def base_name(path: Column) -> Column:
    """Final path element."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def last_extension(path: Column) -> Column:
    """Suffix of the final element from its last '.', or '' without one."""
    return F.regexp_extract(path, r"(\.[^./]*)$", 1)


def file_stem(path: Column) -> Column:
    """Final element without its last extension."""
    name = base_name(path)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def segment_from_end(path: Column, n: int) -> Column:
    """The n-th '/'-separated element counted from the end (1 = file name)."""
    return F.try_element_at(F.split(path, "/"), F.lit(-n))
