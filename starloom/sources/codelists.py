"""Code lists inside a SAS format file, parsed as a Spark job.

A list opens with ``value NAME`` or ``value $NAME`` and holds one
``CODE = 'LABEL'`` entry per line; it ends after an entry followed by ``;``
or at a line holding only ``;``. Codes are bare numbers or quoted text;
labels may carry padding and ``''`` for a quote. Text inside ``/* */``
comments, which may span lines, never forms entries.

Comments do not nest, and ``/*`` inside a quoted label opens none.

The file arrives as one row per line ``(file_name, line_no, line)``. Each
line's state (inside a comment? inside which list?) is the one that an earlier
line of its file has set last. It is carried down in blocks of lines, so files
parse in parallel and a long file is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import unquote_label

_ENTRY = r"^[ \t]*(?:'([^']*)'|([0-9]+))[ \t]*=[ \t]*'(.*)'[ \t]*(;)?[ \t]*$"
_HEADER = r"^[ \t]*(?i:value)[ \t]+\$?([A-Za-z0-9_]+)"

# Quoted text, which hides comment marks, or a comment up to its end or the line's.
_QUOTE_OR_COMMENT = r"('[^']*')|/\*(?:.*?\*/|.*$)"
# A line that ends inside a comment which it has opened itself.
_LEFT_OPEN = r"^(?:'[^']*'|'(?![^']*')|/\*.*?\*/|(?!/\*)[^'])*+/\*"


def _carry(lines: DataFrame, name: str, value: Column, block_rows: int) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the earlier lines of the same file.

    Blocks of ``block_rows`` lines pass on their last value, and windows run
    only within a block, so no task holds a whole file.
    """
    rows = lines.withColumn("_set", F.when(value.isNotNull(), F.struct("line_no", value.alias("v")))).withColumn(
        "_block", F.floor(F.col("line_no") / block_rows)
    )
    until_now = lambda part, order: Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file_name", "_block").agg(F.max("_set").alias("_last"))
    blocks = blocks.select("file_name", "_block", F.max("_last").over(until_now(["file_name"], "_block")).alias("_from"))
    last = F.coalesce(F.max("_set").over(until_now(["file_name", "_block"], "line_no")), F.col("_from"))
    return rows.join(blocks, ["file_name", "_block"]).withColumn(name, last["v"]).drop("_set", "_block", "_from")


def parse_code_lists(lines: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """One row per entry: ``file_name, line_no, format, code, label``.

    ``format`` is the list name without a leading ``$``, lower-cased;
    ``label`` is unescaped and stripped of spaces and tabs.
    """
    line = F.coalesce("line", F.lit(""))
    ends_at = F.instr(line, "*/")
    rest = F.when(ends_at > 0, F.substring(line, ends_at + 2, F.length(line))).otherwise("")
    outside = lambda text: F.regexp_replace(text, _QUOTE_OR_COMMENT, "$1")
    # Whether the next line starts in a comment, for a line that starts outside or inside one.
    opened, stays = line.rlike(_LEFT_OPEN), (ends_at == 0) | rest.rlike(_LEFT_OPEN)
    read = lines.select("file_name", "line_no", outside(line).alias("_out"), outside(rest).alias("_in"), opened.alias("_opened"), stays.alias("_stays"))
    decided = F.when(F.col("_opened") | ~F.col("_stays"), F.col("_opened"))  # else the state passes through
    code = _carry(read, "_comment", decided, block_rows).select(
        "file_name", "line_no", F.when(F.coalesce("_comment", F.lit(False)), F.col("_in")).otherwise(F.col("_out")).alias("_code")
    )
    # A header opens its list, an end closes it: the last of them says where an entry belongs.
    header = F.nullif(F.lower(F.regexp_extract("_code", _HEADER, 1)), F.lit(""))
    is_entry = F.col("_code").rlike(_ENTRY)
    ends = (is_entry & (F.regexp_extract("_code", _ENTRY, 4) == ";")) | F.col("_code").rlike(r"^[ \t]*;[ \t]*$")
    entries = _carry(code, "format", F.coalesce(header, F.when(ends, F.lit(""))), block_rows).where(is_entry & (F.col("format") != ""))
    code_value = F.coalesce(F.nullif(F.regexp_extract("_code", _ENTRY, 2), F.lit("")), F.regexp_extract("_code", _ENTRY, 1))
    label = unquote_label(F.regexp_extract("_code", _ENTRY, 3))
    return entries.select("file_name", "line_no", "format", code_value.alias("code"), label.alias("label"))
