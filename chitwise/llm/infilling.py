"""Fill-in-the-middle texts: the middle of a document moves behind its end, so that a
model which reads from left to right learns to fill gaps.

A text is a run of n units, by default code points.  ``regexp_count`` gives n; a pattern
made for each row then takes prefix, middle and suffix in one match, with counted
possessive groups.  Java matches those in a loop, so long texts need no deep stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1024  # units counted at a time, so that no array of single units is built


def unit_count(text: Column, unit: str) -> Column:
    """How many matches of ``unit`` follow each other from the start of a text."""
    blocks = F.lit(rf"(?s)\G(?:{unit}){{{BLOCK}}}+")
    rest = F.regexp_replace(text, blocks, F.lit(""))
    return F.regexp_count(text, blocks).cast("long") * BLOCK + F.regexp_count(rest, F.lit(rf"(?s)\G(?:{unit})"))


def infilled(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    name: str = "infilled",
    seed: int = 1,
    moved_percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = ".",
) -> DataFrame:
    """Add ``name``: a struct of ``n`` (units), ``form``, ``output``, ``prefix_chars`` and
    ``middle_chars``.

    Two cuts, each anywhere from before the first unit to behind the last, are drawn from a
    hash of ``seed`` and the key, so that another seed cuts elsewhere and a rerun cuts at the
    same places.  ``moved_percent`` of the texts become ``psm`` (prefix, suffix, middle), or
    ``suffix_first_percent`` of those ``spm`` (suffix, prefix, middle), each part behind its
    mark.  The others stay ``plain``, and so do empty texts and texts that hold a mark; they
    have no lengths.  ``unit`` is a pattern that matches one character at least; what follows
    the last unit belongs to the suffix.

    A null text counts as empty and a null key as an empty one.  Rows with equal keys are
    cut by the same draws.  An earlier column ``name`` is replaced, all others are kept.
    Rows stay where they are: there is no shuffle.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.col("__whole")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(whole, F.lit(mark))
    drawn = docs.withColumn("__whole", F.coalesce(F.col(text).cast("string"), F.lit(""))).withColumns(
        {"__n": unit_count(whole, unit), "__draws": F.array(*draws)}
    )
    cuts = [F.col("__draws")[i] % (F.col("__n") + 1) for i in (0, 1)]
    form = (
        F.when((whole == "") | marked | (F.col("__draws")[2] % 100 >= moved_percent), "plain")
        .when(F.col("__draws")[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    planned = drawn.withColumns({"__first": F.least(*cuts), "__second": F.greatest(*cuts), "__form": form})

    def group(size: Column) -> Column:
        return F.concat(F.lit(f"((?:{unit}){{"), size.cast("string"), F.lit("}+)"))

    parts = F.concat(F.lit(r"(?s)\A"), group(F.col("__first")), group(F.col("__second") - F.col("__first")), F.lit(r"(.*)\z"))
    output = (
        F.when(F.col("__form") == "psm", F.regexp_replace(whole, parts, F.lit(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")))
        .when(F.col("__form") == "spm", F.regexp_replace(whole, parts, F.lit(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")))
        .otherwise(whole)
    )
    moved = planned.withColumn("__output", output)
    place = {mark: F.instr("__output", mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
    behind = F.when(F.col("__form") == "psm", place[SUFFIX]).when(F.col("__form") == "spm", place[MIDDLE])
    result = F.struct(
        F.col("__n").alias("n"),
        F.col("__form").alias("form"),
        F.col("__output").alias("output"),
        (behind - place[PREFIX] - len(PREFIX)).cast("long").alias("prefix_chars"),
        F.when(F.col("__form") != "plain", F.char_length("__output") - place[MIDDLE] - len(MIDDLE) + 1).cast("long").alias("middle_chars"),
    )
    return moved.withColumn(name, result).drop("__whole", "__n", "__draws", "__first", "__second", "__form", "__output")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    return (
        F.when(form == "psm", F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1"))
        .otherwise(output)
    )
