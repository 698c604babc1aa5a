"""Exact de-duplication by content-defined chunks: texts are equal when their lists of chunk identifiers are.

A text, freed of white space, is cut where its own content says so: at the first punctuation mark after a least
number of characters. Equal texts are therefore cut alike, and texts that share long parts share most chunks.
Every chunk gets an identifier. All distinct chunks are shuffled once, which verifies that no identifier stands
for two contents. From then on documents are compared and moved as short lists of identifiers only.

Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.llm.common import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Chunks of 500 to 4,000 characters that end at a punctuation mark; without one, the longest that fits.
CHUNK = r"(?s).{499,3999}?\p{P}|.{1,4000}"


def without_space(text: Column) -> Column:
    """The text without any ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, attempt: int) -> Column:
    """128 bits that name a chunk, by two differently seeded hashes; another attempt gives other names."""
    return F.struct(F.xxhash64(F.lit(2 * attempt), chunk).alias("high"),
                    F.xxhash64(F.lit(2 * attempt + 1), chunk).alias("low"))


def names_are_unique(texts: DataFrame, name: Callable[[Column], Column]) -> bool:
    """Whether every identifier stands for one content among all chunks of ``texts`` (column ``_text``)."""
    distinct = (texts.select(F.explode(chunks(F.col("_text"))).alias("_chunk"))
                .select(name(F.col("_chunk")).alias("_name"), "_chunk").distinct())
    return distinct.groupBy("_name").count().where("count > 1").isEmpty()


def copy_groups(docs: DataFrame, id_column: str = "doc_id", column: str = "text",
                digests: Sequence[Callable[[Column], Column]] = (),
                name_chunk: Callable[[Column, int], Column] = identifier) -> DataFrame:
    """Group the documents whose texts are equal but for white space, and choose one of each group to stay.

    Returns one row per row of ``docs``: its id, ``keep_id``, ``group_size`` and ``kept``. The text with the most
    characters stays, white space included, then the one with the smallest id. ``digests`` are functions of the
    text without white space that give further columns.

    NULL texts, empty texts and texts of white space alone form one group. Of rows repeated under one id, one is
    kept. A NULL id comes before others in ties. An empty table gives an empty result. Other columns are left out,
    so their names can't clash. ``name_chunk`` names a chunk for a given attempt; should a name ever stand for two
    contents, the next attempt names all chunks anew.
    """
    texts = docs.select(F.col(id_column).alias("_id"), F.char_length(F.coalesce(column, F.lit(""))).alias("_length"),
                        without_space(F.col(column)).alias("_text"))
    attempt = 0
    while not names_are_unique(texts, lambda chunk: name_chunk(chunk, attempt)):
        attempt += 1
    recipe = F.transform(chunks(F.col("_text")), lambda chunk: name_chunk(chunk, attempt))
    further = [digest(F.col("_text")) for digest in digests]
    # Row numbers are drawn once and written, so they stay the same when a later task is repeated.
    rows = written(texts.select("_id", "_length", recipe.alias("_recipe"), *further,
                                F.monotonically_increasing_id().alias("_row")), "chunk-recipes")
    first = F.min(F.struct(-F.col("_length"), "_id", "_row")).alias("_first")
    groups = rows.groupBy("_recipe").agg(first, F.count(F.lit(1)).alias("group_size"))
    carried = [c for c in rows.columns if not c.startswith("_")]
    return rows.join(groups, "_recipe").select(
        F.col("_id").alias(id_column), F.col("_first._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_first._row")).alias("kept"), *carried)
