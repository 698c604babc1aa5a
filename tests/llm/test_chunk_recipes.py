"""Exact copies by chunk recipes against plain grouping of texts."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from regiostat.llm import chunk_recipes
from tests.llm.conftest import prose


def plain_groups(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {doc_id: (min(group)[1], len(group), min(group)[1] == doc_id)
            for group in groups.values() for _, doc_id in group}


def found_groups(df):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in df.collect()}


def sample_documents():
    rng = random.Random(2)
    docs = [(i, prose(i % 25, 40 + 90 * (i % 25))) for i in range(60)]
    docs += [(100 + i, re.sub(" ", lambda m: rng.choice([" ", "\n", " \t ", "\r\n"]), text)) for i, text in docs[:20]]
    long = prose(7, 3000)
    return docs + [(300, long), (301, long[:-1]), (302, long + "x"), (303, long.replace(".", "", 1)),
                   (400, None), (401, ""), (402, " \n"), (403, " "), (404, "𝔘𝔫𝔦 " * 3000), (405, "𝔘𝔫𝔦" * 3000),
                   (-7, "x" * 9000), (-8, "x" * 9001)]


def test_groups_equal_plain_grouping(table):
    docs = sample_documents()
    assert found_groups(chunk_recipes.copy_groups(table(docs))) == plain_groups(docs)


def test_names_that_stand_for_two_contents_are_drawn_anew(table):
    docs = sample_documents()
    attempts = []

    def name(chunk, attempt):
        attempts.append(attempt)
        return F.struct(F.char_length(chunk)) if attempt < 2 else chunk_recipes.identifier(chunk, attempt)

    assert found_groups(chunk_recipes.copy_groups(table(docs), name_chunk=name)) == plain_groups(docs)
    assert max(attempts) == 2


def test_chunks_follow_content(spark):
    text = prose(9, 6000).replace(" ", "")
    rows = [r[0] for r in spark.createDataFrame([(text,), ("New start. " + text,)], "text string")
            .select(chunk_recipes.chunks(F.col("text"))).collect()]
    assert ["".join(r) for r in rows] == [text, "New start. " + text]
    assert len(rows[0]) > 10 and len(set(rows[0]) & set(rows[1])) > len(rows[0]) / 2


def test_empty_table_repeated_ids_and_clashing_names(spark, table):
    assert chunk_recipes.copy_groups(table([])).count() == 0
    rows = spark.createDataFrame([(1, "same", 0), (1, "same", 1), (None, "same", 2), (2, "other", 3)],
                                 "doc_id long, text string, group_size int")
    found = chunk_recipes.copy_groups(rows).collect()
    assert sorted((r["doc_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 3, True), (1, 3, False), (1, 3, False), (2, 1, True)]
