"""Texts with a moved middle, against the same rules written over characters."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from carecast.llm.infilling import CharacterIndex, fill_in_middle, original_text

UNIT = re.compile("[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# Invented texts: one to four bytes a character, white space of all kinds, markers, nothing at all.
TEXTS = [
    None, "", " ", "\t\n", "word", " word ", "two words", "naïve café für Ωmega 漢字 😀 ok  ", "😀😀 😀\x0b\x0c漢 x\r\n",
    "holds <S> a marker", " not ASCII space ", "plain text of several words, with a comma\n\nand lines", "é " * 5000 + "long 漢" * 3000,
]


def expected(doc_id, text):
    text, units = text or "", UNIT.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    lengths = (len(prefix), len(middle))
    if h[3] % 100 < 80:
        return len(units), "spm", *lengths, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", *lengths, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_the_rules_over_characters(spark):
    ids = [None, *range(40)]
    rows = [(i, text, "old") for i in ids for text in TEXTS]
    # The column n is there already and gives way to the new one.
    documents = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)
    changed = fill_in_middle(documents).withColumn("restored", original_text(F.col("output"), F.col("form")))
    got = changed.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_index_converts_every_border_both_ways():
    for text in filter(None, TEXTS):
        text = text[:300]
        index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
        for i in range(len(text) + 1):
            byte = len(text[:i].encode())
            assert (index.to_characters(byte), index.to_bytes(i)) == (i, byte)


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
