"""Texts rearranged so that a language model learns to fill in their middle.

A text is cut into prefix, middle and suffix between its words, and the middle is moved to
the end behind markers. Cuts are found in the text's UTF-8 bytes. An index of the characters
that take more than one byte converts between bytes and characters: it holds only their
positions and excess bytes, so plain ASCII text needs none, and a cut is one binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import with_outputs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
DRAWS = ("first_cut", "second_cut", "change", "order")  # 32-bit numbers drawn for each text
FIELDS = ["n", "form", "prefix_chars", "middle_chars", "output"]
RESULT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


class CharacterIndex:
    """Converts positions in UTF-8 bytes to positions in characters and back."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)  # first bytes of characters longer than one byte
        excess = 1 + (data[self.starts] >= 0xE0).astype(np.int64) + (data[self.starts] >= 0xF0)
        self.excess = np.r_[0, np.cumsum(excess)]
        self.characters = self.starts - self.excess[:-1]

    def to_characters(self, byte: int) -> int:
        """How many characters start before a byte position that is between characters."""
        return int(byte - self.excess[np.searchsorted(self.starts, byte)])

    def to_bytes(self, character: int) -> int:
        """Where the character of that number starts."""
        return int(character + self.excess[np.searchsorted(self.characters, character)])


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions where the units of a text end: words with the white space before them.

    White space at the very end is a unit of its own.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.r_[ends, len(data)]


def rearranged(text: bytes, draws: tuple[int, int, int, int], changed_share: int, suffix_first_share: int) -> dict:
    """One text's output, with its form, number of units, and characters in prefix and middle."""
    data = np.frombuffer(text, np.uint8)
    ends = unit_ends(data)
    n = len(ends)
    first, second, change, order = draws
    if not text or change % 100 >= changed_share or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return {"n": n, "form": PLAIN, "prefix_chars": None, "middle_chars": None, "output": text}
    low, high = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    index = CharacterIndex(data)
    prefix_chars = index.to_characters(low)
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    parts = [(PREFIX, prefix), (SUFFIX, suffix)]
    form = SUFFIX_FIRST if order % 100 < suffix_first_share else PREFIX_FIRST
    if form == SUFFIX_FIRST:
        parts.reverse()
    output = b"".join(mark.encode() + part for mark, part in [*parts, (MIDDLE, middle)])
    return {"n": n, "form": form, "prefix_chars": prefix_chars, "middle_chars": index.to_characters(high) - prefix_chars, "output": output}


def fill_in_middle(
    documents: DataFrame, seed: int = 42, changed_share: int = 50, suffix_first_share: int = 80
) -> DataFrame:
    """``documents`` with n, form, prefix_chars, middle_chars and output, the text to train on.

    Form is 'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain', an
    unchanged text. ``changed_share`` of 100 texts are changed, and ``suffix_first_share`` of
    100 of those put the suffix first. Cuts and choices follow from a hash of ``seed`` and
    doc_id, so copies of a row get the same output on every run; a null doc_id hashes as empty
    text. Null texts count as empty. Empty texts and texts that hold a marker stay plain.
    Columns of ``documents`` with one of the new names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(name) for i, name in enumerate(DRAWS)]

    @F.arrow_udf("struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>")
    def rearrange(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            texts = rows.field("text").cast(pa.binary())
            drawn = zip(*(rows.field(name).to_pylist() for name in DRAWS))
            results = [rearranged(t.as_py(), d, changed_share, suffix_first_share) for t, d in zip(texts, drawn)]
            columns = [pa.array([r[f.name] for r in results], f.type) for f in RESULT]
            yield pa.StructArray.from_arrays(columns, fields=list(RESULT))

    row = F.struct(F.coalesce("text", F.lit("")).alias("text"), *draws)
    return with_outputs(documents, rearrange(row), FIELDS)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    second, third, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(second, middle, third)).otherwise(F.concat(third, middle, second))
