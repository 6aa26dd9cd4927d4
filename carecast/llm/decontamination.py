"""Documents that hold benchmark items, up to a few edits.

An item of n letters may differ from a passage by up to ``error_rate`` * n edits. Cut into
one piece more than that budget, at least one piece must stand in the passage unchanged.
Short items have so small a budget that one replaced word can exceed it. They are also
searched by their two halves, of which a single word leaves one unchanged, and may then
differ by as many edits as their longest word has letters. All pieces are searched at once with an Aho-Corasick automaton; around each hit, the whole
item is compared with the text by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.llm.common import cut


SHORTEST = 60  # letters from which one word of an item may be replaced


def normalised(text: str | None) -> str:
    """Lower case with white space runs as one space, so that layout does not count as edits."""
    return " ".join((text or "").lower().split())


@dataclass(frozen=True)
class Item:
    """An item, the edits it may have, and where it is cut into pieces."""

    item_id: int | None
    text: str
    budget: int
    cuts: tuple[int, ...]

    def pieces(self) -> list[tuple[int, str]]:
        """(offset, piece) of each part between cuts."""
        return [(a, self.text[a:b]) for a, b in zip((0, *self.cuts), (*self.cuts, len(self.text)))]


def ways_to_find(item_id: int | None, text: str, error_rate: float) -> list[Item]:
    """The item in budget + 1 pieces of nearly equal length, and in halves if a word may exceed that budget."""
    budget = int(len(text) * error_rate)
    ways = [Item(item_id, text, budget, tuple(len(text) * i // (budget + 1) for i in range(1, budget + 1)))]
    longest = max(map(len, text.split()))
    middle = text.find(" ", len(text) // 2)
    if budget < longest and 0 < middle and len(text) >= SHORTEST:
        ways.append(Item(item_id, text, longest, (middle,)))
    return ways


def within(pattern: str, text: str, budget: int) -> bool:
    """Whether some substring of ``text`` is within ``budget`` edits of ``pattern``.

    Myers' algorithm: one integer holds a whole column of the edit-distance table as
    differences between neighbouring cells, so each letter of ``text`` costs a few
    operations on integers of the pattern's length in bits.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(pattern):
        masks[letter] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rising, falling, distance = full, 0, len(pattern)
    for letter in text:
        match = masks.get(letter, 0)
        across = (((match & rising) + rising) ^ rising) | match
        up, down = falling | (~(across | rising) & full), rising & across
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            if distance <= budget:
                return True
        up, down, match = (up << 1) & full, (down << 1) & full, match | falling
        rising, falling = down | (~(match | up) & full), up & match
    return distance <= budget


class Matcher:
    """Finds items in texts; ``items`` are (item_id, text) and null or blank texts match nothing."""

    def __init__(self, items: list[tuple[int | None, str | None]], error_rate: float):
        texts = [(i, normalised(t)) for i, t in items]
        self.items = [way for i, t in texts if t for way in ways_to_find(i, t, error_rate)]
        found: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, item in enumerate(self.items):
            for offset, piece in item.pieces():
                found[piece].append((n, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[int | None]:
        """Ids of the items that ``text`` holds, in ascending order, nulls first."""
        body = normalised(text)
        if not self.items or not body:
            return []
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, places) in self.automaton.iter(body):
            for n, offset in places:
                starts[n].add(end + 1 - length - offset)
        held = {self.items[n].item_id for n, at in starts.items() if self.confirm(self.items[n], body, sorted(at))}
        return sorted(held, key=lambda i: (i is not None, i))

    @staticmethod
    def confirm(item: Item, body: str, starts: list[int]) -> bool:
        """Compare the item around each start; starts close together share one stretch of text."""
        if any(s >= 0 and body.startswith(item.text, s) for s in starts):
            return True
        room, i = item.budget, 0
        while i < len(starts):
            j = i
            while j + 1 < len(starts) and starts[j + 1] - starts[j] <= len(item.text):
                j += 1
            stretch = body[max(0, starts[i] - room) : starts[j] + len(item.text) + room]
            if within(item.text, stretch, room):
                return True
            i = j + 1
        return False


def item_column(items: list[tuple[int | None, str | None]], error_rate: float):
    """Ids of those of ``items`` (item_id, text) that each whole text of a column holds."""

    @F.arrow_udf("array<long>")
    def held(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(items, error_rate)
        for texts in batches:
            yield pa.array([matcher.matches(t.as_py()) for t in texts], pa.list_(pa.int64()))

    return held


def find_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, at_once: int = 200_000) -> DataFrame:
    """``documents`` with item_ids, the benchmark items each whole text holds (often none), nulls first.

    ``benchmark`` (item_id, text) is the stated set of queries. Every task holds up to
    ``at_once`` of its items; a larger set is searched in parts, one pass over the documents
    for each. Null and blank items match nothing, null and empty texts hold none, and repeated
    items count once. An input column named item_ids is replaced.
    """
    items = benchmark.select("item_id", "text").distinct()
    parts = max(1, -(-items.count() // at_once))
    if parts > 1:
        items = cut(items)
    found = documents.withColumn("item_ids", F.array().cast("array<long>"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        held = item_column([(r.item_id, r.text) for r in own.collect()], error_rate)(F.col("text"))
        together = held if parts == 1 else F.sort_array(F.array_union("item_ids", held))
        found = found.withColumn("item_ids", together)
        if parts > 1:  # each part's items leave the tasks before the next part's arrive
            found = cut(found)
    return found


def without_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """``documents`` that hold no benchmark item, with their own columns."""
    marked = find_items(documents.select(F.struct("*").alias("row"), "text"), benchmark, error_rate)
    return marked.where(F.size("item_ids") == 0).select("row.*")
