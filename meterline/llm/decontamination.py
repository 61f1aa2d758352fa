"""Find benchmark items in documents, also with some characters changed.

An item of n characters may differ in k places.  Cut into k + 1 pieces, at least
one piece of it is found unchanged, so an automaton over all pieces gives every
candidate place; Myers' bit-parallel edit distance then decides.  Short items
must stand in a text unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of benchmark text searched for in one pass over the documents.
CHARS_PER_PASS = 20_000_000
# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def normal_text(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def inside_word(text: str, at: int) -> bool:
    """Whether the place before character ``at`` lies between two letters or digits of one word."""
    pair = text[at - 1 : at + 1] if at else ""
    return len(pair) == 2 and all(map(str.isalnum, pair)) and not UNSPACED.search(pair)


class ApproximateFinder:
    """Finds items in texts with at most ``max_error_share`` of their characters changed.

    Items under ``exact_under`` characters are found unchanged and as whole words only.
    """

    def __init__(self, items: tuple[tuple[int, str], ...], max_error_share: float, exact_under: int = 0):
        self.exact_under = exact_under
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = int(len(text) * max_error_share) if len(text) >= exact_under else 0
            cuts = [len(text) * at // (budget + 1) for at in range(budget + 2)]
            masks: dict[str, int] = {}
            for at, character in enumerate(text):
                masks[character] = masks.get(character, 0) | 1 << at
            for low, high in zip(cuts, cuts[1:]):
                pieces.setdefault(text[low:high], []).append((len(self.items), low))
            self.items.append((item_id, len(text), budget, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def distance(self, item: int, text: str) -> int:
        """The least edit distance between an item and any part of ``text``."""
        _, length, _, masks = self.items[item]
        full, high = (1 << length) - 1, 1 << length - 1
        up, down, score, best = full, 0, length, length
        for character in text:
            equal = masks.get(character, 0)
            vertical = equal | down
            horizontal = (((equal & up) + up) ^ up) | equal
            more, less = down | ~(horizontal | up) & full, up & horizontal
            if more & high:
                score += 1
            elif less & high:
                score -= 1
                best = min(best, score)
            more, less = more << 1 & full, less << 1 & full
            up, down = less | ~(vertical | more) & full, more & vertical
        return best

    def find(self, text: str) -> dict[int, int]:
        """The items in a normalised text, by id, with their least distance."""
        found: dict[int, int] = {}
        seen = set()
        for end, (length, places) in self.automaton.iter(text) if self.items else ():
            for item, offset in places:
                start = end + 1 - length - offset
                if (item, start) in seen:
                    continue
                seen.add((item, start))
                item_id, chars, budget, _ = self.items[item]
                if chars < self.exact_under:
                    if not inside_word(text, start) and not inside_word(text, end + 1):
                        found[item_id] = 0
                    continue
                distance = self.distance(item, text[max(0, start - budget) : start + chars + budget])
                if distance <= budget:
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


@lru_cache(maxsize=2)
def finder_for(items: tuple[tuple[int, str], ...], max_error_share: float, exact_under: int) -> ApproximateFinder:
    """One finder per set of items and Python worker."""
    return ApproximateFinder(items, max_error_share, exact_under)


def item_blocks(benchmark: DataFrame, min_chars: int, size: int) -> Iterator[tuple[tuple[int, str], ...]]:
    """Normalised items of ``min_chars`` or more, in blocks of about ``size`` characters."""
    block: list[tuple[int, str]] = []
    chars = 0
    for row in benchmark.where("item_id is not null").select("item_id", "text").toLocalIterator():
        text = normal_text(row["text"])
        if len(text) >= max(1, min_chars):
            block.append((row["item_id"], text))
            chars += len(text)
        if chars >= size:
            yield tuple(block)
            block, chars = [], 0
    yield tuple(block)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    max_error_share: float = 0.05,
    exact_under: int = 50,
    min_chars: int = 1,
    chars_per_pass: int = CHARS_PER_PASS,
) -> DataFrame:
    """Every pair of a document and a benchmark item that its text holds.

    Texts are compared in lower case with single spaces.  Up to
    ``max_error_share`` of an item's characters may be added, dropped or
    replaced; items under ``exact_under`` characters must stand there unchanged
    and as whole words.  Every item with a text is searched for, unless
    ``min_chars`` leaves out shorter ones, such as single everyday words when
    documents are to be dropped.  Returns ``doc_id``, ``item_id`` and ``distance`` (the fewest
    changed characters), once per pair.

    The items are handed to the tasks in blocks of ``chars_per_pass`` characters,
    with one pass over the documents for each.  Null texts hold nothing; an empty
    benchmark gives no rows.  Items without an id are left out.
    """
    ids = {name: table.schema[name].dataType.simpleString() for table, name in ((docs, "doc_id"), (benchmark, "item_id"))}
    schema = f"doc_id {ids['doc_id']}, item_id {ids['item_id']}, distance int"

    def search(block: tuple[tuple[int, str], ...]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = finder_for(shared.value, max_error_share, exact_under)
            for batch in batches:
                rows = [
                    (at, item_id, distance)
                    for at, text in enumerate(batch.column("text"))
                    for item_id, distance in finder.find(normal_text(text.as_py())).items()
                ]
                at, items, distances = zip(*rows) if rows else ((), (), ())
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(at, pa.int64())),
                        "item_id": pa.array(items, pa.int64()),
                        "distance": pa.array(distances, pa.int32()),
                    }
                )

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    found = None
    for block in item_blocks(benchmark, min_chars, chars_per_pass):
        found = search(block) if found is None else found.union(search(block))
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, originals: DataFrame | None = None, **options: float) -> DataFrame:
    """The rows of ``docs`` whose text holds no item of ``benchmark``.

    Takes the options of :func:`find_benchmark_items`.  Where earlier steps cut
    parts out of the texts, ``originals`` gives them uncut: what is left of an
    item may no longer be recognised, so a document also goes if its original
    held one.  Rows that share a ``doc_id`` go together; rows without ``doc_id``
    are judged as one document.
    """
    texts = docs.select("doc_id", "text")
    if originals is not None:
        texts = texts.union(originals.select("doc_id", "text"))
    held = find_benchmark_items(texts, benchmark, **options).select(F.col("doc_id").alias("held_doc")).distinct()
    return docs.join(held, docs["doc_id"].eqNullSafe(held["held_doc"]), "left_anti")
