"""Repeated lines across documents, exact and nearly so.

Two lines are duplicates when they have the same words or, unless they are
short, when one word must be inserted, deleted or replaced to turn one into the
other. Comparing all lines is out of the
question; instead each line is listed under every form it takes when one word
is left out, and lines meet where such forms are equal.

Most lines have no near-copy, and listing all their forms would multiply the
corpus by the length of a line. One edit leaves the first or the second half of
a line unchanged, so only lines that share a half with another line are listed.

Lines that meet are not paired with each other, as a form can belong to
millions ("page N of the catalogue"). Each form only tells its lines which
is the earliest of them, and which one stays. A line that goes always has a
near-copy that stays, so lines edited step by step don't vanish one after the
other. A final comparison of the words themselves guards against equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.storage import saved
from ratecraft.llm.words import powers, find_words, mixed, text_groups

# One word more or less makes a shorter line another line, so those repeat only if all words are equal.
MIN_WORDS = 5
# A line is common if it has more than this part of all places.
COMMON_SHARE = 1000


class _Lines:
    """The lines of a group of texts that have enough words, with running sums over their words' hashes."""

    def __init__(self, texts: list[bytes | None], min_words: int):
        self.buffer, words = find_words(texts)
        breaks = np.flatnonzero(np.frombuffer(self.buffer, np.uint8) == 10)
        line = np.searchsorted(breaks, words.start)
        n_lines = len(breaks) + 1
        first = np.searchsorted(line, np.arange(n_lines + 1))
        lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
        opening = np.searchsorted(breaks, np.cumsum(lengths) - lengths)  # each text's first line
        chosen = np.flatnonzero(np.diff(first) >= min_words)
        self.words = words
        self.begin, self.end = first[chosen], first[chosen + 1]
        self.text = np.searchsorted(opening, chosen, "right") - 1
        self.number = chosen - opening[self.text]
        size = 1 << max(len(words.hash), 1).bit_length()
        self.up, self.down = powers(size)
        self.sums = np.append(np.uint64(0), np.cumsum(words.hash * self.up[: len(words.hash)], dtype=np.uint64))

    def span(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A value of the words [a, b) that does not depend on where they stand."""
        return (self.sums[b] - self.sums[a]) * self.down[a]

    def hashes(self) -> np.ndarray:
        return mixed(self.span(self.begin, self.end))

    def halves(self) -> np.ndarray:
        """Four keys per line; lines one edit apart have at least one in common."""
        n = self.end - self.begin
        keys = []
        for m in (n // 2, (n - 1) // 2):
            for side, h in ((1, self.span(self.begin, self.begin + m)), (2, self.span(self.end - m, self.end))):
                keys.append(mixed(h + (4 * m + side).astype(np.uint64)))
        return np.stack(keys, axis=1)

    def forms(self, i: int) -> np.ndarray:
        """The hash of line ``i`` without its first word, without its second, and so on."""
        a, b = self.begin[i], self.end[i]
        at = np.arange(a, b)
        return mixed(self.span(np.full(b - a, a), at) + self.span(at + 1, np.full(b - a, b)) * self.up[at - a])

    def content(self, i: int) -> bytes:
        return self.buffer[self.words.start[self.begin[i]] : self.words.end[self.end[i] - 1]]


def find_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, line_no, line, halves`` of every line that holds a word; ``line`` is a hash of its words.

    Lines under ``min_words`` words have no ``halves``.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_groups(batch, "text"):
                lines = _Lines(texts, 1)
                halves = lines.halves().view(np.int64)
                long = lines.end - lines.begin >= min_words
                offsets = np.append(0, np.cumsum(4 * long))
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(at + lines.text)),
                        pa.array(lines.number),
                        pa.array(lines.hashes().view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(halves[long].ravel())),
                    ],
                    ["doc_id", "line_no", "line", "halves"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        compute, "doc_id long, line_no long, line long, halves array<long>"
    )


def line_forms(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``line, content, forms`` of chosen lines: ``docs`` has ``text`` and the numbers wanted, ``line_nos``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(1).to_pylist()
            for at, texts in text_groups(batch, "text"):
                lines = _Lines(texts, min_words)
                numbers = [set(x) for x in wanted[at : at + len(texts)]]
                pairs = zip(lines.text.tolist(), lines.number.tolist())
                chosen = [i for i, (text, number) in enumerate(pairs) if number in numbers[text]]
                hashes = lines.hashes()[chosen].view(np.int64)
                forms = [pa.array(lines.forms(i).view(np.int64)) for i in chosen]
                offsets = np.cumsum([0, *map(len, forms)])
                values = pa.concat_arrays(forms) if forms else pa.array([], pa.int64())
                content = pa.array([lines.content(i) for i in chosen], pa.binary())
                listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                yield pa.record_batch([pa.array(hashes), content, listed], ["line", "content", "forms"])

    return docs.select("text", "line_nos").mapInArrow(compute, "line long, content binary, forms array<long>")


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether one inserted, deleted or replaced word turns one line into the other."""
    a, b = sorted((a.split(), b.split()), key=len)
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def near_lines(docs: DataFrame, distinct: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``line`` for every different line that is one edit away from an earlier line that stays.

    ``distinct`` has ``line, first, halves``; ``first`` orders lines by where they first occur.
    """
    keys = distinct.select("line", F.explode("halves").alias("half"))
    shared = keys.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
    places = (
        keys.join(shared.select("half"), "half", "left_semi")
        .select("line")
        .distinct()
        .join(distinct.select("line", "first"), "line")
        .groupBy("first.doc_id")
        .agg(F.collect_list("first.line_no").alias("line_nos"))
    )
    listed = saved(line_forms(docs.join(places, "doc_id"), min_words).dropDuplicates(["line"]), "forms")
    # A form of position -1 is the whole line: what a longer line becomes without one word.
    forms = listed.select("line", F.posexplode("forms").alias("at", "form")).unionByName(
        listed.select("line", F.lit(-1).alias("at"), F.col("line").alias("form"))
    )
    met = forms.groupBy("form").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("form")
    meeting = forms.join(met, "form", "left_semi").join(distinct.select("line", "first"), "line")
    # Lines that take what others give are one edit apart: the same position
    # replaced, or a whole line (-1) and a line with one word more (-2).
    whole = F.col("at") < 0
    replaced = meeting.where(~whole).select("line", "first", "form", F.col("at").alias("give"), F.col("at").alias("take"))
    inserted = meeting.select(
        "line", "first", "form", F.when(whole, -1).otherwise(-2).alias("give"), F.when(whole, -2).otherwise(-1).alias("take")
    )
    repeats = _settle(replaced.unionByName(inserted).distinct())
    texts = listed.select("line", "content")
    pairs = repeats.join(texts, "line").join(texts.select(F.col("line").alias("keeper"), F.col("content").alias("earlier")), "keeper")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [one_edit_apart(a.as_py(), b.as_py()) for a, b in zip(batch.column(1), batch.column(2))]
            yield batch.select([0]).filter(pa.array(close, pa.bool_()))

    return pairs.select("line", "content", "earlier").mapInArrow(compare, "line long")


def _settle(links: DataFrame) -> DataFrame:
    """``line, keeper``: the lines that go, each with an earlier line that stays.

    Going by place, a line stays unless it takes from an earlier one that
    stays. Each round settles all lines at once whose earlier neighbours are
    settled, so the rounds follow the longest chain of edits, not the lines.
    """
    links, gone = saved(links.withColumn("stays", F.lit(False)), "links"), None
    place = F.struct("first", "line")
    while True:
        given = links.groupBy("form", F.col("give").alias("take")).agg(
            F.min(place).alias("earliest"), F.min(F.when(F.col("stays"), place)).alias("keeper")
        )
        open_lines = links.where("not stays").join(given, ["form", "take"], "left").groupBy("line", "first")
        seen = open_lines.agg(F.min("earliest").alias("earliest"), F.min("keeper").alias("keeper"))
        goes = F.coalesce(F.col("keeper.first") < F.col("first"), F.lit(False))
        free = F.coalesce(F.col("earliest.first") >= F.col("first"), F.lit(True))
        verdicts = saved(seen.select("line", goes.alias("goes"), free.alias("free"), F.col("keeper.line").alias("keeper")), "settled")
        found = verdicts.where("goes").select("line", "keeper")
        gone = found if gone is None else gone.unionByName(found)
        if verdicts.where("not goes and not free").isEmpty():
            return gone
        settled = verdicts.select("line", "goes", "free")
        links = links.join(settled, "line", "left").where("goes is null or not goes")
        links = saved(links.withColumn("stays", F.col("stays") | F.coalesce("free", F.lit(False))).drop("goes", "free"), "links")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without repeated lines, and ``removed_lines``, their number.

    A line goes if an equal line stands earlier: in a document with a smaller
    id, or before it in the same one. Between lines of at least ``min_words``
    words, one that stays and is a single word edit away counts as equal. Spacing between
    words does not count. Lines without words, and documents with a null id or
    text, stay as they are; a document may end up empty. Repeated rows of one document are cleaned alike. Other columns
    are kept; an empty table gives an empty result.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    lines = saved(find_lines(texts, min_words), "lines")
    distinct = saved(
        lines.groupBy("line").agg(
            F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("halves").alias("halves")
        ),
        "distinct-lines",
    )
    near = near_lines(texts, distinct, min_words).withColumn("near", F.lit(True))
    verdicts = distinct.select("line", "first", "n").join(near, "line", "left").where("near or n > 1")
    # At most a thousand lines can each hold a thousandth of all places. Their verdicts go to every task.
    common = F.broadcast(verdicts.where(F.col("n") * COMMON_SHARE > lines.count()))
    places = lines.select("doc_id", "line_no", "line")
    judged = places.join(common, "line").unionByName(
        places.join(common.select("line"), "line", "left_anti").join(verdicts, "line")
    )
    removed = (
        judged.where("near or struct(doc_id, line_no) > first")
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.collect_set(F.col("line_no").cast("int")).alias("gone"))
    )
    joined = docs.alias("d").join(removed.alias("r"), F.col("d.doc_id") == F.col("r.of_doc"), "left")
    parts = F.split("d.text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("r.gone"))
    cleaned = F.array_join(F.transform(rest, lambda i: F.get(parts, i)), "\n")
    text = F.when(F.col("r.gone").isNull(), F.col("d.text")).otherwise(cleaned).alias("text")
    others = [c for c in docs.columns if c != "removed_lines"]
    return joined.select(
        *(text if c == "text" else F.col(f"d.`{c}`") for c in others),
        F.when(F.col("r.gone").isNull(), 0).otherwise(F.size("r.gone")).alias("removed_lines"),
    )
