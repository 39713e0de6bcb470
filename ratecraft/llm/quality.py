"""Quality rules for documents, with a verdict on each host.

Every text is measured by simple rules. A host's failure rate says more about
its next document than one document does, but a host with three documents has
hardly a rate at all. So the rates are shrunk: a beta distribution is fitted to
all hosts, and each host's failures are added to it. Hosts whose shrunk rate
passes a threshold are rejected whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.storage import saved
from ratecraft.llm.words import WHITE_SPACE, find_words, mixed, runs, text_groups

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A rejected host fails at least this share of its documents, after shrinking.
HOST_LIMIT = 0.5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_measures(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The five measures of each text; see ``measure``."""
    buffer, words = find_words(texts)
    data = np.frombuffer(buffer, np.uint8)
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
    ends = np.cumsum(lengths) - 1

    def in_text(members: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(members[data] if len(data) else data)
        return np.diff(np.searchsorted(at, ends), prepend=0)

    # UTF-8 continuation bytes belong to the character before them.
    letters = np.ones(256, bool)
    letters[128:192] = False
    letters[list(WHITE_SPACE)] = False
    symbols = np.zeros(256, bool)
    symbols[list(b"#*$%&|<>")] = True
    lines = [[x for x in (t or b"").split(b"\n") if x.strip()] for t in texts]

    h, inside = runs(words, WINDOW_WORDS)
    key = mixed(h + words.text[: len(h)].astype(np.uint64))[inside]
    in_order = np.sort(key)
    repeated = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    steps = np.zeros(len(words.hash) + 1, np.int64)
    if len(repeated):
        at = np.flatnonzero(inside)[np.isin(key, repeated)]
        np.add.at(steps, at, 1)
        np.add.at(steps, at + WINDOW_WORDS, -1)
    covered = np.append(0, np.cumsum(np.cumsum(steps)[:-1] > 0))
    return {
        "n_words": np.diff(words.first),
        "word_chars": in_text(letters),
        "n_symbols": in_text(symbols),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.diff(covered[words.first]),
    }


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``doc_id, host`` and the measures of every whole text (null counts as empty).

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in 8-word windows that occur twice or more.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_groups(batch, "text"):
                found = text_measures(texts)
                keys = [batch.column(i).slice(at, len(texts)) for i in (0, 1)]
                yield pa.record_batch([*keys, *(pa.array(found[m]) for m in MEASURES)], ["doc_id", "host", *MEASURES])

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(host_col).cast("string").alias("host"),
        F.col(text_col).cast("binary").alias("text"),
    )
    return rows.mapInArrow(compute, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def host_verdicts(measured: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """``host, n_docs, n_failed, failure_rate, host_rejected`` from rows with a ``failed`` flag.

    The prior's mean is the share of failures in all documents; its strength
    follows from how much more the hosts' rates differ than chance would have
    them differ. Documents without a host form one host.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    total = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("n_docs").alias("docs"),
        F.sum("n_failed").alias("failed"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("squares"),
    ).first()
    n = total["docs"] or 1
    mean = (total["failed"] or 0) / n
    chance = mean * (1 - mean)
    spread = (total["squares"] or 0) / n - mean * mean - chance * total["hosts"] / n
    # Without spread beyond chance all hosts are alike, and with one document
    # each nothing tells them apart; the prior then outweighs any of them.
    apart = spread > 0 and total["hosts"] < n
    strength = chance * (1 - total["hosts"] / n) / spread - 1 if apart else float(n)
    strength = min(max(strength, 1.0), float(n))
    rate = (F.col("n_failed") + F.lit(mean * strength)) / (F.col("n_docs") + F.lit(strength))
    return hosts.withColumn("failure_rate", rate).withColumn("host_rejected", F.col("failure_rate") >= limit)


def judge(docs: DataFrame, host_limit: float = HOST_LIMIT, **columns) -> DataFrame:
    """The measures of every document with ``base_failed``, its host's rate, and ``kept``.

    A document fails by itself (``base_failed``) with fewer than 20 words or
    with over 30 percent of them in repeated windows. It is dropped for that,
    for having more symbols than words, or because its host is rejected.
    Repeated rows count each; null and empty texts have no words and fail; an
    empty table gives an empty result.
    """
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    noisy = F.col("n_symbols") > F.col("n_words")
    measured = saved(measure(docs, **columns), "measures").withColumn("base_failed", base).withColumn("failed", base | noisy)
    hosts = host_verdicts(measured, host_limit).select(F.col("host").alias("of_host"), "failure_rate", "host_rejected")
    return (
        measured.join(hosts, F.col("host").eqNullSafe(F.col("of_host")), "left")
        .withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))
        .select("doc_id", *MEASURES, "base_failed", "kept", "host", F.col("failure_rate").alias("host_failure_rate"))
    )


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` (a table keyed by ``doc_id``) that ``judge`` keeps. A row with a null id goes."""
    return docs.join(judge(docs, **options).where("kept").select("doc_id").distinct(), "doc_id", "left_semi")
