"""Which language each word of a text is in, and each text for the most part.

Words form a chain whose labels are languages (a linear-chain conditional
random field, Lafferty, McCallum and Pereira 2001). A word speaks for a language
by its runs of two to four letters, edges included, so that prefixes and
suffixes count apart, and by itself if it is frequent. Learned weights between
neighbouring labels make a language last, so short or shared words follow their
neighbours. Forward-backward sums give every word's probability of each label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.words import Words, find_words, mixed, text_groups

UNKNOWN = "und"
# The model is fitted on at most this many documents of a language, and on this
# many passages of each, spread over the whole text.
SAMPLE_DOCUMENTS, SAMPLE_PASSAGES, PASSAGE_WORDS = 250, 8, 8
# Passages put behind one another for training; half of the time the language stays.
CHAIN_PASSAGES = 4
GRAMS = (2, 3, 4)
GRAM_WEIGHTS = 1 << 16
LEXICON_MIN = 5
ROUNDS, STEP, SHRINK = 30, 0.3, 0.5

# ASCII letters in lower case and all bytes beyond ASCII; the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass
class LanguageModel:
    """Label names and the weights of features and of neighbouring labels."""

    labels: list[str]
    weights: np.ndarray  # a row per hashed run of letters, then one per frequent word
    lexicon: np.ndarray  # hashes of the frequent words, ascending
    transitions: np.ndarray


def learn_languages(labelled: DataFrame, seed: int = 11) -> LanguageModel:
    """A model of the languages in ``lang``, learned from ``text``; rows where either is null don't count.

    Documents are drawn by a seeded hash of ``doc_id``, the same on any
    partitioning. Only their passages reach the driver.
    """
    known = labelled.where("lang is not null and text is not null")
    drawn = known.select("doc_id", "lang", F.xxhash64(F.lit(seed), "doc_id").alias("_order")).withColumn("_part", F.pmod("_order", F.lit(64)))
    # First within parts of a language, so that no task ranks a frequent one alone.
    for keys in (["lang", "_part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("_order", "doc_id"))
        drawn = drawn.withColumn("_place", place).where(F.col("_place") <= SAMPLE_DOCUMENTS)
    texts = known.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "lang")), "doc_id").select("lang", "text")

    def passages(batches):
        for batch in batches:
            out = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words = text.encode().translate(_LETTERS).split()
                for start in np.unique(np.linspace(0, max(len(words) - PASSAGE_WORDS, 0), SAMPLE_PASSAGES, dtype=int)):
                    if words:
                        out.append((lang, b" ".join(words[start : start + PASSAGE_WORDS]).decode(errors="replace")))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.string()) for i in (0, 1)], ["lang", "text"])

    found = sorted(tuple(r) for r in texts.mapInArrow(passages, "lang string, text string").collect())
    return fit_chain([lang for lang, _ in found], [text for _, text in found], seed)


def fit_chain(langs: list[str], passages: list[str], seed: int = 11) -> LanguageModel:
    """Fits the weights to passages of known languages, put behind one another at random."""
    labels = sorted(set(langs))
    if not labels:
        return LanguageModel([], np.zeros((GRAM_WEIGHTS, 0)), np.zeros(0, np.uint64), np.zeros((0, 0)))
    random = np.random.default_rng(seed)
    label = np.array([labels.index(lang) for lang in langs])
    by_label = [np.flatnonzero(label == i) for i in range(len(labels))]
    chains = []
    for first in random.permutation(len(passages)):
        chain = [first]
        while len(chain) < CHAIN_PASSAGES:
            stays = random.random() < 0.5
            chain.append(random.choice(by_label[label[chain[-1]] if stays else random.integers(len(labels))]))
        chains.append(chain)
    order = np.array(chains)[: max(len(passages) // 2, 1)].ravel()
    buffer, words = find_words([passages[i].encode() for i in order])
    truth = label[order][words.text]
    starts = np.zeros(len(words.hash), bool)
    starts[words.first[:-1:CHAIN_PASSAGES][words.first[:-1:CHAIN_PASSAGES] < len(starts)]] = True

    hashes, example, kind, count = np.unique(words.hash, return_index=True, return_inverse=True, return_counts=True)
    lexicon = hashes[count >= LEXICON_MIN]
    owner, feature = word_features(buffer, words, example, lexicon)
    weights, size = np.zeros((GRAM_WEIGHTS + len(lexicon), len(labels))), len(labels)
    transitions = np.zeros((size, size))
    pair = truth[:-1] * size + truth[1:]
    seen = np.bincount(pair[~starts[1:]], minlength=size * size).reshape(size, size)
    squares, transition_squares = np.full(weights.shape, 1e-8), np.full((size, size), 1e-8)
    for _ in range(ROUNDS):
        scores = _by_group(owner, weights[feature], len(hashes))[kind]
        chances, expected = label_chances(scores, transitions, starts)
        error = -chances
        error[np.arange(len(truth)), truth] += 1
        slope = _by_group(feature, _by_group(kind, error, len(hashes))[owner], len(weights)) - SHRINK * weights
        squares += slope**2
        weights += STEP * slope / np.sqrt(squares)
        slope = seen - expected
        transition_squares += slope**2
        transitions += STEP * slope / np.sqrt(transition_squares)
    return LanguageModel(labels, weights, lexicon, transitions)


def word_features(buffer: bytes, words: Words, chosen: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of the chosen words, as pairs of the word's position in ``chosen`` and the feature's number."""
    data = np.frombuffer(buffer, np.uint8)
    begin, size = words.start[chosen], words.end[chosen] - words.start[chosen]
    # Each word between two spaces, one behind the other.
    shift = np.cumsum(size + 2) - size - 2
    owner = np.repeat(np.arange(len(chosen)), size + 2)
    within = np.arange(len(owner)) - shift[owner]
    inner = (within > 0) & (within <= size[owner])
    spaced = np.full(len(owner) + max(GRAMS), 32, np.uint64)
    spaced[: len(owner)][inner] = data[begin[owner[inner]] + within[inner] - 1]
    owners, features = [], []
    for n in GRAMS:
        gram = np.full(len(owner), n, np.uint64)
        for i in range(n):
            gram = gram << np.uint64(8) | spaced[i : i + len(owner)]
        whole = within + n <= size[owner] + 2
        owners.append(owner[whole])
        features.append((mixed(gram[whole]) % np.uint64(GRAM_WEIGHTS)).astype(np.int64))
    if len(lexicon):
        at = np.minimum(np.searchsorted(lexicon, words.hash[chosen]), len(lexicon) - 1)
        known = np.flatnonzero(lexicon[at] == words.hash[chosen])
        owners.append(known)
        features.append(GRAM_WEIGHTS + at[known])
    return np.concatenate(owners), np.concatenate(features)


def _by_group(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Column sums of ``values`` per group."""
    return np.stack([np.bincount(group, column, groups) for column in values.T], axis=1)


def label_chances(scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of every label, and the expected count of every pair of neighbouring labels.

    All texts form one chain that forgets its past at each text's first word.
    The chain is cut in about as many pieces as a piece has words. First every
    piece's effect on what comes before it is worked out for all pieces at
    once, then the pieces are linked, then the words of all pieces are filled in.
    """
    n, size = scores.shape
    if n == 0:
        return scores, np.zeros((size, size))
    length = int(np.ceil(np.sqrt(n)))
    pieces = -(-n // length)
    pad = pieces * length - n
    fit = np.exp(scores - scores.max(axis=1, keepdims=True))
    fit = np.concatenate([fit, np.ones((pad, size))]).reshape(pieces, length, size)
    fresh = np.concatenate([starts, np.ones(pad, bool)]).reshape(pieces, length)
    move = np.exp(transitions - transitions.max())
    links = lambda t: np.where(fresh[:, t, None, None], 1.0, move)
    scaled = lambda x, axis=-1: x / x.sum(axis=axis, keepdims=True)

    through = np.broadcast_to(np.eye(size), (pieces, size, size))
    for t in range(length):
        through = through @ (links(t) * fit[:, t, None, :])
        through = through / through.sum(axis=(1, 2), keepdims=True)
    before, after = np.ones((pieces, size)), np.ones((pieces, size))
    for k in range(1, pieces):
        before[k] = scaled(before[k - 1] @ through[k - 1])
        after[-k - 1] = scaled(through[-k] @ after[-k])
    forward, backward = np.empty_like(fit), np.empty_like(fit)
    state = before
    for t in range(length):
        reach = np.where(fresh[:, t, None], 1.0, state @ move)
        state = forward[:, t] = scaled(reach * fit[:, t])
    state = after
    for t in reversed(range(length)):
        backward[:, t] = state
        ahead = fit[:, t] * state
        state = scaled(np.where(fresh[:, t, None], 1.0, ahead @ move.T))
    forward, backward, fit = (x.reshape(-1, size)[:n] for x in (forward, backward, fit))
    joint = forward[:-1, :, None] * move * (fit * backward)[1:, None, :]
    joint = joint[~starts[1:]]
    return scaled(forward * backward), (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, spans``: each text's main language, its share of the words, and the stretches of each language.

    A span has the number of its first word, how many words it holds, and their
    language. A text that is null or has no letter is ``und`` with score 0 and
    no spans, as are all texts if the model knows no language.
    """

    def identify(batches):
        for batch in batches:
            for at, texts in text_groups(batch, "text"):
                found = _identify_group(model, texts)
                ids = batch.column("doc_id").slice(at, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *found], ["doc_id", "lang_pred", "score", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<first:bigint,words:bigint,lang:string>>"
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double, spans {spans}")


def has_letter(text: bytes | None) -> bool:
    """Whether a text holds any letter; only texts without a-z need a look at every character."""
    plain = (text or b"").translate(_LETTERS)
    stripped = plain.translate(None, bytes(range(128)))
    return len(plain) - len(stripped) > plain.count(b" ") or any(c.isalpha() for c in stripped.decode(errors="ignore"))


def _identify_group(model: LanguageModel, texts: list[bytes | None]) -> list[pa.Array]:
    lettered = [t if model.labels and has_letter(t) else None for t in texts]
    buffer, words = find_words([t and t.translate(_LETTERS) for t in lettered])
    names = pa.array([*model.labels, UNKNOWN], pa.string())
    if not len(words.hash):
        empty = pa.array([[]] * len(texts), pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64()), ("lang", pa.string())])))
        return [pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts)), empty]
    _, example, kind = np.unique(words.hash, return_index=True, return_inverse=True)
    owner, feature = word_features(buffer, words, example, model.lexicon)
    starts = np.zeros(len(words.hash), bool)
    starts[np.unique(words.first[:-1][np.diff(words.first) > 0])] = True
    chances, _ = label_chances(_by_group(owner, model.weights[feature], len(example))[kind], model.transitions, starts)
    sizes = np.diff(words.first)
    shares = _by_group(words.text, chances, len(texts)) / np.maximum(sizes, 1)[:, None]
    main = np.where(sizes > 0, shares.argmax(axis=1), len(model.labels))
    best = chances.argmax(axis=1)
    edge = np.flatnonzero(starts | np.append(True, best[1:] != best[:-1]))
    count = np.diff(np.append(edge, len(best)))
    first = edge - words.first[words.text[edge]]
    parts = [pa.array(first, pa.int64()), pa.array(count, pa.int64()), names.take(pa.array(best[edge]))]
    offsets = np.searchsorted(words.text[edge], np.arange(len(texts) + 1)).astype(np.int32)
    spans = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(parts, ["first", "words", "lang"]))
    return [names.take(pa.array(main)), pa.array(np.minimum(shares.max(axis=1), 1.0)), spans]
