"""Toxicity scores for texts that may be disguised, by a noisy-channel model.

Writers hide words with look-alike signs, spacing and repeated letters. A character language
model, counted over the whole corpus, and the costs of such tricks span a lattice over each
suspicious word; the Viterbi path through it is the restored word. A text is as toxic as its
most telling restored word, by the share of labelled texts with that word that are toxic.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.corpus import read_corpus, stored
from tallystream.llm.wordbatch import Words, best_cut, hashed, labelled_rows, moved, slices, split_words

LABELLED_ROWS = 20_000
PREFIXES = (6, 5, 4)
PRIOR_TEXTS = 5  # how many texts of average toxicity each word starts with
ENOUGH_TEXTS = 5  # below this a word's beginning is judged instead

#: Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "(": "c", "€": "e",
}
SIGNS = "[0134578 9@$!|+(€]".replace(" ", "")
SUSPICIOUS = f"[a-z]{SIGNS}+[a-z]|^{SIGNS}+[a-z]{{2}}|" + "|".join(f"{c}{{3}}" for c in string.ascii_lowercase)
#: Spellings that may be plain as well: decoded only where the word as written is unknown.
DOUBTFUL = f"[a-z]{SIGNS}+$|" + "|".join(f"{c}{{2}}" for c in string.ascii_lowercase)
MARKS = "".join(c for c in string.punctuation if c not in "@$|+")  # that end or begin plain words
SPACED = r"(?:^|[\s])(?:[A-Za-z0-9@$!|][ .*_-]){3,}[A-Za-z0-9@$!|](?:$|[\s.,!?])"
_SPACED = re.compile(r"(?<!\S)(?:[A-Za-z0-9@$!|][ .*_-]){3,}[A-Za-z0-9@$!|](?![^\s.,!?])")
_JOINER = "\x01"  # stands for the gap between spaced letters

SWAP, DROP, KEEP_GAP, KEEP_SIGN = 1.0, 1.5, 2.0, 6.0  # costs of the channel, in nats
_CLASS = np.full(256, 27, np.int64)
_CLASS[[*string.ascii_lowercase.encode()]] = np.arange(1, 27)
_CLASS[32] = 0


def count_letters(texts: DataFrame) -> np.ndarray:
    """How often each run of three characters occurs in all words: a 28 x 28 x 28 table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28**3)
        for batch in slices(batches):
            words = split_words(batch.column(0))
            if not len(words.distinct):
                continue
            times = np.bincount(words.codes, minlength=len(words.distinct))
            joined = "  ".join(pc.utf8_lower(words.distinct).to_pylist())
            letters = _CLASS[np.frombuffer(f"  {joined}  ".encode(), np.uint8)]
            lengths = pc.binary_length(pc.utf8_lower(words.distinct)).to_numpy(zero_copy_only=False) + 2
            runs = letters[:-2] * 784 + letters[1:-1] * 28 + letters[2:]
            total += np.bincount(runs[: lengths.sum()], np.repeat(times, lengths), 28**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["run", "n"])

    rows = texts.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(28**3)
    table[rows["run"]] = rows["n"]
    return table.reshape(28, 28, 28)


@dataclass(frozen=True, eq=False)
class Restorer:
    """Restores disguised words under a table of log-probabilities of the next letter."""

    letters: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Restorer:
        pairs = counts.sum(axis=0) + 1
        back = pairs / pairs.sum(axis=1, keepdims=True)
        return cls(np.log((counts + 20 * back) / (counts.sum(axis=2, keepdims=True) + 20)))

    def restore(self, word: str, drop: bool = True) -> str:
        """The likeliest plain form of a lower-case word; unknown signs stay as they are.

        Without ``drop`` repeated letters stay too.
        """
        logp = self.letters
        paths = {(0, 0, ""): (0.0, None)}  # last two letter classes and last letter -> cost, text so far
        for sign in word:
            steps: list[tuple[str, float]] = []
            if sign == _JOINER:
                steps = [("", 0.0), (" ", KEEP_GAP)]
            else:
                plain = "a" <= sign <= "z"
                steps = [(sign, 0.0 if plain else KEEP_SIGN)] + [(c, SWAP) for c in LOOK_ALIKES.get(sign, "")]
            following: dict = {}
            for (a, b, last), (cost, text) in paths.items():
                options = steps + ([("", DROP)] if drop and last and (sign == last or last in LOOK_ALIKES.get(sign, "")) else [])
                for out, extra in options:
                    if out:
                        c = 0 if out == " " else ord(out) - 96 if "a" <= out <= "z" else 27
                        key, value = (b, c, out), cost + extra - logp[a, b, c]
                    else:
                        key, value = (a, b, last), cost + extra
                    if key not in following or value < following[key][0]:
                        following[key] = value, (text, out) if out else text
            paths = following
        _, text = min(((cost - logp[a, b, 0], text) for (a, b, _), (cost, text) in paths.items()), key=lambda x: x[0])
        out = []
        while text:
            text, last = text
            out.append(last)
        return "".join(reversed(out))


def _joined_letters(text: str) -> str:
    return _SPACED.sub(lambda m: re.sub(r"(?<=\S)[ .*_-](?=\S)", _JOINER, m[0]), text)


def _is_known(words: pa.Array, known: np.ndarray) -> np.ndarray:
    keys = hashed(words)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _recognised(low: pa.Array, plain: pa.Array, restore, known: np.ndarray) -> pa.Array:
    """``plain``, with doubtful spellings of ``low`` replaced by the first restored form that is known."""
    written = pc.utf8_trim(low, MARKS)
    doubtful = pc.or_(pc.match_substring_regex(low, DOUBTFUL), pc.match_substring_regex(written, DOUBTFUL))
    at = np.flatnonzero(doubtful.to_numpy(zero_copy_only=False) & ~_is_known(written, known))
    if not len(at):
        return plain
    forms = [[restore(w, drop) for w in side.take(pa.array(at)).to_pylist()] for side in (written, low) for drop in (False, True)]
    out = plain.to_numpy(zero_copy_only=False).copy()
    for form in reversed(forms):
        form = pa.array(form, pa.string())
        found = _is_known(form, known)
        out[at[found]] = form.to_numpy(zero_copy_only=False)[found]
    return pa.array(out, plain.type)


def restored_words(texts: pa.Array, restore, known: np.ndarray | None = None) -> Words:
    """The words of each text in lower case, without signs around them, disguised ones restored.

    With the sorted keys of ``known`` words, spellings that are only doubtful are restored to those.
    """
    texts = pc.fill_null(texts, "")
    spaced = pc.match_substring_regex(texts, SPACED)
    if pc.any(spaced).as_py():
        texts = pc.replace_with_mask(texts, spaced, pa.array([_joined_letters(t) for t in texts.filter(spaced).to_pylist()], texts.type))
    words = split_words(texts)
    low = pc.utf8_lower(words.distinct)
    odd = pc.or_(pc.match_substring_regex(low, SUSPICIOUS), pc.match_substring(low, _JOINER))
    if pc.any(odd).as_py():
        low = pc.replace_with_mask(low, odd, pa.array([restore(w) for w in low.filter(odd).to_pylist()], low.type))
    plain = pc.utf8_trim(low, string.punctuation)
    if known is not None and len(known) and len(low):
        plain = _recognised(low, plain, restore, known)
    return Words(plain, words.codes, words.edges)


def _features(words: pa.Array) -> list[np.ndarray]:
    """64-bit keys of each word as a whole and of its beginnings."""
    cuts = [words, *(pc.utf8_slice_codeunits(words, 0, n) for n in PREFIXES)]
    return [hashed(cut, seed) for seed, cut in enumerate(cuts)]


def weigh_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``weight``: near copies of a text share the weight of one.

    Otherwise the rare words of a text with many copies would look like telling ones. Near
    copies mostly agree in one of three smallest hashes of five-word runs. ``rows`` is bounded.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("_words") - 4))

    def smallest(k: int) -> Column:
        return F.array_min(F.transform(starts, lambda i: F.xxhash64(F.lit(k), F.slice("_words", i, 5))))

    least = {f"_h{k}": smallest(k) for k in range(3)}
    split = rows.withColumn("_words", F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    rows = stored(split.withColumns(least).drop("_words"), "labelled-texts")
    copies = F.greatest(*(F.count("*").over(Window.partitionBy(h)) for h in least))
    return rows.withColumn("weight", 1 / copies).drop(*least)


def learn_words(rows: DataFrame, restorer, base: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of words in enough labelled texts, and the toxic share of those texts.

    Their number is bounded by that of the labelled texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = lru_cache(20_000)(restorer.value.restore)
        for batch in slices(batches):
            words = restored_words(batch.column("text"), restore)
            weight, toxic = batch.column("weight").to_numpy(), batch.column("label").to_numpy()
            keys, local = np.unique(np.concatenate(_features(words.distinct)), return_inverse=True)
            text, size = words.text_of, max(1, len(keys))
            held = [np.unique(text * size + f[words.codes]) for f in np.split(local, 1 + len(PREFIXES))]
            held = np.unique(np.concatenate(held))
            key, row = held % size, held // size
            n, bad = np.bincount(key, weight[row], len(keys)), np.bincount(key, (weight * toxic)[row], len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n), pa.array(bad)], ["key", "n", "bad"])

    parts = weigh_copies(rows).mapInArrow(count, "key long, n double, bad double")
    sums = parts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    found = sums.where(F.col("n") >= ENOUGH_TEXTS).toPandas().sort_values("key")
    odds = (found["bad"] + PRIOR_TEXTS * base) / (found["n"] + PRIOR_TEXTS)
    return found["key"].to_numpy(np.int64), odds.to_numpy(np.float32)


def score_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text is toxic.

    ``labelled`` has ``text`` and ``label`` (1: toxic) of a bounded number of texts. The
    language model counts all of ``docs``. Texts without words, null ones too, get a
    score below one half, and so do all texts if none is labelled. Repeated rows get equal
    scores. A column named like the added one is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("score")
    restorer = spark.sparkContext.broadcast(Restorer.from_counts(count_letters(docs.select(text))))
    base = labelled.agg(F.avg("label")).first()[0] or 0.0
    model = spark.sparkContext.broadcast(learn_words(labelled, restorer, base))
    known = _add_score(labelled, "text", restorer, model, base).select("score", "label").toPandas()
    cut = best_cut(known["score"].to_numpy(), known["label"].to_numpy())
    return _add_score(docs, text, restorer, model, base).withColumn("score", moved("score", cut, 0.5))


def _add_score(docs: DataFrame, text: str, restorer, model, base: float) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = lru_cache(20_000)(restorer.value.restore)
        keys, odds = model.value
        for batch in slices(batches):
            words = restored_words(batch.column(text), restore, keys)
            value, open_ = np.full(len(words.distinct), base / 2), np.ones(len(words.distinct), bool)
            for feature in _features(words.distinct) if len(keys) else ():
                at = np.minimum(np.searchsorted(keys, feature), len(keys) - 1)
                now = open_ & (keys[at] == feature)
                value[now] = odds[at[now]]
                open_ &= ~now
            best = np.full(batch.num_rows, base / 2)
            filled = np.flatnonzero(np.diff(words.edges))
            if len(filled):
                best[filled] = np.maximum.reduceat(value[words.codes], words.edges[filled])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.float64())], [*batch.schema.names, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{kinds}, score double")


def labelled_for_toxicity(spark: SparkSession, folder: str, docs: DataFrame) -> DataFrame:
    """Labelled texts of the training fold: ids whose CRC-32, as text, is not a multiple of 5."""
    labels = read_corpus(spark, folder, "labels").where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0)
    return labelled_rows(docs, labels, "toxic", LABELLED_ROWS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; one fifth of the ids is never learned from."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, labelled_for_toxicity(spark, folder, docs)).drop("text")
    return scored.select(
        "doc_id",
        (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
