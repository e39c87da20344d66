"""Language identification by prediction by partial matching.

For every language a byte model counts which byte follows each context of up to
three bytes. A byte seen in its longest context costs the logarithm of its share
there; otherwise an escape is paid and the next shorter context is asked, down to
a uniform choice among 256 bytes. The counts stay frozen while texts are scored,
and the language that codes the whole text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.common import bounded_sample, id_remainder, read_table
from pantau.llm.lookup import Lookup

ORDER = 3
#: Documents of each language that its statistics are counted on, at most.
SAMPLE_PER_LANGUAGE = 1500
BLOCK = 1 << 18
FOLDS = 4
UNKNOWN = "und"


def gram_keys(text: str) -> Iterator[np.ndarray]:
    """Every byte of the text with the three before it as one 32-bit number, in blocks.

    The text is lower-cased and starts after three spaces.
    """
    data = np.frombuffer(b"   " + text.lower().encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data) - ORDER, BLOCK):
        b = data[start:start + BLOCK + ORDER].astype(np.uint32)
        yield b[:-3] << np.uint32(24) | b[1:-2] << np.uint32(16) | b[2:-1] << np.uint32(8) | b[3:]


class ContextTrees:
    """Code lengths, in bits, under every language's byte model at once.

    Made from ``counts[i, l]``, how often gram ``grams[i]`` occurs in language ``l``.
    Each order keeps the cost of its known grams and the escape cost of its contexts.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        languages = counts.shape[1]
        self.levels: list[tuple[Lookup, np.ndarray, Lookup, np.ndarray]] = []
        for order in range(ORDER + 1):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            keys, row = np.unique(grams & mask, return_inverse=True)
            seen = np.zeros((len(keys), languages))
            np.add.at(seen, row, counts)
            contexts, parent = np.unique(keys >> np.uint32(8), return_inverse=True)
            total = np.zeros((len(contexts), languages))
            kinds = np.zeros((len(contexts), languages))
            np.add.at(total, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                known = np.log2((total + kinds)[parent] / seen)
            shorter = self.cost(keys, order - 1)
            cost = np.where(seen > 0, known, escape[parent] + shorter)
            self.levels.append((Lookup(keys), cost, Lookup(contexts), escape))

    def cost(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits for the last byte of each key after the ``order`` bytes before it."""
        if order < 0:
            return np.full((len(keys), 1), 8.0)
        grams, costs, contexts, escapes = self.levels[order]
        keys = keys & np.uint32((1 << 8 * (order + 1)) - 1)
        rows = grams.find(keys)
        out = costs[rows]
        if len(new := np.flatnonzero(rows < 0)):
            at = contexts.find(keys[new] >> np.uint32(8))
            out[new] = np.where(at[:, None] >= 0, escapes[at], 0.0) + self.cost(keys[new],
                                                                               order - 1)
        return out

    def bits(self, text: str) -> np.ndarray:
        """Code length of the whole text under each language."""
        grams, costs, _, _ = self.levels[ORDER]
        total = np.zeros(costs.shape[1])
        for keys in gram_keys(text):
            rows = grams.find(keys)
            known = rows[rows >= 0]
            total += np.bincount(known, minlength=len(costs)) @ costs if len(known) > len(
                costs) else costs[known].sum(axis=0)
            if len(known) < len(keys):
                total += self.cost(keys[rows < 0]).sum(axis=0)
        return total


def count_grams(examples: DataFrame) -> DataFrame:
    """How often each four-byte gram occurs per language, from rows of (lang, text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                keys = [k for t in texts if t for k in gram_keys(t)]
                if keys:
                    grams, n = np.unique(np.concatenate(keys), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype("int64"), "n": n})

    return (examples.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def learn_languages(examples: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages in alphabetical order, their grams, and counts by gram and language."""
    table = count_grams(examples).toPandas()
    languages = sorted(table["lang"].unique())
    grams, row = np.unique(table["gram"].to_numpy().astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[row, np.searchsorted(languages, table["lang"].to_numpy(dtype=object))] = table["n"]
    return languages, grams, counts


def identify(text: Column, model: tuple[list[str], np.ndarray, np.ndarray],
             spark: SparkSession) -> Column:
    """Struct of ``lang`` and ``score``, the language's share of belief given all bits.

    Texts that are NULL or hold no letter are 'und' with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang: string, score: double>")
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, grams, counts = shared.value
        trees = ContextTrees(grams, counts)
        for series in texts:
            found = []
            for text in series:
                if text is None:
                    found.append((UNKNOWN, 0.0))
                    continue
                bits = trees.bits(text)
                best = int(bits.argmin())
                found.append((languages[best], float(1 / np.exp2(bits[best] - bits).sum())))
            yield pd.DataFrame(found, columns=["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model[0]:
        return nothing
    return F.coalesce(classify(F.when(text.rlike(r"\p{L}"), text)), nothing)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from those outside the held-out fold.

    A NULL id is in no fold and is never learnt from.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    fold = id_remainder(F.col("doc_id"), FOLDS)
    model = learn_languages(bounded_sample(documents.where(fold != 2), F.col("lang"),
                                           SAMPLE_PER_LANGUAGE, F.col("doc_id")))
    found = documents.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
                             identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))
