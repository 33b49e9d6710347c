"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. Follow-the-regularised-
leader (McMahan et al., 2013) with an elastic-net penalty fits one weight per
n-gram and language and leaves most at zero; a temperature fitted on rows kept
aside then turns the scores into honest probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.session import bounded_rows

UNKNOWN = "und"
BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
MAX_LANGUAGES = 1000
PREDICTED = T.StructType().add("lang", "string").add("score", "double").add("strangeness", "double")
_PIECE = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of the lower-cased text occurs."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(codes), _PIECE):
        piece = codes[i : i + _PIECE + max(LENGTHS) - 1].astype(np.uint32)
        grams = np.zeros(min(_PIECE, len(codes) - i), np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            grams = grams[: len(piece) - n + 1]
            if not len(grams):
                break
            grams = (grams + piece[n - 1 : n - 1 + len(grams)] + np.uint32(n)) * np.uint32(0x9E3779B1)
            if n in LENGTHS:
                counts += np.bincount(grams >> np.uint32(17), minlength=BUCKETS)
    return counts


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Languages, n-gram weights (bucket by language), idf, biases and the temperature."""

    languages: list
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    rarest: float = np.inf  # largest mean idf of a text learned from

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and unit-length TF-IDF weights of a text."""
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        values = (1 + np.log(counts[at])) * self.idf[at]
        return at, values / (np.sqrt(values @ values) or 1)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its probability, and how rare the text's n-grams are: 1 is the rarest text learned from."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, 0.0
        at, values = self.vector(text)
        odds = softmax((values @ self.weights[at] + self.bias) / self.temperature)
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best]), float(self.idf[at].mean() / self.rarest)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list, classes: int, epochs: int = 3, rate: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases from rows of (buckets, values, class). The bias is one more, unpenalised feature."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))
    bias_z, bias_n = np.zeros(classes), np.zeros(classes)

    def weight(z, n, l1=l1, l2=l2):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / rate + l2), 0.0)

    def updated(z, n, w, gradient):
        more = n + gradient * gradient
        return z + gradient - (np.sqrt(more) - np.sqrt(n)) / rate * w, more

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, values, own = rows[i]
            w, bias = weight(z[at], n[at]), weight(bias_z, bias_n, 0, 0)
            error = softmax(values @ w + bias)
            error[own] -= 1
            z[at], n[at] = updated(z[at], n[at], w, values[:, None] * error)
            bias_z, bias_n = updated(bias_z, bias_n, bias, error)
    return weight(z, n), weight(bias_z, bias_n, 0, 0)


def fit_temperature(scores: np.ndarray, own: np.ndarray) -> float:
    """The temperature between 1/50 and 50 that makes the true classes likeliest, by golden-section search."""
    if not len(own):
        return 1.0
    loss = lambda t: -np.log(softmax(scores / np.exp(t))[np.arange(len(own)), own] + 1e-12).mean()
    low, high, ratio = -np.log(50), np.log(50), (np.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def _document_frequencies(batches):
    """Per partition, in how many texts each n-gram bucket occurs; bucket -1 counts the texts."""
    found, texts = np.zeros(BUCKETS, np.int64), 0
    for pdf in batches:
        for text in pdf["text"]:
            found += ngram_counts(text) > 0
            texts += 1
    at = np.flatnonzero(found)
    yield pd.DataFrame({"bucket": np.r_[-1, at], "n": np.r_[texts, found[at]]})


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows_per_language: int = 1000) -> LanguageModel:
    """Learn from the rows of ``docs`` whose text and language aren't null.

    Document frequencies cover all these rows. The classifier is fitted on a
    seeded sample of about ``rows_per_language`` rows of each language, a fifth
    of which sets the temperature instead; rows equal in key, text and language
    are drawn once at most. At most ``MAX_LANGUAGES`` languages
    are accepted. Without any row the model answers 'und' to everything.
    """
    known = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.lit("sample"), F.col(key).cast("string"), F.col(text)).alias("draw")
    )
    sizes = {r["lang"]: r["n"] for r in bounded_rows(known.groupBy("lang").agg(F.count("*").alias("n")), MAX_LANGUAGES, "languages")}
    languages = sorted(sizes)
    frequencies = known.select("text").mapInPandas(_document_frequencies, "bucket int, n bigint")
    idf, total = np.zeros(BUCKETS), 0
    for r in frequencies.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS + 1 rows at most
        total = r["n"] if r["bucket"] < 0 else total
        idf[r["bucket"]] = r["n"] if r["bucket"] >= 0 else idf[r["bucket"]]
    idf = np.log((1 + total) / (1 + idf)) + 1
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    if not languages:
        return model

    share = F.create_map(*[F.lit(x) for s in languages for x in (s, min(1.0, rows_per_language / sizes[s]))])
    sample = known.filter(F.pmod("draw", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).dropDuplicates(["draw", "lang"])

    def vectors(batches):
        for pdf in batches:
            rows = [model.vector(t) for t in pdf["text"]]
            yield pd.DataFrame({
                "draw": pdf["draw"], "lang": pdf["lang"],
                "at": [a.astype(np.int32).tobytes() for a, _ in rows], "value": [v.astype(np.float32).tobytes() for _, v in rows],
            })

    drawn = sample.mapInPandas(vectors, "draw bigint, lang string, at binary, value binary").toPandas()
    drawn = drawn.sort_values(["draw", "lang"], kind="stable")
    own = {s: i for i, s in enumerate(languages)}
    rows = [(np.frombuffer(a, np.int32), np.frombuffer(v, np.float32), own[s]) for a, v, s in zip(drawn["at"], drawn["value"], drawn["lang"])]
    aside = rows[::5] if len(rows) >= 10 * len(languages) else []
    fitted = [r for i, r in enumerate(rows) if i % 5] if aside else rows
    model.rarest = max((idf[a].mean() for a, _, _ in rows if len(a)), default=np.inf)
    model.weights, model.bias = fit_ftrl(fitted, len(languages))
    scores = np.array([v @ model.weights[a] + model.bias for a, v, _ in aside]).reshape(-1, len(languages))
    model.temperature = fit_temperature(scores, np.array([k for _, _, k in aside], int))
    return model


def identify(spark, text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` ('und' for null and for texts without a letter), ``score``, its probability, and ``strangeness``.

    A classifier has to choose one of its languages even for text in none of
    them. Such text shows by n-grams that are rarer, on average, than those of
    any text learned from: a strangeness above 1.
    """
    shared = spark.sparkContext.broadcast(model)  # BUCKETS x languages numbers

    @F.pandas_udf(PREDICTED)
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=PREDICTED.names)

    return predict.asNondeterministic()(text)  # else a filter on the result would predict again


def keep_identified(
    docs: DataFrame, model: LanguageModel, text: str = "text", least_score: float = 0.5, most_strange: float = 1.15
) -> DataFrame:
    """Documents whose language is found with a probability of at least ``least_score``, unchanged.

    Text in no learned language goes: it is over ``most_strange``.
    """
    found = identify(docs.sparkSession, F.col(text), model)
    marked = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    sure = (F.col("found.score") >= least_score) & (F.col("found.strangeness") <= most_strange)
    return marked.filter((F.col("found.lang") != UNKNOWN) & sure).select("doc.*")
