"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read a clause word by word: insult, threat, target, negation and reported speech. Their
composition weighs each insult or threat by what else the clause says: more if it is aimed at someone, less if
it is denied or only quoted. The weights of insulting words come from labelled documents, since abusive words
differ between languages; the grammar is fixed. A text's clause scores give its probability by logistic regression.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.labelled import held_out, training_labels
from vitrine.llm.words import small_batches
from vitrine.session import materialize
from vitrine.sources.tables import read_table

#: Words that steer the grammar, in English, French, German and Spanish.
CUES = {
    "threat": "kill hurt destroy beat tuer frapper töten schlagen matar golpear",
    "will": "will shall gonna going vais allons werde werden voy vamos",
    "target": "you your youre he she they him her them tu toi vous il elle ils du dich ihr er sie tú usted él ella ellos",
    "not": "not no never isnt arent wasnt ne pas jamais nicht kein keine nie nunca jamás",
    "said": "said says called wrote quoted dit disait appelé sagte nannte schrieb dijo llamó escribió",
}
SYMBOLS = {word: symbol for symbol, words in CUES.items() for word in words.split()}

#: A transducer maps (state, symbol) to (next state, factor). Symbols that it lacks leave its state alone at factor 1.
Transducer = dict[tuple[int, str], tuple[int, float]]
INSULT: Transducer = {(0, "insult"): (1, 1.0), (1, "insult"): (1, 1.1)}
THREAT: Transducer = {(0, "will"): (1, 1.0), (0, "threat"): (0, 0.0), (1, "threat"): (1, 3.0)}
TARGET: Transducer = {(0, "target"): (1, 1.0), (1, "insult"): (1, 1.2), (1, "threat"): (1, 1.5), (0, "threat"): (0, 0.3)}
#: A denial reaches over the next two words.
NEGATION: Transducer = {
    **{(s, "not"): (2, 1.0) for s in range(3)},
    **{(s, x): (s - 1, 1.0) for s in (1, 2) for x in ("word", "target", "will", "said")},
    **{(s, x): (0, 0.5) for s in (1, 2) for x in ("insult", "threat")},
}
REPORTED: Transducer = {(0, "said"): (1, 1.0), (1, "insult"): (1, 0.7), (1, "threat"): (1, 0.5)}
GRAMMAR = (INSULT, THREAT, TARGET, NEGATION, REPORTED)

_CLAUSE = re.compile(r"[.;:?!\n]+(?:\s|$)")
_LETTERS = re.compile(r"[^\W\d_]+")


def compose(transducers: Iterable[Transducer]) -> Callable[[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """The transducers run side by side: states become tuples and factors multiply."""
    parts, known = tuple(transducers), {}

    def step(states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], float]:
        if (states, symbol) not in known:
            moves = [part.get((state, symbol), (state, 1.0)) for part, state in zip(parts, states, strict=True)]
            known[states, symbol] = tuple(m[0] for m in moves), float(np.prod([m[1] for m in moves]))
        return known[states, symbol]

    return step


class Grammar:
    """The composed transducers with a lexicon of insulting words; a key that ends in `*` is the start of a word."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.longest = max((len(k) for k in lexicon), default=0)
        self.step = compose(GRAMMAR)
        self.finder = ahocorasick.Automaton()
        for word in [*(k.rstrip("*") for k in lexicon), *CUES["threat"].split()]:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def weight(self, word: str) -> float:
        """An insulting word's weight: its own, or that of its longest known start; 0 for other words."""
        if word in self.lexicon:
            return self.lexicon[word]
        return next((self.lexicon[k] for n in range(min(len(word), self.longest), 2, -1) if (k := word[:n] + "*") in self.lexicon), 0.0)

    def clause(self, words: list[str]) -> float:
        """The clause's weight: that of each insult or threat, times what the grammar makes of its place."""
        states, total = (0,) * len(GRAMMAR), 0.0
        for word in words:
            own = self.weight(word)
            symbol = "insult" if own else SYMBOLS.get(word, "word")
            states, factor = self.step(states, symbol)
            total += factor * (own or float(symbol == "threat"))
        return total

    def clauses(self, text: str) -> list[float]:
        """The weights of the clauses of a lower-case text that have any."""
        out, done, ends = [], 0, None
        for end, size in self.finder.iter(text):
            start = end + 1 - size
            if start < done or start and text[start - 1].isalpha():
                continue
            if ends is None:
                ends = [m.start() for m in _CLAUSE.finditer(text)]
            at = bisect_right(ends, start)
            begin = ends[at - 1] if at else 0
            done = ends[at] + 1 if at < len(ends) else len(text)
            if weight := self.clause(_LETTERS.findall(text, begin, done)):
                out.append(weight)
        return out

    def features(self, text: str) -> list[float]:
        found = self.clauses(text.lower())
        total, size = sum(found), np.log1p(len(text) / 6)
        return [np.log1p(total), np.log1p(len(found)), max(found, default=0.0), np.log1p(100 * total / (1 + len(text) / 6)), size]


def learn_lexicon(docs: DataFrame, labels: DataFrame, most: int = 2000, least: int = 3, ratio: float = 2.0) -> dict[str, float]:
    """Weights of words, and of starts of words, that are typical of documents labelled 1.

    A weight is the logarithm of how much more often the entry occurs there than in documents labelled 0. At
    most `most` entries stay: those with the clearest difference. `labels` (doc_id, label) must be small
    enough to broadcast.
    """
    words = (
        docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
        .select("doc_id", "label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,40})"), 1))).alias("word"))
        .groupBy("word").agg(F.sum((F.col("label") == 1).cast("long")).alias("bad"), F.sum((F.col("label") != 1).cast("long")).alias("good"))
    )
    starts = F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(9))), lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*")))
    entries = words.select(F.explode(F.concat(F.array("word"), F.when(F.length("word") >= 4, starts).otherwise(F.array().cast("array<string>")))).alias("entry"), "bad", "good")
    sums = entries.groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(F.col("bad") >= least)
    count = labels.groupBy().agg(F.sum((F.col("label") == 1).cast("long")).alias("n_bad"), F.sum((F.col("label") != 1).cast("long")).alias("n_good")).first()
    if not count.n_bad or not count.n_good:
        return {}
    weight = F.log((F.col("bad") + 0.5) / count.n_bad) - F.log((F.col("good") + 0.5) / count.n_good)
    top = sums.select("entry", "bad", weight.alias("weight")).where(F.col("weight") >= ratio).orderBy((F.col("bad") * F.col("weight")).desc(), "entry").limit(most)
    return {r.entry: r.weight for r in top.collect()}


def clause_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """(doc_id, features) of every row of `docs`, from all clauses of its whole text."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(lexicon)
        for batch in small_batches(batches):
            rows = [grammar.features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, features array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, predicted) of every row of `docs`: how likely its text is toxic.

    Learned from at most `sample` rows of `labels` (doc_id, toxic) that aren't held out. Null and empty texts have
    no clauses and get the lowest score. Repeated rows get equal scores. If the labels don't hold both values,
    every score is their value, or 0 without labels.
    """
    spark = docs.sparkSession
    known = materialize(spark, training_labels(labels, "toxic", sample).where("label IN (0, 1)"), "toxic-labels")
    rows = materialize(spark, clause_features(docs, learn_lexicon(docs, known)), "clause-features")
    values = {r.label for r in known.select("label").distinct().collect()}
    if len(values) < 2:
        score = F.lit(float(max(values, default=0)))
    else:
        data = rows.join(known, "doc_id").select(array_to_vector("features").alias("features"), F.col("label").cast("double"))
        model = LogisticRegression(maxIter=50, regParam=1e-4).fit(data)
        terms = [F.col("features")[i] * float(c) for i, c in enumerate(model.coefficients)]
        score = 1 / (1 + F.exp(-(sum(terms, F.lit(float(model.intercept))))))
    return rows.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the toxicity of every document."""
    scored = score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
