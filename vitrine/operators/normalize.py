"""Word normalization of listing columns: ASCII words, stop words out, lemmas in, at most N words.

Stop words and words past the limit are dropped inside each row. The others are exploded with their position, joined to
the lemma table, and regrouped per key in word order. Spark broadcasts the lemma table while it is small, so that a lookup
takes the same time whatever its size, and splits frequent words' partitions once it is not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.entities import decode_entities
from vitrine.functions.text import clean_pipeline, strip_markup

# What a word is made of: ASCII letters only (accented letters break words), or any Unicode letter.
LETTERS = {"ascii": "[A-Za-z]+", "unicode": "\\p{L}+"}



def clean_texts(texts: DataFrame, steps: Sequence[str | Callable[[str], str]], column: str = "text") -> DataFrame:
    """Clean ``column`` by steps in order: names of built-in steps, and plain functions from one text to one text.

    Plain functions run on Arrow batches, one text at a time. Null stays null; an error in a function fails the job.
    """
    def own_step(function: Callable[[str], str]):
        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = [None if v is None else function(v) for v in batch.column(column).to_pylist()]
                yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(values, pa.string()))
        return apply

    for step in steps:
        if isinstance(step, str):
            texts = texts.withColumn(column, clean_pipeline(F.col(column), [step]))
        else:
            texts = texts.mapInArrow(own_step(step), texts.schema)
    return texts


def ascii_word_list(col: Column, letters: str = "ascii") -> Column:
    """Markup removed, references decoded, non-letters as breaks, lower-cased words."""
    plain = decode_entities(strip_markup(F.coalesce(col, F.lit(""))))
    return F.transform(F.regexp_extract_all(plain, F.lit(LETTERS[letters]), 0), lambda w: F.lower(w))


def normalize_columns(df: DataFrame, columns: Sequence[str], stop_words: DataFrame, lemma_forms: DataFrame,
                      max_words: int = 100, id_col: str = "id", suffix: str = "_norm",
                      letters: str = "ascii") -> DataFrame:
    """Add ``<column>_norm`` for each column: lemmatized, stop-word-free ASCII words joined by a space.

    Null becomes ``""``; markup is removed and references decoded; every character that is not an ASCII
    letter breaks words; words are lower-cased; stop words are dropped (order and repeats of the rest
    kept); known forms become their lemma; the first ``max_words`` words are kept. ``letters="unicode"``
    keeps accented letters inside words.
    """
    stops = [r.word for r in stop_words.select("word").where("word IS NOT NULL").distinct().collect()]

    def tagged(k: int, c: str):
        # every word gives at least one lemma, so words past the limit can't be in the result
        first = F.slice(F.filter(ascii_word_list(F.col(c), letters), lambda w: ~w.isin(stops)), 1, max_words)
        return F.transform(first, lambda w, i: F.struct(F.lit(k).alias("c"), i.alias("p"), w.alias("w")))

    def of_column(k: int):
        return F.slice(F.array_sort(F.filter(F.col("ws"), lambda t: t["c"] == F.lit(k))), 1, max_words)

    parts = [tagged(k, c) for k, c in enumerate(columns)]
    words = df.select(F.col(id_col).alias("__id"), F.explode(F.concat(*parts)).alias("t")).select(
        "__id", F.col("t.c").alias("c"), F.col("t.p").alias("p"), F.col("t.w").alias("w")
    )
    kept = words.join(lemma_forms.select(F.col("form").alias("w"), F.col("lemma")), "w", "left")
    kept = kept.select("__id", "c", "p", F.coalesce("lemma", "w").alias("w"))
    grouped = kept.groupBy("__id").agg(F.collect_list(F.struct("c", "p", "w")).alias("ws"))
    outs = []
    for k, c in enumerate(columns):
        mine = of_column(k)
        outs.append(F.array_join(F.transform(mine, lambda t: t["w"]), " ").alias(f"{c}{suffix}"))
    normalized = grouped.select(F.col("__id").alias(id_col), *outs)
    result = df.join(normalized, id_col, "left")
    return result.fillna("", [f"{c}{suffix}" for c in columns])
