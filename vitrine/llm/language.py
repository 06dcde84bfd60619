"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams (one to three letters, words padded with a space), most
frequent first. A document's own list is compared with each profile: an n-gram costs as many points as it is
out of place, and the full list length if the profile lacks it. The language with the fewest points wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.labelled import held_out
from vitrine.llm.words import small_batches
from vitrine.sources.tables import read_table

UNKNOWN = "und"
#: Symbols have 21 bits, so three fit into 64: 0 pads, 1 is white space, 2 any letter that no profile has, others are code points.
BITS = 21


@dataclass
class Profiles:
    """Learned languages: `ranks[i, j]` is the place of `grams[i]` (sorted) in the profile of `languages[j]`."""

    languages: list[str]
    letters: np.ndarray
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def learn_profiles(docs: DataFrame, size: int = 400, sample: int = 1000) -> Profiles:
    """Profiles of `size` n-grams for each non-null `lang` of `docs`, from about `sample` documents a language.

    Documents are chosen by a hash of doc_id. Null texts and languages teach nothing; without any labelled text
    there are no languages. A language `und` is not learned, since that name stands for an unknown language.
    """
    known = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("lang") != UNKNOWN))
    counts = known.groupBy("lang").count()
    share = F.least(F.lit(1.0), sample / F.col("count"))
    # one small row a language, as in the profiles; joining by language otherwise would gather a language's texts in one task
    chosen = known.join(F.broadcast(counts.select("lang", share.alias("share"))), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    grams = chosen.select("lang", "text").mapInArrow(_count_grams, "lang string, gram string, n long")
    totals = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("rank", rank - 1).where(F.col("rank") < size).collect()

    languages = sorted({r.lang for r in top})
    letters = np.array(sorted({ord(c) for r in top for c in r.gram if c != " "}), np.uint32)
    coded = {g: _code(g) for g in {r.gram for r in top}}
    codes = np.array(sorted(coded.values()), np.int64)
    ranks = np.full((len(codes) + 1, len(languages)), size, np.int32)
    for r in sorted(top, key=lambda r: -r["rank"]):
        ranks[np.searchsorted(codes, coded[r.gram]), languages.index(r.lang)] = r["rank"]
    return Profiles(languages, letters, codes, ranks, size)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score, distance) of every row of `docs`, read from its whole text alone.

    `lang_pred` is `und` for a null text, one without letters, and if no language was learned. `distance` is
    the mean cost of an n-gram, 0 (in place) to 1 (not in the profile); `score` is how much closer the nearest
    language is than the next, 0 (a tie, which the first name wins) to 1. Repeated rows give equal results.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [_nearest(grams, profiles) for grams in _grams_by_text(batch.column("text").to_pylist(), profiles.letters)]
            names, scores, distances = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(distances, pa.float64())],
                ["doc_id", "lang_pred", "score", "distance"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, distance double")


def _nearest(grams: np.ndarray, profiles: Profiles) -> tuple[str, float, float]:
    if not len(grams) or not profiles.languages:
        return UNKNOWN, 0.0, 1.0
    seen, counts = np.unique(grams, return_counts=True)
    top = seen[np.argsort(-counts, kind="stable")[: profiles.size]]
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    at[profiles.grams[at] != top] = len(profiles.grams)
    ranks = profiles.ranks[at]
    cost = np.where(ranks == profiles.size, profiles.size, np.abs(ranks - np.arange(len(top))[:, None]))
    distance = cost.mean(axis=0) / profiles.size
    order = np.argsort(distance, kind="stable")
    best, second = distance[order[0]], distance[order[1]] if len(order) > 1 else 1.0
    return profiles.languages[order[0]], float((second - best) / second) if second else 0.0, float(best)


_ALPHA: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _ALPHA:
        _ALPHA.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _ALPHA[0]


def _grams_by_text(texts: list[str | None], letters: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each text, the codes of all its n-grams; empty without letters. Letters outside `letters`, if given, count as one."""
    lowered = [f" {t.lower()} " if t else " " for t in texts]
    ends = np.cumsum([len(t) for t in lowered])
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    if letters is None:
        symbols = np.where(_is_letter()[points], points, 1).astype(np.int32)
    else:
        table = np.where(_is_letter(), 2, 1).astype(np.int32)
        table[letters] = letters
        symbols = table[points]
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] > 1) | (symbols[:-1] > 1) | (text[1:] != text[:-1])
    cuts = np.searchsorted(text[keep], np.arange(len(texts) + 1))
    symbols = symbols[keep]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield _codes(symbols[start:end].astype(np.int64))


def _codes(s: np.ndarray) -> np.ndarray:
    if not (s > 1).any():
        return s[:0]
    pairs = s[:-1] << BITS | s[1:]
    triples = (pairs[:-1] << BITS | s[2:])[s[1:-1] > 1]
    return np.concatenate([s[s > 1], pairs, triples])


def _code(gram: str) -> int:
    code = 0
    for c in gram:
        code = code << BITS | (1 if c == " " else ord(c))
    return code


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) of a batch of labelled texts."""
    for batch in small_batches(batches):
        totals: dict[str, dict[str, int]] = {}
        for lang, grams in zip(batch.column("lang").to_pylist(), _grams_by_text(batch.column("text").to_pylist()), strict=True):
            of = totals.setdefault(lang, {})
            for code, n in zip(*(x.tolist() for x in np.unique(grams, return_counts=True)), strict=True):
                of[code] = of.get(code, 0) + n
        rows = [(lang, _spell(code), n) for lang, of in totals.items() for code, n in of.items()]
        yield pa.RecordBatch.from_pylist([{"lang": a, "gram": g, "n": n} for a, g, n in rows], pa.schema([("lang", pa.string()), ("gram", pa.string()), ("n", pa.int64())]))


def _spell(code: int) -> str:
    """The n-gram of a code."""
    out = ""
    while code:
        symbol, code = code & (1 << BITS) - 1, code >> BITS
        out = (" " if symbol == 1 else chr(symbol)) + out
    return out


def keep_identified(docs: DataFrame, profiles: Profiles, farthest: float = 0.97) -> DataFrame:
    """The rows of `docs` in some learned language: neither `und` nor farther than `farthest` from all profiles.

    All columns stay as they are. A row goes if its text has no letter or next to none of its n-grams are known.
    If no language was learned, there is nothing to tell texts apart by, and all with letters stay.
    """
    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = _grams_by_text(batch.column("text").to_pylist(), profiles.letters)
            if not profiles.languages:
                yield batch.filter(pa.array([len(grams) > 0 for grams in texts], pa.bool_()))
                continue
            found = [_nearest(grams, profiles) for grams in texts]
            yield batch.filter(pa.array([name != UNKNOWN and distance <= farthest for name, _, distance in found], pa.bool_()))

    return docs.mapInArrow(keep, kinds)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, with profiles from labelled documents that aren't held out."""
    docs = read_table(spark, root, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
