"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over their words and the beginnings of words, which endings and
compounds share. Terms are chosen by how clearly their share of the words of a text differs
between toxic and other examples; one more term counts all words, so that amounts matter.
The most similar labelled examples, found exactly by cosine in a block-max inverted index,
vote with weights that fall with distance; the votes are calibrated on the examples
themselves, each one left out of its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, StructField, StructType

from barwise.llm.tables import kept

WORDS = re.compile(r"\w+")
#: Beginnings of words of these lengths are terms, as whole words are.
SHORTEST, LONGEST = 3, 8
#: Marks the beginning of a longer word.
OPEN = "~"
#: The term that every word of a text counts for.
ANY_WORD = ""
#: Least difference, in standard errors, between a term's mean shares in toxic and in other examples.
LEAST_DIFFERENCE = 6.0
#: Shares of words are added up as whole numbers of this fraction, so that sums don't depend on their order.
SHARE_UNIT = 1_000_000
TERMS_AT_ONCE = 200_000
WORDS_REMEMBERED = 200_000
RESULTS_REMEMBERED = 20_000
BLOCK = 32
NEIGHBOURS = 25
EVIDENCE = 3
CALIBRATION_GROUPS = 20


def words_of(text: str | None) -> Counter[str]:
    return Counter(WORDS.findall((text or "").lower()))


def term_counts(words: Counter[str]) -> Counter[str]:
    """How many words of a text each term stands for."""
    found = Counter(words)
    found[ANY_WORD] = words.total()
    for word, n in words.items():
        for end in range(SHORTEST, min(LONGEST + 1, len(word))):
            found[word[:end] + OPEN] += n
    return found


@dataclass
class Vocabulary:
    """The chosen terms with their inverse document frequencies; turns texts into vectors of length 1."""

    idf: dict[str, float]
    places: dict[str, int] = field(init=False)
    openings: set[str] = field(init=False)
    remembered: dict[str, list[int]] = field(init=False, default_factory=dict)

    def __post_init__(self) -> None:
        self.places = {term: place for place, term in enumerate(sorted(self.idf))}
        self.openings = {term.rstrip(OPEN)[:SHORTEST] for term in self.idf}
        self.weights = np.array([self.idf[term] for term in self.places])

    def terms_of(self, word: str) -> list[int]:
        """The chosen terms that a word stands for."""
        found = self.remembered.get(word)
        if found is None:
            if len(self.remembered) >= WORDS_REMEMBERED:
                self.remembered.clear()
            found = self.remembered[word] = [self.places[t] for t in term_counts(Counter([word])) if t and t in self.places]
        return found

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Terms in ascending order and their weights; none for a text without words."""
        words = words_of(text)
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.float32)
        counts = {self.places[ANY_WORD]: words.total()}
        for word, n in words.items():
            if word[:SHORTEST] in self.openings:
                for term in self.terms_of(word):
                    counts[term] = counts.get(term, 0) + n
        terms = np.array(sorted(counts), np.int32)
        weights = np.sqrt([counts[t] for t in terms.tolist()]) * self.weights[terms]
        return terms, (weights / np.sqrt(weights @ weights)).astype(np.float32)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """Inverted index of unit vectors for exact search by cosine.

    The postings of a term are cut into blocks of vectors, each with its largest weight.
    These bound the cosines in a block, and only blocks whose bound reaches the nearest
    found so far are opened. Equal cosines go to the earlier vector.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        self.size, self.blocks = len(vectors), -(-len(vectors) // BLOCK)
        self.ends = np.cumsum([0, *(len(t) for t, _ in vectors)])
        self.terms = np.concatenate([np.empty(0, np.int32), *(t for t, _ in vectors)])
        self.weights = np.concatenate([np.empty(0, np.float32), *(w for _, w in vectors)])
        at = np.repeat(np.arange(self.size, dtype=np.int32), np.diff(self.ends))
        order = np.argsort(self.terms, kind="stable")
        self.posting_at, self.posting_weight = at[order], self.weights[order]
        of_block = self.terms[order].astype(np.int64) * (self.blocks + 1) + self.posting_at // BLOCK
        keys, first = np.unique(of_block, return_index=True)
        self.first = np.append(first, len(order))
        self.block = keys % (self.blocks + 1)
        self.largest = np.maximum.reduceat(self.posting_weight, first) if len(first) else np.empty(0, np.float32)
        self.term_starts = np.searchsorted(keys // (self.blocks + 1), np.arange(n_terms + 1))

    def vector(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.ends[place], self.ends[place + 1])
        return self.terms[own], self.weights[own]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[float, int]]:
        """The ``k`` vectors of largest positive cosine: (cosine, place), nearest first."""
        starts, ends = self.term_starts[terms], self.term_starts[terms + 1]
        lists, weights = _ranges(starts, ends), np.repeat(weights.astype(float), ends - starts)
        block = self.block[lists]
        bounds = np.bincount(block, weights * self.largest[lists], self.blocks)
        cosines = np.zeros(self.blocks * BLOCK)

        def open_blocks(chosen: np.ndarray) -> None:
            inside = chosen[block]
            starts, ends = self.first[lists[inside]], self.first[lists[inside] + 1]
            at = _ranges(starts, ends)
            cosines[:] += np.bincount(self.posting_at[at], np.repeat(weights[inside], ends - starts) * self.posting_weight[at], len(cosines))

        first = np.zeros(self.blocks, bool)
        first[np.argsort(-bounds, kind="stable")[:1 + 2 * k // BLOCK]] = True
        open_blocks(first)
        seen = cosines.reshape(-1, BLOCK)[first].ravel()
        least = np.partition(seen, -k)[-k] if len(seen) > k else 0.0
        open_blocks(~first & (bounds >= least - 1e-9))
        at = np.flatnonzero((cosines >= least - 1e-9) & (cosines > 0))
        if len(at) > k:
            at = at[cosines[at] >= np.partition(cosines[at], -k)[-k] - 1e-9]
        at = at[np.lexsort((at, -cosines[at].round(9)))][:k]
        return list(zip(cosines[at].tolist(), at.tolist(), strict=True))


@dataclass
class LabelledExamples:
    """Different vectors of labelled texts; each has the smallest id, the number and the toxic ones of its texts."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    ids: list
    texts: np.ndarray
    toxic: np.ndarray
    base_rate: float

    def vote(self, near: list[tuple[float, int]]) -> float:
        """Mean label of the nearest vectors, which weigh less with distance."""
        weights = [1 / (1.05 - min(1.0, c)) for c, _ in near]
        votes = sum(w * self.toxic[at] / self.texts[at] for w, (_, at) in zip(weights, near, strict=True))
        return (votes + self.base_rate) / (sum(weights) + 1)

    def votes_without_own(self, place: int) -> tuple[float, float]:
        """The votes on a clean and on a toxic text of one vector, had that text no label."""
        near = self.index.nearest(*self.index.vector(place), NEIGHBOURS + 1)
        others = [x for x in near if x[1] != place][:NEIGHBOURS]
        if self.texts[place] == 1:
            return (self.vote(others),) * 2
        weight = 1 / 0.05
        nearest = others[:NEIGHBOURS - 1]
        total = sum(1 / (1.05 - min(1.0, c)) for c, _ in nearest) + 1
        return tuple((self.vote(nearest) * total + weight * max(0, self.toxic[place] - own) / (self.texts[place] - 1)) / (total + weight)
                     for own in (0, 1))


def calibrate(votes: np.ndarray, toxic: np.ndarray, base_rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Map votes to observed rates: means of equal groups, made to rise."""
    groups = np.array_split(np.lexsort((toxic, votes)), min(CALIBRATION_GROUPS, len(votes)))
    rates = [(toxic[g].sum() + base_rate) / (len(g) + 1) for g in groups]
    return np.array([0.0, *(votes[g].mean() for g in groups), 1.0]), np.maximum.accumulate([0.0, *rates, 1.0])


def _term_shares(examples: DataFrame) -> DataFrame:
    """For each term of ``examples(toxic, text)``: its texts, and sums of its shares of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[int]] = {}
        for batch in batches:
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = term_counts(words_of(text))
                total = max(1, counts[ANY_WORD])
                for term, n in counts.items():
                    share = n * SHARE_UNIT // total
                    of_term = sums.get(term)
                    if of_term is None:
                        of_term = sums[term] = [0, 0, 0, 0]
                    of_term[0] += 1
                    of_term[1] += share * share
                    of_term[2 + toxic] += share
                if len(sums) > TERMS_AT_ONCE:
                    yield _sums_batch(sums)
                    sums = {}
        yield _sums_batch(sums)

    return examples.select("toxic", "text").mapInArrow(
        run, "term string, texts long, squares long, clean long, toxic long").groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("texts", "squares", "clean", "toxic")))


def _sums_batch(sums: dict[str, list[int]]) -> pa.RecordBatch:
    columns = np.array(list(sums.values()), np.int64).reshape(-1, 4).T
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), *map(pa.array, columns)],
                                      names=["term", "texts", "squares", "clean", "toxic"])


def _choose_terms(examples: DataFrame, n: int, n_toxic: int) -> Vocabulary:
    """Terms whose mean share of the words differs clearly between toxic and other texts."""
    mean = (F.col("clean") + F.col("toxic")) / SHARE_UNIT / n
    spread = F.greatest(F.col("squares") / SHARE_UNIT ** 2 / n - mean * mean, F.lit(0.0))
    difference = F.abs(F.col("toxic") / n_toxic - F.col("clean") / (n - n_toxic)) / SHARE_UNIT
    clear = difference >= LEAST_DIFFERENCE * F.sqrt(spread * (1 / n_toxic + 1 / (n - n_toxic)) + 1e-14)
    chosen = _term_shares(examples).filter(clear & (F.col("term") != ANY_WORD)).select("term", "texts").collect()
    return Vocabulary({ANY_WORD: 1.0} | {r.term: float(1 + np.log((1 + n) / (1 + r.texts))) for r in chosen})


def _vectors(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The different vectors of ``examples(doc_id, toxic, text)``, packed, with what their texts have in common."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [vocabulary.vector(t) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1))],
                names=["doc_id", "toxic", "terms", "weights"])

    packed = examples.select("doc_id", "toxic", "text").mapInArrow(
        run, f"doc_id {examples.schema['doc_id'].dataType.simpleString()}, toxic int, terms binary, weights binary")
    return packed.groupBy("terms", "weights").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))


def _index(vectors: Iterable[tuple], vocabulary: Vocabulary, base_rate: float) -> LabelledExamples:
    """Index of ``(terms, weights, id, texts, toxic)``; vectors with the same strongest term stand together."""
    def place(row: tuple) -> tuple:
        terms, weights = row[0], row[1]
        telling = np.where(terms > 0, weights, 0)  # term 0 counts all words
        return (int(terms[telling.argmax()]), float(weights[0]), row[2]) if len(terms) else (-1, 0.0, row[2])

    rows = sorted(((np.frombuffer(t, np.int32), np.frombuffer(w, np.float32), *rest) for t, w, *rest in vectors), key=place)
    return LabelledExamples(vocabulary, BlockMaxIndex([r[:2] for r in rows], len(vocabulary.idf)), [r[2] for r in rows],
                            np.array([r[3] for r in rows], float), np.array([r[4] for r in rows], float), base_rate)


@dataclass
class ToxicityVotes:
    """Labelled examples ready to vote on texts; ``release`` frees their copies on the cluster."""

    shared: Broadcast
    calibration: tuple[np.ndarray, np.ndarray] | None
    base_rate: float
    id_type: DataType

    def release(self) -> None:
        self.shared.destroy()

    def score(self, texts: DataFrame) -> DataFrame:
        """``doc_id, score, evidence`` for every row of ``texts(doc_id, text)``."""
        shared, calibration, base_rate, evidence = self.shared, self.calibration, self.base_rate, evidence_type(self.id_type)

        def judge(terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[dict]]:
            examples = shared.value
            near = examples.index.nearest(terms, weights, NEIGHBOURS)
            return (float(np.interp(examples.vote(near), *calibration)) if near else base_rate,
                    [{"doc_id": examples.ids[at], "similarity": c, "examples": int(examples.texts[at]), "toxic": int(examples.toxic[at])}
                     for c, at in near[:EVIDENCE]])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            remembered = {}  # many texts have equal vectors

            def judge_text(text: str | None) -> tuple[float, list[dict]]:
                if not calibration:
                    return base_rate, []
                vector = shared.value.vocabulary.vector(text)
                key = tuple(x.tobytes() for x in vector)
                if key not in remembered:
                    if len(remembered) >= RESULTS_REMEMBERED:
                        remembered.clear()
                    remembered[key] = judge(*vector)
                return remembered[key]

            for batch in batches:
                judged = [judge_text(t) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([s for s, _ in judged], pa.float64()),
                     pa.array([e for _, e in judged], to_arrow_type(evidence))], names=["doc_id", "score", "evidence"])

        return texts.select("doc_id", "text").mapInArrow(run, StructType(
            [texts.schema["doc_id"], StructField("score", DoubleType()), StructField("evidence", evidence)]))


def evidence_type(id_type: DataType) -> ArrayType:
    return ArrayType(StructType([StructField("doc_id", id_type), StructField("similarity", DoubleType()),
                                 StructField("examples", IntegerType()), StructField("toxic", IntegerType())]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 50_000) -> ToxicityVotes:
    """Learn from ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``; see ``score_toxicity``."""
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    part = min(1.0, max_labels / max(1, known.count()))
    known = F.broadcast(known.filter(F.pmod(F.xxhash64(F.lit("label"), "doc_id"), F.lit(1 << 20)) < part * (1 << 20)))
    examples = docs.select("doc_id", "text").join(known, "doc_id")
    n, n_toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base_rate = (n_toxic + 0.5) / (n + 2)
    if not 0 < n_toxic < n:
        return ToxicityVotes(spark.sparkContext.broadcast(None), None, base_rate, id_type)
    vocabulary = _choose_terms(examples, n, n_toxic)
    learned = _index(_vectors(examples, vocabulary).toLocalIterator(), vocabulary, base_rate)
    shared = spark.sparkContext.broadcast(learned)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_pylist()
            of_clean, of_toxic = zip(*(shared.value.votes_without_own(at) for at in places), strict=True) if places else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(of_clean, pa.float64()), pa.array(of_toxic, pa.float64())],
                                             names=["place", "of_clean", "of_toxic"])

    found = spark.range(len(learned.ids)).mapInArrow(votes, "place long, of_clean double, of_toxic double").toPandas().sort_values("place")
    n_of_each = np.concatenate([learned.texts - learned.toxic, learned.toxic]).astype(int)
    calibration = calibrate(np.repeat(np.concatenate([found["of_clean"], found["of_toxic"]]), n_of_each),
                            np.repeat(np.repeat([0.0, 1.0], len(found)), n_of_each), base_rate)
    return ToxicityVotes(shared, calibration, base_rate, id_type)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 50_000) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` from ``labels(doc_id, toxic)``.

    Returns ``doc_id, score, evidence``: one row per row of ``docs``, a probability, and the
    nearest examples. Examples with equal vectors count as one, whose label is their mean;
    evidence gives the smallest id, the number and the toxic ones of each. Labels that are
    null or not 0 or 1 are ignored, as are labels without a document; a document with two
    labels, and each of several documents that share a labelled id, is an example with each.
    Without two classes of labels every score is the smoothed share of toxic ones, as is that
    of texts without a word. Equal texts have equal scores. It learns from at most about
    ``max_labels`` labels, taken by a hash, few enough to send to every task, so that no text
    moves; all words of their texts count.
    """
    return fit_toxicity(docs, labels, max_labels).score(docs)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more, each judged by its own text.

    Ids play no part but in finding the labelled texts, so null and repeated ones do no harm.
    """
    votes = fit_toxicity(docs, labels)
    text = F.sha2("text", 256)
    toxic = kept(votes.score(docs.select(text.alias("doc_id"), "text")).filter(F.col("score") >= threshold)
                 .select("doc_id").dropna().distinct(), "toxic-texts")
    votes.release()
    return docs.join(toxic, text == toxic["doc_id"], "left_anti")
