"""Toxicity scores from a weighted finite-state grammar over clauses.

Five transducers read the words of a clause, for insults, threats, targets,
negations and reported speech. They are composed into one that reads the
clause once, from left to right, and weighs each insult or threat
by the state it is met in: less after a negation or inside reported speech,
more when the clause names a target, and a threat only with a target. Insults
are the words and phrases below plus words and word beginnings (``abc*``) learned
from labelled documents. A logistic model turns the clause weights of a
document into a score. Language, source and id are never inputs of a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents
from tillroll.workspace import cut_lineage

INSULTS = "idiot moron stupid scum loser pathetic trash worthless disgusting clown dumb imbecile vermin filth".split()
THREATS = "kill hurt destroy murder burn töten umbringen tuer frapper matar golpear".split()
#: Insults of several words.
PHRASES = ("shut up", "go to hell", "piece of trash", "drop dead", "halt die klappe", "fahr zur hölle", "ferme la", "vete al infierno")
TARGETS = "you your he she they them him her du dich ihr euch tu toi vous tú vosotros ustedes".split()
NEGATIONS = "not no never isn aren nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says told called quoted wrote claimed sagte nannte dit appelé dijo llamó".split()

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
ENDS = frozenset(".!?;\n")
BEGINNINGS = range(3, 9)


@dataclass(frozen=True)
class Training:
    """Bounds of what is learned from labelled documents."""

    max_documents: int = 20_000
    min_toxic_documents: int = 4
    min_weight: float = 1.5
    seed_weight: float = 3.0


#: What a transducer reads: one sign for each word's role, and another if the word ends a match.
ROLES, MATCHES = ("word", "negation", "report", "target"), ("insult", "threat")
#: State and sign, to the next state and the share of a match that counts as it stands, and the share once a target has been named.
#: A missing entry keeps the state and the whole match.
Transducer = dict[tuple[int, str], tuple[int, float, float]]


def transducers(negated: float = 0.4, reported: float = 0.6, targeted: float = 1.3, scope: int = 3) -> dict[str, Transducer]:
    """The five parts of the grammar; each starts in state 0.

    A match may come before its target. An insult then counts at once and gains weight with
    the target; a threat counts only with it.
    """
    seen = {(0, "target"): (1, 1.0, 1.0)}
    negation = {(state, role): (max(state - 1, 0), 1.0, 1.0) for state in range(scope + 2) for role in ROLES}
    negation |= {(state, "negation"): (scope + 1, 1.0, 1.0) for state in range(scope + 2)}
    negation |= {(state, match): (state, negated, negated) for state in range(1, scope + 2) for match in MATCHES}
    return {
        "insult": {(0, "insult"): (0, 1.0, 1.0)},
        "threat": seen | {(0, "threat"): (0, 0.0, 1.0)},
        "target": seen | {(0, match): (0, 1.0, targeted) for match in MATCHES} | {(1, match): (1, targeted, targeted) for match in MATCHES},
        "negation": negation,
        "report": {(0, "report"): (1, 1.0, 1.0)} | {(1, match): (1, reported, reported) for match in MATCHES},
    }


def compose(*parts: Transducer) -> Transducer:
    """One transducer that does what the parts do in a row: its states are theirs together, and shares multiply."""
    numbers, composed = {(0,) * len(parts): 0}, {}
    for states in (waiting := [*numbers]):
        for sign in ROLES + MATCHES:
            steps = [part.get((state, sign), (state, 1.0, 1.0)) for part, state in zip(parts, states)]
            following = tuple(step[0] for step in steps)
            if following not in numbers:
                numbers[following] = len(numbers)
                waiting.append(following)
            composed[numbers[states], sign] = numbers[following], prod(step[1] for step in steps), prod(step[2] for step in steps)
    return composed


@dataclass
class Grammar:
    """Weights of words and phrases, and the composed transducer that reads clauses from left to right."""

    insults: dict[str, float]
    threats: dict[str, float]
    phrases: dict[str, float] = field(default_factory=dict)
    automaton: Transducer = field(default_factory=lambda: compose(*transducers().values()))
    model: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 0.5, 0.0]))

    def __post_init__(self) -> None:
        #: Phrases by their last word.
        self.endings: dict[str, list[list[str]]] = {}
        for phrase in self.phrases:
            self.endings.setdefault(phrase.split()[-1], []).append(phrase.split())

    def insult(self, word: str) -> float:
        """Largest weight of the word and of its learned beginnings."""
        found = self.insults.get(word, 0.0)
        for size in BEGINNINGS:
            if size > len(word):
                break
            found = max(found, self.insults.get(word[:size] + "*", 0.0))
        return found

    def clause(self, words: list[str], insults: dict[str, float]) -> float:
        """Weight of the matches of one clause."""
        total = waiting = 0.0
        state = 0
        for i, word in enumerate(words):
            role = _ROLES.get(word, "word")
            state = self.automaton[state, role][0]
            if role == "target":
                total, waiting = total + waiting, 0.0
            weight, match = insults.get(word, 0.0), "insult"
            for phrase in self.endings.get(word, ()):
                if words[max(i + 1 - len(phrase), 0):i + 1] == phrase:
                    weight = max(weight, self.phrases[" ".join(phrase)])
            if not weight:
                weight, match = self.threats.get(word, 0.0), "threat"
            if weight:
                state, alone, aimed = self.automaton[state, match]
                total += weight * alone
                waiting += weight * (aimed - alone)
        return total

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """Constant, summed and largest clause weight, and length; clauses without a match add nothing."""
        tokens = TOKEN.findall((text or "").lower())
        distinct = set(tokens)
        insults = {word: weight for word in distinct if (weight := self.insult(word))}
        total = most = 0.0
        if insults or not self.threats.keys().isdisjoint(distinct) or not self.endings.keys().isdisjoint(distinct):
            clause: list[str] = []
            for token in (*tokens, "."):
                if token not in ENDS:
                    clause.append(token)
                elif clause:
                    weight = self.clause(clause, insults)
                    total, most, clause = total + weight, max(most, weight), []
        return 1.0, float(np.log1p(total)), most, float(np.log1p(len(tokens)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.model, self.features(text)), -30, 30))))


_ROLES = dict.fromkeys(TARGETS, "target") | dict.fromkeys(REPORTS, "report") | dict.fromkeys(NEGATIONS, "negation")


def held_out():
    """Whether a document's label is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _entries(text: str | None) -> set[str]:
    """Words of a text and their beginnings, as lexicon entries."""
    words = set(TOKEN.findall((text or "").lower())) - ENDS
    return words | {word[:size] + "*" for word in words for size in BEGINNINGS if size <= len(word)}


def _document_counts(docs: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """In how many documents each lexicon entry occurs, summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                entries = _entries(text)
                seen.update(entries if among is None else entries & among)
        yield pa.RecordBatch.from_pydict({"entry": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "entry string, n long").groupBy("entry").agg(F.sum("n").alias("n"))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_grammar(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> Grammar:
    """Learn insult entries and the score model from labelled documents outside the held-out quarter.

    At most ``max_documents`` labelled rows are used, chosen by a hash of
    their id. Without usable labels the seed grammar is returned.
    """
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training.max_documents))
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")))
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    grammar = Grammar(dict.fromkeys(INSULTS, training.seed_weight), dict.fromkeys(THREATS, training.seed_weight),
                      dict.fromkeys(PHRASES, training.seed_weight))
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return grammar
    # the labelled documents are bounded, and so are their words
    often = _document_counts(sample.where("toxic = 1")).where(F.col("n") >= training.min_toxic_documents).collect()
    in_toxic = {row["entry"]: row["n"] for row in often}
    in_clean = {row["entry"]: row["n"] for row in _document_counts(sample.where("toxic = 0"), frozenset(in_toxic)).collect()}
    for entry, n in in_toxic.items():
        # the standard error is taken off, so rare entries need a cleaner record
        m = in_clean.get(entry, 0)
        odds = np.log((n + 0.5) / (toxic + 1)) - np.log((m + 0.5) / (clean + 1))
        weight = odds - 1.5 * np.sqrt(1 / (n + 0.5) + 1 / (m + 0.5))
        if weight >= training.min_weight:
            grammar.insults[entry] = max(weight, grammar.insults.get(entry, 0.0))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [list(grammar.features(text)) for text in batch["text"]], "y": batch["toxic"]})

    rows = sample.mapInPandas(features, "x array<double>, y int").toPandas()
    grammar.model = _fit(np.array(rows["x"].tolist()), rows["y"].to_numpy(dtype=float))
    return grammar


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, training: Training = Training()) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document; a null text scores as an empty one."""
    grammar = learn_grammar(docs, labels, training)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": [grammar.score(text) for text in batch["text"]]})

    scored = docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every stored document, learned from the stored labels."""
    return score_toxicity(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
