"""Toxicity by a grammar of weighted transducers over clauses.

A word transducer turns each word into a class: insult, threat, target,
negation, reported speech or other.  Which word stems are insults is learned
from labelled documents, so inflected and invented forms in any language count.
Small machines then read a clause's classes side by side; their composition
scores the clause: an attack counts fully when it is aimed at someone, less when
it is negated or reported.  A document's clause scores add up, and a curve
fitted to the labelled documents turns the sum into a probability.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import Memo, drop_keyed, keyed, map_texts
from strata.session import materialize

# The lexicon and the curve are fitted to at most this many labelled documents, chosen by hash.
MAX_TRAINING_DOCUMENTS = 40_000
REJECT_FROM = 0.7
# An insult stem's documents are toxic at least this often.
MIN_TOXIC_SHARE = 0.9
# Shorter words count whole.
STEM_CHARS = (4, 12)

THREATS = "kill hurt destroy stab shoot tuer frapper détruire töten schlagen vernichten matar golpear destruir".split()
TARGETS = "you your yourself he she they them him tu toi vous te il elle ils du dich dir ihr euch er sie tú ti usted ustedes él ella".split()
NEGATIONS = "not no never isn't aren't don't won't pas jamais ne nicht kein keine nie nunca jamás".split()
REPORTS = "said says wrote quoted claimed called dit écrit sagte schrieb dijo escribió".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ihtnro"
_EDGES = string.punctuation + "«»“”„‘’¿¡…–—"
_CLAUSE_ENDS = tuple(".!?;:,")


def stem_lengths(word: str) -> range:
    return range(min(len(word), STEM_CHARS[0]), min(len(word), STEM_CHARS[1]) + 1)


class Transducer(NamedTuple):
    """Reads classes from state 0; a missing move stays.  The end state gives the clause's factor."""

    moves: dict[tuple[int, str], int]
    factors: tuple[float, ...]


GRAMMAR = (
    Transducer({(0, TARGET): 1}, (1.0, 1.5)),  # aimed at someone
    Transducer({(0, NEGATION): 1, (1, INSULT): 2, (1, THREAT): 2}, (1.0, 1.0, 0.6)),  # negated before the attack
    Transducer({(0, REPORT): 1}, (1.0, 0.8)),  # someone else's words
)


def compose(machines: tuple[Transducer, ...]) -> tuple[dict[tuple[int, str], int], list[float]]:
    """One machine that runs all of them at once: its moves, and the product of their factors by state."""
    states, moves, factors = {(0,) * len(machines): 0}, {}, []
    for state in (queue := list(states)):
        factors.append(float(np.prod([m.factors[s] for m, s in zip(machines, state)])))
        for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER):
            to = tuple(m.moves.get((s, symbol), s) for m, s in zip(machines, state))
            if to not in states:
                states[to] = len(states)
                queue.append(to)
            moves[states[state], symbol] = states[to]
    return moves, factors


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of labelled documents, at most ``MAX_TRAINING_DOCUMENTS``, copies once.

    Labels of documents whose crc32 of the id leaves 1 when divided by 3 are held out.
    """
    known = labels.where(~held_out()).where("toxic IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_DOCUMENTS)
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])


def held_out():
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def _count(training: DataFrame, stems_of: Callable[[str], tuple[str, ...]]) -> DataFrame:
    """``stem``, and how many ``clean`` and ``toxic`` documents have a word with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, stems = (Counter(), Counter()), Memo(lambda word: stems_of(word.strip(_EDGES)))
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found[toxic == 1].update(set().union(*map(stems.__getitem__, text.as_py().lower().split())))
        keys = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict({"stem": pa.array(keys, pa.string()), "clean": pa.array([found[0][k] for k in keys], pa.int64()), "toxic": pa.array([found[1][k] for k in keys], pa.int64())})

    rows = training.select("text", F.col("toxic").cast("int")).mapInArrow(count, "stem string, clean bigint, toxic bigint")
    return rows.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def learn_stems(training: DataFrame) -> dict[str, float]:
    """Word stems that mark toxic documents, and the share of toxic ones among their documents.

    A stem counts if chance would hardly give any stem such a share: the Chernoff
    bound on it, times the number of stems, is below 1 in 20.  Adding up the
    documents of a stem's words finds the candidates; as one document may have
    several of them, the candidates' documents are then counted themselves.
    """
    total, bad = training.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    if not 0 < bad < total:
        return {}
    least, most = STEM_CHARS
    cuts = F.sequence(F.least(F.char_length("word"), F.lit(least)), F.least(F.char_length("word"), F.lit(most)))
    # Short words with a class of their own, such as "you", keep it however often they stand next to insults.
    known = [word for word in THREATS + TARGETS + NEGATIONS + REPORTS if len(word) < least]
    words = _count(training, lambda word: (word,)).withColumnRenamed("stem", "word").where((F.col("word") != "") & ~F.col("word").isin(known))
    stems = words.select(F.explode(cuts).alias("n"), "word", "clean", "toxic").groupBy(F.expr("substring(word, 1, n)").alias("stem"))
    stems = materialize(stems.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    usual, size = bad / total, stems.count()

    def marked(counts: DataFrame) -> dict[str, float]:
        seen, share = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
        surprise = seen * (share * F.log(share / usual) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0))
        return dict(counts.where((share >= MIN_TOXIC_SHARE) & (surprise > float(np.log(size * 20)))).select("stem", share).collect())

    candidates = marked(stems)
    found = marked(_count(training, lambda word: tuple(word[:n] for n in stem_lengths(word) if word[:n] in candidates)))
    return {stem: share for stem, share in found.items() if not any(stem[:n] in found for n in range(least, len(stem)))}


class Grammar:
    """Scores texts with a lexicon of insult stems."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.classes = {w: c for c, some in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in some}
        self.moves, self.factors = compose(GRAMMAR)
        self.symbols = Memo(self._symbol)

    def _symbol(self, word: str) -> str:
        """The word's class, in upper case if the clause ends with it."""
        bare = word.strip(_EDGES)
        insult = any(bare[:n] in self.stems for n in stem_lengths(bare))
        symbol = INSULT if insult else self.classes.get(bare, OTHER)
        return symbol.upper() if word.endswith(_CLAUSE_ENDS) else symbol

    def clause(self, symbols: str) -> float:
        """An insult attacks by itself, a threat only with a target."""
        symbols = symbols.lower()
        state = 0
        for symbol in symbols:
            state = self.moves[state, symbol]
        attacks = symbols.count(INSULT) + (symbols.count(THREAT) if TARGET in symbols else 0)
        return attacks * self.factors[state]

    def strength(self, text: str) -> float:
        """The sum of clause scores."""
        symbols = "".join(map(self.symbols.__getitem__, text.lower().split()))
        if not any(s in symbols for s in "iIhH"):
            return 0.0
        return sum(self.clause(c) for c in re.findall("[a-z]*[A-Z]|[a-z]+", symbols) if re.search("[ihIH]", c))


def fit_curve(strengths: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Logistic curve over log(1 + strength), by Newton steps on binned counts."""
    x = np.stack([np.ones(len(strengths)), np.log1p(strengths)], axis=1)
    beta = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (toxic - counts * p) - 0.01 * beta
        beta += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], tuple[float, float]]:
    """The insult stems and the curve, from labelled documents that are not held out."""
    training = materialize(training_rows(docs, labels))
    stems = learn_stems(training)

    def start():
        grammar = Grammar(stems)
        return lambda text: (round(grammar.strength(text), 1),)

    # The label rides along as the id of its row.
    scored = map_texts(training.select(F.col("toxic").cast("int").alias("doc_id"), "text"), start, "strength double")
    bins = scored.groupBy(F.least("strength", F.lit(1000.0)).alias("strength")).agg(F.count_if(F.col("doc_id") == 1).alias("toxic"), F.count(F.lit(1)).alias("n")).toPandas()
    return stems, fit_curve(*(bins[c].to_numpy("f8") for c in ("strength", "toxic", "n")))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row.

    Only the text is scored; null and empty texts get the score of a text
    without attacks.  Without toxic labels every row scores 0.5 at most.
    """
    return _scores(docs, *train(docs, labels))


def _scores(docs: DataFrame, stems: dict[str, float], curve: tuple[float, float]) -> DataFrame:
    base, slope = curve

    def start():
        grammar = Grammar(stems)
        return lambda text: (float(1 / (1 + np.exp(-base - slope * np.log1p(grammar.strength(text))))),)

    return map_texts(docs, start, "score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``reject_from``; ids do not matter."""
    return drop_keyed(docs, _scores(keyed(docs), *train(docs, labels)).where(F.col("score") >= reject_from))
