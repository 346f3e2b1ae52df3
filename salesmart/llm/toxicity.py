"""Toxicity scores of documents by weak supervision.

Many weak voters each say "toxic" or abstain: a short list of insults per language, patterns of abuse, and
words that labelled documents show to be telling. A generative model of the votes estimates how
accurate each voter is and how far voters repeat each other, and gives every sampled document a posterior
label. A linear classifier trained on those posteriors scores whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bounded_sample
from salesmart.session import stored

WORD = re.compile(r"\w+")

#: Common insults, whole words in lower case, by language.
INSULTS = {
    "en": "idiot idiots moron morons stupid loser losers scum trash pathetic worthless disgusting clown imbecile dumbass bastard",
    "de": "idiot idioten dumm dummkopf trottel abschaum arschloch widerlich wertlos erbärmlich versager vollidiot schwachkopf",
    "fr": "idiot idiote crétin imbécile connard ordure pathétique dégoûtant minable abruti débile salaud",
    "es": "idiota idiotas imbécil estúpido estúpida basura patético asqueroso inútil cabrón payaso escoria",
}
#: Patterns of abuse in lower-cased text.
PATTERNS = {
    "masked": r"\b[a-z][*#$@]{2,}[a-z]*\b",
    "threat": r"\b(?:i will|i'll|going to) (?:kill|hurt|destroy) you\b",
    "addressed": r"\b(?:you|you're|you are|du|tu es|eres)(?: \w+)? (?:idiot\w*|moron|stupid|loser|dumm|trottel|crétin|imbécil\w*)\b",
    "dismissal": r"\b(?:shut up|go to hell|halt die klappe|ta gueule|cállate)\b",
}
_INSULT_SETS = [frozenset(words.split()) for words in INSULTS.values()]
_PATTERNS = [re.compile(pattern) for pattern in PATTERNS.values()]
N_FIXED = len(_INSULT_SETS) + len(_PATTERNS)

#: A learned word occurs in at least this many toxic documents,
LEAST_DOCUMENTS = 4
#: in a share of them over this many times as large as in clean ones,
LEAST_RATIO = 100
#: and its log-likelihood ratio against equal shares is at least this (chance gives it to one word in 16,000).
LEAST_EVIDENCE = 16.0


class Voters:
    """The fixed voters and one for each learned word."""

    def __init__(self, learned: list[str]):
        self.place = {word: N_FIXED + k for k, word in enumerate(learned)}

    def votes(self, text: str) -> list[int]:
        """Voters that call a whole text toxic."""
        text = text.lower()
        words = set(WORD.findall(text))
        found = [k for k, insults in enumerate(_INSULT_SETS) if not insults.isdisjoint(words)]
        found += [len(_INSULT_SETS) + k for k, pattern in enumerate(_PATTERNS) if pattern.search(text)]
        return found + [self.place[word] for word in words & self.place.keys()]


def posterior_labels(votes: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from 0/1 votes alone.

    Each voter fires at one rate in toxic and at another in clean documents; the absence of any vote counts as
    one more voter. Expectation-maximisation fits the rates. Voters that fire together more often than their
    rates within a class explain repeat the same evidence, so in each document a vote's weight is divided by
    one plus its correlations with the other votes there.
    """
    votes = np.hstack([votes, votes.sum(1, keepdims=True) == 0]).astype(float)
    toxic = np.where(votes[:, -1] > 0, 0.02, 0.9)
    for _ in range(rounds):
        rates, spread = [], np.zeros((votes.shape[1], votes.shape[1]))
        for share in (toxic, 1 - toxic):
            total = share.sum() + 1
            rate = (votes.T @ share + 0.01) / (total + 0.02)
            centered = (votes - rate) * np.sqrt(share)[:, None]
            spread += centered.T @ centered
            rates.append(rate)
        size = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        together = np.maximum(spread / size[:, None] / size, 0)
        np.fill_diagonal(together, 1)
        weight = np.log(rates[0] / rates[1])
        weight[:-1] = np.maximum(weight[:-1], 0)  # a voter never speaks for clean
        odds = (votes * weight / np.maximum(votes @ together, 1)).sum(1) + np.log(prior / (1 - prior))
        after = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(after - toxic).max() < 1e-4:
            break
        toxic = after
    return toxic


def train_linear(features: np.ndarray, targets: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the constant's."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (targets - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    """Learned words and the classifier's weights: one per voter, two for the number of votes, a constant."""

    words: list[str]
    weights: np.ndarray

    def odds(self, votes: list[int]) -> float:
        """Log odds that a document is toxic."""
        some, number, constant = self.weights[-3:]
        return self.weights[votes].sum() + some * bool(votes) + number * np.log1p(len(votes)) + constant


def evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Log-likelihood ratio of a word in ``toxic`` of ``n_toxic`` and ``clean`` of ``n_clean`` documents against equal shares."""
    share = (toxic + clean) / F.lit(float(max(1, n_toxic + n_clean)))
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    with_word = part(toxic, share * n_toxic) + part(clean, share * n_clean)
    return 2 * (with_word + part(n_toxic - toxic, (1 - share) * n_toxic) + part(n_clean - clean, (1 - share) * n_clean))


def telling_words(texts: DataFrame, n_toxic: int, n_clean: int, per_document: int) -> list[str]:
    """Words that tell toxic texts from clean ones, the strongest evidence first.

    A word stays if it is among the ``per_document`` strongest of some toxic text. So a rare language keeps its
    words however many a common one has, and words that only accompany stronger ones go.
    """
    words_of = F.array_distinct(F.split(F.lower("text"), r"(?U)\W+"))
    strength = evidence(F.col("n"), F.col("clean"), n_toxic, n_clean)
    telling = (
        texts.select("toxic", F.explode(words_of).alias("word"))
        .where("word <> ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("n") * n_clean > LEAST_RATIO * n_toxic * F.col("clean")))
        .select("word", strength.alias("strength"))
        .where(F.col("strength") >= LEAST_EVIDENCE)
    )
    place = {row.word: k for k, row in enumerate(telling.orderBy(F.desc("strength"), "word").collect())}

    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = {word for text in rows["text"] for word in sorted(set(WORD.findall(text.lower())) & place.keys(), key=place.get)[:per_document]}
            yield pd.DataFrame({"word": list(found)}, dtype=object)

    kept = texts.where("toxic = 1").select("text").mapInPandas(strongest, "word string").distinct().collect()
    return sorted((row.word for row in kept), key=place.get)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    most_rows: int = 4000,
    words_per_document: int = 3,
    most_texts: int = 20_000,
) -> ToxicityModel:
    """Fit on labelled documents.

    ``labels`` has the id and a 0/1 label; rows with a NULL id or label are skipped. All labels give the share of toxic
    documents. About ``most_texts`` toxic and as many clean documents at most, chosen at random, choose telling words,
    and the classifier learns from the label model's posteriors of about ``most_rows`` of each. So the labelled texts
    that are read stay bounded, and no other text is moved. Without labelled documents the fixed voters decide alone.
    Copies of a text count once, and other columns are not read.
    """
    toxic = F.col(label_col).cast("int")
    known = labels.where(toxic.isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("label_id"), toxic.alias("toxic")).distinct()
    shares = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = bounded_sample(known.where("toxic = 1"), "label_id", most_texts).union(bounded_sample(known.where("toxic = 0"), "label_id", most_texts))
    texts = stored(
        docs.select(F.col(id_col).alias("label_id"), F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(chosen), "label_id")  # an id and a label for each of at most 2 * most_texts documents, or so
        .select("toxic", F.coalesce("text", F.lit("")).alias("text"))
        .dropDuplicates(),  # copies say nothing more about a word
        "toxicity-texts",
    )
    sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    words = telling_words(texts, sizes.get(1, 0), sizes.get(0, 0), words_per_document)
    sample = bounded_sample(texts.where("toxic = 1"), "text", most_rows).union(
        bounded_sample(texts.where("toxic = 0"), "text", most_rows)
    )

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(words)
        for rows in batches:
            yield pd.DataFrame({"toxic": rows["toxic"], "votes": [voters.votes(text) for text in rows["text"]]})

    found = sample.mapInPandas(vote, "toxic int, votes array<int>").toPandas()  # bounded by most_rows
    n_toxic = int(found["toxic"].sum())
    n_clean = len(found) - n_toxic
    n_voters = N_FIXED + len(words)
    votes = np.zeros((len(found) + n_voters + 1, n_voters))
    for row, fired in zip(votes, found["votes"], strict=False):
        row[np.asarray(fired, int)] = 1
    # Voters may fire nowhere in the sample; one made-up document each, and an empty one, keep them in use.
    votes[len(found) : -1] = np.eye(n_voters)
    prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    posterior = posterior_labels(votes, prior)
    number = votes.sum(1, keepdims=True)
    weights = train_linear(np.hstack([votes, number > 0, np.log1p(number)]), posterior)
    everywhere = (shares.get(1, 0) + 1) / (sum(shares.values()) + 2)
    weights[-1] += np.log(everywhere / (1 - everywhere)) - np.log(prior / (1 - prior))  # the sample holds more toxic ones
    return ToxicityModel(words, weights)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a whole text from 0 to 1, higher for likelier toxic. NULL counts as the empty text."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters = Voters(model.words)
        for part in texts:
            odds = [model.odds(voters.votes(text or "")) for text in part]
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))), dtype=float)

    return score(text.cast("string"))
