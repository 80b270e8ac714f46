"""Sampling rates that bring a corpus to target shares of its domains.

A classifier learned from the labelled documents gives every document a
probability for each domain, so a document may belong to several. Among all
rates that bring the expected tokens of each domain to its target, those are
chosen that differ least from 1, by squares. Projected gradient steps find them:
each domain's surplus of tokens, divided by the tokens of the documents whose
rates can still move, is taken off the rates of its documents, and rates below
their least value are put back to it. Each step is one sum over the documents.
The first steps are taken on the totals of documents with nearly the same
probabilities, of which there are at most a few thousand; the last ones, on
every document, then have little left to do.

No probability is ever 0, so even ordinary documents hold a little of every
domain. A target below what they hold cannot be met without dropping them; it is
raised to what is left once the documents of the domain itself are gone.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.llm.subwords import SubwordClassifier, fit_labelled
from muleguard.llm.tables import fresh_name, read_table, stored

log = logging.getLogger(__name__)

DOMAINS = ("ordinary", "low_quality", "toxic")
#: A trace of toxic text is kept so that models can tell it apart.
TARGETS = {"ordinary": 0.99, "low_quality": 0.0, "toxic": 0.01}
#: Labelled texts that the classifier is fitted on.
MOST_LABELS = 4_000
#: Most steps on the merged documents, and then on all of them.
MERGED_STEPS, STEPS = 20_000, 40
#: The fit ends when each domain's tokens differ from their target by no more than this share of them.
CLOSE = 1e-3
#: Least rate of documents that are ordinary more likely than anything else.
LEAST = 0.1
#: The first steps merge documents whose probabilities agree to one in so many: at most 5,151 groups.
CELLS = 100


@dataclass
class DomainClassifier:
    """Tokens and domain probabilities of texts; without any labels every text is ordinary."""

    model: SubwordClassifier | None

    def column(self, text: str) -> Column:
        model = self.model

        @F.pandas_udf("tokens long, shares array<double>")
        def domains(texts: pd.Series) -> pd.DataFrame:
            values = texts.tolist()
            known = model.score(values) if model else np.tile([1.0, 0.0, 0.0], (len(values), 1))
            return pd.DataFrame({"tokens": [len((t or "").split()) for t in values], "shares": list(known)})
        return domains(text)


def train_domains(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> DomainClassifier:
    """Learns the domains from the table of labels (doc_id, quality, toxic)."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    model = SubwordClassifier(classes=len(DOMAINS), lengths=(4,), pairs=True, steps=24_000, rate=2.0)
    return DomainClassifier(fit_labelled(model, docs, labels.withColumn("domain", domain), "domain", most))


def _reachable(own: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """The totals nearest to ``goal`` that one rate for the documents of each domain can bring about.

    ``own[j, k]`` are the tokens of domain k in documents that are likeliest of domain j.
    """
    found = []
    for others in product([True, False], repeat=len(DOMAINS) - 1):
        used = np.flatnonzero([True, *others])
        rates = np.linalg.pinv(own[np.ix_(used, used)].T) @ goal[used]
        if rates[0] >= LEAST and rates.min() >= 0:
            found.append(rates @ own[used])
    return min(found, key=lambda totals: np.abs(totals - goal).sum())


def _pull(measure: Callable, goal: np.ndarray, pull: np.ndarray, steps: int) -> np.ndarray:
    """What each domain takes off the rates so that the totals meet ``goal``, starting from ``pull``.

    ``measure`` gives for a pull the value to be made smallest, the totals, and
    the part of these in documents above their least rate.
    """
    value, now, moving = measure(pull)
    for _ in range(steps):
        if (np.abs(now - goal) <= CLOSE * goal + 1e-9 * goal.sum()).all():
            return pull
        step = (now - goal) / np.maximum(moving, 1e-9 * moving.max() + 1e-300)
        gain, length = step @ (now - goal), 1.0
        while True:
            after = measure(pull + length * step)
            if after[0] <= value - 1e-4 * length * gain + 1e-12 * abs(value) or length < 1e-9:
                break
            length /= 2
        pull, (value, now, moving) = pull + length * step, after
    log.warning("After %d steps the domains hold %s tokens instead of %s.", steps, now.tolist(), goal.tolist())
    return pull


def fit_rates(known: DataFrame, targets: dict[str, float] = TARGETS, m: str = "domains") -> Column:
    """The rate column for a stored table with column ``m`` (tokens, shares).

    The size of the mixture is such that ordinary text keeps its amount. Where no
    text is likeliest ordinary, nothing sets that size, and every rate is 1.
    Targets that had to be changed are logged.
    """
    n, tokens, shares = len(DOMAINS), F.col(f"{m}.tokens"), F.col(f"{m}.shares")
    likeliest = F.array_position(shares, F.array_max(shares)).cast("int") - 1
    least = F.when(likeliest == 0, LEAST).otherwise(0.0)
    cells = known.where(tokens > 0).groupBy(likeliest.alias("domain"), *[F.round(shares[k] * CELLS).alias(f"cell{k}") for k in range(n - 1)]).agg(
        F.sum(tokens).alias("tokens"), *[F.sum(tokens * shares[k]).alias(f"total{k}") for k in range(n)]).toPandas()
    if not len(cells):
        return F.lit(1.0)
    domain, size = cells["domain"].to_numpy(), cells["tokens"].to_numpy(float)
    typical = cells[[f"total{k}" for k in range(n)]].to_numpy(float) / size[:, None]
    own = np.array([size[domain == j] @ typical[domain == j] for j in range(n)])
    if not own[0, 0]:
        log.warning("No text is likeliest %s; all keep rate 1.", DOMAINS[0])
        return F.lit(1.0)
    wanted = np.array([targets[d] for d in DOMAINS]) * own[:, 0].sum() / targets[DOMAINS[0]]
    goal = _reachable(own, wanted)
    for k in np.flatnonzero(np.abs(goal - wanted) > CLOSE * goal.sum()):
        log.warning("Target of %s changed from %.4f to %.4f.", DOMAINS[k], wanted[k] / wanted.sum(), goal[k] / goal.sum())

    def of_cells(pull: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        taken, floor = typical @ pull, np.where(domain == 0, LEAST, 0.0)
        rate = np.maximum(1 - taken, floor)
        moving = typical * (size * (1 - taken > floor))[:, None]
        return pull @ goal - size @ ((rate - 1) ** 2 / 2 + taken * rate), (size * rate) @ typical, moving.sum(0)

    def taken_by(pull: np.ndarray) -> Column:
        return sum(shares[k] * float(pull[k]) for k in range(n))

    def of_documents(pull: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        taken = taken_by(pull)
        rate = F.greatest(1 - taken, least)
        moving = F.when(1 - taken > least, tokens).otherwise(0)
        sums = np.array(known.where(tokens > 0).agg(
            F.sum(tokens * ((rate - 1) * (rate - 1) / 2 + taken * rate)), *[F.sum(tokens * rate * shares[k]) for k in range(n)],
            *[F.sum(moving * shares[k]) for k in range(n)]).first(), float)
        return pull @ goal - sums[0], sums[1:n + 1], sums[n + 1:]

    return F.greatest(1 - taken_by(_pull(of_documents, goal, _pull(of_cells, goal, np.zeros(n), MERGED_STEPS), STEPS)), least)


def mix(docs: DataFrame, labels: DataFrame, into: str = "rate", examples: DataFrame | None = None) -> DataFrame:
    """The documents with their sampling rate; those with rate 0 are left out.

    The domains are learned from the labelled rows of ``examples``, which may
    hold texts that ``docs`` no longer has (default: ``docs``). A document at rate
    0.25 is to be drawn for a quarter of the passes over the corpus. Null and empty texts have no tokens and move no total; their rate
    follows from their probabilities like any other; repeated rows get the same
    rate; an empty table gives an empty result.
    """
    domains = fresh_name(docs, "domains")
    known = stored(docs.withColumn(domains, train_domains(docs if examples is None else examples, labels).column("text")), "domains")
    into = fresh_name(docs, into)
    rated = known.withColumn(into, fit_rates(known.select(domains), m=domains))
    return rated.where(F.col(into) > 0).select(*docs.columns, into)


def mixing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens, domain probabilities and sampling rate of every document of ``documents``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_domains(docs, read_table(spark, base_dir, "labels"))
    known = stored(docs.select("doc_id", model.column("text").alias("domains")), "domains")
    return known.select("doc_id", "domains.tokens", *[F.col("domains.shares")[k].alias(d) for k, d in enumerate(DOMAINS)],
                        fit_rates(known).alias("rate"))
