"""An interpretable, rule-based quality classifier over text statistics.

The model is fitted on a bounded sample and compiled to a Spark expression, so scoring is a scan with no Python UDFs.
"""

import json
import operator
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    exp,
    greatest,
    length,
    lit,
    log1p,
    regexp_count,
    size,
    split,
    when,
    xxhash64,
)

from pricegap.functions.binding import let
from pricegap.functions.records import make_struct
from pricegap.llm.frames import expand_struct
from pricegap.llm.rule_fit import fit_rules
from pricegap.operators.skew import first_per_key


def text_statistics() -> Column:
    """Return a struct of language-independent features of the full ``text``. All are 0 for null or empty text."""
    text = coalesce("text", lit(""))

    def count_tokens(pattern: str) -> Column:
        parts = array_remove(split(text, pattern), "")
        return let(
            parts,
            lambda tokens: make_struct(
                all=size(tokens), distinct=size(array_distinct(tokens))
            ),
        )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def build_features(counts: Column) -> Column:
        chars = counts["chars"]
        words = counts["words"]
        lines = counts["lines"]
        return make_struct(
            words=words["all"].cast("double"),
            chars_per_word=safe_divide(chars, words["all"]),
            words_per_line=safe_divide(words["all"], lines["all"]),
            distinct_word_share=safe_divide(words["distinct"], words["all"]),
            vocabulary_growth=safe_divide(
                log1p(words["distinct"]), log1p(words["all"])
            ),
            distinct_line_share=safe_divide(lines["distinct"], lines["all"]),
            stops_per_word=safe_divide(
                regexp_count(text, lit("[.,;:?]")), words["all"]
            ),
            symbol_share=safe_divide(
                regexp_count(text, lit(r"[!#$%&*+/<=>@\[\\\]^_{|}~]")), chars
            ),
            capital_share=safe_divide(regexp_count(text, lit(r"\p{Lu}")), chars),
            digit_share=safe_divide(regexp_count(text, lit(r"\d")), chars),
        )

    return let(
        make_struct(
            chars=length(text), words=count_tokens(r"\s+"), lines=count_tokens("\n")
        ),
        build_features,
    )


@dataclass(frozen=True)
class QualityRule:
    """A rule that adds ``weight`` to the log odds when all its conditions hold.

    Each condition is a feature name, an operator (``>`` or ``<=``) and a threshold.
    """

    weight: float
    conditions: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return f"{self.weight:+.2f} if " + " and ".join(
            "{} {} {:.4g}".format(*cond) for cond in self.conditions
        )

    def term(self, features: Column) -> Column:
        comparators = {">": operator.gt, "<=": operator.le}
        predicates = (
            comparators[op](features[name], threshold)
            for name, op, threshold in self.conditions
        )
        return when(reduce(operator.and_, predicates), self.weight).otherwise(0.0)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model of text quality: the log odds are the intercept plus the weights of all matching rules.

    Rules are ordered by descending absolute weight.
    """

    intercept: float
    rules: tuple[QualityRule, ...]

    def __str__(self) -> str:
        return "\n".join([f"{self.intercept:+.2f} always", *map(str, self.rules)])

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        payload = json.loads(text)
        rules = (
            QualityRule(rule["weight"], tuple(map(tuple, rule["conditions"])))
            for rule in payload["rules"]
        )
        return cls(payload["intercept"], tuple(rules))

    def probability(self) -> Column:
        """Return the predicted probability that ``text`` is high quality."""

        def log_odds(features: Column) -> Column:
            terms = array(
                lit(self.intercept), *(rule.term(features) for rule in self.rules)
            )
            return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

        return 1 / (1 + exp(-let(text_statistics(), log_odds)))

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

        The score depends only on the full text, so identical texts get identical scores and IDs may be null or
        duplicated. Null text is scored as empty.
        """
        scored = expand_struct(docs, make_struct(score=self.probability()))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_rejected(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that :meth:`score` classifies as high quality, without adding columns."""
        return docs.filter(self.probability() >= threshold)


def is_held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold, one of ``folds``. Null IDs are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit rules to the binary column ``label`` of ``labels``, using a seeded sample of at most ``max_examples`` IDs.

    ``penalty`` is the L1 regularization strength times the square root of the sample size; higher values give fewer
    rules. Labels that are null, not 0 or 1, or have no matching document are ignored. Multiple labels for an ID are
    averaged, and only one text per ID is used. With no valid labels, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", col(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    sample_key = xxhash64(lit(seed), "doc_id")
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = first_per_key(
        joined.select("doc_id", "label", text_statistics().alias("measured")),
        "doc_id",
        "measured",
    )
    table = examples.select("doc_id", "label", "measured.*").toArrow().sort_by("doc_id")

    feature_names = table.column_names[2:]
    features = np.column_stack([table[name].to_numpy() for name in feature_names])
    intercept, weights = fit_rules(
        features, table["label"].to_numpy(), trees, depth, penalty, seed
    )
    rules = [
        QualityRule(
            weight,
            tuple(
                (feature_names[idx], ">" if above else "<=", threshold)
                for idx, above, threshold in rule
            ),
        )
        for rule, weight in weights.items()
    ]
    return QualityModel(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )
