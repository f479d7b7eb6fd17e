"""Bayesian fusion of the text with the declared language, top-level domain (TLD) and host.

    P(language | item)  ~  P(text | language) * P(declared | language) * P(language | host)

The host prior is estimated from the input. Text model probabilities are summed by host, domain and
TLD, and each level is smoothed towards its parent: a new host backs off to its domain, a new domain
to its TLD, and a TLD to the whole corpus and its country's language. Each item's own text is
excluded from these sums (leave-one-out) to avoid double counting.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.language.evidence import document_evidence
from isotherm.llm.language.text_model import UNKNOWN, TextModel
from isotherm.llm.rows import deduplicate_by_id, drop_rejected
from isotherm.operators.columns import with_columns_evaluated_once
from isotherm.operators.joins import null_safe_join
from isotherm.sources.scratch import ScratchDir

# Country-code TLDs with a single dominant language.
_TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_DOMAIN_LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Trust:
    """Reliability weights for the non-text signals.

    ``declared`` and ``suffix`` are the probabilities that the declared language and the
    country-code TLD are informative rather than uniformly random. ``smoothing`` is the weight of
    the parent level's prior, as a pseudocount of items.
    """

    declared: float = 0.8
    suffix: float = 0.6
    smoothing: float = 10.0

    def __post_init__(self) -> None:
        if not (0 <= self.declared < 1 and 0 <= self.suffix < 1 and self.smoothing > 0):
            raise ValueError(
                "probabilities must be from 0 to below 1, and smoothing positive"
            )


def identify_languages(
    evidence: DataFrame, model: TextModel, trust: Trust = Trust()
) -> DataFrame:
    """Predict the language of each row.

    Returns ``id``, ``language``, ``confidence``, ``text_language``, ``declared`` and ``host``.
    ``text_language`` is the prediction from the text alone. Text that matches no language is
    ``UNKNOWN``. Text that is null or has no letters is ``UNKNOWN`` with confidence 0 and does not
    contribute to any prior. A null host or declared language is ignored. Ties are broken
    alphabetically. Texts are never truncated, and each input row produces one output row, even if
    its id is null or duplicated.
    """
    scratch = ScratchDir(evidence.sparkSession, "languages")
    classes = model.classes
    items = scratch.stage("items", _classify_text(evidence, model))
    host_votes = scratch.stage("hosts", _sum_votes(items, _DOMAIN_LEVELS, len(classes)))
    corpus_votes = _sum_votes(host_votes, [], len(classes)).first()["votes"]
    votes_by_level = host_votes.withColumnRenamed("votes", "host_votes")
    for level in _DOMAIN_LEVELS[:-1]:
        totals = _sum_votes(host_votes, [level], len(classes)).toDF(
            level, f"{level}_votes"
        )
        votes_by_level = null_safe_join(votes_by_level, totals, [level])
    df = null_safe_join(items, votes_by_level.drop(*_DOMAIN_LEVELS[:-1]), ["host"])

    tld_likelihoods = _hint_likelihoods(
        _tld_to_language(F.col("suffix")), trust.suffix, classes
    )
    df = _with_normalized_belief(
        df,
        _elementwise_product(
            F.lit([(n or 0.0) + 1 for n in corpus_votes]), tld_likelihoods
        ),
    )
    for level in _DOMAIN_LEVELS:
        leave_one_out = F.zip_with(
            f"{level}_votes",
            "votes",
            lambda n, item_vote: F.greatest(n - item_vote, F.lit(0)),
        )
        smoothed = F.zip_with(
            leave_one_out, "belief", lambda n, prior: n + trust.smoothing * prior
        )
        df = _with_normalized_belief(
            df, F.when(F.col(level).isNull(), F.col("belief")).otherwise(smoothed)
        )
    declared_likelihoods = _hint_likelihoods(F.col("declared"), trust.declared, classes)
    posterior_weights = _elementwise_product(
        _elementwise_product(F.col("belief"), declared_likelihoods), F.col("votes")
    )
    return _with_normalized_belief(df, posterior_weights).select(
        "id",
        _most_likely_language("belief", classes).alias("language"),
        F.coalesce(F.array_max("belief"), F.lit(0.0)).alias("confidence"),
        _most_likely_language("votes", classes).alias("text_language"),
        "declared",
        "host",
    )


def keep_languages(
    docs: DataFrame,
    model: TextModel,
    languages: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep documents identified as one of ``languages`` with at least ``min_confidence``.

    ``languages`` defaults to all of the model's languages. All columns are preserved, and ids are
    handled as in ``deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs)
    is_target_language = F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_languages(document_evidence(docs), model)
    rejected = predictions.filter(
        ~is_target_language | (F.col("confidence") < min_confidence)
    )
    rejected_ids = rejected.select(F.col("id").alias("doc_id"))
    return drop_rejected(
        docs, ScratchDir(docs.sparkSession, "languages").stage("rejected", rejected_ids)
    )


def _classify_text(evidence: DataFrame, model: TextModel) -> DataFrame:
    """Compute text-only class probabilities as ``votes``; all zeros if the text has no letters."""
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(
        "has_letters"
    )
    df = model.with_likelihoods(
        evidence.select("id", "declared", "host", has_letters, "text")
    )
    df = with_columns_evaluated_once(df, {"best": F.array_max("log_likelihoods")})
    df = _with_normalized_belief(
        df, F.transform("log_likelihoods", lambda x: F.exp(x - F.col("best")))
    )
    host = F.col("host")
    return df.select(
        "id",
        "declared",
        "host",
        F.when(host.contains("."), F.substring_index(host, ".", -2)).alias("domain"),
        F.when(host.contains("."), F.substring_index(host, ".", -1)).alias("suffix"),
        F.transform("belief", lambda p: p * F.col("has_letters").cast("int")).alias(
            "votes"
        ),
    )


def _sum_votes(df: DataFrame, group_keys, n_classes: int) -> DataFrame:
    totals = ", ".join(f"sum(votes[{i}])" for i in range(n_classes))
    return df.groupBy(*group_keys).agg(F.expr(f"array({totals})").alias("votes"))


def _with_normalized_belief(df: DataFrame, weights: Column) -> DataFrame:
    """Set ``belief`` to ``weights`` normalized to sum to 1, or to nulls if all weights are 0."""
    total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    df = with_columns_evaluated_once(df, {"belief": weights, "total": total})
    return df.withColumn(
        "belief", F.transform("belief", lambda x: F.try_divide(x, "total"))
    )


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _hint_likelihoods(
    language: Column, reliability: float, classes: list[str]
) -> Column:
    """Return P(hint = ``language`` | class) for each class, given the hint's ``reliability``."""
    noise_prob = (1 - reliability) / len(classes)
    return F.transform(
        F.lit(classes),
        lambda label: F.when(label == language, reliability).otherwise(0) + noise_prob,
    )


def _tld_to_language(tld: Column) -> Column:
    return F.coalesce(
        *(
            F.when(tld.isin(tlds.split()), language)
            for language, tlds in _TLDS_BY_LANGUAGE.items()
        )
    )


def _most_likely_language(probability_col: str, classes: list[str]) -> Column:
    max_prob = F.array_max(probability_col)
    label = F.get(
        F.lit(classes), F.array_position(probability_col, max_prob).cast("int") - 1
    )
    return F.when(max_prob > 0, label).otherwise(UNKNOWN)
