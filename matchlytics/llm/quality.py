"""Quality filtering by weak supervision: heuristic rules vote, and their accuracies are estimated from their agreement.

The label model follows Ratner et al., "Data Programming" (2016). Most thresholds follow Rae et
al., "Scaling Language Models" (2021).
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    nest_input_columns,
    select_texts,
    split_words,
)
from matchlytics.sources.storage import stored

PHRASE_WORDS = 5
MAX_VOTE_PATTERNS = 100_000

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that for it as with was on be by at this are from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas sur au
    el y los del se las por con no una su para es al lo
""".split()

_BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
_SENTENCE_END = r"""[\p{L}\p{N})"'”’][.!?。][)"'”’]?\s*$"""
# Smoothing prior for every estimate: a pseudo-count of votes and the fraction assumed correct.
_PRIOR_VOTES, _PRIOR_ACCURACY = 20, 0.8
_MAX_ACCURACY = 0.99


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL predicates on :func:`text_statistics` columns. Abstains if neither is true."""

    name: str
    rejects: str
    accepts: str = "false"

    def vote(self) -> Column:
        """Return -1 to reject a document, 1 to accept it, or 0 to abstain."""
        return (
            F.when(F.expr(self.rejects), -1).when(F.expr(self.accepts), 1).otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.15 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * word_chars"),
    Rule(
        "letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    Rule(
        "stop_words",
        "n_words >= 25 AND n_stop_words < 0.03 * n_words",
        "n_stop_words > 0.1 * n_words",
    ),
    Rule(
        "sentence_ends",
        "n_lines >= 3 AND n_ended_lines < 0.12 * n_lines",
        "n_ended_lines > 0.5 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters: the prior probability that a document is good, and each rule's accuracy."""

    good_share: float
    accuracies: tuple[float, ...]

    def quality(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_likelihood_ratio = sum(
            votes[i] * _log_odds(accuracy) for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (
            1 + F.exp(-(F.lit(_log_odds(self.good_share)) + log_likelihood_ratio))
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return each document's :func:`text_statistics`, rule ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior probability that the document is good, using rule accuracies learned
    without labels from the votes on all documents. A document is kept if it scores at least
    ``min_quality`` and passes the base check: at least ten words, at most 20% of them in repeated phrases.

    Null or empty text has no words and fails. Rows with a null id are dropped, rows are deduplicated
    by id, and other columns are ignored. Empty input returns an empty result.
    """
    return _score_texts(deduplicate_by_id(select_texts(docs)), rules, min_quality)


def keep_good_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the documents that pass :func:`score_quality`, deduplicated by id and with their columns unchanged.

    Rows are materialized with their statistics while the model is fitted, so filtering them needs no join.
    """
    nested_docs = nest_input_columns(deduplicate_by_id(docs)).withColumn(
        "text", F.expr("coalesce(string(row.text), '')")
    )
    return _score_texts(nested_docs, rules, min_quality).filter("kept").select("row.*")


def _score_texts(
    texts: DataFrame, rules: Sequence[Rule], min_quality: float
) -> DataFrame:
    with_votes = stored(text_statistics(texts)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(_count_vote_patterns(with_votes), len(rules))
    scored = with_votes.withColumns(
        {"base_failed": F.expr(_BASE_FAILED), "quality": model.quality(F.col("votes"))}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the count columns used by the rules. Line counts exclude lines without a word."""
    tokenized = texts.select(
        "*",
        split_words("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_ended_lines": F.size(
            F.filter("lines", lambda line: F.right(line, F.lit(8)).rlike(_SENTENCE_END))
        ),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\s]")),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))),
    }
    statistics = (count.cast("long").alias(name) for name, count in counts.items())
    return _with_repeat_words(tokenized).select(
        *texts.drop("text").columns, *statistics
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by an n-gram that repeats within the text.

    Sorting makes duplicate n-grams adjacent. The sort is skipped in the common case of no duplicates.
    """
    ngram_words_sql = ", ".join(
        f"words[i + {offset}]" for offset in range(PHRASE_WORDS)
    )
    column_expressions = {
        "phrases": f"transform(slice(words, {PHRASE_WORDS}, size(words)), (word, i) -> concat_ws(' ', {ngram_words_sql}))",
        "ordered": """IF(size(array_distinct(phrases)) = size(phrases), array(),
                         sort_array(transform(phrases, (phrase, start) -> struct(phrase, start))))""",
        "starts": """sort_array(filter(ordered, (it, i) -> it.phrase = get(ordered, i - 1).phrase
                                                        OR it.phrase = get(ordered, i + 1).phrase).start)""",
        "newly_covered": f"transform(starts, (start, i) -> least({PHRASE_WORDS}, start - get(starts, i - 1)))",
        "n_repeat_words": "aggregate(newly_covered, 0, (total, covered) -> total + covered)",
    }
    for name, expression in column_expressions.items():
        df = df.withColumn(name, F.expr(expression))
    return df


def _count_vote_patterns(df: DataFrame) -> dict[tuple[int, ...], int]:
    """Count documents per vote pattern. With r rules there are at most 3 ** r patterns, regardless of corpus size."""
    pattern_counts = df.groupBy("votes").count().take(MAX_VOTE_PATTERNS + 1)
    if len(pattern_counts) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"the rules vote in more than {MAX_VOTE_PATTERNS} combinations; use fewer rules"
        )
    return {tuple(votes): n_docs for votes, n_docs in sorted(pattern_counts)}


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_iterations: int = 500,
) -> LabelModel:
    """Estimate rule accuracies by expectation-maximization from the document count of each vote pattern.

    Estimates are clamped to at least 0.5, so a vote never gets a negative weight and a document that
    no rule rejects always scores at least 0.5, even in a corpus with no low-quality documents.
    """
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * n_rules)
    for _ in range(max_iterations):
        previous = model
        model = _run_em_step(model, pattern_counts)
        if (
            math.dist(
                (model.good_share, *model.accuracies),
                (previous.good_share, *previous.accuracies),
            )
            < 1e-9
        ):
            break
    return model


def _run_em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    weights = [_log_odds(accuracy) for accuracy in model.accuracies]
    expected_good = 0.0
    expected_correct = [0.0] * len(weights)
    vote_counts = [0] * len(weights)
    for votes, n_docs in pattern_counts.items():
        posterior = 1 / (
            1 + math.exp(-_log_odds(model.good_share) - math.sumprod(votes, weights))
        )
        expected_good += n_docs * posterior
        for rule_index, vote in enumerate(votes):
            if vote:
                vote_counts[rule_index] += n_docs
                expected_correct[rule_index] += n_docs * (
                    posterior if vote > 0 else 1 - posterior
                )
    return LabelModel(
        _smoothed_estimate(expected_good, sum(pattern_counts.values())),
        tuple(map(_smoothed_estimate, expected_correct, vote_counts)),
    )


def _smoothed_estimate(hits: float, trials: int) -> float:
    return min(
        max((hits + _PRIOR_VOTES * _PRIOR_ACCURACY) / (trials + _PRIOR_VOTES), 0.5),
        _MAX_ACCURACY,
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
