"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar in ``clause_grammar`` determines when a word is used abusively. The insult lexicon and its strengths
are learned from labelled documents, so scoring also works for languages that the built-in English lists don't
cover. A document's evidence is the total weight of its matched clauses; a logistic function maps it to a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, struct

from loadprism.functions.sql import named_expressions
from loadprism.llm import clause_grammar as grammar
from loadprism.llm.batches import map_texts
from loadprism.llm.corpus import sample_labelled_docs, sanitize_text
from loadprism.sources.scratch import prepare_lookup_table, materialize

#: English cue words and punctuation, keyed by grammar symbol.
_CUE_WORDS = {
    grammar.HARM: "attack beat burn choke destroy drown hurt kill murder punch shoot stab strangle torture",
    grammar.INTENT: "going gonna i'll shall wanna want we'll will",
    grammar.TARGET: "he he's her him she she's them they they're u ur you you're your yourself yourselves",
    grammar.NEGATION: "ain't aren't don't hardly isn't neither never no nor not wasn't weren't won't wouldn't",
    grammar.REPORT: "alleged called claimed claims posted quoted reported said says shouted told tweeted wrote",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.PAUSE: ", ; : but",
}
CUES = {word: symbol for symbol, words in _CUE_WORDS.items() for word in words.split()}

#: Built-in lexicon of common English insults, available without training labels.
_KNOWN_INSULTS = (
    "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jackass jerk loser losers lowlife"
    " moron morons nitwit scum scumbag stupid"
)

#: Strength (log-likelihood ratio) assigned to threats and built-in insults.
_DEFAULT_STRENGTH = 4.0

#: A stem is either a proper prefix with one of these lengths, or a whole word plus the end-of-word marker.
_STEM_LENGTHS = range(3, 11)
_END_OF_WORD_MARKER = "$"

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:['’][^\W_]+)?|\S")
_WORD_PATTERN_SQL = r"r'[\p{L}\p{N}]+(?:[\x27’][\p{L}\p{N}]+)?'"

_CLAUSE_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "weight": pa.float64()}
)
_FEATURES = ("1D", "ln(1 + evidence)", "ln(1 + n_chars / 1000)")


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems with their strengths, and scoring coefficients. The defaults work for English without training."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: {
            word + _END_OF_WORD_MARKER: _DEFAULT_STRENGTH
            for word in _KNOWN_INSULTS.split()
        }
    )
    #: The intercept, followed by the coefficients of log evidence and log text length.
    coefficients: tuple[float, float, float] = (-5.0, 3.0, 0.0)
    cues: Mapping[str, str] = field(default_factory=CUES.copy)


class _ClauseMatcher:
    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self.transducer = grammar.build_abuse_grammar()
        # Prefilter: text that contains none of these strings can't emit ABUSE, so it needn't be tokenized.
        self.triggers = ahocorasick.Automaton()
        for stem in (
            *model.insults,
            *(word for word, symbol in model.cues.items() if symbol == grammar.HARM),
        ):
            self.triggers.add_word(stem.removesuffix(_END_OF_WORD_MARKER), None)
        self.triggers.make_automaton()

    def _may_match(self, text: str) -> bool:
        return any(self.triggers.iter(text.lower()))

    def _classify(self, token: str) -> tuple[str, float]:
        """Return a token's grammar symbol and its strength if abusive, taken from the longest matching stem."""
        word = token.lower()
        for stem in (
            word + _END_OF_WORD_MARKER,
            *(word[:length] for length in _STEM_LENGTHS[::-1] if length < len(word)),
        ):
            if stem in self.model.insults and word not in self.model.cues:
                return grammar.INSULT, self.model.insults[stem]
        return (
            self.model.cues.get(word.replace("’", "'"), grammar.WORD),
            _DEFAULT_STRENGTH,
        )

    def _in_sentence(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[int, int, float]]:
        tokens = [
            (*self._classify(token[0]), *token.span())
            for token in _TOKEN_PATTERN.finditer(text, start, end)
        ]
        tokens.append((grammar.END, 0.0, end, end))
        arcs = grammar.transduce(self.transducer, (token[0] for token in tokens))
        total_strength, weight = 0.0, 1.0
        for (symbol, strength, token_start, token_end), arc in zip(tokens, arcs):
            total_strength += strength * (arc.output == grammar.ABUSE)
            weight *= arc.weight
            if symbol in grammar.CLAUSE_ENDS:
                if total_strength:
                    yield start, token_start, total_strength * weight
                start, total_strength, weight = token_end, 0.0, 1.0

    def clauses(self, text: str) -> list[tuple[int, int, float]]:
        sentences = _SENTENCE_PATTERN.finditer(text) if self._may_match(text) else ()
        candidate_spans = (
            sentence.span() for sentence in sentences if self._may_match(sentence[0])
        )
        return [
            clause
            for span in candidate_spans
            for clause in self._in_sentence(text, *span)
        ]


def _with_clauses(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    matcher = _ClauseMatcher(model)

    def match_clauses(batch: pa.Array) -> dict[str, pa.Array]:
        return {
            "clauses": pa.array(
                map(matcher.clauses, batch.to_pylist()), pa.list_(_CLAUSE_TYPE)
            )
        }

    with_length = texts.withColumn("n_chars", F.length("text"))
    matched = map_texts(
        with_length,
        match_clauses,
        "clauses array<struct<start: long, end: long, weight: double>>",
    )
    return matched.selectExpr(
        "*",
        "aggregate(clauses.weight, 0D, (total, weight) -> total + weight) AS evidence",
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Return each document's toxicity ``score`` (0 to 1) and matched ``clauses`` as weighted character spans.

    The score depends only on the text, and no shuffle is required. An empty text has no clauses and scores as clean.
    """
    model = model or ToxicityModel()
    logit = " + ".join(
        f"{coef!r}D * {feature}" for coef, feature in zip(model.coefficients, _FEATURES)
    )
    matched = _with_clauses(docs.select("doc_id", sanitize_text()), model)
    return matched.selectExpr(
        "doc_id", f"1 / (1 + exp(-({logit}))) AS score", "clauses"
    )


def _select_best_stems(
    doc_words: DataFrame, min_lift: float, min_significance: float
) -> DataFrame:
    """Return each word's most significant toxic ``stem`` and its ``strength``, omitting words that have none."""
    count_exprs = named_expressions(
        toxic="count_if(label = 1)", clean="count_if(label != 1)"
    )
    word_counts = materialize(
        doc_words.groupBy("word").agg(*count_exprs), "word-counts"
    )
    sum_exprs = named_expressions(toxic="sum(toxic)", clean="sum(clean)")
    n_toxic, n_clean = (total or 1 for total in word_counts.agg(*sum_exprs).first())
    base_rate = n_toxic / (n_toxic + n_clean)
    prefixes = ", ".join(
        f"IF(length(word) > {length}, left(word, {length}), NULL)"
        for length in _STEM_LENGTHS
    )
    stemmed = word_counts.selectExpr(
        "*", f"explode(array(word || '{_END_OF_WORD_MARKER}', {prefixes})) AS stem"
    ).dropna()
    smoothed_rate = f"((toxic + {base_rate}D) / (toxic + clean + 1))"
    significant_stems = (
        stemmed.groupBy("stem")
        .agg(*sum_exprs)
        .selectExpr(
            "stem",
            f"ln({smoothed_rate} / (1 - {smoothed_rate}) * {n_clean / n_toxic}D) AS strength",
            f"toxic * ln({smoothed_rate} / {base_rate}D) + clean * ln((1 - {smoothed_rate}) / {1 - base_rate}D) AS significance",
        )
        .filter(f"exp(strength) >= {min_lift} AND significance >= {min_significance}")
    )
    candidates = stemmed.filter("toxic > 0").join(
        prepare_lookup_table(significant_stems, "stems"), "stem"
    )
    best_stem = F.max(
        struct("significance", F.length("stem").alias("length"), "stem", "strength")
    ).alias("best")
    return candidates.groupBy("word").agg(best_stem).select("word", "best.*")


def _learn_insults(
    examples: DataFrame, max_stems: int, min_lift: float, min_significance: float
) -> dict[str, float]:
    """Learn the stems that predict toxicity and return them with their strengths.

    Harmless words can correlate with toxicity by chance or because a toxic document has many duplicates. Each
    toxic example therefore votes only for its three most significant words, and a stem needs at least two votes.
    """
    words_expr = f"explode(array_distinct(regexp_extract_all(lower(text), {_WORD_PATTERN_SQL}, 0))) AS word"
    doc_words = examples.selectExpr("doc_id", "label", words_expr)
    rank_window = Window.partitionBy("doc_id").orderBy(desc("significance"), "word")
    votes = (
        doc_words.filter("label = 1")
        .join(
            prepare_lookup_table(
                _select_best_stems(doc_words, min_lift, min_significance), "word-stems"
            ),
            "word",
        )
        .withColumn("place", row_number().over(rank_window))
        .filter("place <= 3")
    )
    selected_stems = votes.groupBy("stem", "strength").count().filter("count >= 2")
    return dict(
        selected_stems.orderBy(desc("count"), "stem")
        .limit(max_stems)
        .select("stem", "strength")
        .collect()
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a unit-variance normal prior around ``prior_mean``."""
    coefficients = prior_mean.copy()
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (labels - probs) - (coefficients - prior_mean)
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + np.eye(len(prior_mean)),
            gradient,
        )
        coefficients += step / max(1.0, np.abs(step).max())
    return tuple(coefficients.round(9).tolist())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_stems: int = 5_000,
    min_lift: float = 8.0,
    min_significance: float = 6.0,
) -> ToxicityModel:
    """Learn insults and calibrate the score on at most ``max_examples`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for toxic). A stem qualifies if it multiplies the odds
    of toxicity by at least ``min_lift``, with a log-likelihood ratio against chance of at least ``min_significance``.
    The model holds at most ``max_stems`` learned stems. Returns the default model if there are no usable labels.
    """
    examples = materialize(
        sample_labelled_docs(docs, labels, max_examples), "toxicity-examples"
    )
    default_model = ToxicityModel()
    learned_insults = _learn_insults(examples, max_stems, min_lift, min_significance)
    model = replace(default_model, insults={**default_model.insults, **learned_insults})
    matched = _with_clauses(examples, model).dropDuplicates(["doc_id"])
    train_data = np.column_stack(
        matched.selectExpr("double(label = 1)", *_FEATURES).toArrow().columns
    )
    return replace(
        model,
        coefficients=_calibrate(
            train_data[:, 1:], train_data[:, 0], np.array(default_model.coefficients)
        ),
    )
