"""Detect licence statements with a trained paragraph classifier, using only Spark SQL functions.

A multinomial logistic regression over sparse word unigrams and bigrams assigns each paragraph a licence family or the
class ``unknown``. Its temperature and the ``unknown`` offset are calibrated on held-out examples. A prediction is
confirmed if the paragraph also contains most bigrams of one of that family's templates. The model is compiled into a
single column expression, so a scan needs no Python on the executors and no shuffle.

Notices are often line-wrapped, so a scan classifies each line and each span of consecutive lines a template could cover.
"""

import json
import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.corpus import sample_by_hash
from moodmill.llm.licence_templates import (
    STATEMENT_SUFFIXES,
    HARD_NEGATIVES,
    STATEMENT_PREFIXES,
    default_templates,
)
from moodmill.sources.scratch import materialize

UNKNOWN = "unknown"

_LOOKUP_BUCKETS = 512
_EXAMPLES_PER_FAMILY = 400
_HOLDOUT_INTERVAL = 5
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """Licence family classifier.

    ``classes`` starts with ``unknown``. Each class has ``templates``, stored as lists of bigrams, and an intercept.
    ``weights`` maps each n-gram to its per-class weights, bucketed by hash because Spark map lookups are linear scans.
    ``reach`` is the word count of the longest template.
    """

    classes: list[str]
    templates: list[list[list[str]]]
    reach: int
    intercepts: Sequence[float] = ()
    weights: Sequence[dict[str, list[float]]] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] | None = None,
        text_col: str = "text",
        background_paragraphs: int = 3000,
    ) -> "LicenceModel":
        """Train on augmented ``templates``, with hard negatives and background paragraphs as the ``unknown`` class.

        Up to ``background_paragraphs`` paragraphs are sampled from ``docs`` by hash; the sample may be empty.
        """
        spark, templates = docs.sparkSession, templates or default_templates()
        classes = [UNKNOWN, *templates]
        rows = [
            {"family": family, "text": text}
            for family, texts in templates.items()
            for text in texts
        ]
        rows = _table(spark, rows, "family string, text string").withColumn(
            "grams", _ngrams(_words(F.col("text")))
        )
        rows = rows.withColumn("n_words", F.size(_words(F.col("text"))))
        rows = rows.withColumn("buckets", F.transform("grams", _bucket)).collect()
        buckets = {
            gram: bucket for row in rows for gram, bucket in zip(row.grams, row.buckets)
        }
        bigrams = [
            [_template_bigrams(row.grams) for row in rows if row.family == family]
            for family in classes
        ]
        model = cls(classes, bigrams, max(row.n_words for row in rows))

        examples = model._examples(
            docs.select(F.col(text_col).alias("text")), templates, background_paragraphs
        )
        vectoriser = CountVectorizerModel.from_vocabulary(
            list(buckets), "grams", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial", maxIter=40, regParam=1e-4, standardization=False
        )
        lr_model = estimator.fit(
            vectoriser.transform(examples.filter(~F.col("held_out")))
        )

        weights = [{} for _ in range(_LOOKUP_BUCKETS)]
        for (gram, bucket), coefficients in zip(
            buckets.items(), lr_model.coefficientMatrix.toArray().T.tolist()
        ):
            weights[bucket][gram] = coefficients
        model = replace(
            model,
            intercepts=lr_model.interceptVector.toArray().tolist(),
            weights=weights,
        )
        return model._calibrated(examples.filter("held_out"))

    def classify(self, paragraph: Column) -> Column:
        """Return a struct of the predicted ``family``, its ``probability`` and its best template ``similarity``."""
        return _let(
            self._verdict(self._grams(paragraph)),
            lambda prediction: prediction.dropFields("evidence"),
        )

    def _verdict(self, grams: Column) -> Column:
        """Like `classify`, but take n-grams and add ``evidence``: those found in the predicted family's templates."""

        def predict(grams: Column, logits: Column) -> Column:
            best_index = F.array_position(logits, F.array_max(logits)).cast("int")
            family_templates = F.element_at(
                _nested_literal(self.templates, "array<array<array<string>>>"),
                best_index,
            )
            return F.struct(
                F.element_at(
                    _nested_literal(self.classes, "array<string>"), best_index
                ).alias("family"),
                F.exp(_log_probability(logits, F.array_max(logits))).alias(
                    "probability"
                ),
                _max_template_similarity(family_templates, grams).alias("similarity"),
                F.array_intersect(F.flatten(family_templates), grams).alias("evidence"),
            )

        return _let(
            grams,
            lambda ngrams: _let(
                self._logits(ngrams), lambda logits: predict(ngrams, logits)
            ),
        )

    def _grams(self, paragraph: Column) -> Column:
        """Return the paragraph's distinct n-grams over the template vocabulary. No other n-gram has a weight."""
        return _ngrams(self._known_words(paragraph))

    def _known_words(self, paragraph: Column) -> Column:
        """Tokenize the paragraph, replacing words outside the template vocabulary with null."""
        vocabulary = sorted(
            {
                word
                for family in self.templates
                for grams in family
                for word in " ".join(grams).split()
            }
        )
        return F.transform(
            _words(paragraph), lambda word: F.when(word.isin(vocabulary), word)
        )

    def _logits(self, grams: Column) -> Column:
        lookup = _nested_literal(self.weights, "array<map<string, array<double>>>")
        weights = F.array_compact(
            F.transform(
                grams, lambda gram: F.try_element_at(lookup[_bucket(gram)], gram)
            )
        )
        intercepts = _nested_literal(self.intercepts, "array<double>")
        return F.aggregate(
            weights,
            intercepts,
            lambda acc, row: F.zip_with(acc, row, lambda a, b: a + b),
        )

    def _examples(
        self,
        texts: DataFrame,
        templates: Mapping[str, Sequence[str]],
        max_background: int,
    ) -> DataFrame:
        synthetic = _table(
            texts.sparkSession,
            list(_generate_training_examples(templates)),
            "label int, text string",
        )
        synthetic = synthetic.select(
            "label",
            F.xxhash64("text").alias("draw"),
            self._grams(F.col("text")).alias("grams"),
        )
        # Take one paragraph per document so that a few long documents do not dominate the sample.
        paragraph = _let(
            _split_paragraphs(F.col("text")),
            lambda lines: F.get(lines, F.pmod(F.hash("text"), F.size(lines))),
        )
        background = texts.select(
            paragraph.alias("text"), F.xxhash64("text").alias("draw")
        )
        background = sample_by_hash(background, "draw", max_background, texts.count())
        background = background.select(
            F.lit(0).alias("label"), "draw", self._grams(F.col("text")).alias("grams")
        )
        all_templates = F.flatten(
            _nested_literal(self.templates, "array<array<array<string>>>")
        )
        background = materialize(background).filter(
            _max_template_similarity(all_templates, F.col("grams")) < 1
        )
        examples = synthetic.unionByName(background).withColumn(
            "held_out", F.col("draw") % _HOLDOUT_INTERVAL == 0
        )
        return materialize(examples)

    def _calibrated(self, held_out: DataFrame) -> "LicenceModel":
        """Return a copy calibrated with the temperature and ``unknown`` offset that minimise held-out log loss."""
        grid = list(product(_TEMPERATURES, _UNKNOWN_OFFSETS))
        scored = held_out.select("label", self._logits(F.col("grams")).alias("logits"))
        trials = scored.withColumn(
            "trial", F.explode(_nested_literal(grid, "array<array<double>>"))
        )
        trial_temp = F.col("trial")[0]
        trial_offset = F.col("trial")[1]
        adjusted = F.transform(
            "logits",
            lambda logit, i: logit / trial_temp
            + F.when(i == 0, trial_offset).otherwise(0),
        )
        loss = _let(
            adjusted, lambda logits: -_log_probability(logits, logits[F.col("label")])
        )
        losses = trials.groupBy("trial").agg(F.avg(loss).alias("loss"))
        temperature, offset = losses.orderBy("loss", "trial").first().trial
        intercepts = [
            value / temperature + offset * (label == 0)
            for label, value in enumerate(self.intercepts)
        ]
        weights = [
            {gram: [w / temperature for w in row] for gram, row in bucket.items()}
            for bucket in self.weights
        ]
        return replace(self, intercepts=intercepts, weights=weights)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licence statements, including line-wrapped ones, and return one row per input row.

    A statement may be wrapped at any width, but not across a line without words, which ends a paragraph.

    Output columns:

    - ``doc_id``: the document id.
    - ``family``, ``probability``: taken from the most probable confirmed finding, with ties going to the last family
      alphabetically. If nothing is confirmed, as for null and empty texts, these are ``unknown`` and null.
    - ``families``: the confirmed families, sorted by name.
    - ``findings``: each confirmed statement and every other line not classified as unknown, with its zero-based start
      ``line``, the `LicenceModel.classify` fields, a ``confirmed`` flag and the ``n_lines`` it spans.

    Long texts are not truncated. Rows are scanned independently, so ids may be duplicated or null. Other columns are
    ignored, and empty input produces empty output.
    """
    tokenized = F.transform(
        _split_paragraphs(F.col(text_col)), lambda line: model._known_words(line)
    )
    by_line = _let(
        tokenized,
        lambda lines: F.transform(
            lines, lambda _, i: _scan_from_line(lines, i, model, min_similarity)
        ),
    )
    for should_suppress in (_is_redundant_superset, _is_duplicate, _is_fragment):
        by_line = _suppress_overlapping_findings(by_line, should_suppress, model.reach)
    findings = F.transform(
        F.flatten(by_line), lambda found: found.dropFields("evidence")
    )
    confirmed = F.filter("findings", lambda found: found["confirmed"])
    best = F.array_max(F.transform(confirmed, lambda found: found.dropFields("line")))
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), findings.alias("findings")
    ).select(
        "doc_id",
        F.coalesce(best["family"], F.lit(UNKNOWN)).alias("family"),
        best["probability"].alias("probability"),
        F.array_sort(F.array_distinct(confirmed["family"])).alias("families"),
        "findings",
    )


def _scan_from_line(
    lines: Column, start: Column, model: LicenceModel, min_similarity: float
) -> Column:
    """Classify the spans that begin at ``start``, dropping unknown predictions and unconfirmed multi-line spans."""

    def build_finding(prediction: Column, n_lines: Column) -> Column:
        fields = (
            prediction[name].alias(name)
            for name in ("probability", "family", "similarity", "evidence")
        )
        confirmed = prediction["similarity"] >= min_similarity
        return F.struct(
            start.alias("line"),
            *fields,
            confirmed.alias("confirmed"),
            n_lines.alias("n_lines"),
        )

    def classify_span(n_lines: Column) -> Column:
        words = F.flatten(_slice_array(lines, start, start + n_lines - 1))
        return _let(
            model._verdict(_ngrams(words)),
            lambda prediction: build_finding(prediction, n_lines),
        )

    spans = F.transform(
        F.sequence(F.lit(1), _max_span_lines(lines, start, model.reach)), classify_span
    )
    return F.filter(
        spans,
        lambda span: (span["family"] != UNKNOWN)
        & (span["confirmed"] | (span["n_lines"] == 1)),
    )


def _max_span_lines(lines: Column, start: Column, max_words: int) -> Column:
    """Return the maximum number of lines that ``max_words`` words can span from line ``start`` within a paragraph."""

    def build_state(n_lines: Column, words_left: Column) -> Column:
        return F.struct(n_lines.alias("n_lines"), words_left.alias("words_left"))

    def extend_span(acc: Column, offset: Column) -> Column:
        n_words = F.array_size(F.get(lines, start + offset))
        extended = build_state(acc["n_lines"] + 1, acc["words_left"] - n_words)
        ended = build_state(acc["n_lines"], F.lit(0))
        return (
            F.when(acc["words_left"] <= 0, acc)
            .when(n_words > 0, extended)
            .otherwise(ended)
        )

    longest = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_words)),
        build_state(F.lit(1), F.lit(max_words - 1)),
        extend_span,
    )
    return F.when(F.size(lines[start]) > 0, longest["n_lines"]).otherwise(1)


def _suppress_overlapping_findings(
    by_line: Column, should_suppress: Callable[[Column, Column], Column], lookback: int
) -> Column:
    """Drop each finding for which ``should_suppress`` is true against an overlapping confirmed finding."""

    def should_keep(lines: Column, found: Column) -> Column:
        start = found["line"]
        nearby = F.flatten(
            _slice_array(
                lines,
                F.greatest(start - lookback, F.lit(0)),
                start + found["n_lines"] - 1,
            )
        )
        overlapping = F.filter(
            nearby,
            lambda other: other["confirmed"]
            & (other["line"] + other["n_lines"] > start),
        )
        return ~F.exists(overlapping, lambda other: should_suppress(found, other))

    return _let(
        by_line,
        lambda lines: F.transform(
            lines,
            lambda findings: F.filter(
                findings, lambda found: should_keep(lines, found)
            ),
        ),
    )


def _is_redundant_superset(found: Column, other: Column) -> Column:
    """Check whether ``other`` matches the same family at least as well in fewer lines."""
    is_redundant = (found["n_lines"] > other["n_lines"]) & (
        found["similarity"] <= other["similarity"]
    )
    return (found["family"] == other["family"]) & is_redundant


def _is_duplicate(found: Column, other: Column) -> Column:
    """Check whether ``found`` ranks below ``other`` in the same family.

    Several spans can match one statement. Keep the one with the highest similarity, breaking ties by earliest line.
    """
    ranks_lower = F.struct(-found["similarity"], found["line"]) > F.struct(
        -other["similarity"], other["line"]
    )
    return (found["family"] == other["family"]) & ranks_lower


def _is_fragment(found: Column, other: Column) -> Column:
    """Check whether ``found`` is a fragment of the wrapped statement ``other``.

    This applies even if the fragment matches a template by itself, such as CC BY within CC BY-NC.
    """
    is_subset = F.size(F.array_except(found["evidence"], other["evidence"])) == 0
    return (found["n_lines"] < other["n_lines"]) & (~found["confirmed"] | is_subset)


def _slice_array(items: Column, first: Column, last: Column) -> Column:
    """Slice from ``first`` to ``last`` (zero-based, inclusive) in time independent of the array's length."""
    return F.transform(F.sequence(first, last), lambda i: items[i])


def _generate_training_examples(
    templates: Mapping[str, Sequence[str]],
) -> Iterator[dict]:
    """Yield labelled paragraphs: templates with prefixes, suffixes, word dropout and filler, plus hard negatives."""
    rng = random.Random(0)
    filler = [
        word
        for text in (*HARD_NEGATIVES, *STATEMENT_PREFIXES)
        for word in text.split()
        if word.islower() and len(word) < 5
    ]

    def augment(text: str) -> str:
        words = text.split()
        retained_words = [
            word
            for word in words
            if len(words) < 12 or word.istitle() or rng.random() > 0.05
        ]
        before, after = (
            rng.choices(filler, k=rng.choice((0, 0, 3, 20))) for _ in range(2)
        )
        return " ".join(before + retained_words + after)

    for label, family_templates in enumerate(templates.values(), 1):
        for template in islice(
            cycle(family_templates), max(_EXAMPLES_PER_FAMILY, len(family_templates))
        ):
            yield {
                "label": label,
                "text": augment(
                    f"{rng.choice(STATEMENT_PREFIXES)} {template} {rng.choice(STATEMENT_SUFFIXES)}"
                ),
            }
    for text in islice(
        cycle((*HARD_NEGATIVES, *STATEMENT_PREFIXES, *STATEMENT_SUFFIXES)),
        4 * _EXAMPLES_PER_FAMILY,
    ):
        yield {"label": 0, "text": augment(text)}


def _split_paragraphs(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _words(paragraph: Column) -> Column:
    normalised = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\d]+"), 0)


def _ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding any that contain a null word."""

    def append_bigrams(tokens: Column) -> Column:
        return F.concat(
            tokens,
            F.transform(
                tokens, lambda word, i: F.concat(word, F.lit(" "), F.get(tokens, i + 1))
            ),
        )

    return F.array_distinct(F.array_compact(_let(words, append_bigrams)))


def _template_bigrams(grams: list[str]) -> list[str]:
    """Return a template's bigrams, falling back to the unigram for a single-word template."""
    return [gram for gram in grams if " " in gram] or grams


def _bucket(gram: Column) -> Column:
    return F.pmod(F.hash(gram), F.lit(_LOOKUP_BUCKETS))


def _max_template_similarity(templates: Column, grams: Column) -> Column:
    """Return the highest fraction of any template's n-grams contained in ``grams``."""
    return F.array_max(
        F.transform(
            templates, lambda t: F.size(F.array_intersect(t, grams)) / F.size(t)
        )
    )


def _log_probability(logits: Column, target_logit: Column) -> Column:
    sum_exp = _let(
        target_logit,
        lambda target: F.aggregate(
            logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - target)
        ),
    )
    return -F.log(sum_exp)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it at each use."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _nested_literal(value, schema: str) -> Column:
    """Pass a nested constant to Spark as a single JSON string, which is constant-folded into a literal."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.inline(_nested_literal(rows, f"array<struct<{schema}>>"))
    )
