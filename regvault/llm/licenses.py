"""Detect license paragraphs in documents and classify them by license family.

A multinomial logistic regression over unigrams and bigrams predicts a family, or `unknown`. Its
probabilities are calibrated on held-out examples, and a prediction is confirmed only if the
paragraph also covers most of one of that family's templates. Everything runs in the JVM: Spark ML
fits the model, and scoring joins the paragraphs' n-grams with the broadcast weights.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regvault.functions.sql import let, literal, struct_expr
from regvault.llm.frames import numbers, string_array_literal, uniform_hash
from regvault.llm.license_notices import (
    RIGHTS_RESERVED_NOTICES,
    UNKNOWN,
    standard_notices,
)
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize

MAX_NOTICES = 10_000
MAX_NGRAMS = 500_000

# Common words that carry no signal for license classification.
_STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with".split()
)
_N_VARIANTS, _N_HELD_OUT = 8, 2
_WORD_DROPOUT_RATE = 0.1


@dataclass(frozen=True)
class LicenseModel:
    """A trained license classifier. The first entry of `families` is `unknown`.

    `weights` has one row per n-gram, up to `MAX_NGRAMS`, and `words` lists the words in those
    n-grams. `templates` has one row per family. Logits are divided by `temperature`.
    """

    families: list[str]
    words: list[str]
    weights: DataFrame
    intercepts: list[float]
    templates: DataFrame
    temperature: float = 1.0


def train_license_model(
    spark: SparkSession, notices: Sequence[tuple[str, str]] | None = None
) -> LicenseModel:
    """Train on up to `MAX_NOTICES` (family, text) pairs, defaulting to the standard notices.

    Each notice is augmented with word dropout. Some variants are held out to tune the temperature
    and the intercept of the `unknown` class by minimizing log loss.
    """
    notices = sorted(set(standard_notices() if notices is None else notices))
    families = [UNKNOWN, *sorted({family for family, _ in notices} - {UNKNOWN})]
    if len(notices) > MAX_NOTICES or len(families) < 2:
        raise ValueError(
            f"there must be a known family, and at most {MAX_NOTICES} notices"
        )
    labeled_rows = [
        {"label": families.index(family), "text": text} for family, text in notices
    ]
    examples = _table(spark, labeled_rows, "label int, text string").selectExpr(
        "*", f"{_remove_stop_words(_tokenize('text'))} AS words"
    )
    keep_word = (
        f"variant = 0 OR {uniform_hash('text', 'variant', 'i')} >= {_WORD_DROPOUT_RATE}"
    )
    variants = materialize(
        examples.selectExpr(
            "*", f"explode(sequence(0, {_N_VARIANTS - 1})) AS variant"
        ).selectExpr(
            "* EXCEPT (words)",
            f"{_extract_ngrams(f'filter(words, (word, i) -> {keep_word})')} AS grams",
        )
    )
    originals = variants.where("variant = 0")
    distinct_ngrams = originals.selectExpr("explode(grams) AS gram").distinct()
    vocabulary = sorted(
        row.gram for row in distinct_ngrams.limit(MAX_NGRAMS + 1).collect()
    )
    if len(vocabulary) > MAX_NGRAMS:
        raise ValueError(
            f"the notices may have {MAX_NGRAMS} distinct words and pairs; pass fewer"
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    lr_model = LogisticRegression(
        family="multinomial",
        regParam=0.001,
        elasticNetParam=0.3,
        standardization=False,
        maxIter=25,
    ).fit(
        vectorizer.transform(variants.where(f"variant < {_N_VARIANTS - _N_HELD_OUT}"))
    )
    coefficients = lr_model.coefficientMatrix.toArray().T.round(3).tolist()
    weights = [
        {"gram": ngram, "weights": coefs}
        for ngram, coefs in zip(vocabulary, coefficients)
    ]
    templates = aggregate_by(
        originals.where("label > 0 AND size(grams) > 0"),
        ["label"],
        "collect_list(struct(text, grams)) AS templates",
    )
    model = LicenseModel(
        families,
        sorted({word for ngram in vocabulary for word in ngram.split()}),
        materialize(_table(spark, weights, "gram string, weights array<double>")),
        lr_model.interceptVector.toArray().tolist(),
        templates,
    )
    return _calibrate_model(
        model, variants.where(f"variant >= {_N_VARIANTS - _N_HELD_OUT}")
    )


def classify_paragraphs(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_coverage: float = 0.7,
    separator: str = r"\n+",
) -> DataFrame:
    """Return the paragraphs, indexed from 0, whose predicted family is not `unknown`.

    Each row has the predicted `family`, its `probability` and the family's best-matching
    `template`. `coverage` is the fraction of the template's n-grams found in the paragraph, and
    `n_matched` is their count. `is_confirmed` is true if both probability and coverage meet their
    thresholds. Ties are broken in favor of the first family and the longest template.

    Text is split into lines on `separator`, and each line is scored. To handle hard wrapping,
    multi-line spans are scored too: each block between blank lines, and its segments up to each
    line that ends a sentence. A line without letters counts as blank. A multi-line paragraph takes
    the index of the first of its `n_lines`. Its unigrams count toward coverage only as part of a
    matched template bigram, so words scattered across unrelated lines cannot confirm a license.

    Null and empty texts produce no rows, and long texts are not truncated. Duplicate rows count
    once, null ids are preserved, and other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    paragraphs = texts.selectExpr(
        "doc_id", f"inline({_split_paragraphs(separator, model.words)})"
    )
    features = paragraphs.selectExpr(
        "* EXCEPT (words)", f"{_extract_ngrams('words')} AS grams"
    )
    predictions = _compute_logits(features, model).selectExpr(
        "*",
        "int(array_position(logits, array_max(logits))) - 1 AS label",
        f"array_max({_softmax('logits', str(model.temperature))}) AS probability",
    )
    bigram_matches = let(
        "array_intersect(held, pairs || flatten(transform(pairs, pair -> split(pair, ' '))))",
        pairs="filter(held, gram -> contains(gram, ' '))",
    )
    template_score = struct_expr(
        coverage=let(
            f"size(IF(n_lines = 1, held, {bigram_matches})) / size(template.grams)",
            held="array_intersect(template.grams, grams)",
        ),
        n_grams="size(template.grams)",
        template="template.text",
    )
    best_matches = predictions.join(F.broadcast(model.templates), "label").selectExpr(
        "*", f"array_max(transform(templates, template -> {template_score})) AS best"
    )
    return best_matches.selectExpr(
        "doc_id",
        "paragraph",
        "n_lines",
        f"{string_array_literal(model.families)}[label] AS family",
        "probability",
        "best.template",
        "best.coverage",
        "int(round(best.coverage * best.n_grams)) AS n_matched",
        f"probability >= {min_probability} AND best.coverage >= {min_coverage} AS is_confirmed",
    )


def detect_document_licenses(
    documents: DataFrame, model: LicenseModel, **options
) -> DataFrame:
    """Return the `families` that `classify_paragraphs` confirms for each `doc_id`, given `options`.

    `family`, `probability`, `paragraph` and `coverage` come from the paragraph with the most
    matched n-grams, so a license's own notice outranks its mention of another license. Ties are
    broken by highest probability, then by position. A multi-line paragraph represents a family only
    if it matches more n-grams than that family's best single line. A bare 'All rights reserved'
    ranks last. If no paragraph is confirmed, the family is 'unknown' and the other match columns
    are null. Rows with the same id, including null, are aggregated together.
    """
    confirmed = classify_paragraphs(documents, model, **options).where("is_confirmed")
    is_fallback = f"array_contains({string_array_literal(RIGHTS_RESERVED_NOTICES)}, template) AS gives_way"
    match_struct = f"""struct(
        {is_fallback}, -n_matched AS lack, -probability AS doubt, paragraph, family, coverage)"""
    multiline_sort_key = (
        f"struct(-n_matched AS lack, n_lines, {match_struct} AS finding)"
    )
    family_matches = aggregate_by(
        confirmed,
        ["doc_id", "family"],
        f"min({match_struct}) FILTER (WHERE n_lines = 1) AS line",
        f"min({multiline_sort_key}) FILTER (WHERE n_lines > 1) AS joined",
    ).selectExpr(
        "doc_id", "IF(joined.lack < nvl(line.lack, 1), joined.finding, line) AS finding"
    )
    return aggregate_by(
        union_by_name(family_matches, documents.select("doc_id")),
        ["doc_id"],
        "min(finding) AS surest",
        "sort_array(collect_set(finding.family)) AS families",
    ).selectExpr(
        "doc_id",
        f"coalesce(surest.family, '{UNKNOWN}') AS family",
        "-surest.doubt AS probability",
        "surest.paragraph",
        "surest.coverage",
        "families",
    )


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline(from_json({literal(json.dumps(rows))}, 'array<struct<{schema}>>'))"
    )


def _split_paragraphs(separator: str, vocabulary: list[str]) -> str:
    """Build SQL that splits `text` into single- and multi-line paragraphs with filtered `words`.

    A paragraph with no word in `vocabulary` has no features, so it is unknown and is dropped. An
    out-of-vocabulary line becomes one empty token, so the words around it do not form a bigram.
    """
    line_words = let(
        f"""CASE WHEN exists(own, word -> word IN ({", ".join(map(literal, vocabulary))}))
            THEN {_remove_stop_words("own")}
            WHEN forall(own, word -> array_contains({string_array_literal(_STOP_WORDS)}, word)) THEN array()
            ELSE array('') END""",
        own=_tokenize("line"),
    )
    line_continues = r"""get(breaks, i) IN ('\n', '\r\n')
        AND lines[i] RLIKE r'\p{L}' AND get(lines, i + 1) RLIKE r'\p{L}'"""
    ends_sentence = r"right(btrim(lines[i], ' \t\r'), 1) IN ('.', '!', '?')"

    def build_spans(is_span_end: str) -> str:
        span = struct_expr(head="coalesce(get(ends, k - 1) + 1, 0)", tail="tail")
        end_indices = f"filter(sequence(0, size(lines) - 1), i -> {is_span_end})"
        return let(f"transform(ends, (tail, k) -> {span})", ends=end_indices)

    def slice_span(array_expr: str) -> str:
        return f"slice({array_expr}, span.head + 1, span.tail - span.head + 1)"

    joined_spans = f"{build_spans('NOT runs_on[i]')} || {build_spans(f'NOT runs_on[i] OR {ends_sentence}')}"
    all_spans = f"{build_spans('true')} || filter({joined_spans}, span -> span.tail > span.head)"
    # Deduplicate by sorting and comparing neighbors; `array_distinct` is quadratic on structs.
    distinct_spans = let(
        "filter(every, (span, k) -> k = 0 OR span != every[k - 1])",
        every=f"sort_array({all_spans})",
    )
    paragraph = struct_expr(
        paragraph="span.head",
        n_lines="span.tail - span.head + 1",
        hash=f"xxhash64({slice_span('lines')})",
        words=f"flatten({slice_span('line_words')})",
    )
    return let(
        f"filter(transform({distinct_spans}, span -> {paragraph}), p -> exists(p.words, w -> w != ''))",
        lines=f"split(coalesce(text, ''), {literal(separator)})",
        breaks=f"regexp_extract_all(text, {literal(separator)}, 0)",
        runs_on=f"transform(lines, (line, i) -> coalesce({line_continues}, false))",
        line_words=f"transform(lines, line -> {line_words})",
    )


def _tokenize(text: str) -> str:
    normalized = f"replace(lower({text}), 'licenc', 'licens')"
    return rf"regexp_extract_all({normalized}, r'\p{{L}}+\d*', 0)"


def _remove_stop_words(words: str) -> str:
    return (
        f"filter({words}, word -> word NOT IN ({', '.join(map(literal, _STOP_WORDS))}))"
    )


def _extract_ngrams(words: str) -> str:
    bigrams = (
        "array_compact(transform(kept, (word, i) -> word || ' ' || get(kept, i + 1)))"
    )
    # Drop the unigram 'not': it is common in licenses and only informative with the next word.
    return let(f"array_distinct(array_remove(kept, 'not') || {bigrams})", kept=words)


def _compute_logits(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Compute `logits` for each distinct row with in-vocabulary `grams`, dropping other n-grams."""
    group_cols = [name for name in df.columns if name != "grams"]
    features = df.selectExpr(*group_cols, "explode_outer(grams) AS gram")
    # Compute the sum as mean * distinct n-gram count so that duplicate rows do not inflate it.
    mean_weights = ", ".join(
        f"avg(weights[{label}])" for label in range(len(model.families))
    )
    aggregated = aggregate_by(
        features.join(F.broadcast(model.weights), "gram"),
        group_cols,
        "collect_set(gram) AS grams",
        f"array({mean_weights}) AS means",
    )
    intercepts = numbers(model.intercepts, "double")
    logits = f"zip_with(means, {intercepts}, (mean, bias) -> bias + mean * size(grams))"
    return aggregated.selectExpr(*group_cols, "grams", f"{logits} AS logits")


def _softmax(logits: str, temperature: str) -> str:
    return let(
        "transform(odds, own -> own / total)",
        top=f"array_max({logits})",
        odds=f"transform({logits}, logit -> exp((logit - top) / {temperature}))",
        total="aggregate(odds, 0D, (so_far, own) -> so_far + own)",
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    temperatures = numbers((2 ** (step / 3) for step in range(-4, 5)), "double")
    shifts = numbers((step / 2 for step in range(-4, 5)), "double")
    search_grid = _compute_logits(held_out, model).selectExpr(
        "label",
        "logits",
        f"explode({temperatures}) AS temperature",
        f"explode({shifts}) AS shift",
    )
    shifted_logits = "transform(logits, (logit, i) -> logit + IF(i = 0, shift, 0))"
    log_loss = (
        f"avg(-ln({_softmax(shifted_logits, 'temperature')}[label] + 1e-9)) AS loss"
    )
    losses = aggregate_by(search_grid, ["temperature", "shift"], log_loss).collect()
    _, temperature, shift = min(
        ((row.loss, row.temperature, row.shift) for row in losses),
        default=(0, 1.0, 0.0),
    )
    unknown_intercept, *other_intercepts = model.intercepts
    return replace(
        model,
        temperature=temperature,
        intercepts=[unknown_intercept + shift, *other_intercepts],
    )
