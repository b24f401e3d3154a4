"""Span-level language identification for mixed-language text.

A word's script first narrows the candidates to the languages written in it. A naive Bayes model of
hashed character n-grams then scores the word for each candidate, and Viterbi decoding finds the
best label sequence, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from aislestats.llm.batches import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    sizes_to_bounds,
    flatten_to_bytes,
    to_list_array,
    bounds_to_group_ids,
    to_struct_array,
    find_runs,
    split_words,
    iter_text_slices,
)
from aislestats.llm.frames import (
    null_to_empty,
    broadcast_with_class,
    with_struct_fields,
)
from aislestats.llm.scripts import N_SCRIPTS, ScriptTable
from aislestats.operators.bounded import collect_at_most, create_small_dataframe

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 20_000
SWITCH_PENALTY = 20.0

# Exceeds the number of languages in the world, so a higher cardinality indicates the wrong column.
MAX_LANGUAGES = 10_000

_NGRAM_ORDERS = 4
_MODEL_CELLS = 1 << 24
_MAX_BUCKETS = 1 << 17
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -1e4
_SCORES_PER_SLICE = 16 << 20

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start:bigint,end:bigint,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``languages`` is sorted by descending frequency. Both matrices have one column per language.
    """

    languages: list[str]
    gram_log_probabilities: np.ndarray
    script_candidates: np.ndarray
    scripts: ScriptTable


def train_language_model(
    labelled_df: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a non-null ``lang``.

    Languages with more than ``documents_per_language`` rows are downsampled by text hash to about
    that many documents. Features are counted on the executors, and the model is capped at about 16
    million weights regardless of corpus size. With no labelled rows, the model has no languages.
    """
    spark = labelled_df.sparkSession
    train_df = labelled_df.select(
        col("lang").cast("string"), null_to_empty("text").alias("text")
    ).dropna()
    doc_counts = collect_at_most(
        train_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    doc_counts.sort(key=lambda row: (-row["count"], row["lang"]))
    sample_rates = [
        (lang, i, documents_per_language / count)
        for i, (lang, count) in enumerate(doc_counts)
    ]
    sample_rates = create_small_dataframe(
        spark, sample_rates, "lang string, language int, share double"
    )
    normalized_hash = pmod(xxhash64("text"), lit(1 << 40)) / (1 << 40)

    buckets = min(_MAX_BUCKETS, _MODEL_CELLS // max(len(doc_counts), 1))
    scripts = ScriptTable()
    count_features = partial(_count_features, buckets=buckets)
    feature_totals = (
        train_df.join(broadcast(sample_rates), "lang")
        .filter(normalized_hash < col("share"))
        .select("language", "text")
        .mapInArrow(count_features, "cell bigint, count bigint")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), buckets + N_SCRIPTS), np.float32)
    counts.put(feature_totals["cell"].to_numpy(), feature_totals["count"].to_numpy())
    return LanguageModel(
        languages=[row["lang"] for row in doc_counts],
        gram_log_probabilities=_smoothed_log_probabilities(counts[:, :buckets].T),
        script_candidates=_candidate_languages_by_script(counts[:, buckets:].T),
        scripts=scripts,
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Identify the languages in each full ``text``, adding or replacing these columns:

    - ``lang_spans``: runs of words in one ``lang``, as code point ranges ``[start, end)``.
    - ``lang_pred``: the language with the most letters; ties go to the one more common in training.
    - ``score``: that language's fraction of the letters, times its probability given its words.

    Other columns pass through, and rows are processed independently. If the text is null or has no
    letters, or the model has no languages, the result is ``und`` with a score of 0 and no spans.
    For a script unseen in training, every language remains a candidate. ``switch_penalty`` is in
    nats; a typical word contributes a few nats of evidence.
    """
    broadcast_model = broadcast_with_class(docs_df.sparkSession, model)
    slice_bytes = _SCORES_PER_SLICE // max(len(model.languages), 4)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_udf(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, slice_bytes)
        return pa.concat_arrays(
            [
                _predict_languages(texts[s], broadcast_model.value, switch_penalty)
                for s in slices
            ]
        )

    text_col = null_to_empty("text") if model.languages else lit("")
    return with_struct_fields(
        docs_df, predict_udf(text_col), "lang_pred", "score", "lang_spans"
    )


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize the sum of ``scores`` minus ``penalty`` per label switch.

    Rows are reordered by position within their text, longest texts first, so each step advances
    all unfinished texts with a few vectorized operations on contiguous rows.
    """
    lengths = np.diff(bounds)
    text_ids = bounds_to_group_ids(bounds)
    step_ids = np.arange(len(scores)) - bounds[text_ids]
    step_bounds = sizes_to_bounds(np.bincount(step_ids))
    positions = step_bounds[step_ids] + np.argsort(np.argsort(-lengths))[text_ids]
    trellis = np.empty_like(scores)
    trellis[positions] = scores

    offsets = step_bounds.tolist()
    steps = list(zip(offsets, offsets[1:], offsets[2:]))
    for prev_start, start, end in steps:
        previous = trellis[prev_start : prev_start + end - start]
        trellis[start:end] += np.maximum(
            previous - previous.max(axis=1, keepdims=True), -penalty
        )

    labels = trellis.argmax(axis=1)
    rows = np.arange(len(trellis))
    can_keep_label = trellis >= trellis[rows, labels][:, None] - penalty
    for prev_start, start, end in reversed(steps):
        previous = slice(prev_start, prev_start + end - start)
        next_labels = labels[start:end]
        np.copyto(
            labels[previous],
            next_labels,
            where=can_keep_label[rows[previous], next_labels],
        )
    return labels[positions]


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    words, word_scripts, text_bounds = _split_words_by_script(texts, model.scripts)
    if not len(words.ids):
        return pa.array(
            [{"lang_pred": UNDETERMINED, "score": 0.0, "lang_spans": []}] * len(texts)
        )
    scores = _score_spellings(words.spellings, model.gram_log_probabilities).take(
        words.ids, axis=0
    )
    scores[~model.script_candidates.take(word_scripts, axis=0)] = _EXCLUDED_SCORE
    labels = viterbi_decode(scores, words.bounds, switch_penalty)

    text_ids = bounds_to_group_ids(words.bounds)
    shape = (len(texts), len(model.languages))
    letter_counts = np.bincount(
        text_ids * shape[1] + labels, words.ends - words.starts, np.prod(shape)
    )
    letter_counts = letter_counts.reshape(shape)
    dominant_labels = letter_counts.argmax(axis=1)
    has_letters = letter_counts.any(axis=1)
    log_likelihoods = np.zeros(shape)
    scores[labels != dominant_labels[text_ids]] = 0
    log_likelihoods[has_letters] = np.add.reduceat(
        scores, words.bounds[:-1][has_letters]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    probability = likelihoods[np.arange(len(texts)), dominant_labels] / likelihoods.sum(
        axis=1
    )

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    spans = find_runs(labels + 1, words.bounds)
    text_offsets = text_bounds[bounds_to_group_ids(spans.bounds)]
    labelled_spans = to_struct_array(
        start=words.starts[spans.starts] - text_offsets,
        end=words.ends[spans.ends - 1] - text_offsets,
        lang=lang_codes.take(labels[spans.starts]),
    )
    return to_struct_array(
        lang_pred=lang_codes.take(
            np.where(has_letters, dominant_labels, len(model.languages))
        ),
        score=probability
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        lang_spans=to_list_array(labelled_spans, spans.bounds),
    )


def _split_words_by_script(
    texts: pa.Array, scripts: ScriptTable
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the lowercased single-script words, each word's script, and the text bounds."""
    lowercased = pc.utf8_lower(texts)
    text_bytes, _ = flatten_to_bytes(lowercased)
    code_points = np.frombuffer(
        text_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    bounds = sizes_to_bounds(pc.utf8_length(lowercased).to_numpy())
    script_ids = scripts.of(code_points, bounds)
    words = split_words(code_points, bounds, script_ids)
    return words, script_ids[words.starts], bounds


def _hash_ngrams_to_buckets(
    vocabulary: pa.Array, buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams ending at each letter and at each word's end.

    Return one array of bucket ids per n-gram order, and the word bounds within those arrays.
    """
    word_bytes, byte_bounds = flatten_to_bytes(vocabulary)
    code_points = np.insert(word_bytes.view(np.uint32), byte_bounds[1:] // 4, ord(" "))
    bounds = byte_bounds // 4 + np.arange(len(byte_bounds))
    hashes = np.zeros(len(code_points), np.uint64)
    buckets_by_order = []
    for order in range(_NGRAM_ORDERS):
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[bounds[:-1]] = order << 32
        hashes = (prefix_hashes + code_points) * HASH_MULTIPLIER
        buckets_by_order.append((((hashes >> 32) * buckets) >> 32).view(np.int64))
    return buckets_by_order, bounds


def _score_spellings(vocabulary: pa.Array, log_probabilities: np.ndarray) -> np.ndarray:
    """Return each word's log likelihood per language, relative to its best-scoring language.

    N-grams of different orders overlap, so scores are averaged across orders.
    """
    buckets_by_order, bounds = _hash_ngrams_to_buckets(
        vocabulary, len(log_probabilities)
    )
    char_scores = sum(
        log_probabilities.take(bucket_ids, axis=0) for bucket_ids in buckets_by_order
    )
    scores = np.add.reduceat(char_scores, bounds[:-1]) / _NGRAM_ORDERS
    return np.maximum(scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE / 2)


def _count_features(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield sparse feature counts per language: n-gram buckets, followed by words per script."""
    scripts = ScriptTable()
    n_features = buckets + N_SCRIPTS
    counts = defaultdict(lambda: np.zeros(n_features))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for row_slice in iter_text_slices(texts):
                words, word_scripts, _ = _split_words_by_script(
                    texts[row_slice], scripts
                )
                buckets_by_order, bounds = _hash_ngrams_to_buckets(
                    words.spellings, buckets
                )
                weights = np.repeat(np.bincount(words.ids), np.diff(bounds))
                counts[language] += sum(
                    np.bincount(bucket_ids, weights, n_features)
                    for bucket_ids in buckets_by_order
                )
                counts[language][buckets:] += np.bincount(
                    word_scripts, minlength=N_SCRIPTS
                )
    for language, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch(
            {"cell": language * n_features + nonzero, "count": row[nonzero].astype(int)}
        )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to smoothed log probabilities.

    Interpolating with the cross-language average keeps unseen n-grams from favouring any language.
    """
    lang_probs = counts / np.maximum(counts.sum(axis=0), 1)
    pooled_probs = (lang_probs.sum(axis=1, keepdims=True) + 1 / len(counts)) / (
        counts.shape[1] + 1
    )
    return np.ascontiguousarray(
        np.log((1 - _SMOOTHING) * lang_probs + _SMOOTHING * pooled_probs)
    )


def _candidate_languages_by_script(script_counts: np.ndarray) -> np.ndarray:
    uses_script = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=0)
    return uses_script | ~uses_script.any(axis=1, keepdims=True)
