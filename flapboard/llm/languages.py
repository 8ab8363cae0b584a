"""Language identification for documents that may contain multiple languages.

Each document is modelled as a mixture: every word comes either from one language, with a likelihood
based on its character n-grams, or from a language-agnostic background distribution.
Expectation-maximisation (EM) estimates the mixture weights. Languages are then added in descending
order of share, and the set with the highest penalised likelihood is selected.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from flapboard.llm.ragged import Ragged, counts_to_offsets
from flapboard.llm.tasks import (
    Columns,
    with_computed_columns,
    map_batches,
    sanitize_text,
)
from flapboard.llm.words import CharClass, casefold_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HASH_BITS = 17
_NUM_BUCKETS = 1 << _HASH_BITS
# Odd multipliers for hashing a letter (unigram), then adding the previous (bigram) and next (trigram).
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_UNSEEN_SHARE = 0.02
_EM_STEPS = 12
_MIN_LOG_RATIO = -25
_MIN_SHARE = 1e-9


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against the background distribution, per language and n-gram bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def train_language_model(
    docs: DataFrame, label: str = "lang", text: str = "text"
) -> LanguageModel:
    """Train a language identification model from the n-gram counts of labelled texts.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time. The
    model uses 0.5 MB per language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES``
    distinct labels.
    """
    labelled_df = docs.select(
        col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled_df = labelled_df.where("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")
    counts_df = map_batches(
        labelled_df, _count_ngrams, "lang string, bucket int, count long"
    )
    counts_df = counts_df.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    ngrams_by_lang = counts_df.groupBy("lang").agg(
        collect_list(struct("bucket", "count")).alias("grams")
    )
    ngrams_by_lang = ngrams_by_lang.toArrow().sort_by("lang")

    log_ratios = np.full(
        (len(ngrams_by_lang), _NUM_BUCKETS), np.log(_UNSEEN_SHARE), np.float32
    )
    for row, ngrams in zip(log_ratios, ngrams_by_lang["grams"], strict=True):
        buckets, bucket_counts = (field.to_numpy() for field in ngrams.values.flatten())
        row[buckets] = np.log(
            (1 - _UNSEEN_SHARE) * bucket_counts / bucket_counts.sum() * _NUM_BUCKETS
            + _UNSEEN_SHARE
        )
    return LanguageModel(tuple(ngrams_by_lang["lang"].to_pylist()), log_ratios)


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0, text: str = "text"
) -> DataFrame:
    """Add each full text's ``languages``, top language (``lang_pred``) and its share (``score``).

    ``languages`` lists each ``lang`` and its ``share`` of the words, sorted by descending share and
    then by name. If the shares sum to less than 1, the remainder matches no trained language. Each
    additional language must improve the log-likelihood by ``penalty`` times the log of the word
    count.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. All rows are preserved, including duplicates, and existing output columns are
    overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def identify_batch(texts: pa.Array) -> Columns:
        languages = broadcast_model.value.languages
        mixtures = [
            [
                (languages[i], shares[i])
                for i in np.argsort(-shares, kind="stable")
                if shares[i] > 0
            ]
            for shares in _estimate_language_shares(
                texts, broadcast_model.value, penalty
            )
        ]
        top_predictions = [
            mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures
        ]
        return *zip(*top_predictions, strict=True), mixtures

    schema = "lang_pred string, score double, languages array<struct<lang string, share double>>"
    return with_computed_columns(docs, sanitize_text(text), identify_batch, schema)


def _extract_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], Ragged]:
    """Return each letter's unigram, bigram and trigram buckets, and each text's word lengths."""
    characters = casefold_texts(texts)
    is_letter = characters.kinds >= CharClass.LETTER.value
    code_points = characters.points * is_letter
    buckets, hashes = [], np.uint32(0)
    for factor, shifted in zip(
        _HASH_MULTIPLIERS,
        (code_points[1:-1], code_points[:-2], code_points[2:]),
        strict=True,
    ):
        hashes = (hashes + shifted) * factor
        buckets.append((hashes >> 32 - _HASH_BITS)[is_letter[1:-1]].astype(np.intp))
    starts, ends = characters.runs(characters.kinds * is_letter)
    return buckets, Ragged(ends - starts.values, starts.offsets)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts_by_lang = defaultdict(partial(np.zeros, _NUM_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            buckets, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            np.add.at(counts_by_lang[language.as_py()], np.concatenate(buckets), 1)
    for language, bucket_counts in counts_by_lang.items():
        nonzero_buckets = np.flatnonzero(bucket_counts)
        yield [language] * len(nonzero_buckets), nonzero_buckets, bucket_counts[
            nonzero_buckets
        ]


def _estimate_language_shares(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> np.ndarray:
    """Estimate each text's language proportions, with 0 for languages that were not selected."""
    buckets, word_lengths = _extract_ngrams(texts)
    proportions = np.zeros((len(texts), len(model.languages)))
    if len(word_lengths.values) and model.languages:
        # The last row is the background component. The n-grams overlap, so each is weighted by 1/3.
        scores = np.zeros(
            (len(model.languages) + 1, len(word_lengths.values)), np.float32
        )
        starts = counts_to_offsets(word_lengths.values)[:-1]
        for row, log_ratios in zip(scores, model.log_ratios, strict=False):
            row[:] = np.add.reduceat(sum(map(log_ratios.take, buckets)), starts) / len(
                buckets
            )
        likelihoods = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_RATIO))
        word_counts = word_lengths.counts
        proportions[word_counts > 0] = _select_languages(
            likelihoods, word_counts[word_counts > 0], penalty
        )[:-1].T
    return np.minimum(proportions, 1)


def _select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's shares under the top-k language set with the best penalised likelihood."""
    all_components = np.ones((len(likelihoods), len(word_counts)), bool)
    shares, upper_bound = _fit_mixture(likelihoods, word_counts, all_components)
    ranks = np.zeros(shares.shape, int)
    ranks[:-1] = np.argsort(np.argsort(-shares[:-1], axis=0, kind="stable"), axis=0)

    penalty_per_lang = penalty * np.log1p(word_counts)
    best_scores = np.full(len(word_counts), -np.inf)
    for num_languages in range(1, len(likelihoods)):
        can_improve = upper_bound - num_languages * penalty_per_lang > best_scores
        active_rows = np.flatnonzero(can_improve)
        if not len(active_rows):
            break
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        new_shares, scores = _fit_mixture(
            active_likelihoods,
            word_counts[active_rows],
            ranks[:, active_rows] < num_languages,
        )
        scores -= num_languages * penalty_per_lang[active_rows]
        improved = scores > best_scores[active_rows]
        shares[:, active_rows[improved]], best_scores[active_rows[improved]] = (
            new_shares[:, improved],
            scores[improved],
        )
    return shares


def _fit_mixture(
    likelihoods: np.ndarray, word_counts: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each text's allowed components and return the shares and log-likelihoods."""
    starts = counts_to_offsets(word_counts)[:-1]
    shares = component_mask / component_mask.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = np.repeat(shares.astype(np.float32), word_counts, axis=1)
        joint *= likelihoods
        marginals = joint.sum(axis=0)
        joint /= marginals
        shares = np.maximum(
            np.add.reduceat(joint, starts, axis=1) / word_counts,
            component_mask * _MIN_SHARE,
        )
    return shares, np.add.reduceat(np.log(marginals), starts, dtype=np.float64)
