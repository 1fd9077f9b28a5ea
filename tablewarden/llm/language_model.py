"""A conditional random field (CRF) for word-level language identification.

A word's features are its affixes, its character n-grams, the word itself, and its lexicon membership. They are hashed
into a fixed-size table. Learned transition weights model how likely a text is to switch between languages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewarden.llm.arrays import (
    MULTIPLIER,
    changes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix64,
)
from tablewarden.llm.chain import Messages, expected_transitions, forward_backward
from tablewarden.llm.words import LetterTokens, tokenize_letters
from tablewarden.llm.workers import text_chunks

_FEATURE_BITS = 18
_LONGEST_GRAM = 3
_LONGEST_AFFIX = 4
_LEXICON_MIN_COUNT = 5
# Approximate size of a Unicode script block, in code points.
_SCRIPT_BLOCK = 128

_BATCH_BYTES = 2**15
_MIN_STEPS = 100
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.4
_MEAN_RUN_WORDS = 20
_MEAN_RUNS_PER_SEQUENCE = 2


class Features(NamedTuple):
    """Sparse features of distinct words, as pairs of hash bucket (`slot`) and word ID (`owner`).

    `word` holds the word ID at each token position.
    """

    slot: np.ndarray
    owner: np.ndarray
    word: np.ndarray


@dataclass
class LanguageModel:
    """CRF parameters and lookup tables for language identification.

    `lexicon` holds the sorted hashes of frequent words, and `listed_in` a hash of the languages each is frequent in.
    `scripts` holds the Unicode blocks of the training words' first characters.
    """

    languages: list[str]
    scripts: np.ndarray
    lexicon: np.ndarray
    listed_in: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, tokens: LetterTokens) -> np.ndarray:
        """Return the probability of each language (row) for each word (column), conditioned on its full text."""
        return self.messages(
            self.features(tokens), changes(owners(np.diff(tokens.first_word)))
        ).marginals()

    def can_read(self, tokens: LetterTokens) -> np.ndarray:
        """Return a mask of the words whose script was seen during training."""
        return np.isin(_scripts(tokens), self.scripts)

    def messages(self, features: Features, is_seq_start: np.ndarray) -> Messages:
        scores = np.array(
            [
                np.bincount(features.owner, row.take(features.slot))
                for row in self.weights
            ],
            np.float32,
        )
        return forward_backward(
            scores.take(features.word, axis=1), self.transitions, is_seq_start
        )

    def features(self, tokens: LetterTokens) -> Features:
        encoded = pa.array(tokens.hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.intp)
        hashes = encoded.dictionary.to_numpy()
        word_to_token = np.empty(len(hashes), np.intp)
        word_to_token[word_ids] = np.arange(len(word_ids))
        lengths = (tokens.ends - tokens.starts)[word_to_token]
        code_points = tokens.characters[
            concat_ranges(tokens.starts[word_to_token], lengths)
        ].astype(np.uint64)
        offsets = lengths_to_offsets(lengths)
        char_to_word = owners(lengths)
        vocab_ids = np.arange(len(hashes))

        lexicon_pos = np.searchsorted(self.lexicon, hashes).clip(
            max=len(self.lexicon) - 1
        )
        feature_groups = [
            (hashes, vocab_ids),
            (
                self.listed_in[lexicon_pos] * (self.lexicon[lexicon_pos] == hashes),
                vocab_ids,
            ),
        ]
        ngrams = code_points
        for size in range(1, _LONGEST_AFFIX + 1):
            if size <= _LONGEST_GRAM:
                valid_starts = np.flatnonzero(
                    char_to_word[: len(ngrams)] == char_to_word[size - 1 :]
                )
                feature_groups.append(
                    (ngrams[valid_starts], char_to_word[valid_starts])
                )
            affix_word_ids = np.flatnonzero(lengths >= size)
            feature_groups.append((ngrams[offsets[affix_word_ids]], affix_word_ids))
            feature_groups.append(
                (ngrams[offsets[affix_word_ids + 1] - size], affix_word_ids)
            )
            ngrams = ngrams[:-1] * MULTIPLIER + code_points[size:]
        keys = [
            values + np.uint64(group_id << 32)
            for group_id, (values, _) in enumerate(feature_groups)
        ]
        slots = mix64(np.concatenate(keys)) >> np.uint64(64 - _FEATURE_BITS)
        return Features(
            slots.view(np.int64),
            np.concatenate([ids for _, ids in feature_groups]),
            word_ids,
        )


def fit_model(examples: Sequence[tuple[str, bytes]], seed: int) -> LanguageModel:
    """Fit the CRF on pre-shuffled (language, text) pairs by maximizing the conditional likelihood with Adagrad.

    Texts are split into runs of words and recombined into synthetic code-switched sequences with word-level labels.
    """
    languages = sorted({language for language, _ in examples})
    labels = np.array([languages.index(language) for language, _ in examples], np.intp)
    texts = pa.array([text for _, text in examples], pa.binary())
    batches = [
        (tokenize_letters(texts[chunk]), labels[chunk])
        for chunk in text_chunks(texts, _BATCH_BYTES)
    ]
    batches = [
        (tokens, np.repeat(text_labels, np.diff(tokens.first_word)))
        for tokens, text_labels in batches
    ]
    batches = [
        (tokens, token_labels) for tokens, token_labels in batches if len(token_labels)
    ]

    weights = np.zeros((len(languages), 2**_FEATURE_BITS))
    transitions = np.zeros((len(languages),) * 2)
    scripts = np.unique(
        np.concatenate(
            [np.empty(0, np.uint32), *(_scripts(tokens) for tokens, _ in batches)]
        )
    )
    model = LanguageModel(
        languages,
        scripts,
        *_build_lexicon(batches, len(languages)),
        weights,
        transitions,
    )
    param_groups = [(weights, _LEARNING_RATE), (transitions, _TRANSITION_LEARNING_RATE)]
    accumulators = [np.ones_like(weights), np.ones_like(transitions)]
    rng = np.random.default_rng(seed)
    for tokens, token_labels in islice(cycle(batches), max(_MIN_STEPS, len(batches))):
        order, is_seq_start = _shuffle_word_runs(
            changes(owners(np.diff(tokens.first_word))), rng
        )
        features = model.features(tokens)
        gradients = likelihood_gradients(
            model,
            features._replace(word=features.word[order]),
            token_labels[order],
            is_seq_start,
        )
        for (params, learning_rate), gradient, accumulator in zip(
            param_groups, gradients, accumulators, strict=True
        ):
            nonzero = np.nonzero(gradient)
            accumulator[nonzero] += gradient[nonzero] ** 2
            params[nonzero] += (
                learning_rate * gradient[nonzero] / np.sqrt(accumulator[nonzero])
            )
    return model


def likelihood_gradients(
    model: LanguageModel,
    features: Features,
    labels: np.ndarray,
    is_seq_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for the weights and the transitions."""
    messages = model.messages(features, is_seq_start)
    errors = (labels == np.arange(len(model.languages))[:, None]) - messages.marginals()
    errors_by_word = (np.bincount(features.word, row) for row in errors)
    weight_gradients = [
        np.bincount(features.slot, row[features.owner], model.weights.shape[1])
        for row in errors_by_word
    ]
    observed_transitions = np.zeros_like(model.transitions)
    has_transition = ~is_seq_start[1:]
    np.add.at(
        observed_transitions,
        (labels[:-1][has_transition], labels[1:][has_transition]),
        1,
    )
    return np.array(weight_gradients), observed_transitions - expected_transitions(
        messages, model.transitions, is_seq_start
    )


def _scripts(tokens: LetterTokens) -> np.ndarray:
    return tokens.characters[tokens.starts] // _SCRIPT_BLOCK


def _build_lexicon(
    batches: list[tuple[LetterTokens, np.ndarray]], n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    membership_hashes = {0: 0}
    for language_id in range(n_languages if batches else 0):
        token_hashes = np.concatenate(
            [tokens.hashes[labels == language_id] for tokens, labels in batches]
        )
        hashes, counts = np.unique(token_hashes, return_counts=True)
        for word_hash in hashes[counts >= _LEXICON_MIN_COUNT].tolist():
            membership_hashes[word_hash] = (
                membership_hashes.get(word_hash, 0) * int(MULTIPLIER) + language_id + 1
            ) % 2**64
    return tuple(
        np.array(column, np.uint64)
        for column in zip(*sorted(membership_hashes.items()), strict=True)
    )


def _shuffle_word_runs(
    is_text_start: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that shuffles runs of words, and a mask of sequence starts in the shuffled order."""
    run_ids = np.cumsum(
        is_text_start | (rng.random(len(is_text_start)) < 1 / _MEAN_RUN_WORDS)
    )
    order = np.argsort(rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable")
    is_seq_start = changes(run_ids[order]) & (
        rng.random(len(order)) < 1 / _MEAN_RUNS_PER_SEQUENCE
    )
    is_seq_start[0] = True
    return order, is_seq_start
