"""A fastText-style language classifier: a linear softmax over the mean embedding of hashed character n-grams.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017. Input must be normalized to lowercase
letters, with single spaces between and around words. The last class is a noise class meaning "no known language". It is
trained on shuffled and out-of-vocabulary characters, so gibberish and unknown scripts score low for every language.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np

LONGEST_GRAM = 4
BUCKET_BITS = 17
DIMENSIONS = 16
MULTIPLIER = np.uint32(0x9E3779B1)
PASSAGE_CHARS = 120
CHARS_AT_ONCE = 1 << 14
EPOCHS = 2
MIN_STEPS = 5_000
LEARNING_RATE = 2.0
# Quotations and boilerplate inherit their document's label. This probability floor keeps them from dominating calibration.
LEAST_CHANCE = 0.01
NOISE_EVERY = 4
NOISE_PRIOR = 0.001
# Unicode private use code points, which don't occur in any language.
FOREIGN = (0xF0000, 0xFFFFE)
HELD_OUT_EVERY = 8
SHORTENED_EVERY = 2

Example = tuple[str, int]


@dataclass(frozen=True)
class SubwordModel:
    """A fitted classifier. Logits are scaled by ``sharpness * length ** growth`` to give calibrated probabilities."""

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of the full text and its probability."""
        probs = self.probabilities(self.logits(text), np.array(len(text)))[:-1]
        return self.languages[probs.argmax()], float(probs.max())

    def logits(self, text: str) -> np.ndarray:
        """Return the raw class scores. Long texts are processed in chunks to bound memory usage."""
        total, count = np.zeros(DIMENSIONS), 0
        for start in range(0, len(text), CHARS_AT_ONCE):
            buckets = hash_subwords(
                text[start : start + CHARS_AT_ONCE + LONGEST_GRAM - 1]
            )
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return total / count @ self.weights

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return class probabilities. Confidence increases with text length only within the calibrated range."""
        scale = self.sharpness * np.minimum(lengths / PASSAGE_CHARS, 1.0) ** self.growth
        return _softmax(logits * scale[..., None] + self.log_priors)


def hash_subwords(text: str) -> np.ndarray:
    """Return the hash buckets of the n-grams that start within the first ``CHARS_AT_ONCE`` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    hashes = [code_points * MULTIPLIER]
    for offset in range(1, LONGEST_GRAM):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * MULTIPLIER)
    return (
        np.concatenate([ngram_hashes[:CHARS_AT_ONCE] for ngram_hashes in hashes])
        >> (32 - BUCKET_BITS)
    ).astype(np.intp)


def train(
    passages: Sequence[tuple[str, str]],
    documents: Mapping[str, int],
    false_rejection_rate: float,
    seed: int,
) -> SubwordModel:
    """Fit a model on shuffled ``(passage, language)`` pairs and calibrate it on a held-out split.

    ``documents`` maps each language to its document count in the corpus, which determines the class priors. The
    rejection threshold ``min_score`` starts at 0.5 and is lowered until the fraction of held-out passages that score
    below it is at most ``false_rejection_rate``.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in passages})
    classes = {language: i for i, language in enumerate(languages)}
    labeled = [(passage, classes[language]) for passage, language in passages]
    labeled += [
        (_scramble_passage(passage, rng), len(languages))
        for passage, _ in passages[::NOISE_EVERY]
    ]
    examples, held_out = _stratified_split(labeled)
    examples += _truncate_examples(examples[::SHORTENED_EVERY], rng)
    embeddings, weights = _descend(examples, len(languages) + 1, rng)

    counts = np.array([documents[language] for language in languages])
    priors = np.append(counts / counts.sum(), NOISE_PRIOR)
    model = SubwordModel(
        languages,
        embeddings,
        weights,
        np.log(priors / np.bincount([label for _, label in examples])),
    )
    clean_passages = [passage for passage, label in held_out if label < len(languages)]
    if not clean_passages:
        return model
    model = _calibrate(model, held_out, rng)
    scores = [model.predict(passage)[1] for passage in clean_passages]
    return replace(
        model,
        min_score=min(
            0.5, float(np.quantile(scores, false_rejection_rate, method="lower"))
        ),
    )


def _stratified_split(examples: list[Example]) -> tuple[list, list]:
    splits, label_counts = ([], []), {}
    for passage, label in examples:
        label_counts[label] = label_counts.get(label, 0) + 1
        splits[label_counts[label] % HELD_OUT_EVERY == 0].append((passage, label))
    return splits


def _truncate_examples(
    examples: list[Example], rng: np.random.Generator
) -> list[Example]:
    """Truncate each example to a small random number of leading words, at least one."""
    return [
        (f" {' '.join(passage.split()[: rng.geometric(0.4)])} ", label)
        for passage, label in examples
    ]


def _scramble_passage(passage: str, rng: np.random.Generator) -> str:
    """Generate a noise passage by shuffling the letters and replacing a random fraction with private use code points."""
    replace_rate = rng.uniform(-0.5, 1.5)
    alphabet = sorted(set(passage) - {" "})
    replacements = {
        ord(letter): int(rng.integers(*FOREIGN))
        for letter in alphabet
        if rng.random() < replace_rate
    }
    shuffled = iter(rng.permutation(list(passage.replace(" ", ""))))
    return "".join(
        " " if letter == " " else next(shuffled) for letter in passage
    ).translate(replacements)


def _descend(
    examples: list[Example], classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with SGD, one example per step, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(size=(DIMENSIONS, classes)).astype(np.float32)
    ngram_bags = []
    for passage, label in examples:
        buckets, counts = np.unique(hash_subwords(passage), return_counts=True)
        ngram_bags.append(
            (
                buckets.astype(np.int32),
                (counts / counts.sum()).astype(np.float32),
                label,
            )
        )
    n_steps = max(MIN_STEPS, EPOCHS * len(ngram_bags))
    for step, example_index in enumerate(rng.permutation(n_steps) % len(ngram_bags)):
        buckets, frequencies, label = ngram_bags[example_index]
        ngram_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ ngram_embeddings
        grad = _softmax(hidden @ weights)
        grad[label] -= 1
        grad *= LEARNING_RATE * (1 - step / n_steps)
        embeddings[buckets] = ngram_embeddings - np.outer(frequencies, weights @ grad)
        weights -= np.outer(hidden, grad) / DIMENSIONS
    return embeddings, weights


def _calibrate(
    model: SubwordModel, held_out: list[Example], rng: np.random.Generator
) -> SubwordModel:
    """Grid search length-dependent temperature scaling to maximize the likelihood of full and truncated held-out passages."""
    texts, labels = zip(*held_out, *_truncate_examples(held_out, rng))
    logits = np.array([model.logits(text) for text in texts])
    lengths = np.array([len(text) for text in texts])

    def loss(candidate: SubwordModel) -> float:
        label_probs = candidate.probabilities(logits, lengths)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + LEAST_CHANCE) @ np.exp(
            model.log_priors.take(labels)
        )

    grid = itertools.product(np.geomspace(0.25, 32, 22), np.linspace(0, 1, 6))
    return min(
        (
            replace(model, sharpness=sharpness, growth=growth)
            for sharpness, growth in grid
        ),
        key=loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
