"""Dense features for toxicity scoring, all derived from the text alone."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from string import ascii_uppercase, digits, punctuation

import numpy as np

from riskloom.llm.arrays import GOLDEN, Vocabulary, count_true_per_list, mix_hash64
from riskloom.llm.texts import TextBatch

# Common English insults, profanity and threats. Terms in other languages are learned from labels.
SEED_LEXICONS = {
    "insult": "clown creep disgusting dumb fool freak idiot idiots imbecile jerk loser losers moron morons pathetic "
    "scum stupid trash ugly useless worthless",
    "profanity": "ass asshole bastard bitch bullshit crap damn dick fuck fucking piss prick shit",
    "threat": "beat choke destroy die hate hurt kill murder punch shoot stab strangle",
}
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur tu toi vous votre du dich dir dein deine tú usted ustedes vosotros"
# Leetspeak characters and the letters they replace.
DISGUISES = b"013457@$!"
DISGUISED_LETTERS = b"oieastasi"

FEATURE_NAMES = (
    *(f"{name}_density" for name in SEED_LEXICONS),
    "sure_term_density",
    "likely_term_density",
    "possible_term_density",
    "evidence_density",
    "sure_terms",
    "strongest_evidence",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "shouted_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscated_word_rate",
    "obfuscated_hit_rate",
    "stretched_letter_rate",
    "log_words",
)

# Word prefixes of these byte lengths also count as terms, to approximate stemming.
_STEM_BYTES = (4, 5, 6, 7, 8)
# Minimum toxic rate for a learned term to count as "sure", "likely" and "possible", respectively.
TERM_TOXICITY_THRESHOLDS = (0.85, 0.65, 0.4)
_PROXIMITY_WINDOW = 5


@dataclass(frozen=True)
class Lexicon:
    """Learned terms, each with the smoothed toxic rate of the texts containing it and its log-likelihood ratio."""

    terms: Vocabulary
    shares: np.ndarray
    evidence: np.ndarray


class NormalizedWords:
    """The words of a batch, lowercased and with leetspeak characters mapped back to letters."""

    def __init__(self, texts: TextBatch):
        is_alnum = texts.alphanumeric()
        next_is_alnum = np.append(is_alnum[1:], False)
        next_is_alnum[texts.bounds[1:] - 1] = False
        self.texts = texts
        self.stand_ins = texts.among(b"@$!*") & next_is_alnum[: len(is_alnum)]
        self.words = texts.words(is_alnum | self.stand_ins)
        normalized_bytes = (
            texts.data.tobytes()
            .lower()
            .translate(bytes.maketrans(DISGUISES, DISGUISED_LETTERS))
        )
        self._restored = TextBatch(
            np.frombuffer(normalized_bytes, np.uint8), texts.bounds
        )
        self.hashes = self._restored.hashes(self.words.starts, self.words.ends)

    @cached_property
    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words and stems, and the index of the source word for each."""
        prefixes = self._restored.octets()[self.words.starts]
        lengths = self.words.ends - self.words.starts
        hashes = [self.hashes]
        word_indices = [np.arange(len(lengths))]
        for stem_bytes in _STEM_BYTES:
            word_indices.append(np.flatnonzero(lengths >= stem_bytes))
            hashes.append(
                mix_hash64(
                    (prefixes[word_indices[-1]] << (64 - 8 * stem_bytes)) ^ GOLDEN
                )
            )
        return np.concatenate(hashes), np.concatenate(word_indices)

    def listed(self, word_list: str) -> np.ndarray:
        """Return a mask of the words that appear in the space-separated ``word_list``."""
        mask = np.zeros(len(self.hashes), bool)
        mask[
            Vocabulary(NormalizedWords(TextBatch.of([word_list])).hashes).find(
                self.hashes
            )[0]
        ] = True
        return mask

    def per_word(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each word. Every selected byte must be inside a word."""
        word_idx = (
            np.searchsorted(self.words.starts, np.flatnonzero(byte_mask), "right") - 1
        )
        return np.bincount(word_idx, minlength=len(self.hashes))


def build_feature_matrix(texts: TextBatch, lexicon: Lexicon) -> np.ndarray:
    """Return a matrix with one row per text and one column per ``FEATURE_NAMES`` entry. Empty texts get all zeros."""
    normalized = NormalizedWords(texts)
    words = normalized.words
    text_idx = normalized.words.owners
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(texts.bounds), 1)

    def word_density(word_mask: np.ndarray) -> np.ndarray:
        return count_true_per_list(word_mask, words.bounds) / n_words

    def byte_rate(byte_mask: np.ndarray) -> np.ndarray:
        return count_true_per_list(byte_mask, texts.bounds) / n_bytes

    hashes, word_idx = normalized.terms
    match_idx, lexicon_idx = lexicon.terms.find(hashes)
    toxic_rates = np.zeros(len(text_idx))
    evidence = np.zeros(len(text_idx))
    max_evidence = np.zeros(len(texts))
    np.maximum.at(toxic_rates, word_idx[match_idx], lexicon.shares[lexicon_idx])
    np.maximum.at(
        evidence,
        word_idx[match_idx],
        lexicon.shares[lexicon_idx] * np.log1p(lexicon.evidence[lexicon_idx]),
    )
    np.maximum.at(
        max_evidence, text_idx[word_idx[match_idx]], evidence[word_idx[match_idx]]
    )

    seed_masks = [normalized.listed(word_list) for word_list in SEED_LEXICONS.values()]
    is_toxic_word = np.any(
        [*seed_masks, toxic_rates >= TERM_TOXICITY_THRESHOLDS[1]], axis=0
    )
    is_second_person = normalized.listed(SECOND_PERSON_PRONOUNS)
    is_uppercase = texts.among(ascii_uppercase.encode())
    lengths = words.ends - words.starts
    n_substitutions = normalized.per_word(
        normalized.stand_ins | texts.among(digits.encode())
    )
    is_obfuscated = (n_substitutions > 0) & (2 * n_substitutions <= lengths)
    return np.column_stack(
        [
            *map(word_density, seed_masks),
            *(
                word_density(toxic_rates >= threshold)
                for threshold in TERM_TOXICITY_THRESHOLDS
            ),
            np.bincount(text_idx, evidence, len(texts)) / n_words,
            count_true_per_list(
                toxic_rates >= TERM_TOXICITY_THRESHOLDS[0], words.bounds
            ),
            max_evidence,
            word_density(is_second_person),
            word_density(is_toxic_word & _proximity_mask(is_second_person, text_idx)),
            byte_rate(is_uppercase),
            word_density(
                (normalized.per_word(is_uppercase) == lengths) & (lengths > 2)
            ),
            byte_rate(texts.among(b"!?")),
            byte_rate(texts.among(punctuation.encode())),
            word_density(is_obfuscated),
            word_density(is_obfuscated & is_toxic_word),
            byte_rate(_triple_letter_mask(texts)),
            np.log1p(words.counts),
        ]
    )


def _proximity_mask(word_mask: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words within ``_PROXIMITY_WINDOW`` words of a selected word in the same text."""
    anchor_idx = np.flatnonzero(word_mask)[:, None]
    window_idx = np.clip(
        anchor_idx + np.arange(-_PROXIMITY_WINDOW, _PROXIMITY_WINDOW + 1),
        0,
        len(word_mask) - 1,
    )
    is_near = np.zeros(len(word_mask), bool)
    is_near[window_idx[text_idx[window_idx] == text_idx[anchor_idx]]] = True
    return is_near


def _triple_letter_mask(texts: TextBatch) -> np.ndarray:
    """Return a mask of the ASCII letters that equal both of the two preceding bytes."""
    is_repeat = np.zeros(len(texts.data) + 1, bool)
    is_repeat[1:-1] = texts.data[1:] == texts.data[:-1]
    is_repeat[texts.bounds] = False
    return (is_repeat & np.roll(is_repeat, 1))[:-1] & (
        (texts.data | 0x20) - ord("a") < 26
    )
