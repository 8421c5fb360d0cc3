"""Dense toxicity features: lexicon hits, their proximity to second-person pronouns, and style."""

from collections.abc import Sequence

import numpy as np

from starlot.llm.common.arrays import (
    mix,
    lengths_to_offsets,
    expand_spans,
    find_true_spans,
)
from starlot.llm.common.words import (
    ALPHANUMERIC_TOKEN_PATTERN,
    TokenizedTexts,
    byte_match_mask,
)

# Words are looked up whole and by prefixes of these byte lengths, to match inflected forms.
STEM_BYTES = (4, 5, 6, 7, 8)
# Lexicon terms are graded from 1 (possibly toxic) to 3 (almost certainly toxic).
GRADES = (1, 2, 3)
PROXIMITY_WINDOW_WORDS = 4
BURST_WINDOW_WORDS = 50

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself du dich dir dein deine euch tu toi ton tes vous votre tú tus usted"
# Leetspeak characters used to evade filters, and the letters they replace.
DISGUISES = "013457@$!*"
DISGUISED_LETTERS = "oieastasiu"

FEATURE_NAMES = (
    *(f"{kind}_density_{grade}" for kind in ("word", "stem") for grade in GRADES),
    "hits",
    "densest_burst",
    "second_person_density",
    "addressed_hit_density",
    "capital_share",
    "punctuation_share",
    "exclamation_share",
    "obfuscation_rate",
    "words",
)

_PRONOUN_HASHES = TokenizedTexts([SECOND_PERSON_PRONOUNS.encode()]).hashes()
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(DISGUISES.encode(), DISGUISED_LETTERS.encode()), "u1"
)


class DeobfuscatedWords:
    """Tokenized texts with leetspeak inside words normalized ("id1ot" becomes "idiot")."""

    def __init__(self, texts: Sequence[bytes]):
        self._data = b"\n".join([b"", *texts, b""])
        self._bounds = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        starts, ends = find_true_spans(byte_match_mask(self._data, f"[{DISGUISES}]"))
        is_letter = byte_match_mask(self._data, r"[A-Za-z\x80-\xFF]")
        in_word = is_letter[starts - 1] & is_letter[ends]
        self.disguises = np.diff(starts[in_word].searchsorted(self._bounds))
        buffer = np.frombuffer(self._data, np.uint8).copy()
        positions = expand_spans(starts[in_word], (ends - starts)[in_word])
        buffer[positions] = _DEOBFUSCATION_TABLE[buffer[positions]]
        normalized = [text.tobytes() for text in np.split(buffer, self._bounds)[1:-1]]
        self.words = TokenizedTexts(normalized, ALPHANUMERIC_TOKEN_PATTERN)

    def terms(self) -> list[np.ndarray]:
        """Return the word hashes, followed by the stem hashes for each length in `STEM_BYTES`."""
        stems = zip(self.words.heads(STEM_BYTES), STEM_BYTES)
        return [self.words.hashes(), *(mix(stem) + size for stem, size in stems)]

    def share_of(self, pattern: str) -> np.ndarray:
        """Return the fraction of each text's original bytes that match the pattern."""
        positions = np.flatnonzero(byte_match_mask(self._data, pattern))
        return np.diff(positions.searchsorted(self._bounds)) / np.diff(self._bounds)


def dense_features(
    normalized: DeobfuscatedWords, terms: list[np.ndarray], grades: list[np.ndarray]
) -> np.ndarray:
    """Compute one row of `FEATURE_NAMES` per text, given the lexicon grade of each term."""
    words = normalized.words

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(positions.searchsorted(words.bounds))

    def density(positions: np.ndarray) -> np.ndarray:
        return count_per_text(positions) / np.maximum(words.counts, 1)

    word_grades = grades[0]
    max_grades = np.maximum.reduce(grades)
    hits = np.flatnonzero(max_grades > GRADES[0])
    text_idx = words.text_of(hits)
    text_start = words.bounds[text_idx]
    text_end = words.bounds[text_idx + 1]

    def count_near_hits(positions: np.ndarray, before: int, after: int) -> np.ndarray:
        first = positions.searchsorted(np.maximum(hits - before, text_start))
        return positions.searchsorted(np.minimum(hits + after + 1, text_end)) - first

    densest_burst = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        densest_burst, text_idx, count_near_hits(hits, 0, BURST_WINDOW_WORDS - 1)
    )
    pronouns = np.flatnonzero(np.isin(terms[0], _PRONOUN_HASHES))
    return np.column_stack(
        [
            *(
                density(np.flatnonzero(term_grades >= grade))
                for term_grades in (word_grades, max_grades)
                for grade in GRADES
            ),
            count_per_text(hits),
            densest_burst,
            density(pronouns),
            density(
                hits[
                    count_near_hits(
                        pronouns, PROXIMITY_WINDOW_WORDS, PROXIMITY_WINDOW_WORDS
                    )
                    > 0
                ]
            ),
            normalized.share_of("[A-Z]"),
            normalized.share_of(r"[!-/:-@\[-`{-~]"),
            normalized.share_of("!"),
            normalized.disguises / np.maximum(words.counts, 1),
            words.counts,
        ]
    )
