"""Sentence splitting and hashed feature extraction for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagekin.llm.words import (
    TokenizedTexts,
    split_texts,
    hash_strings,
    utf8_bytes,
    window_hashes,
)

# Lengths of the word prefixes used as stems, so that inflected forms share features.
_STEM_LENGTHS = (6, 5, 4)
FEATURES_PER_WORD = len(_STEM_LENGTHS) + 2
# The low bits of a feature hash encode its kind: word, stems from longest to shortest, then bigram.
_KIND_MASK = np.uint64(7)
# Non-ASCII punctuation within or around words: anything except letters, marks and digits.
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"

# Lowercases ASCII letters, maps non-alphanumeric ASCII to a space and leaves other bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalnum() else 0x20 for byte in range(0x80)]
    + list(range(0x80, 0x100)),
    dtype=np.uint8,
)


class Sentences:
    """A batch of texts split into sentences, with hashed features for each sentence.

    A sentence ends at a line feed, or at whitespace after ``.``, ``!`` or ``?``. A feature is a
    lowercased word, a word prefix (stem) or a word bigram.

    Attributes:
        texts: the sentences; concatenating them reproduces the input texts.
        owners: the index of each sentence's source text.
    """

    def __init__(self, texts: pa.StringArray):
        data, offsets = utf8_bytes(texts)
        whitespace = np.flatnonzero(data[:-1] <= 0x20)
        is_boundary = np.zeros(len(data), dtype=bool)
        is_boundary[whitespace + 1] = (data[whitespace] == 0x0A) | np.isin(
            data[whitespace - 1], list(b".!?")
        )
        # Don't split at a text's leading whitespace just because the previous text ends in a period.
        is_boundary[offsets[offsets < len(data) - 1] + 1] = False
        self.texts, self._bounds = split_texts(data, offsets, is_boundary)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self._bounds))

        self._words = TokenizedTexts(
            split_texts(_CASE_FOLD_TABLE[data], offsets, is_boundary)[0]
        )
        terms = self._words.vocabulary
        has_non_alnum = pc.invert(pc.utf8_is_alnum(terms))
        stripped = pc.replace_substring_regex(
            terms.filter(has_non_alnum), _NON_WORD_PATTERN, ""
        )
        terms = pc.utf8_lower(pc.replace_with_mask(terms, has_non_alnum, stripped))
        self._term_cues = [_tag_with_kind(hash_strings(terms), 0)]
        for kind, length in enumerate(_STEM_LENGTHS, start=1):
            stems = pc.utf8_slice_codeunits(terms, 0, length).dictionary_encode()
            stem_features = _tag_with_kind(hash_strings(stems.dictionary), kind)
            self._term_cues.append(stem_features[stems.indices.to_numpy()])

    def starts(self) -> np.ndarray:
        """Return the character offset of each sentence within its source text."""
        char_offsets = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(self.texts).to_numpy())]
        )
        return char_offsets[:-1] - char_offsets[self._bounds[self.owners]]

    def all_cues(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature hash of every feature occurrence."""
        words, (bigram_sentence_ids, bigrams) = self._words, self._pairs()
        sentence_ids = [*[words.owners] * len(self._term_cues), bigram_sentence_ids]
        features = [*(hashes[words.codes] for hashes in self._term_cues), bigrams]
        return np.concatenate(sentence_ids), np.concatenate(features)

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and ``vocabulary`` index of each known feature occurrence."""
        words, (bigram_sentence_ids, bigrams) = self._words, self._pairs()
        sentence_ids = [*[words.owners] * len(self._term_cues), bigram_sentence_ids]
        indices = [
            *(_places(hashes, vocabulary)[words.codes] for hashes in self._term_cues)
        ]
        indices.append(_places(bigrams, vocabulary))
        matches = [
            (ids[idx >= 0], idx[idx >= 0])
            for ids, idx in zip(sentence_ids, indices, strict=True)
        ]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        starts = self._words.window_starts(2)
        hashes = window_hashes(self._term_cues[0][self._words.codes], 2)
        return self._words.owners[starts], _tag_with_kind(
            hashes[starts], FEATURES_PER_WORD - 1
        )


def compute_feature_penalties(features: np.ndarray) -> np.ndarray:
    """Return a penalty per feature that varies slightly by kind.

    This breaks ties, so the model learns "pathetic" rather than "path" when both fit equally well.
    """
    return 1 + (features & _KIND_MASK) / 20


def _tag_with_kind(hashes: np.ndarray, kind: int) -> np.ndarray:
    return hashes & ~_KIND_MASK | np.uint64(kind)


def _places(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    return pc.index_in(hashes, value_set=pa.array(vocabulary)).fill_null(-1).to_numpy()
