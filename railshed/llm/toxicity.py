"""A multiple-instance toxicity classifier that learns to flag toxic sentences from document-level labels.

A document is a bag of sentences and is toxic if any sentence is. A sentence's probability is a logistic
function of its features (``cues``): words, and word prefixes, which cover inflected forms. A noisy-OR combines
the sentences, with a small leak term for toxic documents that no sentence explains. A sentence whose features
all have zero weight has probability 0, so length alone never makes a document toxic.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railshed.llm.arrays import splitmix64, lengths_to_offsets, segment_ids
from railshed.llm.words import Words, byte_class, text_slices

_ASSESSMENT_SCHEMA = (
    "score double, offending array<struct<start long, end long, score double>>"
)

_NON_WORD_CHARS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_WORD_BYTES = byte_class(_NON_WORD_CHARS, negate=True)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
_SENTENCE_END_BYTES = byte_class(".!?\n")
_WHITESPACE_MASK = np.frombuffer(byte_class(string.whitespace), bool)
_STEM_BYTES = (4, 6)

# Intercept: the log odds of a sentence before its feature weights are added.
BIAS = -6.0


def sentence_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return each sentence's additive noisy-OR term, -log(1 - probability), minus the no-feature baseline."""
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


@dataclass(frozen=True)
class Sentences:
    """The sentences in a batch of texts, each ending at a newline or at ``.``, ``!`` or ``?`` before whitespace."""

    words: Words
    ends: np.ndarray
    texts: np.ndarray
    cues: np.ndarray
    cue_sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split texts into sentences and hash their features. Normalisation preserves character offsets."""
        words = Words.of(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")
            ),
            _WORD_BYTES,
        )
        data = np.frombuffer(words.data, np.uint8)
        terminators = words.positions_of(_SENTENCE_END_BYTES)
        ends = terminators[
            _WHITESPACE_MASK[data[terminators]]
            | _WHITESPACE_MASK[data.take(terminators + 1, mode="clip")]
        ]
        word_sentence_ids = segment_ids(
            np.diff(np.searchsorted(words.starts, ends), prepend=0)
        )

        features = [words.hashes()]
        sentence_ids = [word_sentence_ids]
        for prefix_length in _STEM_BYTES:
            has_prefix = words.ends - words.starts >= prefix_length
            features.append(
                splitmix64(words.read(words.starts[has_prefix], prefix_length))
            )
            sentence_ids.append(word_sentence_ids[has_prefix])
        text_ids = segment_ids(words.per_text(ends))
        return cls(
            words,
            ends,
            text_ids,
            np.concatenate(features).view(np.int64),
            np.concatenate(sentence_ids),
        )

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and ``vocabulary`` index of each matching feature, sorted by sentence."""
        vocab_indices = (
            pc.index_in(self.cues, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero(vocab_indices >= 0)
        matches = matches[np.argsort(self.cue_sentences[matches], kind="stable")]
        return self.cue_sentences[matches], vocab_indices[matches]

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentences' character spans within their texts, from first word through closing punctuation."""
        data = np.frombuffer(self.words.data, np.uint8)
        starts = self.words.starts[
            np.searchsorted(self.words.starts, np.append(0, self.ends)[sentence_ids])
        ]
        ends = (
            self.ends[sentence_ids] + ~_WHITESPACE_MASK[data[self.ends[sentence_ids]]]
        )
        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        byte_offsets = np.stack(
            [self.words.text_offsets[self.texts[sentence_ids]], starts, ends]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return starts - text_starts, ends - text_starts


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes (``cues``), their positive weights, and the log odds of the leak term."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def assess(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Score texts and list the offending sentences of those that score at least ``threshold``."""
        sentences = Sentences.of(texts)
        sentence_ids, vocab_indices = sentences.find(self.cues)
        matched_ids, inverse = np.unique(sentence_ids, return_inverse=True)
        text_ids = sentences.texts[matched_ids]
        hazards = sentence_hazards(
            np.bincount(inverse, self.weights[vocab_indices], len(matched_ids))
        )
        scores = -np.expm1(
            -np.logaddexp(0, self.leak) - np.bincount(text_ids, hazards, len(texts))
        )

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_ids, sentence_scores)
        is_offending = (scores >= threshold)[text_ids] & (
            sentence_scores >= np.minimum(max_scores, threshold)[text_ids]
        )
        spans = pa.StructArray.from_arrays(
            [
                *sentences.spans(matched_ids[is_offending]),
                sentence_scores[is_offending],
            ],
            ["start", "end", "score"],
        )
        spans_per_text = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(text_ids[is_offending], minlength=len(texts))
            ),
            spans,
        )
        return pa.StructArray.from_arrays(
            [scores, spans_per_text], ["score", "offending"]
        )

    def assessment(self, text: Column, threshold: float = 0.5) -> Column:
        """Return a struct column of ``score`` and ``offending`` sentences. Null text is scored as empty."""

        @F.arrow_udf(_ASSESSMENT_SCHEMA)
        def toxicity_assessment(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.assess(texts[row_slice], threshold)
                    for row_slice in text_slices(texts)
                ]
            )

        return toxicity_assessment(F.make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if the score is at least ``threshold``) and ``offending`` columns.

    For a toxic text, ``offending`` lists the sentences that reach the threshold individually, or the
    highest-scoring ones if none does, each as a ``text[start:end]`` span with a score. Existing columns with
    those three names are overwritten. Each row is scored independently on its full text, null text is treated
    as empty, and empty input returns no rows.
    """
    assessed_df = docs.withColumn(
        "offending", model.assessment(F.col("text"), threshold)
    )
    score = F.col("offending.score")
    return assessed_df.withColumns(
        {
            "score": score,
            "predicted": (score >= threshold).cast("int"),
            "offending": F.col("offending.offending"),
        }
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(model.assessment(F.col("text"), threshold)["score"] < threshold)
