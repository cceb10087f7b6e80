"""Language-agnostic statistics that distinguish prose from lists, all-caps text, symbol noise and repetition."""

import numpy as np
import pyarrow as pa

from revpulse.llm.ragged import owners
from revpulse.llm.words import Characters, Kind, Runs, mix_hash

STATISTICS = (
    *(f"{kind.name.lower()}_share" for kind in Kind),
    "log_words",
    "log_word_length",
    "short_word_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "unfinished_line_share",
)

_MAX_SHORT_WORD_LENGTH = 4

# Characters that may follow sentence-ending punctuation.
_CLOSING_PUNCTUATION = list(map(ord, "\"'’”“»«)"))


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text. Empty texts yield all zeros.

    Trailing whitespace on a line or text is ignored because it is not visible.
    """
    trimmed = [
        "\n".join(map(str.rstrip, text.rstrip().split("\n")))
        for text in texts.to_pylist()
    ]
    characters = Characters(pa.array(trimmed, pa.string()))
    kinds = characters.kinds()
    flat_indices = (
        np.repeat(np.arange(len(texts)) * len(Kind), characters.sizes) + kinds
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * len(Kind)).reshape(
        -1, len(Kind)
    )
    counts[:, Kind.LINE_END] -= 1
    shares = counts / np.maximum(characters.sizes - 1, 1)[:, None]
    return np.column_stack(
        [
            shares,
            *_word_statistics(characters.words()),
            *_line_statistics(characters, kinds),
        ]
    )


def _word_statistics(words: Runs) -> list[np.ndarray]:
    doc_indices = owners(words.counts)
    hashes = words.hashes
    lengths = words.ends - words.starts
    repeated_word_share, top_word_share = _repeats(doc_indices, hashes, words.counts)
    is_consecutive_repeat = (hashes[1:] == hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    trigrams = mix_hash(mix_hash(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    in_same_doc = doc_indices[2:] == doc_indices[:-2]
    return [
        np.log1p(words.counts),
        np.log1p(_mean(doc_indices, lengths, words.counts)),
        _mean(doc_indices, lengths <= _MAX_SHORT_WORD_LENGTH, words.counts),
        repeated_word_share,
        top_word_share,
        _mean(doc_indices[1:], is_consecutive_repeat, words.counts),
        _repeats(doc_indices[2:][in_same_doc], trigrams[in_same_doc], words.counts)[0],
    ]


def _line_statistics(characters: Characters, kinds: np.ndarray) -> list[np.ndarray]:
    lines = characters.lines()
    doc_indices = owners(lines.counts)
    last_pos = lines.ends - 1
    last_pos -= np.isin(characters.points[last_pos], _CLOSING_PUNCTUATION)
    is_unterminated = (kinds[last_pos] != Kind.SENTENCE_END) & (
        kinds[last_pos] != Kind.EXCLAMATION
    )
    return [
        _repeats(doc_indices, lines.hashes, lines.counts)[0],
        _mean(doc_indices, is_unterminated, lines.counts),
    ]


def _repeats(
    doc_indices: np.ndarray, hashes: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate fraction, overall and for its most frequent item, excluding first occurrences."""
    keys, counts = np.unique(doc_indices << 32 | hashes, return_counts=True)
    max_repeats = np.zeros(len(totals), np.int64)
    np.maximum.at(max_repeats, keys >> 32, counts - 1)
    return _mean(keys >> 32, counts - 1, totals), max_repeats / np.maximum(totals, 1)


def _mean(
    doc_indices: np.ndarray, values: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    return np.bincount(doc_indices, values, len(totals)) / np.maximum(totals, 1)
