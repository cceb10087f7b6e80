"""Detect verbatim or paraphrased benchmark items in a corpus.

Sliding windows over each document are compared with the benchmark by cosine similarity in a latent semantic space.
That space gets less discriminative as the benchmark grows, so every word trigram is also looked up exactly.
Each window that is similar or shares a trigram is verified using the word-level longest common subsequence (LCS) of
its context and the item, with a lower threshold if the item's answer appears nearby.

The benchmark is broadcast in blocks of bounded size. Corpus texts are shuffled only if there are multiple blocks and
their leaks are too large to broadcast.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from revpulse.errors import ConfigurationError
from revpulse.llm.batches import map_batches, map_texts, iter_text_slices
from revpulse.llm.expressions import let, sanitize_text
from revpulse.llm.latent import (
    CORPUS_TERMS,
    MAX_SUM_TERMS,
    PASSAGE_WORDS,
    NUM_TERM_BUCKETS,
    LatentSpace,
    fit_latent_space,
    pad_rows,
    split_passages,
    hashes_to_terms,
    normalize_rows,
    cap_term_frequency,
)
from revpulse.llm.overlap_screen import OverlapPrefilter
from revpulse.llm.ragged import (
    as_lists,
    split_sizes_evenly,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from revpulse.llm.words import Characters, Runs, mix_hash
from revpulse.operators.frames import union_by_name
from revpulse.operators.joins import lookup_join
from revpulse.sources.scratch import materialize

# Longer items are split into equal-sized, overlapping excerpts. A match on any excerpt counts as a leak of the item.
EXCERPT_WORDS = MAX_SUM_TERMS

# Limits how much is collected and broadcast at once: about 1.5 KB per excerpt. Answers are weighted by their length.
EXCERPTS_PER_BLOCK = 100_000

LEAKS_SCHEMA = ArrayType(
    StructType()
    .add("item_id", "long")
    .add("lcs_ratio", "double")
    .add("answered", "boolean")
    .add("cosine", "double")
)

_STRIDE = PASSAGE_WORDS // 2
_MAX_SPAN_RATIO = 1.5
_CLOSING_WORDS = 4
_NGRAM_SIZE = 3
_COSINES_PER_BATCH = 1 << 22
_MATCHES_PER_BATCH = 1 << 18
_CANDIDATES_PER_BATCH = 128


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine when a document span counts as a leak of an excerpt.

    The window, or either half of it, must reach ``min_cosine`` or share a word trigram with the excerpt. The span must
    cover ``min_weight`` of the excerpt's squared IDF, so that stop words alone never match. The LCS with a span 1.5
    times the excerpt's length must then cover ``min_lcs`` of the excerpt, and either ``min_common`` words or all but
    one; ``enough_words`` words are always sufficient. An item with an explicit answer becomes a candidate at
    ``min_cosine_answered``, and needs only ``min_lcs_answered`` if the full answer appears nearby.

    Partial quotes are exempt from ``min_weight``. They match when ``enough_words`` words of the excerpt appear in
    order within a span 1.5 times that length, which rules out scattered stop words.

    An item shorter than ``exact_below`` words must match exactly. It then counts if its explicit answer appears nearby,
    or if its expected number of chance occurrences in the corpus, given its word frequencies, is below ``max_chance``.
    """

    min_cosine: float = 0.6
    min_cosine_answered: float = 0.45
    min_weight: float = 0.35
    min_lcs: float = 0.65
    min_lcs_answered: float = 0.4
    min_common: int = 7
    enough_words: int = 20
    exact_below: int = 6
    max_chance: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.enough_words <= EXCERPT_WORDS:
            raise ConfigurationError(
                f"enough_words must lie between 1 and {EXCERPT_WORDS}"
            )

    def needed_words(self, size: int, answered: bool) -> float:
        """Return the minimum LCS length required for an excerpt of ``size`` words."""
        if answered:
            return min(self.min_lcs_answered * size, self.enough_words)
        return min(
            max(self.min_lcs * size, min(self.min_common, size - 1)), self.enough_words
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    answer_col: str | None = None,
    rule: LeakRule = LeakRule(),
    excerpts_per_block: int = EXCERPTS_PER_BLOCK,
    corpus_terms: int | None = CORPUS_TERMS,
) -> DataFrame:
    """Add a ``leaks`` column with one (item_id, lcs_ratio, answered, cosine) per matched item, sorted by item id.

    ``benchmark`` must have ``item_id`` and ``text`` columns. If ``answer_col`` provides no answer, ``answered``
    indicates whether the item's last words are present, which does not relax the thresholds. Matching ignores case and
    punctuation. The latent space includes all benchmark terms plus the ``corpus_terms`` most frequent other terms, or
    all terms if it is None.

    Texts and items are never truncated. Null and empty texts or items never match, and an empty benchmark yields no
    leaks. Items with the same id, including null, are deduplicated to their best match. All rows are preserved,
    including duplicates, and empty input gives empty output. Other columns are preserved, but an existing ``leaks``
    column is overwritten.
    """
    answer = sanitize_text(col(answer_col).cast("string")) if answer_col else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitize_text("text").alias("text"),
        answer.alias("answer"),
    )
    space = fit_latent_space(
        docs.select(sanitize_text(text_col).alias("text")),
        items,
        corpus_terms=corpus_terms,
    )
    split_items = partial(_split_excerpts, overlap=rule.enough_words - 1)
    excerpts = materialize(
        map_batches(
            items, split_items, "item_id long, words array<long>, answer array<long>"
        ).distinct()
    )
    weighted_count = (
        excerpts.agg(F.sum(1 + F.size("answer") / EXCERPT_WORDS)).first()[0] or 1
    )
    n_blocks = math.ceil(weighted_count / excerpts_per_block)

    def search_block(block: int) -> Column:
        block_excerpts = excerpts.where(
            pmod(xxhash64("*"), n_blocks) == block
        ).toArrow()
        index_bc = docs.sparkSession.sparkContext.broadcast(
            ExcerptIndex(block_excerpts, space, rule)
        )
        return map_texts(
            text_col,
            lambda texts: index_bc.value.search(texts),
            LEAKS_SCHEMA.simpleString(),
        )

    docs_with_leaks = docs.withColumn("leaks", search_block(0))
    if n_blocks > 1:
        digest = unhex(sha2(sanitize_text(text_col), 256)).alias("digest")
        block_results = (
            docs.select(digest, search_block(block).alias("more"))
            for block in range(1, n_blocks)
        )
        docs_with_leaks = _append_leaks(docs_with_leaks, digest, block_results)
    return docs_with_leaks.withColumn(
        "leaks", let(sort_array("leaks"), _deduplicate_leaks)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    answer_col: str | None = None,
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a leak, leaving the rest unchanged."""
    rows = docs.select(struct("*").alias("row"))
    return (
        find_leaks(rows, benchmark, f"row.{text_col}", answer_col, rule)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm that packs a row of the DP table into an integer."""
    position_masks: dict[int, int] = {}
    for i, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << i
    row = full_mask = (1 << len(left)) - 1
    for word in right:
        matched = row & position_masks.get(word, 0)
        row = (row + matched | row - matched) & full_mask
    return len(left) - row.bit_count()


class Candidates(NamedTuple):
    """Candidate (window, excerpt) pairs. ``starts`` are word offsets into the concatenation of all texts."""

    texts: np.ndarray
    starts: np.ndarray
    excerpts: np.ndarray
    cosines: np.ndarray


class NgramIndex:
    """Inverted index from n-grams of ``length`` words to the ``included`` excerpts, with no frequency cutoff."""

    def __init__(
        self, hashes: np.ndarray, sizes: np.ndarray, length: int, included: np.ndarray
    ) -> None:
        self.length = length
        counts = (sizes - length + 1) * included
        ngrams = _hash_ngrams(hashes, length)[
            concat_ranges(sizes_to_offsets(sizes)[:-1], counts)
        ]
        entries = np.unique(
            ngrams.astype(np.uint64) << 32 | owners(counts).astype(np.uint64)
        )
        self.phrases = (entries >> 32).astype(np.uint32)
        self.excerpts = entries.astype(np.uint32)
        # Membership prefilter that skips the binary search for most n-grams in a text.
        self.may_hold = (
            np.bincount(hashes_to_terms(ngrams), minlength=NUM_TERM_BUCKETS) > 0
        )

    def matches(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word positions, excerpt indices) for all matching n-grams, in batches of bounded size."""
        ngrams = _hash_ngrams(hashes, self.length)
        positions = np.flatnonzero(self.may_hold.take(hashes_to_terms(ngrams)))
        starts, ends = (
            np.searchsorted(self.phrases, ngrams[positions], side)
            for side in ("left", "right")
        )
        counts = ends - starts
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _MATCHES_PER_BATCH)) + 1
        )
        for batch in np.split(np.arange(len(positions)), split_points):
            yield np.repeat(positions[batch], counts[batch]), self.excerpts[
                concat_ranges(starts[batch], counts[batch])
            ]


class ExcerptIndex:
    """Search index over the latent vectors and n-grams of one block of excerpts."""

    def __init__(self, excerpts: pa.Table, space: LatentSpace, rule: LeakRule) -> None:
        self.space, self.rule = space, rule
        self.item_ids = excerpts["item_id"].to_pylist()
        self.answers = excerpts["answer"].to_pylist()
        words = excerpts["words"].combine_chunks()
        self.sizes = words.value_lengths().to_numpy()
        hashes = words.flatten().to_numpy().astype(np.uint32)
        self.words, terms = (
            pad_rows(values, self.sizes, EXCERPT_WORDS)[0]
            for values in (hashes, hashes_to_terms(hashes))
        )
        self.vectors = normalize_rows(space.project(cap_term_frequency(terms)))
        self.weights = np.square(normalize_rows(space.idf[terms]))
        self.part_span = math.ceil(_MAX_SPAN_RATIO * rule.enough_words)
        self.screen = OverlapPrefilter(
            terms,
            self.weights,
            _STRIDE,
            rule.min_weight,
            rule.enough_words,
            self.part_span,
        )
        min_cosines = np.array(
            [
                rule.min_cosine_answered if answer else rule.min_cosine
                for answer in self.answers
            ]
        )
        is_short = self.sizes < rule.exact_below
        # Lower the threshold for excerpts shorter than a window or half-window, which cannot reach the same similarity.
        self.thresholds, self.half_thresholds = (
            np.where(
                is_short,
                np.inf,
                min_cosines * np.sqrt(np.minimum(self.sizes / width, 1)),
            ).astype(np.float32)
            for width in (PASSAGE_WORDS, _STRIDE)
        )
        self.distinctive = ~is_short | (
            space.chance_occurrences(terms) < rule.max_chance
        )
        is_eligible = self.distinctive | np.array(list(map(bool, self.answers)), bool)
        ngram_sizes = np.minimum(self.sizes, _NGRAM_SIZE) * is_eligible
        self.phrases = [
            NgramIndex(hashes, self.sizes, n, ngram_sizes == n)
            for n in set(ngram_sizes.tolist()) - {0}
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks in each text, keeping the best match per item."""
        words = Characters(texts).words()
        leaks: list[dict] = [{} for _ in range(len(texts))]
        for batch in self.candidates(words):
            for text_idx, excerpt_idx, cosine, span in self._with_shared_words(
                batch, words
            ):
                text_hashes = words.hashes[
                    words.offsets[text_idx] : words.offsets[text_idx + 1]
                ]
                if result := self._verify(excerpt_idx, text_hashes, span):
                    item_id = self.item_ids[excerpt_idx]
                    leaks[text_idx][item_id] = max(
                        leaks[text_idx].get(item_id, ()), (*result, round(cosine, 3))
                    )
        return pa.array(
            [
                [(item_id, *best) for item_id, best in by_item.items()]
                for by_item in leaks
            ],
            to_arrow_type(LEAKS_SCHEMA),
        )

    def candidates(self, words: Runs) -> Iterator[Candidates]:
        """Yield small batches of windows that are similar to an excerpt or share an n-gram, and pass the prefilter."""
        passages, passage_counts = split_passages(words)
        strides = passages.reshape(-1, _STRIDE)
        half_vectors = self.space.project(cap_term_frequency(strides))
        text_indices = owners(2 * passage_counts)
        half_norms = _row_norms(half_vectors)
        window_norms = _row_norms(half_vectors[:-1] + half_vectors[1:])
        starts = (
            words.offsets[text_indices] + concat_ranges(0, 2 * passage_counts) * _STRIDE
        )
        bounds = np.append(
            np.minimum(starts, words.offsets[text_indices + 1]), len(words.hashes)
        )
        batch_size = max(_COSINES_PER_BATCH // max(len(self.sizes), 1), 1)
        for first in range(0, len(window_norms), batch_size):
            last = min(first + batch_size, len(window_norms))
            dot_products = half_vectors[first : last + 1] @ self.vectors.T
            half_matches = (
                dot_products >= half_norms[first : last + 1] * self.half_thresholds
            )
            low, high = bounds[first], bounds[last + 1]
            for ngram_index in self.phrases:
                for positions, excerpts in ngram_index.matches(
                    words.hashes[low : high + ngram_index.length - 1]
                ):
                    half_matches[
                        np.searchsorted(bounds, low + positions, "right") - 1 - first,
                        excerpts,
                    ] = True
            cosines = (dot_products[:-1] + dot_products[1:]) / window_norms[first:last]
            is_candidate = (
                (cosines >= self.thresholds) | half_matches[:-1] | half_matches[1:]
            )
            is_candidate[
                text_indices[first:last] != text_indices[first + 1 : last + 1]
            ] = False
            hits = np.flatnonzero(is_candidate)
            hits = hits[
                self.screen.passes(
                    strides, first + hits // len(self.sizes), hits % len(self.sizes)
                )
            ]
            for offset in range(0, len(hits), _CANDIDATES_PER_BATCH):
                rows, excerpts = np.divmod(
                    hits[offset : offset + _CANDIDATES_PER_BATCH], len(self.sizes)
                )
                yield Candidates(
                    text_indices[first + rows],
                    starts[first + rows],
                    excerpts,
                    cosines[rows, excerpts],
                )

    def _with_shared_words(
        self, batch: Candidates, words: Runs
    ) -> Iterator[tuple[int, int, float, slice]]:
        """Yield (text index, excerpt index, cosine, span) for contexts that meet ``min_weight`` or partially quote."""
        context_sizes = self.sizes[batch.excerpts]
        starts = np.maximum(batch.starts - context_sizes, words.offsets[batch.texts])
        ends = np.minimum(
            batch.starts + PASSAGE_WORDS + context_sizes, words.offsets[batch.texts + 1]
        )
        contexts = words.hashes[
            np.minimum(
                starts[:, None] + np.arange((ends - starts).max()), ends[:, None] - 1
            )
        ]
        matches = self.words[batch.excerpts, :, None] == contexts[:, None]
        meets_weight = (matches.any(axis=2) * self.weights[batch.excerpts]).sum(
            axis=1
        ) >= self.rule.min_weight
        prefix_sums = np.pad(matches.any(axis=1), ((0, 0), (self.part_span, 0))).cumsum(
            axis=1
        )
        max_overlap = (
            prefix_sums[:, self.part_span :] - prefix_sums[:, : -self.part_span]
        ).max(axis=1)
        for i in np.flatnonzero(meets_weight | (max_overlap >= self.rule.enough_words)):
            if meets_weight[i] or self._quotes_part(
                batch.excerpts[i], words.hashes[starts[i] : ends[i]].tolist()
            ):
                text_offset = words.offsets[batch.texts[i]]
                span = slice(starts[i] - text_offset, ends[i] - text_offset)
                yield batch.texts[i], batch.excerpts[i], float(batch.cosines[i]), span

    def _quotes_part(self, excerpt_idx: int, context: list[int]) -> bool:
        """Return whether ``enough_words`` words of the excerpt appear in order within a short span of ``context``."""
        words = self.words[excerpt_idx, : self.sizes[excerpt_idx]].tolist()
        min_length = self.rule.enough_words
        return _max_lcs_length(words, context, min_length, min_length) >= min_length

    def _verify(
        self, excerpt_idx: int, text: np.ndarray, span: slice
    ) -> tuple[float, bool] | None:
        """Return (LCS ratio, whether the answer is present) if ``span`` contains a leak of the excerpt, else None."""
        words = self.words[excerpt_idx, : self.sizes[excerpt_idx]].tolist()
        explicit_answer = self.answers[excerpt_idx]
        answer = explicit_answer or words[-_CLOSING_WORDS:]
        answered = _contains_phrase(
            text[max(span.start - len(answer), 0) : span.stop + len(answer)].tolist(),
            answer,
        )
        use_relaxed_rule = answered and bool(explicit_answer)
        if len(words) < self.rule.exact_below:
            is_leak = (
                self.distinctive[excerpt_idx] or use_relaxed_rule
            ) and _contains_phrase(text[span].tolist(), words)
            return (1.0, answered) if is_leak else None
        min_length = self.rule.needed_words(len(words), use_relaxed_rule)
        match_length = _max_lcs_length(
            words, text[span].tolist(), min_length, len(words)
        )
        return (
            (match_length / len(words), answered)
            if match_length >= min_length
            else None
        )


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[i : i + len(phrase)] == phrase
        for i, word in enumerate(words)
        if word == phrase[0]
    )


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position."""
    ngrams = hashes
    for offset in range(1, length):
        ngrams = mix_hash(ngrams[:-1]) + hashes[offset:]
    return ngrams


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row as a column vector, clamped to avoid division by zero."""
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[:, None]


def _max_lcs_length(
    words: list[int], context: list[int], min_length: float, size: int
) -> int:
    """Return the maximum LCS length between ``words`` and any span of ``1.5 * size`` words in ``context``.

    Returns 0 if the LCS with the full context is shorter than ``min_length``.
    """
    best = 0
    upper_bound = lcs_length(words, context)
    width = math.ceil(_MAX_SPAN_RATIO * size)
    if upper_bound >= min_length:
        # Spans that start with an early word of the excerpt are most likely to reach the bound, so try them first.
        for _, start in sorted(
            (words.index(word), i) for i, word in enumerate(context) if word in words
        ):
            if (
                best := max(best, lcs_length(words, context[start : start + width]))
            ) == upper_bound:
                break
    return best


def _append_leaks(
    docs: DataFrame, digest: Column, block_results: Iterator[DataFrame]
) -> DataFrame:
    """Append leaks from the remaining blocks, reducing each result to ``digest`` and ``more`` for texts with leaks."""
    block_leaks = (
        df.where(F.size("more") > 0).groupBy("digest").agg(F.max("more").alias("more"))
        for df in block_results
    )
    # Materialize one block at a time so that no executor holds two blocks in memory.
    extra_leaks = (
        union_by_name(*map(materialize, block_leaks))
        .groupBy("digest")
        .agg(flatten(collect_list("more")).alias("more"))
    )
    joined = lookup_join(
        docs.select(digest, struct("*").alias("row")), extra_leaks, ["digest"], "left"
    )
    leaks = coalesce(concat("row.leaks", "more"), "row.leaks")
    return joined.select(col("row").withField("leaks", leaks).alias("row")).select(
        "row.*"
    )


def _deduplicate_leaks(leaks: Column) -> Column:
    def is_last_for_item(leak: Column, i: Column) -> Column:
        return (i == F.size(leaks) - 1) | ~leak["item_id"].eqNullSafe(
            get(leaks, i + 1)["item_id"]
        )

    return F.filter(leaks, is_last_for_item)


def _split_excerpts(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[pa.RecordBatch]:
    """Split items into excerpts so that any ``overlap + 1`` consecutive words are fully contained in one excerpt."""
    for items in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        words, answers = (
            Characters(items[name]).words() for name in ("text", "answer")
        )
        n_excerpts = np.maximum(
            -((overlap - words.counts) // (EXCERPT_WORDS - overlap)), words.counts > 0
        )
        item_indices = owners(n_excerpts)
        sizes = split_sizes_evenly(
            words.counts + (n_excerpts - 1) * overlap, n_excerpts
        )
        cumulative_overlap = np.cumsum((concat_ranges(0, n_excerpts) > 0) * overlap)
        yield pa.record_batch(
            {
                "item_id": items["item_id"].take(item_indices),
                "words": as_lists(
                    words.hashes[
                        concat_ranges(
                            sizes_to_offsets(sizes)[:-1] - cumulative_overlap, sizes
                        )
                    ].astype("i8"),
                    sizes,
                ),
                "answer": as_lists(answers.hashes.astype("i8"), answers.counts).take(
                    item_indices
                ),
            }
        )
