"""Detect PII using fixed patterns and a skip-chain conditional random field (CRF).

The CRF (Sutton and McCallum 2004) labels words. Chain edges link adjacent words, and skip edges link
mentions anywhere in a document that share a similarity key: a case-insensitive word, part of an email
address, or a number's last digits. The label of an unambiguous mention, such as "Dr. Ives" or an address,
thus propagates to ambiguous ones. A plain word (lowercase or in a caseless script) is labelled only if it
follows a cue or is another mention of a PII candidate. All other plain words serve only as context.
Capitalised words also have prefix and suffix features, so name-like words can be detected without a cue.
These features are disabled for a lone sentence-initial word, where capitalisation is uninformative.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldgrade.llm.arrays import (
    WordBatch,
    concatenate_rows,
    flat,
    is_digit,
    lists,
    segment_ids,
    run_offsets,
    strings_to_bytes,
)
from foldgrade.llm.crf import Crf, Graph
from foldgrade.llm.frames import make_text_udf
from foldgrade.llm.pii_patterns import KINDS, Span, find_pattern_spans
from foldgrade.session import cache_per_worker

LABELS = ("other", "name", "handle", "number")

SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

MAX_EXAMPLES = 2_000

# Minimum marginal probability for accepting a CRF label. A higher value trades recall for precision.
MIN_PROBABILITY = 0.5

# Cue phrases that precede each kind of PII. Those under "other" precede non-PII words.
CUES = {
    "name": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Dear",
        "Hi",
        "Name:",
        "Author:",
        "my name is",
        "signed by",
        "Sincerely,",
        "Regards,",
        "Herr",
        "Frau",
        "Monsieur",
        "Madame",
        "Señor",
        "Señora",
        "Miss",
        "Hello",
        "Contact:",
    ),
    "handle": ("username", "username:", "user:", "login", "login:", "handle"),
    "number": (
        "SSN",
        "SSN:",
        "passport",
        "account number",
        "phone",
        "phone:",
        "Tel.",
        "mobile",
        "call me on",
    ),
    "other": (
        "in",
        "at",
        "the",
        "from",
        "by",
        "is",
        "on",
        "version",
        "order number",
        "page",
        "file",
    ),
}
PII_CUES = tuple(cue for kind in LABELS[1:] for cue in CUES[kind])
_CUE_LABELS = np.array(
    [0, *(LABELS.index(kind) for kind in LABELS[1:] for _ in CUES[kind])]
)

_KIND_TO_LABEL = {kind: label_id for label_id, kind in enumerate(LABELS)} | {
    "email": 2,
    "ip": 3,
    "card": 3,
    "phone": 3,
}
_KIND_ORDER = {kind: index for index, kind in enumerate((*KINDS, *LABELS))}

_PUNCTUATION = punctuation + "«»“”‘’„…–—¿¡"

# Word shapes that are PII candidates in any context. The first matching pattern determines the shape.
_SHAPE_PATTERNS = (
    r"@",
    r"^\d{1,3}$",
    r"^\d{4}$",
    r"^\d{5,8}$",
    r"^\d+$",
    r"^\d+[.,]\d+$",
    r"^[\d().-]+$",
    r"\d",
    r"[._]",
    r"^\p{Lu}$",
    r"^\P{Ll}+$",
    r"^\p{Lu}",
)
_CAPITAL_SHAPE_ID = 1 + _SHAPE_PATTERNS.index(r"^\p{Lu}$")
_PII_CANDIDATE_PATTERN = r"^\p{Lu}|[\d@._]"
_TRAILING_PUNCTUATION = pa.array(list(".,:!?)"))

# Words at these offsets are used as features if they are among the most frequent in the training data.
_CONTEXT_OFFSETS = (-2, -1, 0, 1)
_VOCABULARY_SIZE = 2_000
_MIN_WORD_DOC_FREQ = 8
_TEMPLATE_SIZE = _VOCABULARY_SIZE + 2
_SKIP_FAN_OUT = 4

# Code point slices for the affixes of a capitalised word. The most frequent values of each are features.
_AFFIX_SLICES = ((0, 4), (-3, None), (-2, None))
_MIN_AFFIX_DOC_FREQ = 4


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF with the word and affix vocabularies used by its features."""

    words: pa.Array
    affixes: list[pa.Array]
    crf: Crf

    @classmethod
    def fit(cls, annotated_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
        """Fit on at most ``max_examples`` rows with ``text`` and ``spans`` labelled with :data:`LABELS`.

        Pattern matches need no annotation. With no training examples, the CRF adds no spans.
        """
        examples_df = annotated_df.select("text", "spans").filter("text IS NOT NULL")
        table = examples_df.orderBy(F.xxhash64("text")).limit(max_examples).toArrow()
        tokens = TokenBatch(table["text"].combine_chunks())
        gold_spans = [
            [tuple(span.values()) for span in spans or ()]
            for spans in table["spans"].to_pylist()
        ]
        words = tokens.commonest_words()
        labels = np.maximum(tokens.labels(gold_spans), tokens.matched)
        affixes = tokens.commonest_affixes()
        graph = tokens.graph(words, affixes)
        return cls(
            words,
            affixes,
            Crf.fit(graph, labels, (len(LABELS), len(graph.features) * _TEMPLATE_SIZE)),
        )

    def spans(
        self, texts: pa.Array, min_probability: float = MIN_PROBABILITY
    ) -> pa.Array:
        """Return each text's pattern spans, plus a span for each run of other words with the same PII label."""
        tokens = TokenBatch(texts)
        marginals, _ = self.crf.infer(tokens.graph(self.words, self.affixes))
        labels = np.where(
            (marginals.max(axis=0) >= min_probability) & (tokens.matched == 0),
            marginals.argmax(axis=0),
            0,
        )
        continues_span = (
            tokens.follows
            & (labels == np.roll(labels, 1))
            & (np.roll(tokens.around(tokens.endings, 0), 1) == 1)
        )
        spans_by_text = [list(spans) for spans in tokens.patterns]
        for node in np.flatnonzero(labels):
            text_spans = spans_by_text[tokens.rows[node]]
            start, end = tokens.places[:, node] - tokens.text_starts[tokens.rows[node]]
            text_spans.append(
                (
                    LABELS[labels[node]],
                    text_spans.pop()[1] if continues_span[node] else start,
                    end,
                )
            )
        return pa.array(
            [
                sorted(text_spans, key=lambda span: (span[1], _KIND_ORDER[span[0]]))
                for text_spans in spans_by_text
            ],
            ARROW_SPANS_TYPE,
        )


def find_pii(
    docs: DataFrame, tagger: Tagger, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of the PII in each text.

    Offsets are code points into the full text, end exclusive. Spans are sorted by start, then by kind in
    ``KINDS`` order. Pattern spans are always included, and CRF spans never overlap them. Null and empty
    texts have no spans. Running time is linear in text length, and no shuffle is required.
    Empty input yields no rows. A very long text needs worker memory of tens of times its size.
    """
    get_tagger = cache_per_worker(docs.sparkSession, lambda: tagger)
    return docs.withColumn(
        "spans",
        make_text_udf(
            lambda texts: get_tagger().spans(texts, min_probability), SPANS_SCHEMA
        )("text"),
    )


class TokenBatch:
    """A batch of texts split into words. Words that are PII candidates become CRF nodes."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = strings_to_bytes(texts)
        self.split = split = WordBatch.of(texts)
        left_trimmed = pc.utf8_ltrim(split.vocabulary, _PUNCTUATION)
        trimmed = pc.utf8_rtrim(left_trimmed, _PUNCTUATION)
        self.lowered = pc.utf8_lower(trimmed).dictionary_encode()
        self.shapes = _shape_ids(trimmed)
        capitalised = pc.if_else(
            self.shapes == len(_SHAPE_PATTERNS), trimmed, pa.scalar(None, trimmed.type)
        )
        self.affixes = [
            pc.utf8_slice_codeunits(capitalised, *bounds).dictionary_encode()
            for bounds in _AFFIX_SLICES
        ]
        self.endings = _lookup_ids(
            pc.utf8_slice_codeunits(split.vocabulary, -1), _TRAILING_PUNCTUATION
        )

        self.is_plain = self.shapes[split.ids] == 0
        self.cues = (
            _cue_ids(split, left_trimmed)
            * (pc.utf8_length(trimmed).to_numpy() > 0)[split.ids]
        )
        is_node = ~self.is_plain | (self.cues > 0)
        mentions, keys = self._mentions()
        self.only_opens = self._only_opens_sentence()
        candidate_keys = keys[(is_node & ~self.only_opens)[mentions]]
        is_node[mentions[np.flatnonzero(pc.is_in(keys, pa.array(candidate_keys)))]] = (
            True
        )
        self.nodes = np.flatnonzero(is_node)
        is_node_mention = is_node[mentions]
        self.mentions = (np.cumsum(is_node) - 1)[mentions[is_node_mention]]
        self.keys = keys[is_node_mention]
        self.rows, self.entries = split.rows[self.nodes], split.ids[self.nodes]
        self.follows = np.diff(self.nodes + self.rows, prepend=-2) == 1

        # Convert byte offsets to code point offsets from the start of the batch.
        continuation_bytes = np.flatnonzero(data >> 6 == 2)
        self.text_starts, starts = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (text_offsets, split.first_bytes[self.nodes])
        )
        raw_len, left_trimmed_len, trimmed_len = (
            pc.utf8_length(words.take(self.entries)).to_numpy()
            for words in (split.vocabulary, left_trimmed, trimmed)
        )
        self.places = np.array(
            [
                starts + raw_len - left_trimmed_len,
                starts + raw_len - left_trimmed_len + trimmed_len,
            ]
        )

        digit_or_at_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(is_digit(data) | (data == ord("@"))), text_offsets
            )
        )
        self.patterns = [
            find_pattern_spans(text.as_py()) if count else []
            for text, count in zip(texts, digit_or_at_counts)
        ]
        self.matched = self.labels(self.patterns)

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return each node's label from an overlapping span in its text, or 0 if there is none."""
        labels = np.zeros(len(self.nodes), np.int64)
        for text_start, text_spans in zip(self.text_starts.tolist(), spans):
            for kind, start, end in text_spans:
                start_node = self.places[1].searchsorted(text_start + start, "right")
                end_node = self.places[0].searchsorted(text_start + end)
                labels[start_node:end_node] = _KIND_TO_LABEL[kind]
        return labels

    def commonest_words(self) -> pa.Array:
        """Return the lowercased words with the highest document frequency."""
        return self._commonest(self.lowered, _MIN_WORD_DOC_FREQ)

    def commonest_affixes(self) -> list[pa.Array]:
        """Return the affixes of capitalised words with the highest document frequency, per affix type."""
        return [
            self._commonest(affixes, _MIN_AFFIX_DOC_FREQ) for affixes in self.affixes
        ]

    def _commonest(self, terms: pa.DictionaryArray, min_doc_freq: int) -> pa.Array:
        term_ids = terms.indices.fill_null(-1).to_numpy()[self.split.ids]
        doc_freqs = np.bincount(
            np.unique((self.split.rows << 32 | term_ids)[term_ids >= 0]) & 0xFFFFFFFF
        )
        top_ids = np.argsort(-doc_freqs, kind="stable")[:_VOCABULARY_SIZE]
        return terms.dictionary.take(top_ids[doc_freqs[top_ids] >= min_doc_freq])

    def around(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return 1 + the value of the word at ``offset`` from each node, or 0 outside the node's text."""
        positions = self.nodes + offset
        text_offsets = self.split.offsets
        in_bounds = (positions >= text_offsets[self.rows]) & (
            positions < text_offsets[self.rows + 1]
        )
        return (values[self.split.ids.take(positions, mode="clip")] + 1) * in_bounds

    def graph(self, word_vocab: pa.Array, affix_vocabs: Sequence[pa.Array]) -> Graph:
        """Build the CRF graph of node features, chain edges and skip edges."""
        lowercase_ids = self.lowered.indices.to_numpy()
        vocab_ids = _lookup_ids(self.lowered.dictionary, word_vocab)[lowercase_ids]
        prefixes, *suffixes = (
            _lookup_ids(affixes.dictionary_decode(), vocab)
            for affixes, vocab in zip(self.affixes, affix_vocabs)
        )
        use_affixes = ~self.only_opens[self.nodes]
        templates = [
            self.around(prefixes, -1),
            *(
                self.around(affix_ids, 0) * use_affixes
                for affix_ids in (prefixes, *suffixes)
            ),
            *(self.around(vocab_ids, offset) for offset in _CONTEXT_OFFSETS),
            *(self.around(self.shapes, offset) for offset in (-1, 0, 1)),
            *(self.around(self.endings, offset) for offset in (-1, 0)),
            *self._repetition(lowercase_ids),
            self.matched,
            (2 * self.cues + self.is_plain)[self.nodes],
            _CUE_LABELS[self.cues[self.nodes]],
            self._other_mentions(),
        ]
        chain_targets = np.flatnonzero(self.follows)
        features = (
            np.array(templates) + _TEMPLATE_SIZE * np.arange(len(templates))[:, None]
        )
        return Graph(
            features, [np.array([chain_targets - 1, chain_targets]), self._skip_edges()]
        )

    def _repetition(self, lowercase_ids: np.ndarray) -> list[np.ndarray]:
        """Return three features per node: also a plain word in its text, adjacent repeat, and log2 count."""
        text_word_keys = self.split.rows << 32 | lowercase_ids[self.split.ids]
        node_keys = text_word_keys[self.nodes]
        plain_keys = np.append(np.sort(np.delete(text_word_keys, self.nodes)), 1 << 62)
        prev_word, word, next_word = (
            self.around(lowercase_ids, offset) for offset in (-1, 0, 1)
        )
        _, inverse, counts = np.unique(
            node_keys, return_inverse=True, return_counts=True
        )
        is_adjacent_repeat = (word == prev_word) | (word == next_word)
        return [
            plain_keys[np.searchsorted(plain_keys, node_keys)] == node_keys,
            is_adjacent_repeat,
            np.frexp(counts[inverse])[1].clip(max=4),
        ]

    def _other_mentions(self) -> np.ndarray:
        """Encode the pattern label, capitalisation and (if plain) cue of a node's mentions as one feature."""
        distinct_keys, group_ids = np.unique(self.keys, return_inverse=True)

        def max_over_mentions(values: np.ndarray) -> np.ndarray:
            by_key = np.zeros(len(distinct_keys), np.int64)
            by_node = values.astype(np.int64)
            np.maximum.at(by_key, group_ids, by_node[self.mentions])
            np.maximum.at(by_node, self.mentions, by_key[group_ids])
            return by_node

        cue = (
            1 + max_over_mentions(_CUE_LABELS[self.cues[self.nodes]])
        ) * self.is_plain[self.nodes]
        features = (
            max_over_mentions(self.matched),
            max_over_mentions(self.shapes[self.entries] >= _CAPITAL_SHAPE_ID),
            cue,
        )
        return np.ravel_multi_index(features, (len(LABELS), 2, len(LABELS) + 1))

    def _only_opens_sentence(self) -> np.ndarray:
        """Flag capitalised sentence-initial words with no preceding cue and no possible surname after them."""
        ids = self.split.ids
        ends_sentence = pc.match_substring_regex(
            self.split.vocabulary, "[.!?]$"
        ).to_numpy(zero_copy_only=False)
        is_first = np.diff(self.split.rows, prepend=-1) > 0
        starts_sentence = is_first | np.roll(ends_sentence[ids], 1)
        is_alone = np.roll(self.is_plain | is_first, -1)
        return (
            starts_sentence
            & is_alone
            & (self.shapes[ids] >= _CAPITAL_SHAPE_ID)
            & (self.cues == 0)
        )

    def _mentions(self) -> tuple[np.ndarray, np.ndarray]:
        """Explode words by their :func:`_similarity_keys`, returning word positions and per-text key IDs."""
        keys = _similarity_key_ids(self.lowered.dictionary)
        word_ids = self.lowered.indices.to_numpy()[self.split.ids]
        key_ids, offsets = flat(
            concatenate_rows(keys, word_ids, np.arange(len(word_ids) + 1))
        )
        mentions = segment_ids(offsets)
        return mentions, self.split.rows[mentions] << 32 | key_ids

    def _skip_edges(self) -> np.ndarray:
        """Link the mentions of each key in a text as a shallow tree, keeping edges few and paths short.

        The root is a mention with a cue or pattern match, if any, because evidence weakens with each hop.
        """
        has_evidence = (self.cues[self.nodes] > 0) | (self.matched > 0)
        order = np.lexsort((~has_evidence[self.mentions], self.keys))
        group_offsets = run_offsets(self.keys[order])
        roots = group_offsets[segment_ids(group_offsets)]
        children = np.flatnonzero(np.arange(len(order)) > roots)
        parents = roots[children] + (children - roots[children] - 1) // _SKIP_FAN_OUT
        return self.mentions[order[np.array([parents, children])]]


def _cue_ids(split: WordBatch, left_trimmed: pa.Array) -> np.ndarray:
    """Return the 1-based ``PII_CUES`` index of the cue before each word (case-insensitive), or 0 if none."""
    phrases = [cue.lower().split() for cue in PII_CUES]
    cue_vocab = sorted({word for phrase in phrases for word in phrase})
    word_ids = _lookup_ids(pc.utf8_lower(left_trimmed), pa.array(cue_vocab))[split.ids]
    cues = np.zeros(len(word_ids), np.int64)
    candidates = np.flatnonzero(word_ids[:-1]) + 1
    for cue_id, phrase in enumerate(phrases, 1):
        positions = candidates[
            candidates - len(phrase) >= split.offsets[split.rows[candidates]]
        ]
        for lookback, word in enumerate(reversed(phrase), 1):
            positions = positions[
                word_ids[positions - lookback] == cue_vocab.index(word) + 1
            ]
        cues[positions] = cue_id
    return cues


def _similarity_key_ids(words: pa.Array) -> pa.Array:
    """Dictionary-encode each distinct word's :func:`_similarity_keys`. Most are alphabetic and their own key."""
    is_own_key = pc.and_(pc.utf8_is_alpha(words), pc.greater(pc.utf8_length(words), 1))
    alpha_indices = np.flatnonzero(is_own_key)
    other_indices = np.flatnonzero(pc.invert(is_own_key))
    derived_keys = pa.array(
        [_similarity_keys(word) for word in words.take(other_indices).to_pylist()],
        pa.list_(words.type),
    )
    key_ids = (
        pa.concat_arrays([words.take(alpha_indices), derived_keys.values])
        .dictionary_encode()
        .indices
    )
    offsets = np.append(
        np.arange(len(alpha_indices)),
        len(alpha_indices) + derived_keys.offsets.to_numpy(),
    )
    return lists(offsets, key_ids).take(
        np.argsort(np.append(alpha_indices, other_indices), kind="stable")
    )


def _similarity_keys(word: str) -> list[str]:
    """Return the keys used to match a word with related mentions."""
    if word.isalpha():
        return [word] if len(word) > 1 else []
    local_part = word.partition("@")[0]
    if parts := re.findall(r"[^\W\d_]{2,}", local_part):
        return list(dict.fromkeys([local_part, *parts]))
    digits = re.sub(r"\D", "", local_part)
    # In scripts that write vowels as combining marks, a word may have no two consecutive letters.
    if not (digits or local_part.isascii()) and len(local_part) > 1:
        return [local_part]
    return [digits[-4:]] if len(digits) >= 4 else []


def _shape_ids(words: pa.Array) -> np.ndarray:
    """Return the 1-based index of each word's first match in ``_SHAPE_PATTERNS``, or 0 for a plain word."""
    shapes = np.zeros(len(words), np.int64)
    pending = np.flatnonzero(pc.match_substring_regex(words, _PII_CANDIDATE_PATTERN))
    for shape_id, pattern in enumerate(_SHAPE_PATTERNS, 1):
        is_match = pc.match_substring_regex(words.take(pending), pattern).to_numpy(
            zero_copy_only=False
        )
        shapes[pending[is_match]], pending = shape_id, pending[~is_match]
    return shapes


def _lookup_ids(values: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return the 1-based index of each value in ``vocab``, or 0 if it is missing."""
    return pc.index_in(values, vocab.cast(values.type)).fill_null(-1).to_numpy() + 1
