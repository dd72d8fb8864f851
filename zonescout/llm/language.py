"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training text. The
phrase count times the log of the training text's length estimates the bits needed to encode the
text in that language, and the language with the lowest cost is predicted. A suffix automaton of the
training text finds the phrases in one transition per byte.

Texts are normalized to lowercase letters and single spaces. The full text is parsed, in segments
that are processed in vectorized batches, so no phrase crosses a segment boundary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonescout.functions.columns import ColumnOrName, as_column
from zonescout.llm.arrays import ByteChunks, slice_by_bytes
from zonescout.llm.expressions import letters_only
from zonescout.llm.sampling import sample_texts

UNDETERMINED = "und"

_SEGMENT_LENGTH = 256
_SEGMENTS_PER_STEP = 16_384
_SLICE_BYTES = 8_000_000
_EXCERPT_CHARACTERS = 2_000


class SuffixAutomaton(NamedTuple):
    """Edge list of a text's suffix automaton, which can read every substring from state 0."""

    text_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Self:
        """Build the automaton incrementally, one byte at a time (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for byte in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if max_length[target] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(len(text), *np.array(edges, dtype=np.int32).reshape(-1, 3).T)

    def count_phrases(self, segments: ByteChunks) -> np.ndarray:
        """Count the phrases in each segment's greedy parse. An unknown byte is its own phrase."""
        byte_to_column, table = self._steps()
        phrase_counts = np.empty(len(segments.owner), dtype=np.int64)
        for batch in segments.batches(_SEGMENTS_PER_STEP):
            columns = byte_to_column.take(np.ascontiguousarray(segments.rows(batch).T))
            state = np.full(
                columns.shape[1], table.size - table.shape[1], dtype=np.int32
            )
            count = np.zeros(columns.shape[1], dtype=np.int32)
            for column in columns:
                transition = table.take(state + column)
                count += transition & 1
                state = transition >> 1
            phrase_counts[batch] = count
        return phrase_counts

    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column mapping and the dense transition table.

        Each entry is twice the next row's offset, plus 1 if a new phrase starts. The last row is a
        state in which no phrase can be extended, and the last two columns are for unknown bytes and
        padding. The table is far larger than the edge list, so it is not cached.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        byte_to_column = np.full(ByteChunks.PADDING + 1, len(alphabet), dtype=np.int32)
        byte_to_column[alphabet], byte_to_column[ByteChunks.PADDING] = (
            np.arange(len(alphabet)),
            len(alphabet) + 1,
        )
        fail_state = self.targets.max(initial=0) + 1
        width = len(alphabet) + 2

        restart_row = np.full(width, 2 * width * fail_state + 1, dtype=np.int32)
        is_root_edge = self.sources == 0
        restart_row[byte_to_column[self.symbols[is_root_edge]]] = (
            2 * width * self.targets[is_root_edge] + 1
        )
        restart_row[-1] -= 1
        table = np.tile(restart_row, (fail_state + 1, 1))
        table[self.sources, byte_to_column[self.symbols]] = 2 * width * self.targets
        return byte_to_column, table


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with one suffix automaton per language, broadcast as plain tuples by language."""

    automata: Broadcast

    @classmethod
    def fit(
        cls, docs: DataFrame, per_language: int = 200, max_training_bytes: int = 64_000
    ) -> Self:
        """Train on ``text`` and ``lang``, skipping rows with no id, no language or no letters.

        Each language's training text has at most ``max_training_bytes``, excerpted from a sample of
        at most ``per_language`` documents. Its automaton takes up to 36 times as many bytes.
        """
        docs = docs.filter(_has_letter("text")).selectExpr(
            "doc_id", "text", "lang AS label"
        )
        sample = sample_texts(docs, docs.select("doc_id", "label"), per_language)
        sample = sample.withColumn("text", letters_only("text"))
        max_offset = F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(0))
        start = (1 + F.pmod(F.xxhash64("text"), max_offset + 1)).cast("int")
        excerpts = sample.withColumn(
            "text", F.substring("text", start, _EXCERPT_CHARACTERS)
        )

        def build_automaton(group: pa.Table) -> pa.Table:
            automaton = SuffixAutomaton.of(
                _build_training_text(group["text"].to_pylist(), max_training_bytes)
            )
            edge_columns = {
                name: [array.tobytes()]
                for name, array in [*automaton._asdict().items()][1:]
            }
            return pa.table(
                {
                    "label": group["label"][:1],
                    "bytes": [automaton.text_bytes],
                    **edge_columns,
                }
            )

        automata_df = excerpts.groupBy("label").applyInArrow(
            build_automaton,
            "label string, bytes long, sources binary, symbols binary, targets binary",
        )
        automata = {
            label: (
                text_bytes,
                *(np.frombuffer(buffer, np.int32) for buffer in buffers),
            )
            for label, text_bytes, *buffers in sorted(automata_df.collect())
        }
        return cls(docs.sparkSession.sparkContext.broadcast(automata))

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang`` (ties broken alphabetically) and ``score`` from 0 to 1.

        Returns 'und' and 0 if the text is null or has no letters, or if the model has no languages.
        """
        automata = self.automata

        @F.arrow_udf("struct<lang: string, score: double>")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            automata_by_lang = {
                lang: SuffixAutomaton(*fields)
                for lang, fields in automata.value.items()
            }
            for texts in batches:
                chunks = slice_by_bytes(texts, _SLICE_BYTES)
                yield pa.concat_arrays(
                    [_identify_languages(chunk, automata_by_lang) for chunk in chunks]
                )

        return identify(F.when(_has_letter(text), letters_only(text)).otherwise(""))


def _has_letter(text: ColumnOrName) -> Column:
    return as_column(text).rlike(r"\p{L}")


def _build_training_text(excerpts: list[str], max_bytes: int) -> bytes:
    """Concatenate the distinct excerpts, truncating the longer ones evenly to fit ``max_bytes``."""
    parts = []
    remaining = sorted(
        {excerpt.encode() for excerpt in excerpts}, key=lambda x: (-len(x), x)
    )
    while remaining:
        byte_budget = max_bytes // len(remaining)
        parts.append((remaining.pop() + b" ")[:byte_budget])
        max_bytes -= len(parts[-1])
    return b"".join(parts)


def _identify_languages(
    texts: pa.Array, automata: dict[str, SuffixAutomaton]
) -> pa.StructArray:
    segments = ByteChunks(texts, _SEGMENT_LENGTH, _SEGMENT_LENGTH)
    best_index = np.full(len(texts), len(automata))
    score = np.zeros(len(texts))
    if automata:
        phrase_bits = np.array(
            [[math.log2(1 + automaton.text_bytes)] for automaton in automata.values()]
        )
        counts = (automaton.count_phrases(segments) for automaton in automata.values())
        bits = phrase_bits * [
            np.bincount(segments.owner, count, len(texts)) for count in counts
        ]
        has_text = bits[0] > 0
        # Each extra phrase relative to the best language halves a language's odds.
        odds = np.exp2((bits.min(axis=0) - bits) / phrase_bits.mean())
        best_index[has_text] = bits.argmin(axis=0)[has_text]
        score[has_text] = 1 / odds.sum(axis=0)[has_text]
    languages = pa.array([*automata, UNDETERMINED]).take(best_index)
    return pa.StructArray.from_arrays([languages, score], ["lang", "score"])
