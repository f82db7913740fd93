"""Language identification by cross-parsing entropy.

Each language has a suffix automaton built from a sample of its text. A document is split into the
longest phrases that each sample contains. A phrase costs the logarithm of the sample's length, to
correct for sample size, and the prediction is the language with the fewest bits per byte.

Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
Only the samples are shuffled; documents are scored in full, in one scan.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from turnout.llm.columns import sanitize_utf8, with_computed_columns
from turnout.llm.cross_parsing import SuffixAutomaton
from turnout.llm.sampling import oversampling_fraction, uniform
from turnout.llm.words import TextBatch
from turnout.sources.tables import create_literal_df

UNDETERMINED = "und"

PASSAGE_CHARS = 256

_LETTER_PATTERN = r"\p{L}"
_END_OF_TEXT = 0
_SLICE_BYTES = 2**22


def fit_languages(
    labelled_df: DataFrame,
    max_docs: int = 512,
    max_passages: int = 256,
    max_languages: int = 256,
) -> dict[str, SuffixAutomaton]:
    """Fit a suffix automaton for each non-null `lang`, ignoring rows whose `text` has no letters.

    A language is fitted on at most `max_passages` distinct passages of `PASSAGE_CHARS` characters,
    drawn evenly from a seeded sample of at most `max_docs` of its distinct texts. With the defaults
    its automaton takes about 2 MB. Every task receives all automata, so more than `max_languages`
    distinct labels raises a ValueError.
    """
    texts_df = labelled_df.select(
        col("lang").cast("string"), sanitize_utf8().alias("text")
    )
    texts_df = texts_df.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    counts = (
        texts_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"The labels name more than max_languages={max_languages} languages"
        )
    rates = [(lang, oversampling_fraction(max_docs, count)) for lang, count in counts]
    rates = broadcast(
        create_literal_df(texts_df.sparkSession, rates, "lang string, rate double")
    )
    sampled_df = (
        texts_df.join(rates, "lang").where(uniform("text") < col("rate")).drop("rate")
    )

    # Select passages round-robin across texts so that long texts do not dominate the sample.
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    shuffled = sort_array(
        transform(chunks, lambda p: struct(xxhash64(p), p.alias("text")))
    )
    passages_df = (
        _limit_per_language(sampled_df.distinct(), max_docs)
        .select("lang", posexplode(F.slice(shuffled["text"], 1, max_passages)))
        .groupBy("lang", col("col").alias("text"))
        .agg(F.min("pos").alias("round"))
    )

    def build_automaton(sample: pa.Table) -> pa.Table:
        stream, _ = _normalize_texts(
            pa.array([" ".join(sorted(sample["text"].to_pylist()))])
        )
        automaton = SuffixAutomaton.build(stream[:-1].tobytes())
        fields = {name: [value] for name, value in automaton._asdict().items()}
        return pa.table({"lang": sample["lang"][:1], **fields})

    array_fields = SuffixAutomaton._fields[1:]
    schema = "lang string, sample_bytes long, " + ", ".join(
        f"{name} array<int>" for name in array_fields
    )
    automata_df = (
        _limit_per_language(passages_df, max_passages, "round")
        .groupBy("lang")
        .applyInArrow(build_automaton, schema)
    )
    automaton_rows = automata_df.toArrow().to_pandas().itertuples(index=False)
    return {lang: SuffixAutomaton(*fields) for lang, *fields in automaton_rows}


def identify_languages(
    docs_df: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Add `lang_pred`, its `bits_per_byte`, and a `score` from 0 to 1.

    The score is the fraction of bits that the predicted language saves over the runner-up: 0 for a
    tie, which is broken by name, and 1 if there is no other language. A text that is null or has no
    letters gets `und`, with score 0 and null bits, as does every text if there are no automata.
    Long texts are parsed in full, and identical texts get identical results. Existing columns with
    the output names are overwritten. Empty input returns an empty result.
    """
    automata = dict(sorted(automata.items()))
    languages = np.array([*automata, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> dict[str, object]:
        is_scorable = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        is_scorable = is_scorable.to_numpy(zero_copy_only=False) & bool(automata)
        entropies = np.vstack(
            [*cross_entropies(texts, automata), np.full((2, len(texts)), np.inf)]
        )
        best, runner_up = np.sort(entropies, axis=0)[:2]
        return {
            "lang_pred": languages[np.where(is_scorable, entropies.argmin(axis=0), -1)],
            "score": 1
            - np.divide(best, runner_up, out=np.ones(len(texts)), where=is_scorable),
            "bits_per_byte": pa.array(best, mask=~is_scorable),
        }

    schema = "lang_pred string, score double, bits_per_byte double"
    return with_computed_columns(
        docs_df, sanitize_utf8(), predict_batch, schema, _SLICE_BYTES
    )


def cross_entropies(
    texts: pa.Array, automata: Mapping[str, SuffixAutomaton]
) -> list[np.ndarray]:
    """Return each text's cross-entropy under each language, in bits per byte."""
    stream, offsets = _normalize_texts(texts)
    lengths = np.maximum(np.diff(offsets) - 1, 1)
    entropies = []
    for automaton in automata.values():
        phrase_counts = (
            np.add.reduceat(
                automaton.phrase_starts(stream), offsets[:-1], dtype=np.int32
            )
            - 1
        )
        entropies.append(
            phrase_counts * np.log2(automaton.sample_bytes + 256) / lengths
        )
    return entropies


def _limit_per_language(df: DataFrame, limit: int, *order_cols: str) -> DataFrame:
    """Keep the first `limit` rows per language, ordered by `order_cols` and then by text hash."""
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(*order_cols, uniform("text"))
    )
    return (
        df.withColumn("place", row_number)
        .where(col("place") <= limit)
        .select("lang", "text")
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as bytes, each ending in `_END_OF_TEXT`, and their offsets."""
    lowercased = TextBatch(pc.utf8_lower(texts))
    data = lowercased.data
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    stream = np.where(is_letter, data, np.uint8(ord(" ")))
    stream[lowercased.bounds[1:] - 1] = _END_OF_TEXT
    stream = stream[is_letter | np.roll(is_letter, 1) | (stream == _END_OF_TEXT)]
    return stream, np.concatenate([[0], np.flatnonzero(stream == _END_OF_TEXT) + 1])
