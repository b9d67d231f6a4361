"""Score documents with a log-bilinear language model trained on the corpus itself.

The network predicts symbols: each frequent word has its own symbol, and other words are grouped into suffix classes.
A token's probability is its symbol's probability times its share of that symbol's count, so the model is normalised
over the full vocabulary. The vocabulary stays in a DataFrame. The most frequent ("resident") words are broadcast to
tasks, and exact counts for all other words are looked up with a join.

A document's hash determines its training round, shard and sort order. Each shard trains a copy of the model, and
the copies are averaged after each round, so the result is independent of file layout and core count.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from coppice.llm.frames import (
    Batches,
    BroadcastModel,
    skew_join,
    materialize,
    sum_over_partitions,
)
from coppice.llm.log_bilinear import START_SYMBOL, LogBilinear, Predictor, trigrams
from coppice.llm.text import (
    CHUNK_BYTES,
    binary_array,
    map_texts,
    lengths_to_offsets,
    get_bytes_and_offsets,
    struct_array,
    slice_by_weight,
    split_words,
)

END = 1
FIRST_CLASS_SYMBOL = 2
SMOOTHING = 0.1
RESIDENT_WORD_BYTES = 32
STEP_TOKENS = 1 << 18

# Size of each training round, in sixteenths of the corpus. The short early rounds give all shards a common
# starting point, without which their embeddings could not be averaged.
ROUNDS = (1, 3, 12)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training settings.

    ``resident_words`` caps the number of word counts broadcast to tasks; it affects performance but not results.
    Each round uses one training shard per ``shard_tokens`` tokens.
    """

    frequent_words: int = 1536
    word_classes: int = 509
    dimensions: int = 16
    epochs: int = 1
    resident_words: int = 1 << 18
    shard_tokens: int = 4_000_000

    def __post_init__(self):
        if (
            self.n_symbols > 8192
            or self.word_classes < 1
            or self.resident_words < self.frequent_words
        ):
            raise ValueError(
                "a model has at most 8192 symbols, a word class, and all its frequent words resident"
            )

    @property
    def n_symbols(self) -> int:
        return FIRST_CLASS_SYMBOL + self.word_classes + self.frequent_words


def _get_suffix_class_symbols(words: pa.Array, size: LanguageModelConfig) -> np.ndarray:
    """Map each word to a class symbol by hashing its last two bytes."""
    data, offsets = get_bytes_and_offsets(words)
    suffixes = (
        data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.int32) << 8
        | data[offsets[1:] - 1]
    )
    return FIRST_CLASS_SYMBOL + suffixes * 7919 % 65537 % size.word_classes


def _count_words(size: LanguageModelConfig, batches: Batches) -> Batches:
    """Yield partial counts of lowercased words, representing the end-of-text token as an empty string."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        for chunk in slice_by_weight(
            pc.binary_length(texts).to_numpy(), 8 * CHUNK_BYTES
        ):
            words, counts = (
                split_words(pc.ascii_lower(texts[chunk])).items.value_counts().flatten()
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "symbol": _get_suffix_class_symbols(words, size),
                    "count": counts,
                }
            )
        yield pa.record_batch(
            {
                "word": pa.array([""], texts.type),
                "symbol": np.int32([END]),
                "count": [len(texts)],
            }
        )


def _select_top_words(counts_df: DataFrame, size: LanguageModelConfig) -> pa.Table:
    """Select the most frequent short words to broadcast, without sorting the full vocabulary.

    The result is ordered by descending count, then by word. Many words can tie at the cutoff count, so only
    those needed as symbols are included. The rest are looked up with a join.
    """
    short_words_df = counts_df.filter(
        octet_length("word").between(1, RESIDENT_WORD_BYTES)
    ).select("word", "symbol", "count")
    cutoff, n_selected = 0, 0
    # Safe to collect: n tokens produce fewer than sqrt(2 n) distinct counts.
    for count, n_words in sorted(
        short_words_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if n_selected + n_words > size.resident_words:
            cutoff = count
            break
        n_selected += n_words
    tied_df = (
        short_words_df.filter(col("count") == cutoff)
        .orderBy("word")
        .limit(max(size.frequent_words - n_selected, 0))
    )
    top_words = pa.concat_tables(
        [short_words_df.filter(col("count") > cutoff).toArrow(), tied_df.toArrow()]
    )
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


@dataclass(frozen=True)
class Lexicon:
    """The size-bounded, broadcast vocabulary: resident words and the smoothed count (``mass``) of each symbol."""

    size: LanguageModelConfig
    words: pa.Array
    counts: np.ndarray
    mass: np.ndarray
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(cls, counts_df: DataFrame, size: LanguageModelConfig) -> Lexicon:
        n_tokens, n_distinct = np.zeros((2, size.n_symbols), np.int64)
        for symbol, *totals in (
            counts_df.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
        ):
            n_tokens[symbol], n_distinct[symbol] = totals
        words, symbols, word_counts = (
            column.combine_chunks() for column in _select_top_words(counts_df, size)
        )
        first_word_symbol = FIRST_CLASS_SYMBOL + size.word_classes
        word_mass = word_counts.to_numpy()[: size.frequent_words] + SMOOTHING
        mass = (
            n_tokens
            + SMOOTHING * n_distinct
            - np.bincount(
                symbols.to_numpy()[: len(word_mass)], word_mass, size.n_symbols
            )
        )
        mass[first_word_symbol : first_word_symbol + len(word_mass)] = word_mass
        mass[
            FIRST_CLASS_SYMBOL:first_word_symbol
        ] += SMOOTHING  # Reserve mass for one out-of-vocabulary word per class
        mass[START_SYMBOL], mass[END] = 0, n_tokens[END] + SMOOTHING
        return cls(
            size,
            words.cast(pa.string()),
            word_counts.to_numpy(),
            mass,
            int(n_tokens.sum()),
            int(n_distinct.sum()),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as symbols, totals over its resident and end tokens, and non-resident ``other_words``."""
        words = split_words(pc.ascii_lower(texts))
        dict_array = words.items.dictionary_encode()
        ids = dict_array.indices.to_numpy()
        rank = pc.index_in(dict_array.dictionary, self.words).fill_null(-1).to_numpy()
        is_frequent = (rank >= 0) & (rank < self.size.frequent_words)
        word_symbols = FIRST_CLASS_SYMBOL + self.size.word_classes + rank
        symbols = np.where(
            is_frequent,
            word_symbols,
            _get_suffix_class_symbols(dict_array.dictionary, self.size),
        ).astype("<u2")[ids]
        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[rank]
        is_non_resident = (rank < 0)[ids]
        n_non_resident = np.bincount(words.owner[is_non_resident], minlength=len(texts))
        return struct_array(
            n_tokens=words.counts + 1,
            n_known=words.counts - n_non_resident + (self.n_tokens > 0),
            log_counts=np.bincount(words.owner, log_counts[ids], len(texts))
            + math.log10(self.mass[END]),
            symbols=binary_array(
                np.insert(symbols, np.cumsum(words.counts), END),
                lengths_to_offsets(words.counts + 1),
            ),
            other_words=pa.ListArray.from_arrays(
                lengths_to_offsets(n_non_resident), words.items.filter(is_non_resident)
            ),
        )


def _extract_trigrams(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(encoded)
    return trigrams(data.view("<u2"), offsets // 2), offsets // 2


def _split_batches_by_shard(batches: Batches) -> Batches:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["shard"].to_numpy(), prepend=-1))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _iter_training_steps(
    shard_batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield a shard's trigrams in chunks of ``STEP_TOKENS``, regardless of record batch boundaries."""
    buffer = np.zeros((3, 0), "<u2")
    for batch in shard_batches:
        for chunk in slice_by_weight(batch["n_tokens"].to_numpy(), STEP_TOKENS):
            buffer = np.hstack([buffer, _extract_trigrams(batch["symbols"][chunk])[0]])
            *full_steps, buffer = np.hsplit(
                buffer, range(STEP_TOKENS, buffer.shape[1], STEP_TOKENS)
            )
            yield from full_steps
    yield buffer


def _train_shards(
    start: BroadcastModel[LogBilinear], turn: int, batches: Batches
) -> np.ndarray:
    """Train a copy of the ``start`` model on each shard for round ``turn``.

    Return the token-weighted sum of the state deltas, with the total token count appended.
    """
    base_model = start.value
    sums = np.zeros(base_model.state.size + 1)
    for _, shard_batches in groupby(
        _split_batches_by_shard(batches), lambda batch: batch["shard"][0].as_py()
    ):
        model = LogBilinear(
            base_model.frequencies, base_model.dimensions, base_model.state
        )
        n_tokens = 0
        for examples in _iter_training_steps(shard_batches):
            model.train(
                examples, np.random.default_rng([turn, zlib.crc32(examples.tobytes())])
            )
            n_tokens += examples.shape[1]
        sums += np.append(model.state - base_model.state, 1.0) * n_tokens
    return sums


def _train(encoded: DataFrame, lexicon: Lexicon) -> Predictor:
    """Train on every training token once per epoch, averaging the shard models after each round."""
    model = LogBilinear(lexicon.mass / lexicon.mass.sum(), lexicon.size.dimensions)
    for round_index, sixteenths in enumerate(ROUNDS * lexicon.size.epochs):
        n_shards = max(
            1, math.ceil(lexicon.n_tokens * sixteenths / 16 / lexicon.size.shard_tokens)
        )
        round_df = encoded.filter(col("round") == round_index % len(ROUNDS))
        sharded_df = round_df.selectExpr(
            f"int(pmod(lot div 16, {n_shards})) AS shard", "lot", "n_tokens", "symbols"
        )
        sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
            "shard", "lot"
        )
        with BroadcastModel(encoded.sparkSession, model) as broadcast_model:
            sums = sum_over_partitions(
                sorted_df,
                partial(_train_shards, broadcast_model, round_index),
                model.state.size + 1,
            )
        model = LogBilinear(
            model.frequencies,
            model.dimensions,
            model.state.ravel() + sums[:-1] / max(sums[-1], 1),
        )
    return model.normalised()


def _sum_symbol_scores(
    predictor: BroadcastModel[Predictor], mass: np.ndarray
) -> Column:
    """Sum log10(symbol probability / symbol mass) per text. Adding the log word counts gives the final score."""

    def score_chunk(encoded: pa.Array) -> np.ndarray:
        examples, offsets = _extract_trigrams(encoded)
        steps = np.array_split(examples, examples.shape[1] // STEP_TOKENS + 1, axis=1)
        terms = np.concatenate(
            [
                predictor.value.log_probabilities(step) - np.log(mass[step[2]])
                for step in steps
            ]
        )
        return np.add.reduceat(terms, offsets[:-1]) / math.log(10)

    def score_batch(encoded: pa.Array) -> pa.Array:
        chunks = slice_by_weight(pc.binary_length(encoded).to_numpy(), STEP_TOKENS // 4)
        return pa.array(
            np.concatenate([score_chunk(encoded[chunk]) for chunk in chunks])
        )

    return arrow_udf(score_batch, "double")("symbols")


def _sum_non_resident_words(encoded: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Compute the same per-document totals for non-resident words as :meth:`Lexicon.encode` does for resident ones."""
    occurrences_df = encoded.select("row", explode("other_words").alias("word"))
    joined_df = skew_join(
        occurrences_df, counts_df.select("word", "count"), ["word"], "left"
    )
    log_counts = F.sum(log10(coalesce("count", lit(0)) + SMOOTHING))
    return joined_df.groupBy("row").agg(
        F.count("count").alias("other_known"), log_counts.alias("other_log_counts")
    )


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    size: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the documents that are not ``held_out`` and return the log10 probability of every document.

    Tokens are the ASCII-lowercased words plus one end token. The output columns are ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the model's ``score`` and
    ``perplexity``, and ``base_score``, a smoothed unigram baseline that the model should beat.

    Null or blank text is scored as a single end token. A null ``held_out`` is treated as true. Duplicate rows are
    each trained on and scored. With no training rows, all tokens are unknown but scores remain finite. Other
    columns are dropped, and empty input produces empty output. Texts are never truncated for training or scoring,
    and word count ties are broken by byte order. Input layout affects scores only through floating-point rounding.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        "doc_id",
        coalesce(held_out, lit(True)).alias("held_out"),
        col("text").cast("string"),
    )
    train_df = texts_df.filter("NOT held_out").select("text")
    partial_counts_df = train_df.mapInArrow(
        partial(_count_words, size), "word string, symbol int, count long"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("word", "symbol").agg(F.sum("count").alias("count"))
    )
    lexicon = Lexicon.of(counts_df, size)

    broadcast_lexicon = BroadcastModel(spark, lexicon)
    schema = "n_tokens long, n_known long, log_counts double, symbols binary, other_words array<string>"
    tokens = map_texts(
        lambda chunk: broadcast_lexicon.value.encode(chunk),
        schema,
        chunk_bytes=4 * CHUNK_BYTES,
    )
    tokens_df = texts_df.select("doc_id", "held_out", tokens.alias("tokens")).select(
        "doc_id", "held_out", "tokens.*"
    )
    keyed_df = tokens_df.withColumns(
        {"row": monotonically_increasing_id(), "lot": xxhash64("doc_id", "symbols")}
    )
    round_index = lit(np.repeat(range(len(ROUNDS)), ROUNDS).tolist())[
        expr("int(pmod(lot, 16))")
    ]
    encoded_df = materialize(
        keyed_df.withColumn("round", when(col("held_out"), -1).otherwise(round_index)),
        folders=["round"],
    )

    predictor = BroadcastModel(spark, _train(encoded_df, lexicon))
    scored_df = encoded_df.withColumn(
        "symbol_score", _sum_symbol_scores(predictor, lexicon.mass)
    )
    joined_df = scored_df.join(
        _sum_non_resident_words(encoded_df, counts_df), "row", "left"
    ).fillna(0, ["other_known", "other_log_counts"])
    log_counts = col("log_counts") + col("other_log_counts")
    log_total = math.log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + 1))
    return joined_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + col("other_known")).alias("n_known"),
        lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("symbol_score")).alias("score"),
    ).withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
