"""Scoring how predictable each document is, by a context-mixing model and a unigram baseline.

Both learn from all of their training documents. The mixer's prediction depends only on a six-byte gram,
so training counts the grams and then works through the distinct ones, and scoring computes each distinct
gram's cost once. The counts of contexts and of words stay tables, which grow with the corpus: only the most
frequent grams and words are sent to the tasks, and the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    runs,
    segment_sum,
    to_list_array,
)
from formbook.llm.context_mixing import (
    END,
    ORDERS,
    ContextMixer,
    OnlineLearner,
    SuffixCounts,
    extract_ngrams,
    suffix_keys,
)
from formbook.llm.exchange import rebatch
from formbook.llm.frames import (
    Columns,
    with_computed_columns,
    map_blocks,
    numbers,
    store,
    utf8_bytes,
)
from formbook.llm.hashing import mix, rolling_hashes
from formbook.llm.texts import TextBatch
from formbook.operators.joins import salted_lookup, union_all

SMOOTHING = 0.1

_END_TOKEN = bytes([END])
_MAX_FREQUENT_WORD_LENGTH = 64
_GRAMS_PER_SHARE = 100_000
_COST_CACHE_BITS = 21


class ContextTable(NamedTuple):
    """The counts of every context. A task is handed the rows that its grams need, and never the whole table."""

    rows: DataFrame
    """``context`` and its ``followers``: for each byte seen after it, 256 times the count plus the byte."""

    def bit_counts(self, grams: np.ndarray) -> np.ndarray:
        """Fetch the counts for a few grams. A table of grams goes through :meth:`map_shares`."""
        contexts = np.unique(
            [suffix_keys(grams, order) >> 8 for order in range(ORDERS)]
        )
        wanted = F.broadcast(
            self.rows.sparkSession.createDataFrame(pa.table({"context": contexts}))
        )
        return _to_suffix_counts(
            self.rows.join(wanted, "context", "left_semi").toArrow()
        ).bit_counts(grams)

    def map_shares(
        self,
        grams: DataFrame,
        work: Callable[[pa.Table, SuffixCounts], Columns],
        result: str,
    ) -> DataFrame:
        """Run ``work`` on each share of the stored, distinct ``grams``, with the counts of all of their contexts."""
        shares = 1 + grams.count() // _GRAMS_PER_SHARE
        # Grams that differ only in their first and last byte, 65,536 at most, need mostly the same rows.
        dealt = grams.withColumn(
            "share",
            F.pmod(F.xxhash64(_context_key(ORDERS - 2)), F.lit(shares)).cast("int"),
        )
        needed = dealt.select(
            "share",
            F.explode(F.array(*map(_context_key, range(ORDERS)))).alias("context"),
        ).distinct()
        both = dealt.unionByName(
            needed.join(self.rows.hint("merge"), "context"), allowMissingColumns=True
        )

        def on_share(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            if batches := list(blocks):
                share = pa.Table.from_batches(batches)
                is_gram = share["gram"].is_valid()
                yield work(
                    share.filter(is_gram),
                    _to_suffix_counts(share.filter(pc.invert(is_gram))),
                )

        return map_blocks(
            both.repartitionById(shares, "share").drop("share"), on_share, result
        )


class LanguageModel(NamedTuple):
    mixer: ContextMixer
    """Its ``table`` is a :class:`ContextTable`."""
    gram_counts: DataFrame
    word_counts: DataFrame
    """``token`` and ``count``, with a line feed as the token that ends every text."""
    tokens: int
    distinct_tokens: int


def train_language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Learn from every text. Every context and every word keeps its exact counts, however many there are.

    A null text is empty, and repeated rows count each time. Without any rows, the mixer gives every byte
    the same chance. The model does not depend on how the input is partitioned.
    """
    texts = docs.select(utf8_bytes(text_column).alias("text"))
    words = store(
        _sum_counts(map_blocks(texts, _count_words, "token binary, count long")),
        "word-counts",
    )
    tokens, distinct_tokens = words.agg(F.sum("count"), F.count("*")).first()

    grams = store(
        _sum_counts(map_blocks(texts, _count_grams, "gram long, count long")),
        "gram-counts",
    )
    return LanguageModel(
        _train_mixer(grams, _count_contexts(grams)),
        grams,
        words,
        tokens or 0,
        distinct_tokens,
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    frequent_words: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent_grams: int = 2_000_000,
) -> DataFrame:
    """The id of every row and these scores, and no other column.

    - ``score`` is the mixer's log10 probability of the text's lower-cased words, joined by spaces and ended,
      and ``bits_per_byte`` is the same as a compression rate.
    - ``base_score`` is the log10 probability of its ``n_tokens`` tokens (the words and one end) by their
      smoothed counts among the ``train_tokens``. ``n_known`` of them were seen in training.

    Null and empty texts are just the end. Every row is scored on its own, whatever its id. At most
    ``frequent_words`` words and ``frequent_grams`` grams are looked up without a join; this changes no result.
    """
    common = store(
        _select_most_frequent(model.gram_counts, frequent_grams).select("gram"),
        "frequent-grams",
    )
    common_grams, common_costs = numbers(
        _compute_gram_costs(common, model.mixer).toArrow().sort_by("gram"),
        "gram",
        "cost",
    )
    short_words = model.word_counts.where(
        F.length("token") <= _MAX_FREQUENT_WORD_LENGTH
    )
    frequent = _select_most_frequent(short_words, frequent_words).toArrow()
    frequent_tokens = frequent["token"].combine_chunks().cast(pa.large_binary())
    frequent_counts = frequent["count"]
    log_counts = np.log10(frequent_counts.to_numpy() + SMOOTHING)
    (ends,) = (
        model.word_counts.where(F.col("token") == _END_TOKEN)
        .agg(F.zeroifnull(F.sum("count")))
        .first()
    )

    def work(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        costs = _CostCache(common_grams, common_costs)
        for block in blocks:
            texts = TextBatch.of(block["text"])
            bits, n_bytes, rare_grams = _score_frequent_grams(texts, costs)
            words = texts.lower_ascii().words()
            tokens = words.to_arrow()
            places = pc.index_in(tokens, frequent_tokens)
            is_rare = places.is_null().to_numpy(zero_copy_only=False)
            rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
            yield {
                "bits": bits,
                "n_bytes": n_bytes,
                "rare_grams": rare_grams,
                "n_tokens": words.per_text + 1,
                "log_counts": segment_sum(
                    log_counts[places.drop_null()], words.offsets - rare_offsets, float
                ),
                "rare": to_list_array(tokens.filter(is_rare), rare_offsets),
            }

    texts = docs.select(
        F.col(id_column).alias("doc"), utf8_bytes(text_column).alias("text")
    )
    added = "bits double, n_bytes long, rare_grams array<long>, n_tokens long, log_counts double, rare array<binary>"
    partial = with_computed_columns(texts, work, added, text=F.col("text")).drop("text")
    partial = store(
        partial.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        ),
        "scores",
    )

    rare_tokens = partial.select("row", F.explode("rare").alias("token"))
    rare = (
        salted_lookup(rare_tokens, model.word_counts, ["token"], F.col("row"))
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("rare_logs"),
        )
    )
    occurrences = partial.select("row", F.explode("rare_grams").alias("gram"))
    rare_costs = _compute_gram_costs(
        store(occurrences.select("gram").distinct(), "rare-grams"), model.mixer
    )
    priced = salted_lookup(
        occurrences, store(rare_costs, "gram-costs"), ["gram"], F.col("row")
    )
    rare_bits = store(
        priced.groupBy("row").agg(F.sum("cost").alias("rare_bits")), "rare-bits"
    )
    all_bits = F.col("bits") + F.zeroifnull("rare_bits")
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    all_logs = (
        F.col("log_counts") + F.zeroifnull("rare_logs") + math.log10(ends + SMOOTHING)
    )
    joined = partial.join(rare, "row", "left").join(rare_bits, "row", "left")
    return joined.select(
        F.col("doc").alias(id_column),
        "n_tokens",
        (
            F.col("n_tokens")
            - F.col("n_rare")
            + F.zeroifnull("rare_known")
            - int(ends == 0)
        ).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (all_logs - F.col("n_tokens") * log_total).alias("base_score"),
        (-all_bits * math.log10(2)).alias("score"),
        (all_bits / F.col("n_bytes")).alias("bits_per_byte"),
    )


class _CostCache:
    """The code lengths of some sorted grams, and NaN for any other. Recent ones are in a direct-mapped table."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self._listed_grams = grams
        self._listed_costs = costs
        self._grams = np.full(1 << _COST_CACHE_BITS, -1)
        self._costs = np.zeros(1 << _COST_CACHE_BITS)

    def of(self, grams: np.ndarray) -> np.ndarray:
        slots = self._slots(grams)
        costs = self._costs[slots]
        missed = np.flatnonzero(self._grams[slots] != grams)
        unknown, which = np.unique(grams[missed], return_inverse=True)
        computed = self._search(unknown)
        costs[missed] = computed[which]
        slots, winners = np.unique(self._slots(unknown), return_index=True)
        self._grams[slots], self._costs[slots] = unknown[winners], computed[winners]
        return costs

    def _search(self, grams: np.ndarray) -> np.ndarray:
        if not len(self._listed_grams):
            return np.full(len(grams), np.nan)
        places = np.searchsorted(self._listed_grams[:-1], grams)
        return np.where(
            self._listed_grams[places] == grams, self._listed_costs[places], np.nan
        )

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (rolling_hashes(grams, 1) >> 64 - _COST_CACHE_BITS).view(np.int64)


def _score_frequent_grams(
    texts: TextBatch, costs: _CostCache
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each text: the bits of its frequent grams, its number of grams, and the grams that remain to be joined."""
    bits = np.zeros(texts.count)
    n_bytes = np.zeros(texts.count, np.int64)
    rare = []
    rare_offsets = np.zeros(texts.count + 1, np.int64)
    for grams, offsets in extract_ngrams(texts):
        found = costs.of(grams)
        missing = np.flatnonzero(np.isnan(found))
        found[missing] = 0
        bits += segment_sum(found, offsets, float)
        n_bytes += np.diff(offsets)
        rare.append(grams[missing])
        rare_offsets += np.searchsorted(missing, offsets)
    return bits, n_bytes, to_list_array(np.concatenate(rare), rare_offsets)


def _compute_gram_costs(grams: DataFrame, mixer: ContextMixer) -> DataFrame:
    table, weights, refinements = mixer

    def price(share: pa.Table, counts: SuffixCounts) -> Columns:
        own = np.sort(share["gram"].to_numpy())
        return {
            "gram": own,
            "cost": ContextMixer(counts, weights, refinements).code_lengths(own),
        }

    return table.map_shares(grams, price, "gram long, cost double")


def _select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows. A histogram sets the cut-off, so no task has to merge every partition's best."""
    level = F.floor(16 * F.log2("count")).alias("level")
    levels, rows = numbers(
        counts.groupBy(level).count().toArrow().sort_by([("level", "descending")]),
        "level",
        "count",
    )
    return counts.where(level > int(levels[np.cumsum(rows) > limit].max(initial=-1)))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.columns[0]).agg(F.sum("count").alias("count"))


def _count_words(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        words = TextBatch.of(block["text"]).lower_ascii().words().to_arrow()
        ends = pa.repeat(pa.scalar(_END_TOKEN, words.type), len(block))
        return pa.RecordBatch.from_struct_array(
            pa.concat_arrays([words, ends]).value_counts()
        )

    for counts in rebatch(map(count, blocks)):
        tokens = counts["values"].dictionary_encode()
        yield {
            "token": tokens.dictionary,
            "count": np.bincount(tokens.indices, counts["counts"]).astype(np.int64),
        }


def _count_grams(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (
        grams
        for block in blocks
        for grams, _ in extract_ngrams(TextBatch.of(block["text"]))
    )
    counted = (np.unique(grams, return_counts=True) for grams in parts)
    for counts in rebatch(
        (pa.record_batch(list(pair), ["gram", "count"]) for pair in counted), 32 * 2**20
    ):
        yield dict(
            zip(counts.schema.names, _sum_by_key(*numbers(counts, "gram", "count")))
        )


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys)
    starts, sizes = runs(keys[order])
    return [
        keys[order[starts]],
        *(segment_sum(column[order], lengths_to_offsets(sizes)) for column in columns),
    ]


def _suffix_key(column: str, order: int) -> Column:
    """As :func:`suffix_keys`, of a gram or of a longer suffix."""
    marker = 256 ** (order + 1)
    return F.col(column).bitwiseAND(marker - 1).bitwiseOR(marker)


def _context_key(order: int) -> Column:
    return F.shiftright(_suffix_key("gram", order), 8)


def _count_contexts(grams: DataFrame) -> ContextTable:
    """How often each byte follows each context. Every order is summed from the next longer one."""
    orders = [grams.select(_suffix_key("gram", ORDERS - 1).alias("suffix"), "count")]
    for order in reversed(range(ORDERS - 1)):
        orders.append(
            _sum_counts(
                orders[-1].select(_suffix_key("suffix", order).alias("suffix"), "count")
            )
        )
    followers = F.collect_list(256 * F.col("count") + F.col("suffix") % 256).alias(
        "followers"
    )
    rows = (
        union_all(orders)
        .groupBy(F.shiftright("suffix", 8).alias("context"))
        .agg(followers)
    )
    return ContextTable(store(rows, "context-counts"))


def _to_suffix_counts(rows: pa.Table) -> SuffixCounts:
    followers, per_context = from_list_array(rows["followers"].combine_chunks())
    packed = followers.to_numpy()
    return SuffixCounts(
        np.repeat(rows["context"].to_numpy(), per_context) << 8 | packed & 0xFF,
        packed >> 8,
    )


def _train_mixer(grams: DataFrame, table: ContextTable) -> ContextMixer:
    """Each task learns online from its share of the grams; the results are averaged by how much each saw."""

    def learn(share: pa.Table, counts: SuffixCounts) -> Columns:
        own, repeats = numbers(share, "gram", "count")
        # A fixed random order, but grams that differ only in their last byte together.
        order = np.lexsort((own, mix(own >> 8)))
        learner = OnlineLearner(counts)
        learner.learn(own[order], repeats[order])
        per_gate = np.repeat(np.trace(learner.gate_curvature, axis1=1, axis2=2), ORDERS)
        values = np.append(learner.model.weights, learner.model.refinements)
        return {
            "place": np.arange(len(values)),
            "value": values,
            "trust": np.append(per_gate, learner.map_curvature),
        }

    averaged = (
        table.map_shares(grams, learn, "place int, value double, trust double")
        .groupBy("place")
        .agg(F.expr("SUM(value * trust) / SUM(trust) AS value"))
    )
    start = ContextMixer.untrained(table)
    (values,) = numbers(averaged.toArrow().sort_by("place"), "value")
    if not len(values):
        return start
    return ContextMixer(
        table,
        values[: start.weights.size].reshape(-1, ORDERS),
        values[start.weights.size :],
    )
