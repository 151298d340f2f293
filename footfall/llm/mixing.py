"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

A document's expected copy count is its source's target / source size. A prefix sum of these
counts, shifted by one random offset per source, assigns each document an interval. The document
is emitted once per integer that its interval crosses. Documents are sorted by size, so short and
long ones are sampled evenly and a source misses its target by less than its longest document.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import doc_id, replicate_rows, row_hash, text_or_empty
from footfall.llm.prefix_sums import with_prefix_sums
from footfall.llm.skew import join_broadcast_or_salted
from footfall.runtime.scratch import materialize

# Weights by source name (0 if unlisted), or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copy counts use fixed-point arithmetic, so their sums don't depend on summation order.
_UNITS_PER_COPY = 10**12


def plan_mix(
    docs: DataFrame, weights: Weights, volume: float, max_copies: float, seed: int = 0
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of `volume` times the corpus word count is split across sources by `weights`. Each source is
    capped at `max_copies` times its own word count, and any excess is redistributed to the others by weight.

    Returns `doc_id`, `size` in words, `source_size`, `target` (for the source), `taken` (words across
    all copies), `copies`, `source` and `row_hash` for each row. The plan is deterministic for a given
    seed, regardless of partitioning.

    Null or empty text has size 0, and a source with no words gets no copies. Null counts as its own
    source. Ties in size are broken by hash. Duplicate rows count as separate documents, and
    doc_id may be null. Other columns are ignored. Empty input returns no rows.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        docs.select(
            doc_id(), F.col("source").cast("string"), word_count, row_hash(["source"])
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(
        _with_targets(_with_weights(sources, weights), volume, max_copies)
    )

    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    expected_copies = join_broadcast_or_salted(
        doc_sizes, targets, "source", "row_hash"
    ).withColumn("expected", _cast_to_units(sampling_rate * _UNITS_PER_COPY))
    cumulative = with_prefix_sums(
        expected_copies,
        ["source"],
        ["size", "row_hash", "doc_id"],
        before=F.col("expected"),
    )

    start = F.col("before") + F.pmod(
        F.xxhash64(F.lit(seed), "source"), F.lit(_UNITS_PER_COPY)
    )
    copies = F.call_function(
        "div",
        F.pmod(start, F.lit(_UNITS_PER_COPY)) + F.col("expected"),
        F.lit(_UNITS_PER_COPY),
    )
    plan = cumulative.withColumn("copies", copies).withColumn(
        "taken", F.col("copies") * F.col("size")
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "source",
        "row_hash",
    )


def mix_sources(
    docs: DataFrame, weights: Weights, volume: float, max_copies: float, seed: int = 0
) -> DataFrame:
    """Return the full rows of `docs`, replicated according to `plan_mix`, in pseudorandom order.

    When rows share a doc_id, source and text, all their copies come from one of those rows.
    """
    return replicate_rows(
        docs, plan_mix(docs, weights, volume, max_copies, seed), ["source"]
    )


def _cast_to_units(value: Column) -> Column:
    return value.cast("decimal(22, 0)")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights are needed, and none may be negative")
    if isinstance(weights, Mapping):
        map_entries = [
            (F.lit(name), F.lit(float(weight)))
            for name, weight in weights.items()
            if name is not None
        ]
        mapped_weight = F.create_map(*chain(*map_entries)).cast("map<string, double>")[
            F.col("source")
        ]
        weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
            F.zeroifnull(mapped_weight)
        )
        return sources.withColumn("weight", weight)
    ranked = with_prefix_sums(sources, [], [F.asc_nulls_last("source")], rank=F.lit(1))
    return ranked.withColumn(
        "weight", F.get(F.lit(values), (F.col("rank") % len(values)).cast("int"))
    )


def _with_targets(sources: DataFrame, volume: float, max_copies: float) -> DataFrame:
    """Allocate the word budget by water-filling: in proportion to weight, up to each source's cap.

    Sources saturate in order of cap / weight. Treating each prefix of that order as saturated gives a
    candidate rate of words per unit weight for the remaining sources. The true rate is the maximum of these.
    """
    sources = materialize(
        sources.withColumn("most", F.col("source_size") * float(max_copies))
    )
    (total_words,) = sources.agg(F.zeroifnull(F.sum("source_size"))).first()
    weighted = sources.filter("weight > 0")
    (total_capacity,) = weighted.agg(F.zeroifnull(F.sum("most"))).first()
    sort_order = [F.desc(F.col("most") / F.col("weight")), "source"]
    cumulative = with_prefix_sums(
        weighted, [], sort_order, open_limits=F.col("most"), open_weight=F.col("weight")
    )
    saturated_words = total_capacity - F.col("open_limits") - F.col("most")
    (words_per_weight,) = cumulative.agg(
        F.max(
            (volume * total_words - saturated_words)
            / (F.col("open_weight") + F.col("weight"))
        )
    ).first()
    return sources.select(
        "source",
        "source_size",
        F.least("most", F.col("weight") * (words_per_weight or 0.0)).alias("target"),
    )
