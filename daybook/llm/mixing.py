"""Mix sources to target weights, with Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its word count, every document is included once. The remaining
0.4 is a fixed-size sample: documents are ranked by their random odds divided by their inclusion
odds, and the lowest ranks are selected.

A fixed number of documents has a predictable word count only if their lengths are similar, so
sampling is stratified by length, and each stratum's rounding remainder carries over to the next
shorter one. This preserves each source's length distribution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_arrays,
    nanvl,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
)

from daybook.llm.frames import join_salted, pack_rows, salt_groups, uniform
from daybook.llm.texts import map_texts, utf8_bytes
from daybook.operators.skew import rank_in_bands
from daybook.tasks import register_module_by_value
from daybook.workspace import scratch, stage

register_module_by_value(__name__)

Weights = Mapping[str | None, float] | Sequence[float]

_STRATUM_KEY = ["origin", "size_class"]
_CLASSES_PER_DOUBLING = 4
_EPSILON = 1e-12


@dataclass(frozen=True)
class Mixture:
    """Mixture configuration. Sizes are word counts, split on ASCII whitespace; null text is 0.

    ``weights`` is either a mapping by source, defaulting to 0, or a sequence cycled over the
    sources in code point order, nulls last. The total budget, ``share`` times the corpus size, is
    allocated by weight. Each source is capped at ``max_copies`` times its own size, and the excess
    is redistributed to the others. Within a length stratum, a document's sampling probability is
    proportional to the ``preference`` column, by default its size; null or negative counts as 0.
    """

    weights: Weights
    share: float = 1.0
    max_copies: int = 1
    preference: str | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document's number of ``copies``, words ``taken``, and source ``target``.

    Null is treated as its own source. Documents without words get no copies. The random draw
    depends only on doc_id, source, size and the seed, so it is deterministic and duplicate rows get
    the same result. Empty input yields no rows. Only doc_id, source, text and any preference column
    are read.
    """
    sized_docs = stage(_with_sizes(docs, mixture).drop("row"))
    return _with_copies(sized_docs, _build_strata(sized_docs, mixture)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "copies",
        "origin.source",
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate rows according to ``plan_mix``, adding or replacing a 1-based ``copy`` column.

    The texts are joined only to the table of per-source length strata, with hot keys salted.
    Empty input yields no rows.
    """
    sized_docs = _with_sizes(docs, mixture)
    with scratch() as keep:
        strata = keep(_build_strata(stage(sized_docs.drop("row")), mixture))
    selected = _with_copies(sized_docs, strata).filter("copies > 0")
    exploded = selected.select("row", explode(sequence(lit(1), "copies")).alias("copy"))
    return exploded.select(
        col("row").withField("copy", col("copy")).alias("it")
    ).select("it.*")


def _with_sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    source = col("source").cast("string")
    size = map_texts("text", _count_words, "long")
    raw_preference = (
        col(mixture.preference).try_cast("double") if mixture.preference else lit(None)
    )
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct(source.isNull().alias("is_null"), source.alias("source"))
    rows = pack_rows(
        docs, doc_id=col("doc_id"), origin=source_key, given=raw_preference, size=size
    )
    preference = nanvl("given", lit(0.0)) if mixture.preference else col("size")
    # Pass the size through a generator so that downstream filters don't recompute the word count.
    return rows.withColumn("size", explode(array("size"))).select(
        "row",
        "doc_id",
        "origin",
        "size",
        floor(log2(col("size") + 1) * _CLASSES_PER_DOUBLING).alias("size_class"),
        least(greatest(preference, lit(_EPSILON)), lit(1 / _EPSILON)).alias(
            "preference"
        ),
        uniform("doc_id", "origin", "size", lit(mixture.seed)).alias("lot"),
    )


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    after_boundary = np.append(True, is_space)
    after_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(after_boundary[:-1] & ~is_space), offsets)
    )


def _build_strata(sized_docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the guaranteed copies, sample size and rank cutoff per source and length stratum."""
    with scratch() as keep:
        stratum_stats = stage(
            sized_docs.groupBy(_STRATUM_KEY).agg(
                count("*").alias("documents"),
                F.sum("size").alias("words"),
                F.sum("preference").alias("preferences"),
                expr("sum(preference * size) / sum(preference)").alias(
                    "words_per_pick"
                ),
            )
        )
        sources = stratum_stats.groupBy("origin").agg(
            F.sum("words").alias("source_size")
        )
        targets = _with_targets(stage(_with_weights(sources, mixture.weights)), mixture)
        sample_sizes = _with_sample_sizes(stratum_stats, targets)
        strata = stage(salt_groups(sample_sizes, "documents", sized_docs.count()))
        return keep(
            strata.join(_find_rank_cutoffs(sized_docs, strata), _STRATUM_KEY, "left")
        )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        by_source = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(by_source)).cast("array<string>"), lit(list(by_source.values()))
        )
        weight = when(col("origin.is_null"), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map, col("origin.source"))
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ranges = stage(
        sources.repartitionByRange("origin").withColumn("range", spark_partition_id())
    )
    ranked = rank_in_bands(ranges, [], col("range"), ["origin"], "position")
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    weight = get(lit([float(value) for value in weights]), weight_index)
    return ranked.select("origin", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    capacity = col("source_size") * mixture.max_copies
    level = 0.0
    num_capped = None
    while True:
        has_capacity = col("weight") * level < capacity
        totals = sources.agg(
            count_if(~has_capacity).alias("used_up"),
            F.sum(when(has_capacity, col("weight"))).alias("open_weight"),
            (
                F.sum("source_size") * mixture.share
                - F.sum(when(has_capacity, 0).otherwise(capacity))
            ),
        ).first()
        if totals.used_up == num_capped or not totals.open_weight:
            return sources.withColumn("target", least(col("weight") * level, capacity))
        level = max(level, totals[2] / totals.open_weight)
        num_capped = totals.used_up


def _with_sample_sizes(stratum_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Split targets into ``whole`` copies and stratum sample sizes (``picks``), longest first."""
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))

    def allocate(acc: Column, stats: Column) -> Column:
        quota = acc.owed + (rate - floor(rate)) * stats.words
        desired_size = F.round(try_divide(quota, stats.words_per_pick)).cast("long")
        sample_size = least(greatest(desired_size, lit(0)), stats.documents)
        allocated = when(sample_size == stats.documents, stats.words).otherwise(
            sample_size * stats.words_per_pick
        )
        stratum = struct(
            stats.size_class, stats.documents, stats.preferences, sample_size
        )
        return struct(
            quota - allocated, concat(acc.strata, array(stratum).cast(strata_type))
        )

    strata_type = (
        "array<struct<size_class long, documents long, preferences double, picks long>>"
    )
    acc_type = f"struct<owed double, strata {strata_type}>"
    stats_struct = struct(
        "size_class", "documents", "words", "preferences", "words_per_pick"
    )
    per_source = stratum_stats.groupBy("origin").agg(
        sort_array(collect_list(stats_struct), asc=False).alias("classes")
    )
    strata = aggregate(
        "classes",
        struct(lit(0.0), array()).cast(acc_type),
        lambda acc, stats: allocate(acc, stats).cast(acc_type),
        lambda acc: acc.strata,
    )
    return per_source.join(targets, "origin").select(
        "origin", "source_size", "target", floor(rate).alias("whole"), inline(strata)
    )


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds. An inclusion probability of 1 ranks first."""
    probability = least(expr("picks * preference / preferences"), lit(1 - _EPSILON))
    return try_divide(col("lot") / (1 - col("lot")), probability / (1 - probability))


def _find_rank_cutoffs(sized_docs: DataFrame, strata: DataFrame) -> DataFrame:
    """Find each stratum's highest sampled rank, using counts per rank band to sort only one band.

    The number of bands and the rows per band both grow with the square root of the sample size.
    """
    ranked = (
        join_salted(sized_docs, strata, _STRATUM_KEY, "lot")
        .filter("picks > 0")
        .select(*_STRATUM_KEY, "picks", _pareto_rank().alias("rank"))
        .withColumn("band", expr("floor(sqrt(picks) * (1 - 1 / (1 + rank)))"))
    )
    offset = F.sum("count").over(
        Window.partitionBy(_STRATUM_KEY).orderBy("band")
    ) - col("count")
    cutoff_bands = (
        ranked.groupBy(*_STRATUM_KEY, "picks", "band")
        .count()
        .select(*_STRATUM_KEY, "band", "count", (col("picks") - offset).alias("wanted"))
        .filter(col("wanted").between(1, col("count")))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_STRATUM_KEY, "band").orderBy("rank")
    )
    return (
        ranked.join(stage(cutoff_bands), [*_STRATUM_KEY, "band"])
        .withColumn("place", row_number)
        .filter("place = wanted")
        .select(*_STRATUM_KEY, col("rank").alias("last_rank"))
    )


def _with_copies(sized_docs: DataFrame, strata: DataFrame) -> DataFrame:
    sampled = when(_pareto_rank() <= col("last_rank"), 1).otherwise(0)
    copies = when(col("size") > 0, col("whole") + sampled).otherwise(0)
    return join_salted(sized_docs, strata, _STRATUM_KEY, "lot").withColumn(
        "copies", copies.cast("int")
    )
