"""Mix sources to target weights using Sainte-Laguë apportionment, in pure Spark SQL.

The budget is measured in fixed-size blocks of words. Blocks are allocated to sources by highest
quotient, then to each source's shards in the same way. Each shard arranges its documents in a
circular sequence (a ring) in seeded order, and samples its quota of blocks from a seeded offset.
Because the blocks are contiguous, no word repeats until all have been sampled, and at most two
documents per shard are trimmed.

Window functions run over the documents of one shard, or over one row per source or shard, never
over all documents of a source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
)

from ratewright.functions.sql import quoted
from ratewright.llm.frames import (
    compute_cell_size,
    materialize,
    deduplicate_by_id,
    with_text,
)
from ratewright.operators.frames import derive, summarize
from ratewright.operators.joins import join_lookup

WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Blocks are sized so that a shard's quota spans at least this many, which bounds rounding error.
MIN_BLOCKS_PER_SHARD = 200


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a corpus mix.

    ``weights`` maps sources to weights, defaulting to 0. A sequence of weights is instead assigned
    round-robin to the sources in code point order, nulls last. The target size is ``budget`` times
    the total word count. Each source is capped at ``most_repeats`` times its own word count, and
    any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    most_repeats: int = 1
    block_words: int = 1024
    seed: int = 0

    def weight(self) -> str:
        if isinstance(self.weights, Mapping):
            cases = (
                f"WHEN source <=> {'NULL' if source is None else quoted(source)} THEN {weight}D"
                for source, weight in self.weights.items()
            )
            return f"CASE {' '.join(cases)} ELSE 0D END"
        weight_idx = f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(self.weights)}"
        return (
            f"array({', '.join(f'{weight}D' for weight in self.weights)})[{weight_idx}]"
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how much to sample from each document in ``docs`` (doc_id, text, source).

    The output columns are ``doc_id``, ``size`` (word count), the source's ``source_size`` and
    ``target``, ``taken`` (words sampled, including repeats), ``source``, and ``takes`` (the first
    word and word count of each sampled range).

    Null is treated as a separate source. Null or blank texts have size 0 and are never sampled.
    Quotient ties go to the first source or shard. Rows are deduplicated by id, and rows with a null
    id are dropped. Empty input yields empty output, and other columns are ignored. The result is
    deterministic for the given rows and config.
    """
    return _build_plan(deduplicate_by_id(docs), config)


def mix_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus: one row per ``plan_mix`` range, with the columns of ``docs``.

    Repeated documents keep their ``doc_id``. A document on the boundary of a shard's sampled blocks
    is trimmed to the words inside them, and its ``n_chars`` is updated if that column exists.
    """
    docs = deduplicate_by_id(docs)
    plan = materialize(
        _build_plan(docs, config).where("taken > 0").select("doc_id", "size", "takes")
    )
    packed_docs = docs.select("doc_id", struct("*").alias("row"))
    sampled_ranges = packed_docs.join(plan, "doc_id").selectExpr(
        "row", "size", "inline(takes)"
    )
    words = regexp_extract_all(
        "row.text", lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
    )
    trimmed_text = array_join(
        F.slice(words, expr("INT(first_word + 1)"), expr("INT(n_words)")), ""
    )
    trimmed_row = with_text(col("row"), trimmed_text, docs.columns)
    row = when(expr("n_words < size"), trimmed_row).otherwise(col("row"))
    return sampled_ranges.select(row.alias("row")).select("row.*")


def apportion(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add ``seats``, allocating each group's ``house`` total in proportion to positive ``votes``.

    Uses the Sainte-Laguë method: seats go to the highest quotients votes / 1, votes / 3, votes / 5
    and so on, with ties broken by ascending ``party_col``. Each party's seat count is bounded by
    its rounded share of a total that is half a seat per party smaller or larger. As a result, only
    about two quotients per party need ranking, regardless of the total.
    """
    partition_by = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    share = f"votes / sum(votes) OVER ({partition_by})"
    margin = f"(count(*) OVER ({partition_by}) / 2 + 1)"
    with_bounds = derive(
        parties,
        sure=f"greatest(0, floor({share} * (house - {margin}) + 0.5))",
        possible=f"floor({share} * (house + {margin}) + 0.5)",
    )
    with_open_seats = derive(
        with_bounds, open=f"house - sum(sure) OVER ({partition_by})"
    )
    candidate_seats = derive(
        with_open_seats,
        seat="explode(sequence(sure + 1, greatest(possible, sure + 1)))",
    )
    quotient_window = (
        f"OVER ({partition_by} ORDER BY votes / (2 * seat - 1) DESC, {party_col})"
    )
    ranked = derive(candidate_seats, wins=f"row_number() {quotient_window} <= open")
    return summarize(ranked, parties.columns, seats="max(sure) + count_if(wins)")


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            col("source").cast("string"),
            # Build a non-null join key that sorts in source order, nulls last.
            expr("coalesce(concat('+', source), '-') AS source_key"),
            regexp_count(coalesce("text", lit("")), lit(f"[^{WHITESPACE_CHARS}]+"))
            .cast("long")
            .alias("size"),
        )
    )
    source_quotas = materialize(_compute_source_quotas(doc_sizes, config))
    sharded_docs = derive(
        join_lookup(
            doc_sizes,
            source_quotas.select("source_key", "shards"),
            ["source_key"],
            "inner",
        ),
        draw=f"xxhash64({config.seed}L, BIGINT(doc_id))",
    )
    sharded_docs = derive(sharded_docs, shard="pmod(draw, shards)")
    shard_quotas = materialize(
        _compute_shard_quotas(sharded_docs, source_quotas, config)
    )
    doc_offsets = derive(
        join_lookup(sharded_docs, shard_quotas, ["source_key", "shard"], "inner"),
        before="sum(size) OVER (PARTITION BY source_key, shard ORDER BY draw, doc_id) - size",
    )
    return _with_sampled_ranges(doc_offsets, config).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "aggregate(takes, 0L, (words, take) -> words + take.n_words) AS taken",
        "source",
        "takes",
    )


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` words, allocated ``blocks`` and ``block`` size in words."""
    sources = summarize(
        doc_sizes,
        ["source_key", "source"],
        source_size="sum(size)",
        shards=f"ceil(count(*) / {compute_cell_size(doc_sizes.count())})",
    )
    sources = derive(
        sources, weight=config.weight(), cap=f"{config.most_repeats} * source_size"
    )
    # Water-filling: sources hit their caps in order of cap / weight. For each source, assume only
    # the preceding ones are capped and split the rest by weight. The highest level is the solution.
    capped_words = (
        "sum(cap) OVER (ORDER BY try_divide(cap, weight) NULLS LAST, source_key) - cap"
    )
    reverse_window = (
        "OVER (ORDER BY try_divide(cap, weight) DESC NULLS FIRST, source_key DESC)"
    )
    budget = f"{config.budget}D * sum(source_size) OVER ()"
    sources = derive(
        sources,
        level=f"try_divide({budget} - ({capped_words}), sum(weight) {reverse_window})",
    )
    sources = derive(
        sources, target="least(cap, weight * coalesce(max(level) OVER (), 0))"
    )
    max_block_size = (
        f"floor(min(nullif(target, 0) / shards) OVER () / {MIN_BLOCKS_PER_SHARD})"
    )
    sources = derive(
        sources, block=f"greatest(1, least({config.block_words}, {max_block_size}))"
    )
    sources = sources.select("source_key", "source_size", "shards", "target", "block")
    with_votes = derive(
        sources, votes="target", house="floor(sum(target) OVER () / block + 0.5)"
    )
    allocated = apportion(with_votes.where("votes > 0"), [], "source_key")
    unallocated = sources.where("target <= 0").selectExpr("*", "0L AS blocks")
    return allocated.selectExpr(*sources.columns, "seats AS blocks").union(unallocated)


def _compute_shard_quotas(
    sharded_docs: DataFrame, source_quotas: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each shard's size (``ring``), start offset (``origin``) and ``quota``, in words."""
    shards = summarize(sharded_docs, ["source_key", "shard"], ring="sum(size)")
    shards = join_lookup(shards, source_quotas, ["source_key"], "inner")
    # Give shards with no words a negligible weight, so they are retained but never get a block.
    with_votes = derive(shards, votes="greatest(DOUBLE(ring), 1e-30)", house="blocks")
    first_block = f"pmod(xxhash64({config.seed}L, source_key, shard), greatest(1, ring DIV block))"
    return apportion(with_votes, ["source_key"], "shard").selectExpr(
        "source_key",
        "shard",
        "source_size",
        "target",
        "ring",
        f"{first_block} * block AS origin",
        f"least(seats * block, {config.most_repeats} * ring) AS quota",
    )


def _with_sampled_ranges(doc_offsets: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``takes``, each document's overlap with the sampled blocks on each pass over its shard.

    A full pass includes every document in full. The remaining blocks may wrap around the shard.
    """
    with_passes = derive(
        doc_offsets,
        laps="quota DIV greatest(ring, 1)",
        rest="quota % greatest(ring, 1)",
    )
    full_ranges = (
        "array_repeat(named_struct('first_word', 0L, 'n_words', size), INT(laps))"
    )
    overlap = "least(size, begin + rest) - greatest(0L, begin)"
    partial_ranges = (
        "transform(array(origin - before, origin - before - ring), "
        f"begin -> named_struct('first_word', greatest(0L, begin), 'n_words', {overlap}))"
    )
    return derive(
        with_passes,
        takes=f"filter(concat({full_ranges}, {partial_ranges}), take -> take.n_words > 0)",
    )
