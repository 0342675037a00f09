"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. All stages except the last preserve the input columns, whatever their names. Any column
may contain nulls, text may be empty or arbitrarily long, and empty input produces empty output.
From the second stage on, rows with the same ``doc_id`` are treated as one document and rows with a
null ``doc_id`` are dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm import mixing, packing, queries, repeats, simhash, toxicity
from ratewright.llm.frames import materialize_step
from ratewright.sources.storage import exists, resolve_output_dir, short_lived_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the classifier on ``labels`` and drop toxic documents. Without labels, keep all rows."""
    model = queries.fit_toxicity_model(spark, docs, sf_dir)
    return toxicity.drop_toxic_documents(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each SimHash cluster. Null and blank texts form one cluster."""
    return simhash.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, keeping the first occurrence. Drops no documents."""
    return repeats.deduplicate_substrings(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Documents with no words are dropped."""
    return mixing.mix_corpus(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into 1024-token sequences.

    Each piece has token ``ids`` and their checksum; ``packing.assemble_sequences`` concatenates
    the pieces into sequences.
    """
    pieces = packing.tokenize_into_pieces(
        docs, queries.load_vocabulary(), queries.SEQUENCE_TOKENS
    )
    return packing.pack(
        pieces.selectExpr("*", "crc32(ids) AS ids_crc32"), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to a directory named after the stage.

    Checkpoints are written under ``output_dir``, or the shared checkpoint directory by default. An
    interrupted run resumes after its last completed stage when given the same ``output_dir``, so
    use a new one for different input. A stage's intermediate tables are deleted as soon as it ends.
    """
    root = resolve_output_dir(spark, output_dir)
    can_resume = True
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        path = f"{root}/{name}"
        if can_resume := can_resume and exists(spark, f"{path}/_SUCCESS"):
            docs = spark.read.parquet(path)
            continue
        with short_lived_scratch():
            docs = materialize_step(stage_fn(spark, docs, sf_dir), path)
    return docs
